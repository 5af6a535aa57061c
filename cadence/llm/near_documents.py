"""Near-duplicate documents by ProbMinHash signatures over sets of five-word shingles.

Each distinct shingle sends a Poisson process of arrivals, all at one rate, to the registers of
the signature; a register keeps the earliest.  Two documents agree on a register with a
probability equal to the Jaccard similarity of their shingle sets, however often either repeats
a shingle.  Once all registers hold an arrival, later ones cannot change them and the process
stops.  Band keys over the registers propose pairs, registers in common rule out most of the
unlike ones, and the similarity of the whole shingle sets decides.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.components import smallest_reachable
from cadence.llm.stored import stored
from cadence.llm.word_hashes import mix, slices_by_bytes, split_words, windows

SHINGLE = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)


def distinct_shingles(texts: Sequence[bytes], size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each text's distinct shingles, sorted by text and hash.

    A text of one to four words has one shingle, all its words; one without words has none.
    """
    words = split_words(texts)
    first, value = windows(words, size)
    owners, values = [words.owner[first]], [value]
    for n in range(1, size):
        first, value = windows(words, n)
        whole = words.counts[words.owner[first]] == n
        owners.append(words.owner[first[whole]])
        values.append(value[whole])
    owner, value = np.concatenate(owners), np.concatenate(values)
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], value[new]


def signatures(owner: np.ndarray, shingles: np.ndarray, n_texts: int, registers: int) -> np.ndarray:
    """The winning shingle of each register, one row per text (zeros for texts without shingles)."""
    earliest = np.full(n_texts * registers, np.inf)
    winner = np.zeros(n_texts * registers, dtype=np.uint64)
    time, seed = np.zeros(len(shingles)), shingles.copy()
    while len(owner):
        seed = seed + _STEP
        draw = mix(seed)
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53)
        place = owner * registers + (mix(draw) % np.uint64(registers)).astype(np.int64)
        better = np.flatnonzero(time < earliest[place])
        np.minimum.at(earliest, place[better], time[better])
        won = better[earliest[place[better]] == time[better]]
        winner[place[won]] = shingles[won]
        latest = earliest.reshape(n_texts, registers).max(axis=1)
        on = time < latest[owner]
        owner, shingles, time, seed = owner[on], shingles[on], time[on], seed[on]
    return winner.reshape(n_texts, registers)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sets, each given as distinct values."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / max(1, len(a) + len(b) - shared)


def _sign(batches: Iterator[pd.DataFrame], bands: int, rows: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part in slices_by_bytes(batch["text"]):
            texts = list(batch["text"].iloc[part])
            owner, shingles = distinct_shingles(texts)
            won = signatures(owner, shingles, len(texts), bands * rows).reshape(len(texts), bands, rows)
            keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), won.shape[:2])
            for row in range(rows):
                keys = mix(keys * _STEP + won[:, :, row])
            mark = mix(shingles)
            sums = [np.zeros(len(texts), dtype=np.uint64) for _ in range(2)]
            np.add.at(sums[0], owner, mark)
            np.add.at(sums[1], owner, mix(mark + _STEP))
            some = np.bincount(owner, minlength=len(texts)) > 0
            frame = pd.DataFrame({
                "doc_id": batch["doc_id"].iloc[part].to_numpy(), "same_1": sums[0].astype(np.int64),
                "same_2": sums[1].astype(np.int64), "keys": list(keys.astype(np.int64)),
                "marks": [row.tobytes() for row in (mix(won) >> np.uint64(56)).astype(np.uint8)]})
            yield frame[some]


def _alike(batches: Iterator[pd.DataFrame], fewest: float) -> Iterator[pd.DataFrame]:
    """The pairs that agree on enough registers, of which ``marks`` hold one byte each."""
    for batch in batches:
        if len(batch):
            a, b = (np.frombuffer(b"".join(batch[c]), np.uint8).reshape(len(batch), -1) for c in ("marks_a", "marks_b"))
            yield batch.loc[(a == b).mean(axis=1) >= fewest, ["a", "b", "class_a", "class_b"]]


def _shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part in slices_by_bytes(batch["text"]):
            texts = list(batch["text"].iloc[part])
            owner, shingles = distinct_shingles(texts)
            cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
            yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part].to_numpy(),
                                "shingles": [shingles[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]})


def _confirm(batches: Iterator[pd.DataFrame], least: float) -> Iterator[pd.DataFrame]:
    for batch in batches:
        near = [similarity(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) >= least
                for a, b in zip(batch["shingles_a"], batch["shingles_b"])]
        yield batch.loc[near, ["class_a", "class_b"]]


def _both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """``pairs`` with a column of ``table`` for each of the two documents."""
    for side in "ab":
        pairs = pairs.join(table.select(F.col("doc_id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def _near(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The classes ``a`` and ``b`` of the pairs whose whole shingle sets are similar enough."""
    return stored(_both(pairs, sets, "shingles").mapInPandas(
        lambda b: _confirm(b, least), "class_a long, class_b long").toDF("a", "b").distinct(), "near-pairs")


def _listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "class": batch["class"],
                            "shingles": [np.frombuffer(s, np.int64) for s in batch["shingles"]]})


def _rest(members: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Links between all ``members`` of different classes, found by their rarest shingles.

    Each document's shingles are put in one order, rarest among the members first.  If two sets are
    similar, so many shingles are shared that the first shared one comes early in both, and
    earliest in the smaller set.  Edited copies of one text that are not similar enough have too many
    shingles of their own in front, so a family of them makes no pairs.
    """
    rows = (members.join(sets, "doc_id").mapInPandas(_listed, "doc_id long, class long, shingles array<long>")
            .select("doc_id", "class", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")))
    rows = stored(rows, "member-shingles")
    known = stored(rows.groupBy("shingle").agg(F.count("*").alias("n")), "shingle-counts")
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("n", "shingle"))
    # The most shingles that may come before the first shared one, for any partner and for a larger one.
    spare = lambda share: F.col("size") - F.ceil(share * F.col("size") - 1e-6)
    early = (rows.join(known, "shingle").withColumn("before", place - 1)
             .where((F.col("n") > 1) & (F.col("before") <= spare(least))))
    sizes = early.groupBy("shingle", "class").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("shingle").agg(F.max_by("class", F.struct("n", "class")).alias("largest"), F.count("*").alias("classes"))
    early = stored(early.drop("n").join(largest.where("classes > 1"), "shingle"), "early-shingles")

    small = early.where(F.col("before") <= spare(2 * least / (1 + least))).select(
        "shingle", *[F.col(c).alias(f"{c}_a") for c in ("doc_id", "class", "size", "before", "largest")])
    large = early.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("doc_id", "class", "size", "before")], "largest")
    ordered = F.struct("size_a", "doc_id_a") < F.struct("size_b", "doc_id_b")
    shared = F.least(F.col("size_a") - F.col("before_a"), F.col("size_b") - F.col("before_b"))
    enough = shared >= least / (1 + least) * (F.col("size_a") + F.col("size_b")) - 1e-6
    # Members of a shingle's largest class are not paired with each other.
    joined = (small.where("class_a <> largest_a").join(large, "shingle")
              .unionByName(small.where("class_a = largest_a").join(large.where("class_b <> largest"), "shingle")))
    pairs = (joined.where(ordered & enough & (F.col("class_a") != F.col("class_b")))
             .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"), "class_a", "class_b").distinct())
    return _near(pairs, sets, least)


def link_documents(docs: DataFrame, least: float = 0.8, bands: int = 24, rows: int = 6) -> DataFrame:
    """Groups of documents whose similarity reaches ``least``: ``doc_id``, ``class_id``, ``kept``.

    ``class_id`` is the smallest id that a document reaches over links, its own included;
    ``kept`` marks that one.  A pair at 0.8 shares one of the 24 band keys in 99.9 % of cases.

    Documents with equal shingles join their smallest id at once.  The others that share a band
    key are compared with hubs of that key, first with the member that shares most keys (in a
    family of edited copies that is the original), then with four more.  Members of a key that still
    belong to several classes are compared by their rarest shingles, which loses no link.  So a large
    family costs few comparisons, whether its members are similar enough or just not.  Pairs that agree
    on too few registers (0.2 % of those at 0.8) are not compared as hub and member; every link is confirmed
    on the shingles of the whole texts.

    Documents without words, and rows without an id, are classes of their own.  Rows that repeat
    an id share its class.
    """
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    signed = stored(texts.mapInPandas(
        lambda b: _sign(b, bands, rows),
        "doc_id long, same_1 long, same_2 long, keys array<long>, marks binary"), "signatures")
    same = ["same_1", "same_2"]
    first = signed.groupBy(*same).agg(F.min("doc_id").alias("first"))
    copies = signed.select("doc_id", *same).join(first, same).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    alone = signed.join(first, (signed["doc_id"] == first["first"]) & (signed["same_1"] == first["same_1"])
                        & (signed["same_2"] == first["same_2"]), "left_semi")

    members = alone.select("doc_id", F.explode("keys").alias("key")).distinct()
    shared = stored(members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared-keys")
    among = members.join(shared, "key")
    reach = stored(among.groupBy("doc_id").agg(F.sum("n").alias("reach")), "reach")
    left = stored(among.select("key", "doc_id").join(reach, "doc_id")
                  .withColumn("class", F.col("doc_id")), "band-members")
    marks = stored(signed.join(reach, "doc_id", "left_semi").select("doc_id", "marks").dropDuplicates(["doc_id"]), "marks")
    sets = stored(texts.join(reach, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                  .mapInPandas(_shingle_sets, "doc_id long, shingles binary"), "shingle-sets")

    links = copies
    for hubs_per_key in (1, 4, None):
        sizes = left.groupBy("key", "class").agg(F.count("*").alias("n"), F.max("reach").alias("reach"))
        split = stored(sizes.groupBy("key").agg(
            F.max_by("class", F.struct("n", -F.col("reach"), "class")).alias("largest"),
            F.count("*").alias("classes")).where("classes > 1").drop("classes"), "split-keys")
        if split.isEmpty():
            break
        left = left.join(split, "key")
        if hubs_per_key is None:
            links = links.union(_rest(left.select("doc_id", "class").distinct(), sets, least))
            break
        best = Window.partitionBy("key").orderBy(F.desc("reach"), "doc_id")
        hubs = stored(left.where("class <> largest").withColumn("place", F.row_number().over(best))
                      .where(F.col("place") <= hubs_per_key)
                      .select("key", F.col("doc_id").alias("hub"), F.col("class").alias("hub_class")), "hubs")
        a_first = F.col("doc_id") < F.col("hub")
        pairs = left.join(hubs, "key").where("class <> hub_class").select(
            F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b"),
            F.when(a_first, F.col("class")).otherwise(F.col("hub_class")).alias("class_a"),
            F.when(a_first, F.col("hub_class")).otherwise(F.col("class")).alias("class_b")).distinct()
        alike = _both(pairs, marks, "marks").mapInPandas(
            lambda b: _alike(b, least - 0.1), "a long, b long, class_a long, class_b long")
        near = _near(alike, sets, least)
        links = links.union(near)
        merged = smallest_reachable(near)
        left = stored(left.join(hubs, (left["key"] == hubs["key"]) & (left["doc_id"] == hubs["hub"]), "left_anti")
                      .join(merged, F.col("class") == F.col("node"), "left")
                      .select("key", "doc_id", "reach", F.coalesce("component", "class").alias("class")), "band-members")

    classes = smallest_reachable(links)
    class_id = F.coalesce("component", F.col("doc_id").cast("long"))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"))
            .join(classes, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", class_id.alias("class_id"),
                    F.coalesce(class_id == F.col("doc_id"), F.lit(True)).alias("kept")))
