"""Removing every byte that lies in a long string found more than once in the corpus.

A suffix array would bucket all positions by their first q bytes and refine the buckets by what
follows.  Here only some positions enter: of each stretch of neighbouring q-grams the one with the
least hash, so every string of ``length`` bytes holds a chosen q-gram, and equal strings hold the
same one at the same place.  The q-gram buckets are then refined by identifiers of longer strings
at fixed offsets around the q-gram:

1. a bucket with a single position holds no repeat;
2. positions whose whole surroundings are equal repeat all strings around them;
3. what is left, mostly the ends of shared passages, is refined down to single strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.runs import whole_runs
from cadence.llm.stored import stored
from cadence.llm.word_hashes import mix

_BASE = 0x9E3779B97F4A7C15
_PIECE = 2 << 20
_LETTERS = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.full(size, base, dtype=np.uint64))
                 for base in (_BASE, pow(_BASE, -1, 1 << 64)))


class StringHashes:
    """64-bit hashes of any strings within some bytes, each in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        powers, self._inverse = _powers(1 << max(22, int(len(data)).bit_length()))
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_LETTERS[data] * powers[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, size: int) -> np.ndarray:
        return mix((self._sums[starts + size] - self._sums[starts]) * self._inverse[starts])


def _slide(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` neighbours, a power of two."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _choose(batches: Iterator[pd.DataFrame], length: int, reach: int) -> Iterator[pd.DataFrame]:
    """Chosen q-grams of each text: place, hash, and hash of all strings around it (0 at an end)."""
    gram, around = length - reach + 1, length + reach - 1

    def pieces() -> Iterator[tuple[int, int, int, bytes]]:
        for batch in batches:
            for doc, text in zip(batch["doc"], batch["text"]):
                # Pieces of a very long text overlap by the surroundings of a q-gram on each side.
                # Each reports the places before its ``end`` that the piece before it does not.
                firsts = range(0, max(1, len(text) - 2 * around), _PIECE)
                for first in firsts:
                    end = len(text) if first == firsts[-1] else first + _PIECE + around
                    yield doc, first, end, text[first:first + _PIECE + 2 * around]

    def chosen(group: list[tuple[int, int, int, bytes]]) -> pd.DataFrame:
        data = np.frombuffer(b"".join(text for *_, text in group), dtype=np.uint8)
        hashes, out, begin = StringHashes(data), [], 0
        grams = hashes(np.arange(len(data) - gram + 1), gram)
        edge = np.zeros(reach - 1, dtype=np.uint64)
        for doc, first, end, text in group:
            own = grams[begin:begin + len(text) - gram + 1]
            least = np.concatenate((edge, _slide(own, reach, np.minimum), edge))
            at = np.flatnonzero(_slide(least, reach, np.maximum) == own)
            at = at[(at >= (around if first else 0)) & (at + first < end)]
            wide = np.zeros(len(at), dtype=np.uint64)
            inner = (at >= reach - 1) & (at + length <= len(text))
            wide[inner] = hashes(begin + at[inner] - reach + 1, around)
            out.append((np.full(len(at), doc), at + first, own[at].astype(np.int64), wide.astype(np.int64)))
            begin += len(text)
        columns = [np.concatenate(column) for column in zip(*out)]
        return pd.DataFrame(dict(zip(("doc", "at", "gram", "wide"), columns)))

    group, held = [], 0
    for piece in pieces():
        if len(piece[-1]) >= length:
            group.append(piece)
            held += len(piece[-1])
        if held >= _PIECE:
            yield chosen(group)
            group, held = [], 0
    if group:
        yield chosen(group)


def _surroundings(batches: Iterator[pd.DataFrame], length: int, reach: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(mark["gram"], mark["crowded"], doc, int(mark["at"]), max(0, int(mark["at"]) - reach + 1),
                 text[max(0, int(mark["at"]) - reach + 1):int(mark["at"]) + length])
                for doc, text, marks in zip(batch["doc"], batch["text"], batch["marks"]) for mark in marks]
        for first in range(0, len(rows), 20_000):
            yield pd.DataFrame(rows[first:first + 20_000],
                               columns=["gram", "crowded", "doc", "at", "start", "part"])


def _strings(rows: pd.DataFrame, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start within the row's part, and identifier of each string of ``length`` bytes."""
    sizes = rows["part"].map(len).to_numpy()
    hashes = StringHashes(np.frombuffer(b"".join(rows["part"]), dtype=np.uint8))
    counts = np.maximum(0, sizes - length + 1)
    row = np.repeat(np.arange(len(rows)), counts)
    within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    value = hashes((np.cumsum(sizes) - sizes)[row] + within, length)
    # Only strings that hold the q-gram at the same place are compared.
    place = (rows["at"].to_numpy() - rows["start"].to_numpy())[row] - within
    gram = rows["gram"].to_numpy().astype(np.uint64)[row]
    return row, within, mix(value ^ mix(gram + place.astype(np.uint64)))


def _spans(row: np.ndarray, begin: np.ndarray, docs: np.ndarray, length: int) -> pd.DataFrame:
    """Runs of neighbouring starts as one span each."""
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (begin[1:] != begin[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(row))[:len(first)] - 1
    return pd.DataFrame({"doc": docs[row[first]], "begin": begin[first], "end": begin[last] + length})


def _refine(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for rows in whole_runs(batches, "gram"):
        row, within, value = _strings(rows, length)
        order = np.argsort(value, kind="stable")
        same = value[order[1:]] == value[order[:-1]]
        twice = np.zeros(len(value), dtype=bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        row, begin = row[twice], (rows["start"].to_numpy()[row] + within)[twice]
        if len(row):
            yield _spans(row, begin, rows["doc"].to_numpy(), length)


def _list_strings(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first in range(0, len(batch), 5_000):
            rows = batch.iloc[first:first + 5_000]
            row, within, value = _strings(rows, length)
            yield pd.DataFrame({"value": value.astype(np.int64), "doc": rows["doc"].to_numpy()[row],
                                "begin": rows["start"].to_numpy()[row] + within})


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
            kept, n_spans, upto = [], 0, 0
            last = -1
            for begin, end in sorted((s["begin"], s["end"]) for s in spans) if spans is not None else ():
                if begin > last:
                    kept.append(text[upto:begin])
                    n_spans += 1
                last = upto = max(last, end)
            kept = b"".join(kept) + text[upto:]
            out.append((doc_id, len(text), len(text) - len(kept), n_spans,
                        hashlib.sha256(kept).hexdigest(), kept))
        yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def cut_repeated_passages(docs: DataFrame, length: int = 400, reach: int = 128,
                          crowd: int = 5_000) -> DataFrame:
    """Each document without the bytes that strings of ``length`` bytes found elsewhere cover.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed), ``kept_sha256`` and
    ``kept``, the bytes left (a cut may fall within a character).  All repeats go, the first
    included, also those within one document; overlaps count, and matches never cross documents.
    A null text is empty.  Repeated rows and ids are documents of their own.

    ``reach`` (a power of two) sets how many neighbouring q-grams share one chosen position.  Buckets
    with more than ``crowd`` different surroundings are refined by counting their strings across
    the cluster instead of within one task.  ``docs`` must give the same rows in the same order
    when it is read again, as a stored table does.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("doc"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    chosen = stored(texts.select("doc", "text").mapInPandas(
        lambda b: _choose(b, length, reach), "doc long, at long, gram long, wide long"), "q-grams")

    alike = chosen.groupBy("gram", "wide").agg(F.count("*").alias("n"), F.min(F.struct("doc", "at")).alias("first"))
    alone = (F.col("wide") == 0) | (F.col("n") == 1)
    buckets = alike.groupBy("gram").agg(
        F.sum("n").alias("total"), F.max(alone).alias("open"),
        F.sum(F.when(F.col("wide") == 0, F.col("n")).otherwise(1)).alias("different")).where("total > 1")
    refined = stored(alike.join(buckets, "gram").select(
        "gram", "wide", "first", alone.alias("alone"), "open", (F.col("different") > crowd).alias("crowded")), "buckets")
    marked = stored(chosen.join(refined, ["gram", "wide"]).select(
        "doc", "at", "gram", "alone", "crowded",
        (F.col("open") & (F.col("alone") | (F.col("first") == F.struct("doc", "at")))).alias("ask")), "marks")

    asked = marked.where("ask").groupBy("doc").agg(F.collect_list(F.struct("gram", "crowded", "at")).alias("marks"))
    parts = stored(texts.select("doc", "text").join(asked, "doc").mapInPandas(
        lambda b: _surroundings(b, length, reach),
        "gram long, crowded boolean, doc long, at long, start long, part binary"), "surroundings")
    spans = "doc long, begin long, end long"
    small = (parts.where("not crowded").repartition("gram").sortWithinPartitions("gram")
             .mapInPandas(lambda b: _refine(b, length), spans))
    listed = parts.where("crowded").mapInPandas(lambda b: _list_strings(b, length), "value long, doc long, begin long")
    twice = stored(listed.groupBy("value").count().where("count > 1").select("value"), "repeated-strings")
    large = listed.join(twice, "value").select("doc", "begin", (F.col("begin") + length).alias("end"))
    whole = marked.where("not alone").select("doc", (F.col("at") - reach + 1).alias("begin"),
                                             (F.col("at") + length).alias("end"))
    removed = (small.union(large).union(whole).groupBy("doc")
               .agg(F.collect_list(F.struct("begin", "end")).alias("spans")))
    return texts.join(removed, "doc", "left").select("doc_id", "text", "spans").mapInPandas(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
