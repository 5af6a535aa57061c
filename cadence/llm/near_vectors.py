"""Near-duplicate embeddings with spherical-cap filters.

Filter directions form a product code: the (turned) vector space is cut into two halves, each
half has a fixed random code of unit vectors, and every pair of code words is a direction.  A
vector passes the directions whose caps it lies deepest in; list decoding finds them from the
best words of each half, without visiting the others.  Close vectors pass common directions,
and only vectors that do are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.components import smallest_reachable
from cadence.llm.runs import whole_runs
from cadence.llm.stored import stored


class CapCode:
    """The product code for vectors of one length; equal on every machine."""

    def __init__(self, length: int, words: int, seed: int = 5) -> None:
        random = np.random.default_rng([seed, length])
        self.turn = np.linalg.qr(random.normal(size=(length, length)))[0]
        self.cut, self.words = (length + 1) // 2, words
        halves = (self.cut, max(1, length - self.cut))
        self.codes = [code / np.linalg.norm(code, axis=1, keepdims=True)
                      for code in (random.normal(size=(words, n)) for n in halves)]

    def deepest(self, vectors: np.ndarray, caps: int) -> np.ndarray:
        """For each unit vector the ``caps`` directions it is closest to, in rising order."""
        turned = vectors @ self.turn
        left = turned[:, :self.cut] @ self.codes[0].T
        right = turned[:, self.cut:] @ self.codes[1].T if turned.shape[1] > self.cut else np.zeros_like(left)
        best = [np.argpartition(-side, caps - 1, axis=1)[:, :caps] for side in (left, right)]
        sums = (np.take_along_axis(left, best[0], 1)[:, :, None]
                + np.take_along_axis(right, best[1], 1)[:, None, :]).reshape(len(vectors), -1)
        pick = np.argpartition(-sums, caps - 1, axis=1)[:, :caps]
        found = (np.take_along_axis(best[0], pick // caps, 1) * self.words
                 + np.take_along_axis(best[1], pick % caps, 1))
        return np.sort(found, axis=1)


def _unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.array(vectors.tolist(), dtype=np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # squares of extreme values would overflow
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _decode(batches: Iterator[pd.DataFrame], words: int, caps: int) -> Iterator[pd.DataFrame]:
    codes: dict[int, CapCode] = {}
    for batch in batches:
        for length, rows in batch.groupby(batch["vector"].map(len)):
            code = codes.setdefault(length, CapCode(length, words))
            for first in range(0, len(rows), 2_000):
                part = rows.iloc[first:first + 2_000]
                yield part.assign(caps=list(code.deepest(_unit(part["vector"]), caps)))


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each cell that holds more than one."""
    for rows in whole_runs(batches, "cell"):
        cell = rows["cell"].to_numpy()
        cuts = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1), len(cell)]
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                yield rows.iloc[a:b]


def _compare(batches: Iterator[pd.DataFrame], least: float) -> Iterator[pd.DataFrame]:
    """Each vector's links that this cell answers for, and the smallest vector of its group here."""
    for cell in _cells(batches):
        unit = _unit(cell["vector"])
        near = unit @ unit.T >= least
        np.fill_diagonal(near, False)
        block, (one, other) = cell["block"].to_numpy(), cell[["one", "other"]].iloc[0]
        if one != other:
            near &= block[:, None] != block[None, :]
        some = near.any(axis=1)
        if not some.any():
            continue
        near, cell = near[some][:, some], cell[some]
        ids, copies = cell["vec_id"].to_numpy(), cell["copies"].to_numpy()
        # A pair may pass several common directions; the first of them counts it.
        caps, cap = np.array(cell["caps"].tolist()), cell["cap"].iloc[0]
        earlier = np.unique(caps[caps < cap])
        holds = np.zeros((len(ids), len(earlier)), dtype=np.float32)
        row, column = np.nonzero(caps < cap)
        holds[row, np.searchsorted(earlier, caps[row, column])] = 1
        own = near & (holds @ holds.T == 0)
        group = ids.copy()
        while True:
            heard = np.minimum(group, np.where(near, group[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (heard == group).all():
                break
            group = heard
        yield pd.DataFrame({"vec_id": ids, "links": own @ copies, "smallest": group})


def link_vectors(vectors: DataFrame, least: float = 0.93, words: int = 512, caps: int = 32,
                 cell_rows: int = 1_024) -> DataFrame:
    """Links between the embeddings of one label: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Two vectors are linked when their labels are equal and their cosine is at least ``least``; 32
    directions of 262,144 find over 99.9 % of the pairs at 0.93 in 64 dimensions and more of closer
    ones.  Vectors that are null, zero or hold null or non-finite components link with nothing, nor
    do those without a label or of another length.

    Equal vectors are compared once, with their number as weight.  A direction that many vectors
    pass is cut into blocks and each pair of blocks is a cell of its own, so no task holds more than
    two blocks; counts leave a cell, never its pairs.
    """
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("vector"), usable.alias("usable"))
    good = rows.where("usable").drop("usable")
    distinct = stored(good.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"),
                                                          F.count("*").alias("copies")), "vectors")
    passed = stored(distinct.mapInPandas(
        lambda b: _decode(b, words, caps),
        "label string, vector array<double>, vec_id long, copies long, caps array<long>"), "caps")
    key = ["label", "cap"]
    each = passed.withColumn("cap", F.explode("caps"))
    crowds = stored(passed.select("label", F.explode("caps").alias("cap")).groupBy(key).count()
                    .where("count > 1"), "directions")
    blocks = F.ceil(F.col("count") / cell_rows)
    placed = (each.join(crowds, key).withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks))
              .withColumn("mate", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
              .withColumn("one", F.least("block", "mate")).withColumn("other", F.greatest("block", "mate"))
              .withColumn("cell", F.xxhash64(*key, "one", "other")))
    compared = stored(
        placed.drop("count", "mate", "label").repartition("cell").sortWithinPartitions("cell")
        .mapInPandas(lambda b: _compare(b, least), "vec_id long, links long, smallest long"), "compared")

    same = good.join(distinct.withColumnRenamed("vec_id", "first"), ["label", "vector"]).select("vec_id", "first", "copies")
    links = compared.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    counted = same.join(links, "first", "left").select(
        F.col("vec_id").alias("node_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    classes = smallest_reachable(compared.select(F.col("vec_id").alias("a"), F.col("smallest").alias("b"))
                                 .union(same.select("vec_id", "first")))
    counted = counted.groupBy("node_id").agg(F.max("links").alias("links"))
    return (rows.join(counted, rows["vec_id"] == counted["node_id"], "left")
            .join(classes, rows["vec_id"] == classes["node"], "left")
            .select("vec_id", F.coalesce(F.when(F.col("usable"), F.col("links")), F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
