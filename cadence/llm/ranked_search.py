"""The best-matching documents for each of many search items, by an exact dual-tree search.

A document's score for an item sums, over the item's terms, the term's rarity times how much of
the document it makes up.  So items and documents are vectors over terms, and the score is their
product.  Documents with the same rare terms are brought together; each run of them forms a
hierarchy whose nodes hold the greatest value of every coordinate, and so do the items.  The product
of two nodes bounds every score between them: where it stays below the weakest of the k scores
that each item of the node already has, the whole batch of pairs is skipped.  Nothing is lost by it.

All scores are whole numbers, so they are equal on every machine and ties are real ties.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.stored import stored

RANKED = "item_id long, rank int, doc_id long, score long"
_LETTERS = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
#: Maps upper-case letters to lower case and every byte between terms to a space.
_FOLD = bytes(b if b in _LETTERS else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
_PIECE = 1 << 22
_DOCS_PER_LEAF, _ITEMS_PER_LEAF = 32, 8


def term_runs(text: str | bytes | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, a few million bytes at a time.

    A term is a run of letters, digits and non-ASCII characters; only A-Z are put in lower case.
    """
    data = (text.encode() if isinstance(text, str) else text or b"").translate(_FOLD)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + _PIECE)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def _count_terms(batches: Iterator[pd.DataFrame], numbers: dict[bytes, int]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            n, counts = 0, Counter()
            for terms in term_runs(text):
                n += len(terms)
                counts.update(filter(numbers.__contains__, terms))
            rows.append((doc_id, n, [numbers[t] for t in counts], list(counts.values())))
        yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "counts"])


def _maxima(leaves: np.ndarray) -> list[np.ndarray]:
    """The levels of a binary hierarchy over the rows of ``leaves``, the root first."""
    levels = [leaves]
    while len(levels[0]) > 1:
        below = levels[0]
        above = below[0::2].copy()
        above[:len(below) // 2] = np.maximum(above[:len(below) // 2], below[1::2])
        levels.insert(0, above)
    return levels


def _leaf_maxima(rows: np.ndarray, size: int) -> np.ndarray:
    return np.maximum.reduceat(rows, np.arange(0, len(rows), size), axis=0)


class DualTree:
    """The ``k`` best documents so far of each item; :meth:`add` searches one more run of documents."""

    def __init__(self, items: np.ndarray, k: int):
        self.items, self.k = items, k
        self.levels = _maxima(_leaf_maxima(items, _ITEMS_PER_LEAF))
        self.scores = np.zeros((len(items), k), dtype=np.int64)
        self.ids = np.full((len(items), k), np.iinfo(np.int64).max)
        self.compared = 0

    def add(self, ids: np.ndarray, owner: np.ndarray, terms: np.ndarray, values: np.ndarray) -> None:
        """``values`` are the coordinates ``terms`` of the documents ``owner``, which number into ``ids``."""
        leaves = np.zeros((-(-len(ids) // _DOCS_PER_LEAF), self.items.shape[1]), dtype=self.items.dtype)
        np.maximum.at(leaves, (owner // _DOCS_PER_LEAF, terms), values)
        self._documents = ids, np.searchsorted(owner, np.arange(0, len(ids) + _DOCS_PER_LEAF, _DOCS_PER_LEAF)), owner, terms, values
        self._tree = _maxima(leaves)
        self._visit(0, 0, 0, np.zeros(1, dtype=np.int64))

    def _weakest(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """The least k-th score among the items below each node."""
        span = _ITEMS_PER_LEAF << (len(self.levels) - 1 - level)
        worst = self.scores[:, -1]
        return np.array([worst[n * span:(n + 1) * span].min() for n in nodes])

    def _visit(self, depth: int, node: int, level: int, nodes: np.ndarray) -> None:
        """Compare a node of documents with the item ``nodes`` of one level, as far as bounds allow."""
        bounds = self.levels[level][nodes] @ self._tree[depth][node]
        # An equal score may still win by its smaller id.
        nodes = nodes[(bounds > 0) & (bounds >= self._weakest(level, nodes))]
        if not len(nodes):
            return
        last = len(self.levels) - 1
        if level < last:
            nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
            nodes, level = nodes[nodes < len(self.levels[level + 1])], level + 1
        if depth < len(self._tree) - 1:
            for below in (2 * node, 2 * node + 1):
                if below < len(self._tree[depth + 1]):
                    self._visit(depth + 1, below, level, nodes)
        elif level < last:
            self._visit(depth, node, level, nodes)
        else:
            self._score(node, (nodes[:, None] * _ITEMS_PER_LEAF + np.arange(_ITEMS_PER_LEAF)).ravel())

    def _score(self, leaf: int, items: np.ndarray) -> None:
        ids, cuts, owner, terms, values = self._documents
        items, part = items[items < len(self.items)], slice(cuts[leaf], cuts[leaf + 1])
        ids = ids[leaf * _DOCS_PER_LEAF:(leaf + 1) * _DOCS_PER_LEAF]
        held, column = np.unique(terms[part], return_inverse=True)
        rows = np.zeros((len(held), len(ids)), dtype=self.items.dtype)
        rows[column, owner[part] - leaf * _DOCS_PER_LEAF] = values[part]
        found = (self.items[np.ix_(items, held)] @ rows).astype(np.int64)
        self.compared += found.size
        better = ((found > 0) & (found >= self.scores[items, -1:])).any(axis=1)
        items, found = items[better], found[better]
        scores = np.concatenate([self.scores[items], found], axis=1)
        names = np.concatenate([self.ids[items], np.broadcast_to(ids, found.shape)], axis=1)
        best = np.lexsort((names, -scores), axis=1)[:, :self.k]
        self.scores[items] = np.take_along_axis(scores, best, axis=1)
        self.ids[items] = np.take_along_axis(names, best, axis=1)


def _runs(batch: pd.DataFrame, most: int = 1 << 20) -> Iterator[pd.DataFrame]:
    """Cut a batch so that no part holds many more than ``most`` coordinates."""
    upto = batch["terms"].map(len).cumsum()
    for _, part in batch.groupby((upto - 1) // most):
        yield part


def _search(batches: Iterator[pd.DataFrame], items: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    tree = DualTree(items, k)
    for batch in batches:
        for part in _runs(batch):
            sizes = part["terms"].map(len).to_numpy()
            counts, length = np.concatenate(part["counts"].to_list()).astype(np.int64), np.repeat(part["m"].to_numpy(), sizes)
            tree.add(part["doc_id"].to_numpy(), np.repeat(np.arange(len(part)), sizes), np.concatenate(part["terms"].to_list()),
                     1_000_000_000 * counts // (1_000 * counts + 12 * length))
    item, place = np.nonzero(tree.scores)
    yield pd.DataFrame({"item": item, "doc_id": tree.ids[item, place], "score": tree.scores[item, place]})


def _item_vectors(items: Sequence[Counter], numbers: dict[bytes, int], weights: np.ndarray) -> np.ndarray:
    """One row per item: how often it holds each term, times the term's weight."""
    rows = np.zeros((len(items), len(numbers)), dtype=np.int64)
    for row, counts in zip(rows, items):
        row[[numbers[t] for t in counts]] = list(counts.values())
    rows *= weights
    # Doubles multiply faster and hold whole numbers below 2 ** 53 exactly; no coordinate of a document exceeds 10 ** 6.
    return rows.astype(np.float64) if rows.sum(axis=1).max(initial=0) * 10 ** 6 < 2 ** 53 else rows


def _rank_block(items: list, docs: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    counts = [Counter(t for terms in term_runs(i.text) for t in terms) for i in items]
    # Items whose first terms are alike stand together, so that nodes bound them closely.
    order = sorted(range(len(items)), key=lambda i: sorted(counts[i], key=lambda t: (-len(t), t))[:3])
    items, counts = [items[i] for i in order], [counts[i] for i in order]
    numbers = {t: i for i, t in enumerate(sorted(set().union(*counts)))}
    counted = stored(docs.mapInPandas(lambda b: _count_terms(b, numbers), "doc_id long, n long, terms array<int>, counts array<int>"),
                     "term-counts")
    n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    if not n_docs or not numbers:
        return spark.createDataFrame([], RANKED)
    with_term = np.zeros(len(numbers), dtype=np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        with_term[row["term"]] = row["count"]
    weights = np.array([math.floor(1_000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in with_term], dtype=np.int64)
    vectors = _item_vectors(counts, numbers, weights)

    rarity = F.array(*[F.lit(int(w)) for w in weights])
    rare = F.slice(F.sort_array(F.transform("terms", lambda t: F.struct(F.get(rarity, t).alias("weight"), t.alias("term"))), False), 1, 3)
    length = F.expr(f"75 + (25 * cast(n AS decimal(20, 0)) * {n_docs}) div {n_terms}").alias("m")
    found = (counted.where("doc_id is not null and size(terms) > 0").select("doc_id", "terms", "counts", length, rare.alias("rare"))
             .repartitionByRange("rare", "doc_id").sortWithinPartitions("rare", "doc_id").drop("rare")
             .mapInPandas(lambda b: _search(b, vectors, k), "item int, doc_id long, score long"))
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    item_ids = F.array(*[F.lit(i.item_id) for i in items])
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.get(item_ids, F.col("item")).cast("long").alias("item_id"), "rank", "doc_id", "score"))


def rank_documents(items: DataFrame, docs: DataFrame, k: int = 20, items_per_block: int = 1_000) -> DataFrame:
    """For each row of ``items`` (``item_id``, ``text``) its ``k`` best documents of ``docs`` (``doc_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.  Only scores above 0 count; equal scores go by
    ascending ``doc_id``.  Items are searched in blocks of about ``items_per_block``, the most that is held in
    memory at once, and each block reads all documents once.  Texts are read whole, the longest in pieces.

    A null or empty text has no terms: such an item gets no rows, and such a document is never found and does
    not count.  An item that is repeated with the same text counts once.  Rows that repeat a document's id are
    documents of their own; those without an id count for rarity and average length but are not returned.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    items = items.where("text <> ''").select("item_id", "text").distinct()
    blocks = max(1, -(-items.count() // items_per_block))
    ranked = docs.sparkSession.createDataFrame([], RANKED)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if rows:
            ranked = ranked.unionByName(_rank_block(rows, docs, k))
    return ranked
