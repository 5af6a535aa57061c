"""Packing token ids into fixed-length training rows by best fit, longest piece first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.token_ids import encoder_of

RESULT = """sequence_id long, n_tokens int, ids binary, doc_ids array<long>,
    doc_starts array<long>, segment_ends array<int>, positions binary"""


class RoomTree:
    """Which amounts of free room exist, for finding the smallest that is large enough.

    A segment tree over the amounts 0 to ``length``: each node counts the open rows below it.
    """

    def __init__(self, length: int) -> None:
        self._leaves = 1 << length.bit_length()
        self._counts = [0] * (2 * self._leaves)

    def add(self, room: int, change: int) -> None:
        node = room + self._leaves
        while node:
            self._counts[node] += change
            node >>= 1

    def least_from(self, need: int) -> int | None:
        """The smallest amount of room that is at least ``need``."""
        node = need + self._leaves
        if self._counts[node]:
            return need
        while node > 1:
            if node % 2 == 0 and self._counts[node + 1]:
                node += 1
                while node < self._leaves:
                    node = 2 * node if self._counts[2 * node] else 2 * node + 1
                return node - self._leaves
            node >>= 1
        return None


def best_fit(lengths: np.ndarray, length: int) -> list[list[int]]:
    """Groups of pieces whose lengths sum to ``length`` at most."""
    tree, open_rows, rows = RoomTree(length), {}, []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[piece])
        room = tree.least_from(size)
        if room is None:
            row, room = len(rows), length
            rows.append([])
        else:
            row = open_rows[room].pop()
            tree.add(room, -1)
        rows[row].append(piece)
        if room > size:
            open_rows.setdefault(room - size, []).append(row)
            tree.add(room - size, 1)
    return rows


def _pack(batches: Iterator[pd.DataFrame], definition: str, length: int, end_id: int,
          pad_id: int) -> Iterator[pd.DataFrame]:
    encoder, made = encoder_of(definition), TaskContext.get().partitionId() << 33
    for batch in batches:
        pieces = [(doc, start, ids[start:start + length])
                  for doc, ids in zip(batch["doc_id"], encoder.encode(batch["text"], end_id))
                  for start in range(0, len(ids), length)]
        rows = best_fit(np.array([len(p[2]) for p in pieces]), length)
        for first in range(0, len(rows), 1_000):
            out = []
            for row in rows[first:first + 1_000]:
                sizes = [len(pieces[i][2]) for i in row]
                used = sum(sizes)
                ids = np.full(length, pad_id, dtype="<u4")
                ids[:used] = np.concatenate([pieces[i][2] for i in row])
                places = np.zeros(length, dtype="<u4")
                places[:used] = np.concatenate([np.arange(n) for n in sizes])
                out.append((made, used, ids.tobytes(), [pieces[i][0] for i in row],
                            [pieces[i][1] for i in row], np.cumsum(sizes).tolist(), places.tobytes()))
                made += 1
            yield pd.DataFrame(out, columns=["sequence_id", "n_tokens", "ids", "doc_ids",
                                             "doc_starts", "segment_ends", "positions"])


def pack_best_fit(docs: DataFrame, tokenizer: str, length: int = 2_048, end_id: int = 1,
                  pad_id: int = 0) -> DataFrame:
    """Rows of ``length`` token ids, each holding whole documents or pieces of long ones.

    Documents longer than a row are cut at its length; nothing is dropped.  Pieces are packed
    by best fit decreasing within each batch of documents that Spark hands to a task, so memory
    stays bounded and nothing is shuffled.  ``ids`` and ``positions`` are little-endian 32-bit
    rows of the matrix (positions restart with each piece), ``segment_ends`` the cumulative
    lengths of the pieces, ``doc_starts`` each piece's first token within its document.

    ``tokenizer`` is the definition that ``read_tokenizer`` returns.  A null text counts as
    empty and still gives its end token.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(lambda b: _pack(b, tokenizer, length, end_id, pad_id), RESULT)
