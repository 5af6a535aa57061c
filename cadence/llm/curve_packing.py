"""Packing similar documents next to each other, along a space-filling curve.

Each document's words are hashed to directions in a few dimensions; their mean is the
document's place.  The Hilbert curve turns places into one number that keeps neighbours
close, Spark sorts by it, and each sorted run of documents is cut into training sequences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.stored import stored
from cadence.llm.token_ids import encoder_of
from cadence.llm.word_hashes import mix

_DIMENSIONS, _BITS = 4, 12

ENCODED = "doc_id long, ids binary, n_tokens long, stretch string, curve long, tie long"
PIECES = """doc_id long, start long, length long, ids binary, doc_tokens long,
    sequence_id long, offset long"""


def hilbert_key(places: np.ndarray, bits: int = _BITS) -> np.ndarray:
    """The place on the Hilbert curve of each row of integer coordinates below 2 ** ``bits``."""
    x = places.astype(np.int64).T.copy()
    n = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the turns and mirrors of each level, the highest first
        low = bit - 1
        for i in range(n):
            on = (x[i] & bit) > 0
            swap = np.where(on, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(on, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[n - 1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> level & 1)
    return key


def directions(n_ids: int, dimensions: int = _DIMENSIONS) -> np.ndarray:
    """A fixed pseudo-random direction for each token id."""
    seeds = np.arange(n_ids * dimensions, dtype=np.uint64).reshape(n_ids, dimensions)
    return (mix(seeds + np.uint64(0x51ED270B)) >> np.uint64(11)).astype(np.float64) / 2.0 ** 52 - 1.0


def _apart(keys: np.ndarray, stretches: np.ndarray, texts: list[bytes], seen: dict) -> np.ndarray:
    """Curve keys with each further copy of a text in a stretch moved to another part of the curve.

    ``seen`` counts the texts of the last stretch; the rows come stretch by stretch.
    """
    moved = keys.copy()
    for i, (stretch, text) in enumerate(zip(stretches, texts)):
        if seen.get("stretch") != stretch:
            seen.clear()
            seen["stretch"] = stretch
        copy = seen[text] = seen.get(text, -1) + 1
        for bit in range(min(copy.bit_length(), 8)):
            moved[i] ^= (copy >> bit & 1) << _DIMENSIONS * _BITS - 1 - bit
    return moved


def _encode(batches: Iterator[pd.DataFrame], definition: str, end_id: int, ordered: bool) -> Iterator[pd.DataFrame]:
    encoder, table, seen = encoder_of(definition), directions(1 << 16), {}
    for batch in batches:
        for first in range(0, len(batch), 2_000):
            part = batch.iloc[first:first + 2_000]
            ids = encoder.encode(part["text"], end_id)
            # Independent words would spread the scaled sum evenly around zero.
            sums = np.array([table[np.unique(x) & 0xFFFF].sum(0) / len(np.unique(x)) ** 0.5 for x in ids])
            cells = np.clip((np.tanh(sums / 2) + 1) * (1 << _BITS - 1), 0, (1 << _BITS) - 1)
            keys = hilbert_key(cells)
            if ordered:
                keys = _apart(keys, part["stretch"].to_numpy(), [hashlib.md5(x.tobytes()).digest() for x in ids], seen)
            yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "ids": [x.tobytes() for x in ids],
                                "n_tokens": [len(x) for x in ids], "stretch": part["stretch"].to_numpy(), "curve": keys,
                                "tie": part["tie"].to_numpy()})
    # The worker may wait for its next task while others need the memory.
    pa.default_memory_pool().release_unused()


def _cut(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Fill sequences in the order of the rows; what is left at the end becomes shorter ones."""
    sequence, waiting, held = TaskContext.get().partitionId() << 33, [], 0
    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    for batch in batches:
        out = []
        for doc, ids, total in zip(batch["doc_id"], batch["ids"], batch["n_tokens"]):
            start = 0
            while start < total:
                take = min(length - held, total - start)
                waiting.append((doc, start, take, ids[4 * start:4 * (start + take)], total, sequence, held))
                start, held = start + take, held + take
                if held == length:
                    out += waiting
                    sequence, waiting, held = sequence + 1, [], 0
        if out:
            yield pd.DataFrame(out, columns=columns)
    if held:
        yield pd.DataFrame(_tail(waiting, held, sequence), columns=columns)


def _tail(pieces: list[tuple], left: int, sequence: int) -> list[tuple]:
    """Deal the last pieces to sequences whose lengths are powers of two, so none is padded."""
    out, room, at = [], 1 << left.bit_length() - 1, 0
    for doc, start, size, ids, total, _, _ in pieces:
        done = 0
        while done < size:
            take = min(room - at, size - done)
            out.append((doc, start + done, take, ids[4 * done:4 * (done + take)], total, sequence, at))
            done, at = done + take, at + take
            if at == room:
                left -= room
                sequence, room, at = sequence + 1, 1 << max(0, left.bit_length() - 1), 0
    return out


def pack_along_curve(docs: DataFrame, tokenizer: str, length: int = 2_048,
                     end_id: int = 1, stretch: int | None = None) -> DataFrame:
    """Cut all documents into sequences of ``length`` token ids, neighbours on the curve together.

    One row per piece: the ids ``start`` to ``start + length`` of its document, placed at
    ``offset`` of sequence ``sequence_id``.  Every id lies in one piece.  Each sorted partition
    fills whole sequences; its rest goes to sequences of 1024, 512, ... ids, so nothing is padded.

    The token ids are written once to the shared folder, since sorting reads its input twice.
    Copies share a place on the curve; a hash of the id orders them, so that they may lie in
    several partitions.  A null text counts as empty: its end token alone.

    With ``stretch`` the order of the input is kept but for stretches of so many documents, and only the
    documents of a stretch are ordered along the curve; ``sequence_id`` then follows the input.  Copies
    within a stretch lie on different parts of the curve, so that no sequence repeats a text unless the
    stretch has just a few sequences.
    """
    # Files by name and places in them, as the table was written.
    place = F.lit("") if stretch is None else F.concat(
        F.input_file_name(), F.lit(" "), F.lpad(F.input_file_block_start().cast("string"), 20, "0"), F.lit(" "),
        F.lpad(F.call_function("div", F.monotonically_increasing_id(), F.lit(stretch)).cast("string"), 20, "0"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text"),
                        place.alias("stretch"), F.xxhash64("doc_id", F.monotonically_increasing_id()).alias("tie"))
    ordered = stretch is not None
    encoded = stored(texts.mapInPandas(lambda b: _encode(b, tokenizer, end_id, ordered), ENCODED), "token-ids")
    order = ["stretch", "curve", "tie"] if ordered else ["curve", "tie"]
    in_order = encoded.repartitionByRange(*order).sortWithinPartitions(*order)
    return in_order.select("doc_id", "ids", "n_tokens").mapInPandas(lambda b: _cut(b, length), PIECES)
