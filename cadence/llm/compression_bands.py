"""Quality rules from compression: text that packs too well or hardly at all is rejected.

Ordinary prose compresses to a ratio that depends mostly on its length.  Repetitive text
(copied sentences, lists of one phrase) falls below that band and noise (keys, encoded
data, random characters) above it.  The whole document and every fixed chunk of it are
measured, since a long good text can hide a bad part.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from cadence.llm.word_hashes import slices_by_bytes, split_words, windows

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_SPACES = b" \t\n\v\f\r"


@dataclass(frozen=True)
class Band:
    """Allowed compressed share of the original bytes for texts of ``least_bytes`` or more."""

    least_bytes: int
    low: float
    high: float


#: The shortest texts carry the compressor's fixed cost, so their band lies higher.  Upper limits lie
#: between prose of several languages and Base64; under 130 bytes the two compress alike.
BANDS = (Band(0, 0.0, 9.9), Band(130, 0.0, 1.0), Band(150, 0.0, 0.96), Band(175, 0.0, 0.935),
         Band(200, 0.25, 0.895), Band(250, 0.25, 0.885), Band(300, 0.25, 0.86), Band(400, 0.25, 0.83),
         Band(500, 0.25, 0.8), Band(700, 0.25, 0.77), Band(1_000, 0.22, 0.7), Band(4_000, 0.18, 0.68),
         Band(16_000, 0.15, 0.62))

RATING = """n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, base_failed boolean, kept boolean, ratio double,
    lowest_chunk_ratio double, highest_chunk_ratio double, bad_chunks long"""
_COLUMNS = [column.split()[0] for column in RATING.split(",")]


def band_of(n_bytes: int, bands: tuple[Band, ...] = BANDS) -> Band:
    return [b for b in bands if n_bytes >= b.least_bytes][-1]


def repeated_lines(text: bytes) -> int:
    """Lines that hold a word and equal an earlier line of the text."""
    lines = [line for line in text.split(b"\n") if line.strip(_SPACES)]
    return len(lines) - len(set(lines))


def repeated_words(words, n_texts: int, size: int = 5) -> np.ndarray:
    """Per text, the words inside runs of ``size`` words that the text holds twice or more."""
    first, value = windows(words, size)
    value = value ^ (words.owner[first].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(value, kind="stable")
    same = np.diff(value[order]) == 0
    twice = np.zeros(len(order), dtype=bool)
    twice[1:] |= same
    twice[:-1] |= same
    begins = first[order[twice]]
    cover = np.zeros(len(words.owner) + size, dtype=np.int64)
    np.add.at(cover, begins, 1)
    np.add.at(cover, begins + size, -1)
    inside = np.cumsum(cover)[:len(words.owner)] > 0
    return np.bincount(words.owner[inside], minlength=n_texts)


def measure(texts: pd.Series, chunk_bytes: int, bands: tuple[Band, ...]) -> pd.DataFrame:
    """The columns of ``RATING`` for each text, given as UTF-8 bytes."""
    parts = [_measure(list(texts.iloc[part]), chunk_bytes, bands) for part in slices_by_bytes(texts)]
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=_COLUMNS)


def _measure(texts: list[bytes], chunk_bytes: int, bands: tuple[Band, ...]) -> pd.DataFrame:
    packer = zstandard.ZstdCompressor(level=3)

    def share(part: bytes) -> float:
        return len(packer.compress(part)) / max(1, len(part))

    rows = []
    for text in texts:
        band, ratio = band_of(len(text), bands), share(text)
        ratios, bad = [ratio], int(not band.low <= ratio <= band.high)
        if len(text) > chunk_bytes:
            chunks = [text[i:i + chunk_bytes] for i in range(0, len(text), chunk_bytes)]
            if len(chunks[-1]) < chunk_bytes // 2:  # a short rest joins the chunk before it
                chunks[-2:] = [chunks[-2] + chunks[-1]]
            ratios = [share(chunk) for chunk in chunks]
            inside = [band_of(len(chunk), bands) for chunk in chunks]
            bad = sum(not b.low <= r <= b.high for b, r in zip(inside, ratios))
        rows.append((repeated_lines(text), ratio, min(ratios), max(ratios), bad,
                     band.low <= ratio <= band.high and 5 * bad <= len(ratios)))
    lines, ratio, low, high, bad, fits = map(np.array, zip(*rows))

    words = split_words(texts)
    repeats = repeated_words(words, len(texts))
    count = lambda mask: np.add.reduceat(mask, words.text_starts, dtype=np.int64)
    failed = (words.counts < 10) | (100 * repeats > 20 * words.counts)
    return pd.DataFrame(dict(zip(_COLUMNS, (
        words.counts, count(words.in_word & (words.data & 0xC0 != 0x80)), count(_SYMBOLS[words.data]),
        lines, repeats, failed, ~failed & fits, ratio, low, high, bad))))


def rating(text: Column, chunk_bytes: int = 8_192, bands: tuple[Band, ...] = BANDS) -> Column:
    """A struct of word counts, repetition and compression ratios of a text, and ``kept``.

    A text fails when it has under ten words, when over a fifth of its words lie in repeated
    five-word runs, when its compression ratio lies outside the band for its length or when over a
    fifth of its chunks do.  A null text counts as empty.
    """
    rate = F.pandas_udf(lambda texts: measure(texts, chunk_bytes, bands), RATING)
    return rate(F.coalesce(text, F.lit("")).cast("binary"))
