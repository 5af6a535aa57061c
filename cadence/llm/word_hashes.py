"""Words, word hashes and word windows of many texts at once, with NumPy.

Texts are UTF-8 bytes.  A word is a maximal run of bytes other than space and the
control characters tab to carriage return, so it never cuts a character in two.
Hashes are 64-bit, depend only on the bytes and are equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_MULTIPLIER = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(1 << 16, _MULTIPLIER, dtype=np.uint64), dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices_by_bytes(texts: Sequence[bytes | str], most: int = 1 << 20) -> Iterator[slice]:
    """Cut a list of texts into runs of about ``most`` bytes; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


@dataclass
class Words:
    """The words of several texts, in order.

    ``data`` holds the texts' bytes, each text followed by one space; text ``i``
    begins at ``text_starts[i]``.  ``counts`` gives the number of words per text and
    ``owner`` the text of each word.
    """

    data: np.ndarray
    text_starts: np.ndarray
    in_word: np.ndarray
    counts: np.ndarray
    owner: np.ndarray
    hashes: np.ndarray


def split_words(texts: Sequence[bytes]) -> Words:
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    sizes = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    text_ends = np.cumsum(sizes)
    in_word = ~_IS_SPACE[data]
    change = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = change[0::2], change[1::2]
    upto = np.searchsorted(starts, text_ends)
    counts = np.diff(upto, prepend=0)
    lengths = ends - starts
    hashes = np.zeros(0, dtype=np.uint64)
    if len(starts):
        firsts = np.cumsum(lengths) - lengths
        letters = data[in_word].astype(np.uint64) + np.uint64(1)
        place = np.arange(len(letters)) - np.repeat(firsts, lengths)
        letters *= _POWERS[place & 0xFFFF]
        hashes = mix(np.add.reduceat(letters, firsts) + lengths.astype(np.uint64))
    return Words(data, text_ends - sizes, in_word, counts,
                 np.repeat(np.arange(len(texts)), counts), hashes)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each run of ``size`` words that lies within one text."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    value = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        value = value * np.uint64(_MULTIPLIER) + words.hashes[k:k + n]
    whole = np.flatnonzero(words.owner[:n] == words.owner[size - 1:])
    return whole, mix(value[whole])
