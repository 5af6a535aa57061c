"""Token ids of many texts, with a memory of the words seen before."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cadence.llm.word_hashes import slices_by_bytes

#: Words the memory holds; those met first are mostly the frequent ones.
_REMEMBERED = 400_000
#: New words given to the tokenizer at once; its answers are much larger than the ids in them.
_ENCODED_AT_ONCE = 10_000


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer file, by default in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition, which travels to the executors with the task."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts with a tokenizer that splits at white space and between letters and marks.

    No token of such a tokenizer spans two of these parts, so every distinct part of a batch is
    encoded once and remembered.  Strings that name special tokens are ordinary text.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        # Flat arrays take a tenth of the memory of as many Python strings.
        self._words = pa.array([], pa.large_string())
        self._ids = np.zeros(0, dtype="<u4")
        self._sizes = np.zeros(0, dtype=np.int64)

    def _new_codes(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and how many each has."""
        ids, sizes = [self._ids[:0]], [self._sizes[:0]]
        for first in range(0, len(words), _ENCODED_AT_ONCE):
            codes = [code.ids for code in self._tokenizer.encode_batch_fast(
                words.slice(first, _ENCODED_AT_ONCE).to_pylist(), add_special_tokens=False)]
            ids.append(np.fromiter(chain.from_iterable(codes), dtype="<u4"))
            sizes.append(np.fromiter(map(len, codes), dtype=np.int64, count=len(codes)))
        return np.concatenate(ids), np.concatenate(sizes)

    def _codes(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A table of ids, and where in it those of each word begin and how many they are."""
        known = pc.index_in(words, value_set=self._words)
        new = words.filter(known.is_null())
        new_ids, new_sizes = self._new_codes(new)
        ids, sizes = np.concatenate((self._ids, new_ids)), np.concatenate((self._sizes, new_sizes))
        at = known.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        at[at < 0] = len(self._words) + np.arange(len(new))
        begins = np.cumsum(sizes) - sizes
        room = _REMEMBERED - len(self._words)
        if room > 0 and len(new):
            self._words = pa.concat_arrays([self._words, new.slice(0, room)])
            self._sizes = sizes[:len(self._words)].copy()
            self._ids = ids[:self._sizes.sum()].copy()
        return ids, begins[at], sizes[at]

    def encode(self, texts: Sequence[str], end_id: int) -> list[np.ndarray]:
        """Little-endian 32-bit ids of each text, followed by ``end_id``."""
        # Long slices repeat more of their words, and each distinct one is looked up once.
        return [ids for part in slices_by_bytes(texts, 4 << 20) for ids in self._encode(texts[part], end_id)]

    def _encode(self, texts: Sequence[str], end_id: int) -> list[np.ndarray]:
        # A space between a letter and an ASCII mark (never an apostrophe, which may begin a
        # contraction) changes no token and leaves far fewer distinct parts.
        spaced = pc.replace_substring_regex(pa.array(texts, pa.large_string()),
                                            r"(\pL)([!-&(-/:-@\[-^`{-~])", r"\1 \2")
        split = pc.split_pattern(pc.replace_substring(spaced, "\n", " "), " ")
        parts = split.flatten().dictionary_encode()
        table, firsts, sizes = self._codes(parts.dictionary)
        used = parts.indices.to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes[used])
        begins = ends - sizes[used]
        ids = table[np.arange(ends[-1]) + np.repeat(firsts[used] - begins, sizes[used])]
        text_ends = np.concatenate(([0], ends))[split.offsets.to_numpy() - split.offsets[0].as_py()]
        tail = np.array([end_id], dtype="<u4")
        return [np.concatenate((ids[a:b], tail)) for a, b in zip(text_ends, text_ends[1:])]


@lru_cache(maxsize=2)
def encoder_of(definition: str) -> WordEncoder:
    """One encoder per Python process, so that a worker's later tasks know its words."""
    # A task has one core; more threads would only hold more memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(definition)
