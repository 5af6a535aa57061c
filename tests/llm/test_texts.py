"""Per-text operators against plain Python: personal data, quality ratings, tokens and packing."""

from __future__ import annotations

import base64
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from made_up_texts import ODD, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadence.llm.best_fit_packing import RoomTree, best_fit, pack_best_fit
from cadence.llm.compression_bands import BANDS, measure, rating
from cadence.llm.curve_packing import hilbert_key, pack_along_curve
from cadence.llm.personal_data import find_personal_data
from cadence.llm.token_ids import WordEncoder, read_tokenizer, tokenizer_file

# Made-up addresses, numbers and accounts.
PRIVATE = [
    "write to a.b+c@mail.example.com_x@y.org or a@b, now", "4111 1111 1111 1111 and 4111-1111-1111-1112",
    "call +1 (555) 010-9999 or +12", "host 10.0.0.255 not 10.0.0.256 nor 1.2.3 but 1.2.3.4.5.6.7.8",
    "é😀 x@y.zz \u0001 q@w.ee", "9" * 5_000 + " " + "a" * 5_000 + "@", "account GB82 WEST 1234 5698 7654 32.",
    "GB82 WEST 1234 5698 7654 33", "ssn 123-45-6789", "part 123-45-6789"]
BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind, match):
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data_matches_plain_patterns(corpus):
    texts = PRIVATE + ODD
    found = {r.doc_id: r.found for r in find_personal_data(corpus(texts)).collect()}
    for i, text in enumerate(texts):
        expected = sorted((m.start(), rank, m.end()) for rank, (kind, pattern) in enumerate(BASE.items())
                          for m in re.finditer(pattern, text or "") if _valid(kind, m[0]))
        assert [(s.start, s.rank, s.end) for s in found[i] if s.kind in BASE] == expected, text[:50]
    extra = [[s.kind for s in found[i] if s.kind not in BASE] for i in range(len(PRIVATE))]
    assert extra[6:] == [["iban"], [], ["social"], []]


def test_ratings_match_plain_counts(corpus):
    texts = ODD + [prose(200, 5) + prose(30, 6) * 3]
    rows = corpus(texts).select("doc_id", rating(F.col("text")).alias("r")).select("doc_id", "r.*").collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
    kept = {r.doc_id: r.kept for r in rows}
    assert kept[5] and kept[6] and not any(kept[i] for i in (0, 1, 2, 3, 9, 10))


def _noise(size, seed):
    """Made-up encoded data in words of twelve letters."""
    letters = base64.b64encode(random.Random(seed).randbytes(size)).decode()
    return " ".join(letters[i:i + 12] for i in range(0, len(letters), 12))[:size].encode()


PLAIN = [
    "All human beings are born free and equal in dignity and rights. They are endowed with reason and conscience "
    "and should act towards one another in a spirit of brotherhood.",
    "Alle Menschen sind frei und gleich an Würde und Rechten geboren. Sie sind mit Vernunft und Gewissen begabt "
    "und sollen einander im Geiste der Brüderlichkeit begegnen.",
    "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem "
    "i sumieniem i powinni postępować wobec innych w duchu braterstwa.",
    "Tất cả mọi người sinh ra đều được tự do và bình đẳng về nhân phẩm và quyền. Mọi con người đều được tạo hoá "
    "ban cho lý trí và lương tâm và cần phải đối xử với nhau trong tình bằng hữu.",
    "모든 인간은 태어날 때부터 자유로우며 그 존엄과 권리에 있어 동등하다. 인간은 천부적으로 이성과 양심을 부여받았으며 "
    "서로 형제애의 정신으로 행동하여야 한다."]


def test_ratings_reject_noise_of_any_length_and_keep_prose():
    kept = lambda texts: measure(pd.Series(texts), 8_192, BANDS)["kept"].tolist()
    sizes = [b.least_bytes for b in BANDS[1:]] + [b.least_bytes - 1 for b in BANDS[3:]] + [100_000]
    assert not any(kept([_noise(size, seed) for size in sizes for seed in range(5)]))
    assert all(kept([text.encode() for text in PLAIN]))
    good = prose(16_000, 7).encode()  # about 100 KB
    assert kept([good, good[:60_000] + _noise(40_000, 1)]) == [True, False]


def test_encoder_equals_the_tokenizer():
    definition = read_tokenizer(tokenizer_file())
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    texts = [t or "" for t in ODD] + ["don't DON'T 'REs x≠y Å J̌\r\n \u0085z 12,3 <|endoftext|>,b"]
    for _ in range(2):  # once learning, once remembering
        got = WordEncoder(definition).encode(texts, 1)
        assert [x.tolist() for x in got] == [
            e.ids + [1] for e in plain.encode_batch(texts, add_special_tokens=False)]


def test_encoder_remembers_words_in_little_memory():
    encoder = WordEncoder(read_tokenizer(tokenizer_file()))
    letters = random.Random(5)
    words = sorted({"".join(letters.choices("abcdefgh", k=7)) for _ in range(30_000)})  # made up for the test
    encoder.encode([" ".join(words[:10])], 1)
    arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        first = encoder.encode([" ".join(words)], 1)[0].tobytes()
        held = tracemalloc.get_traced_memory()[0] - len(first) + pa.total_allocated_bytes() - arrow
    finally:
        tracemalloc.stop()
    assert held < 80 * len(words)
    assert encoder.encode([" ".join(words)], 1)[0].tobytes() == first


def test_best_fit_takes_the_tightest_row():
    tree = RoomTree(10)
    for room in (3, 7, 10):
        tree.add(room, 1)
    assert [tree.least_from(n) for n in (1, 3, 4, 8)] == [3, 3, 7, 10]
    tree.add(10, -1)
    assert tree.least_from(8) is None
    sizes = np.array([6, 5, 5, 4, 3, 2, 10])
    rows = best_fit(sizes, 10)
    assert sorted(i for row in rows for i in row) == list(range(7))
    assert all(sizes[row].sum() <= 10 for row in rows) and len(rows) == 4


@pytest.mark.parametrize("copies", [0, 1, 30])
def test_packed_ids_give_the_documents_back(corpus, copies):
    texts = ODD * copies
    docs, definition = corpus(texts), read_tokenizer(tokenizer_file())
    ids = dict(enumerate(x.tobytes() for x in WordEncoder(definition).encode([t or "" for t in texts], 1)))

    pieces = pack_along_curve(docs, definition, length=256).collect()
    back, rows = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert len(back.setdefault(p.doc_id, b"")) == 4 * p.start
        back[p.doc_id] += p.ids
        rows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert back == ids
    for places in rows.values():
        used = 0
        for offset, length in sorted(places):
            assert offset == used
            used += length
        assert used & (used - 1) == 0 and used <= 256

    back = {}
    for row in pack_best_fit(docs, definition, length=256).collect():
        for doc, start, a, b in zip(row.doc_ids, row.doc_starts, [0, *row.segment_ends], row.segment_ends):
            back[doc, start] = row.ids[4 * a:4 * b]
            assert np.frombuffer(row.positions, "<u4")[a:b].tolist() == list(range(b - a))
    joined = {}
    for (doc, _), part in sorted(back.items()):
        joined[doc] = joined.get(doc, b"") + part
    assert joined == ids


def test_packing_in_stretches_keeps_the_order_and_separates_copies(corpus):
    texts = [prose(20, seed % 150) for seed in range(600)]  # each text comes up four times
    definition = read_tokenizer(tokenizer_file())
    pieces = pack_along_curve(corpus(texts), definition, length=256, stretch=200).collect()
    whole = pack_along_curve(corpus(texts), definition, length=256).collect()
    joined = lambda rows: [p.ids for p in sorted(rows, key=lambda p: (p.doc_id, p.start))]
    assert b"".join(joined(pieces)) == b"".join(joined(whole))
    stretches = [p.doc_id // 200 for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset))]
    assert sum(a > b for a, b in zip(stretches, stretches[1:])) <= 8  # but for the rests of partitions
    held = lambda rows: {(p.sequence_id, p.doc_id) for p in rows}
    repeats = lambda rows: sum(n > 1 for n in Counter((s, d % 150) for s, d in held(rows)).values())
    assert repeats(pieces) == 0 < repeats(whole)


def test_neighbours_on_the_hilbert_curve_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    key = hilbert_key(cells, bits=3)
    steps = np.abs(np.diff(cells[np.argsort(key)], axis=0)).sum(axis=1)
    assert len(set(key.tolist())) == len(cells) and (steps == 1).all()
