"""License statements against a search of every text with plain regular expressions."""

from __future__ import annotations

import re

import pytest
from made_up_texts import ODD, prose

from cadence.llm.licenses import NOTICES, PHRASES, Template, find_licenses


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _phrases(text):
    words = _words(text)
    return sorted((i, p.label) for p in PHRASES for phrase in [_words(p.text)]
                  for i in range(len(words)) if words[i:i + len(phrase)] == phrase)


def test_phrases_are_found_wherever_their_words_stand_in_a_row(corpus):
    filler = prose(500, 3).split()
    spread = [" ".join(filler[:n]) + " MIT\n-- license, " + " ".join(filler[n:]) + " Apache LICENSE" for n in range(0, 140, 7)]
    texts = ODD + spread + [
        "GNU General Public License", "gnu general license public", "cc by cc by-nc CC\nBY", "occ by", "cc bye", "mit mit license",
        "MIT éLicense", "ccby cc. by. apache's license", "license mit", "MİT license", "mit license " * 3_000]
    got = {r.doc_id: r for r in find_licenses(corpus(texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i].n_words == len(_words(text))
        assert [(m.start, m.label) for m in got[i].found if m.phrase] == _phrases(text), text


def test_notices_are_found_when_most_of_their_words_stand_together(corpus):
    texts, expected = [], []
    for k, notice in enumerate(NOTICES):
        words = notice.text.split()
        for missing in (0, 2, len(words) // 2):
            kept = [w for i, w in enumerate(words) if i >= missing]
            texts.append(f"{prose(70 + 13 * k, k)} {' '.join(kept)} {prose(50, k + 50)}")
            full = set(_words(notice.text))
            expected.append({notice.label} if len(full & set(_words(" ".join(kept)))) >= 0.8 * len(full) else set())
    got = {r.doc_id: {m.label for m in r.found if not m.phrase} for r in find_licenses(corpus(texts)).collect()}
    assert [got[i] for i in range(len(texts))] == expected
    assert {frozenset(e) for e in expected} > {frozenset()}


def test_every_block_that_reaches_the_share_is_reported(corpus):
    template = [Template("abc", "a b c d e"), Template("pair", "x y", phrase=True)]
    texts = ["a b c d", "a b c", "e d c b a", "a a b b c c d d", "a q q q q q q b c d e", "x y a b", None]
    got = {r.doc_id: r.found for r in find_licenses(corpus(texts), template).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        blocks = [(s, len(set("abcde") & set(words[s:s + 10])) / 5) for s in range(0, len(words), 5)]
        assert [(m.start, m.share) for m in got[i] if not m.phrase] == [b for b in blocks if b[1] >= 0.8]


def test_rows_keep_their_own_result_and_bad_templates_fail(corpus):
    rows = find_licenses(corpus(["mit license", "none", "mit license"], ids=[4, 4, None])).collect()
    assert sorted((r.doc_id or 0, len(r.found)) for r in rows) == [(0, 1), (4, 0), (4, 1)]
    assert find_licenses(corpus([])).collect() == []
    with pytest.raises(ValueError):
        find_licenses(corpus(["a"]), [Template("none", "...")])
