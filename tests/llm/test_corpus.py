"""Operators over a whole corpus against brute force: copies, lines, passages, vectors, order."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from made_up_texts import ODD, prose
from pyspark.sql import functions as F

from cadence.llm import near_documents
from cadence.llm.mixing import fair_slots, mix_sources
from cadence.llm.near_documents import link_documents
from cadence.llm.near_vectors import link_vectors
from cadence.llm.repeated_lines import drop_repeated_lines
from cadence.llm.repeated_passages import cut_repeated_passages
from cadence.llm.shards import shuffle_into_shards


def _groups(labels):
    groups = {}
    for item, label in labels.items():
        groups.setdefault(label, set()).add(item)
    return {frozenset(g) for g in groups.values()}


def _components(items, near):
    label = {i: i for i in items}
    for i in items:
        for j in items:
            if i < j and label[i] != label[j] and near(i, j):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return label


def test_near_documents_match_exact_similarity(corpus):
    texts = list(ODD)
    for seed in range(10, 18):  # families of edited copies
        words = prose(200, seed).split(" ")
        texts += [" ".join(w if (i + 31 * k) % 90 or not k else "edited" for i, w in enumerate(words)) for k in range(5)]
    shingles = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in ((t or "").split() for t in texts)]
    near = lambda i, j: len(shingles[i] & shingles[j]) >= 0.8 * len(shingles[i] | shingles[j]) > 0
    got = {r.doc_id: r for r in link_documents(corpus(texts)).collect()}
    expected = _components(range(len(texts)), near)
    assert {i: r.class_id for i, r in got.items()} == expected
    assert all(r.kept == (r.doc_id == r.class_id) for r in got.values())


def _edited_copies(copies, words, edits, seed):
    """Copies of one made-up text, each with words of its own at ``edits`` places, far apart."""
    base = prose(words, seed).split()
    return [" ".join(f"own{k}x{i}" if i % (words // edits) == k % (words // edits) else w for i, w in enumerate(base))
            for k in range(copies)]


def test_families_just_below_the_threshold_are_not_compared_pair_by_pair(corpus, monkeypatch):
    compared, confirm = [], near_documents._near
    monkeypatch.setattr(near_documents, "_near", lambda pairs, *rest: compared.append(pairs.count()) or confirm(pairs, *rest))
    texts = _edited_copies(150, 400, 10, 1)  # each pair shares about 0.78 of its shingles
    assert {r.kept for r in link_documents(corpus(texts)).collect()} == {True}
    assert sum(compared) < 2_500  # of 11,175 pairs


def test_rarest_shingles_find_every_link(corpus):
    texts = [t for seed in range(6) for edits in (4, 8, 10) for t in _edited_copies(7, 300 + seed, edits, seed)]
    texts += [" ".join(t.split()[:n]) for t in texts[:40] for n in (250, 270)]
    shingles = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    near = lambda i, j: len(shingles[i] & shingles[j]) >= 0.8 * len(shingles[i] | shingles[j])
    table = corpus(texts).select("doc_id", F.col("doc_id").alias("class"), F.col("text").cast("binary").alias("text"))
    sets = table.mapInPandas(near_documents._shingle_sets, "doc_id long, shingles binary")
    got = {(r.a, r.b) if r.a < r.b else (r.b, r.a) for r in near_documents._rest(table.select("doc_id", "class"), sets, 0.8).collect()}
    assert got == {(i, j) for j in range(len(texts)) for i in range(j) if near(i, j) and shingles[i] != shingles[j]} | {
        (i, j) for j in range(len(texts)) for i in range(j) if shingles[i] == shingles[j]}


def test_near_documents_ignore_how_often_a_text_repeats_a_shingle(corpus):
    texts = []
    for seed in range(100, 130):
        text, part = prose(200, seed), " ".join(prose(200, seed).split()[20:80])
        # The same shingles but for one, a third of them 2 times against 30.
        texts += [text + (" " + part) * 2, text + (" " + part) * 30 + " end"]
    got = {r.doc_id: r.class_id for r in link_documents(corpus(texts)).collect()}
    assert got == {i: i - i % 2 for i in range(60)}


def test_near_documents_keep_rows_without_id_and_repeated_ids(corpus):
    rows = link_documents(corpus([prose(50, 1)] * 4 + [prose(50, 2)], ids=[None, 3, 3, 1, 9])).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0, r.kept) for r in rows) == [
        (0, 0, True), (1, 1, True), (3, 1, False), (3, 1, False), (9, 9, True)]


def test_repeated_lines_go_but_for_the_first(corpus):
    line = "the quick brown fox jumps over the lazy dog again today"
    texts = [line + "\n\nshort", None, "", "short\nother", line.replace("lazy", "idle") + "\nnew", "very " + line,
             line.replace("fox jumps", "jumps fox"), line.replace(" again", "") + "\n" + line]
    got = {r.record.doc_id: (r.record.text, r.removed_lines) for r in drop_repeated_lines(corpus(texts)).collect()}
    # Swapped words are two edits away, so that line stays.
    assert got == {0: (texts[0], 0), 1: (None, 0), 2: ("", 0), 3: ("other", 1), 4: ("new", 1), 5: ("", 1),
                   6: (texts[6], 0), 7: ("", 2)}


def test_very_long_lines_go_when_one_word_differs(corpus):
    words = [f"word{i}" for i in range(30_000)]
    changed, shorter, other = [*words[:9], "new", *words[10:]], words[:-1], [*words[:5], "x", *words[6:-3], "y", *words[-2:]]
    got = {r.record.doc_id: r.removed_lines for r in drop_repeated_lines(corpus([" ".join(w) for w in (words, changed, shorter, other)])).collect()}
    assert got == {0: 0, 1: 1, 2: 1, 3: 0}


def test_short_lines_go_when_one_character_differs(corpus):
    line = "Anheerat by in ofonthhahe er. Erin 12."
    near = [line.replace(" by", ", by"), line.replace("Erin", "Eran"), line[:-1]]
    other = [line.replace("by", "of"), line.replace("12", "13"), line + " 1st", line + " 2st", "Chapter 1", "Chapter 7", "Yes, now", "Yes, not",
             "a b c d e f g h i j k l m n o p q r s t", "abcdefghijklmnopqrst", "smile at the end of it 😀", "smile at the end of 😁"]
    got = {r.record.doc_id: r.removed_lines for r in drop_repeated_lines(corpus([line, *near, *other])).collect()}
    assert got == {i: int(0 < i <= len(near)) for i in range(1 + len(near) + len(other))}


@pytest.mark.parametrize("crowd", [5_000, 1])
def test_cut_passages_match_brute_force(corpus, crowd):
    shared = prose(120, 3)
    texts = ODD[:5] + ODD[6:] + [prose(40 + i, 20 + i) + shared[i * 7:] + prose(30, 40 + i) for i in range(12)]
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + 400] for t in data for i in range(len(t) - 399))
    for row in cut_repeated_passages(corpus(texts), crowd=crowd).collect():
        text = data[row.doc_id]
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                gone[i:i + 400] = True
        left = bytes(b for b, g in zip(text, gone) if not g)
        assert (row.kept, row.n_removed, row.kept_sha256) == (left, gone.sum(), hashlib.sha256(left).hexdigest())
        assert row.n_spans == np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)


def test_cut_passages_leave_a_very_long_text_that_repeats_nothing(corpus):
    long = np.random.default_rng(8).integers(97, 123, 5 << 20, dtype=np.uint8).tobytes().decode()
    assert [r.n_removed for r in cut_repeated_passages(corpus([long])).collect()] == [0]
    # Passages of it elsewhere go from both, wherever the long text is cut for reading.
    cuts = [(middle - 900, middle + 900) for middle in (2 << 20, 4 << 20)]
    other = "A".join(["", *(long[a:b] for a, b in cuts), ""])
    rows = {r.doc_id: r.kept.decode() for r in cut_repeated_passages(corpus([long, other])).collect()}
    assert rows == {0: long[:cuts[0][0]] + long[cuts[0][1]:cuts[1][0]] + long[cuts[1][1]:], 1: "AAA"}


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(30, 16))
    vectors = [(centres[i % 30] + draw.normal(size=16) * 0.12).tolist() for i in range(400)] + [centres[0].tolist()] * 5
    rows = [(i, v, i % 3) for i, v in enumerate(vectors)]
    bad = [None, [0.0] * 16, [1.0, None] + [0.0] * 14, [float("nan")] * 16, [float("inf")] * 16, []]
    rows += [(1_000 + i, v, 1) for i, v in enumerate(bad)] + [(2_000, vectors[0], None), (2_001, vectors[0], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in link_vectors(table, cell_rows=8).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(405)[:, None] % 3 == np.arange(405)[None, :] % 3)
    assert [got[i].n_links for i in range(405)] == (near.sum(axis=1) - 1).tolist()
    assert {i: got[i].component_id for i in range(405)} == _components(range(405), lambda i, j: near[i, j])
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in got if i >= 1_000)


def test_shards_hold_every_row_once(corpus):
    texts = ODD * 11 + ["copy"] * 60
    rows = shuffle_into_shards(corpus(texts, ids=[5] * len(texts)), n_shards=7, bucket_bytes=200_000).collect()
    assert Counter(r.record.text for r in rows) == Counter(texts)
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1


def test_slots_stay_within_one_block_of_the_weights():
    rng = np.random.default_rng(5)
    drawn = [rng.pareto(0.7, size) + 1e-3 for size in (2, 3, 7, 11, 11, 40, 300)]
    for weights in ([0.5, 0.3, 0.2], [10] + [1] * 10, [1], [1] * 20, [3 ** 0.5, 2, 0.1, 0.01], *drawn):
        slots = fair_slots(weights, [5_000 if w == max(weights) else 0 for w in weights])
        length = sum(map(len, slots))
        assert length >= 5_000 and sorted(s for own in slots for s in own) == list(range(length))
        for weight, own in zip(weights, slots):
            placed = np.cumsum(np.isin(np.arange(length), own))
            assert np.abs(placed - np.arange(1, length + 1) * (weight / sum(weights))).max() < 1
            # Released and due as the share says.
            own, j, share = np.array(own), np.arange(len(own)), weight / sum(weights)
            assert (own >= np.floor(j / share - 1e-3)).all() and (own < np.ceil((j + 1) / share + 1e-3)).all()


def test_mix_spreads_small_sources_evenly(corpus):
    sources = ["big"] * 2_000 + [f"s{i % 50}" for i in range(1_000)]
    rows = mix_sources(corpus(["t"] * 3_000, sources=sources), most_sources=50, max_passes=1).collect()
    assert sorted(r.record.doc_id for r in rows) == list(range(3_000)) and len({r.position for r in rows}) == 3_000
    order = [r.record.source for r in sorted(rows, key=lambda r: r.position) if r.pooled]
    assert len(order) == 1_000
    for end in range(50, 1_000, 50):
        assert all(abs(order[:end].count(f"s{i}") - end / 50) <= 2 for i in range(50))


def test_mix_places_every_document_and_keeps_the_weights(corpus):
    sources = ["big"] * 600 + ["small"] * 150 + [None] * 50
    docs = corpus(["t"] * 800, sources=sources)
    rows = mix_sources(docs, {"big": 1, "small": 1, None: 1}, most_sources=6).collect()
    assert {r.record.doc_id for r in rows} == set(range(800)) and len({r.position for r in rows}) == len(rows)
    order = [r.mix_source for r in sorted(rows, key=lambda r: r.position)]
    for end in (60, 300, 1_500):
        assert all(abs(order[:end].count(s) - end / 3) <= 8 for s in ("big", "small", None))
    # Larger blocks keep the schedule short: about 15 blocks of 120 documents here.
    coarse = mix_sources(docs, {"big": 1, "small": 1, None: 1}, most_blocks=15).collect()
    assert {r.record.doc_id for r in coarse} == set(range(800)) and len({r.position for r in coarse}) == len(coarse)
    with pytest.raises(ValueError, match="above zero"):
        mix_sources(docs, {"big": 0})


def test_empty_tables_give_empty_results(corpus, spark):
    docs = corpus([])
    for operator in (link_documents, drop_repeated_lines, cut_repeated_passages, shuffle_into_shards, mix_sources):
        assert operator(docs).count() == 0, operator.__name__
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
