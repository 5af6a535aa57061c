"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from made_up_texts import ODD, prose

from cadence.llm.ranked_search import DualTree, rank_documents


def _terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def _ranking(items, docs, k):
    held = {i: Counter(_terms(t)) for i, t in docs if _terms(t)}
    n_docs, n_terms = len(held), sum(c.total() for c in held.values())
    with_term = Counter(t for c in held.values() for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * with_term[t] + 1)))
    rows = []
    for item, text in items:
        scores = []
        for doc, counts in held.items():
            m = 75 + 25 * counts.total() * n_docs // n_terms
            score = sum(weight(t) * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * m)) for t in _terms(text))
            scores += [(-score, doc)] if score > 0 else []
        rows += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("per_block", [1_000, 9])
def test_ranking_equals_scoring_every_pair(spark, corpus, per_block):
    draw = random.Random(5)
    words = prose(400, 9).split()
    text = lambda n: " ".join(words[min(int(draw.expovariate(0.01)), 399)] for _ in range(n))
    docs = ODD + [text(draw.randint(1, 120)) for _ in range(400)]
    docs += docs[-30:] * 3 + ["Ä1 A1 b-C", "a1 B c " * 50]  # ties between copies
    items = [(i, text(draw.randint(1, 30))) for i in range(30)]
    items += [(50, None), (51, ""), (52, "?!"), (53, "a1 a1 ä1 Ä1 c"), (54, "unheard"), (55, docs[200])]
    table = spark.createDataFrame(items + items[:3], "item_id long, text string")
    got = rank_documents(table, corpus(docs), k=7, items_per_block=per_block).collect()
    assert sorted(map(tuple, got)) == _ranking(items, list(enumerate(docs)), 7)


def test_empty_tables_repeated_and_missing_ids(spark, corpus):
    items = spark.createDataFrame([(1, "green tea"), (1, "black tea")], "item_id long, text string")
    assert rank_documents(items, corpus([])).collect() == []
    assert rank_documents(items.limit(0), corpus(["tea"])).collect() == []
    got = rank_documents(items, corpus(["green", "green", "green", "milk"] * 2, ids=[5, 5, None, 8] * 2)).collect()
    assert [(r.item_id, r.doc_id) for r in got] == [(1, 5)] * 4


def test_bounds_skip_most_pairs_of_unlike_items_and_documents():
    draw, topics, words = np.random.default_rng(1), 64, 10
    items = np.zeros((topics, topics * words))
    for topic in range(topics):
        items[topic, topic * words:(topic + 1) * words] = draw.integers(1, 9, words)
    tree, per_topic = DualTree(items, 5), 64
    owner = np.repeat(np.arange(topics * per_topic), 3)
    terms = owner // per_topic * words + draw.integers(0, words, len(owner)) // 3 * 3 + np.tile([0, 1, 2], len(owner) // 3)
    terms = np.minimum(terms, topics * words - 1)
    tree.add(np.arange(topics * per_topic), owner, terms, draw.integers(1, 9, len(owner)))
    assert (tree.scores[:, 0] > 0).all() and tree.compared < 0.2 * topics * topics * per_topic
