"""The corpus pipeline, stage by stage, over a small corpus made up for the test."""

from __future__ import annotations

import corpus_pipeline
import pytest
from made_up_texts import ODD, prose

from cadence.llm.stored import stored
from cadence.llm.token_ids import WordEncoder, read_tokenizer, tokenizer_file


def test_stages_drop_what_they_should_and_keep_clean_documents(corpus, spark):
    clean = [prose(150, seed) for seed in range(40)]
    line = prose(20, 900)
    near = clean[0].replace(clean[0].split()[70], "edited", 1)
    texts = [*clean, clean[1], near, "too short", "again and " * 200, f"{prose(90, 901)}\n{line}", f"{line}\n{prose(90, 902)}"]
    docs, kept = corpus(texts, sources=["web"] * 30 + ["books"] * (len(texts) - 30)), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), "test-stage")
        kept.append([r.doc_id for r in docs.select("doc_id").collect()])
        if name != "packing":
            assert docs.columns == columns
        if name == "line dedup":
            left = {r.doc_id: r.text for r in docs.collect()}
    rated, lines, near_kept, mixed, packed = kept
    assert set(range(40)) <= set(rated) and not {42, 43} & set(rated)
    assert sum(line in text for text in left.values()) == 1
    assert set(range(2, 40)) <= set(near_kept) and len(near_kept) == len(set(near_kept))
    assert len({0, 41} & set(near_kept)) == 1 and len({1, 40} & set(near_kept)) == 1
    assert set(mixed) == set(near_kept) == set(packed)
    encoder = WordEncoder(read_tokenizer(tokenizer_file()))
    tokens = {i: len(encoder.encode([text], 1)[0]) for i, text in left.items()}
    assert sum(r.length for r in docs.collect()) == sum(tokens[i] for i in mixed)


@pytest.mark.parametrize("texts", [[], ODD])
def test_odd_and_empty_tables_pass_through(corpus, spark, texts):
    docs = corpus(texts)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), "test-stage")
    assert docs.count() >= 0
