"""A table of documents for the corpus tests."""

from __future__ import annotations

import tempfile

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, kept boolean"


@pytest.fixture(scope="session")
def corpus(spark):
    """Builds a documents table, stored so that it reads back in one order.

    It has extra columns whose names clash with results.
    """
    def build(texts, ids=None, sources=None):
        ids = range(len(texts)) if ids is None else ids
        sources = ["web"] * len(texts) if sources is None else sources
        rows = [(i, t, "en", s, None if t is None else len(t), 7, False) for i, t, s in zip(ids, texts, sources)]
        path = tempfile.mkdtemp(prefix="cadence-corpus-") + "/documents.parquet"
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
        return spark.read.parquet(path)
    return build
