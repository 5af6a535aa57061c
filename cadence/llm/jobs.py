"""The corpus operators applied to a folder of tables, each as ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.best_fit_packing import pack_best_fit
from cadence.llm.compression_bands import rating
from cadence.llm.curve_packing import pack_along_curve
from cadence.llm.licenses import find_licenses
from cadence.llm.mixing import mix_sources
from cadence.llm.near_documents import link_documents
from cadence.llm.near_vectors import link_vectors
from cadence.llm.personal_data import BASE, find_personal_data
from cadence.llm.ranked_search import rank_documents
from cadence.llm.repeated_lines import drop_repeated_lines
from cadence.llm.repeated_passages import cut_repeated_passages
from cadence.llm.shards import shuffle_into_shards
from cadence.llm.token_ids import read_tokenizer, tokenizer_file
from cadence.llm.whitening import fit_whitening, on_grid, whiten
from cadence.session import table_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus: one row per document."""
    return spark.read.parquet(table_path(tables_dir, "documents"))


def token_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as fixed-length rows of token ids, packed by best fit."""
    return pack_best_fit(documents(spark, tables_dir), read_tokenizer(tokenizer_file()))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order in which a training run should read the documents so that sources keep their shares."""
    return mix_sources(documents(spark, tables_dir)).select(
        "record.doc_id", "record.source", "mix_source", "pooled", "pass", "position")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(documents(spark, tables_dir))
    shown = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *map(count, BASE), F.sha2(shown(base), 256).alias("base_sha256"),
                        shown(F.col("found")).alias("spans"), F.col("found.score").alias("scores"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings with the same label."""
    return link_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when strings of 400 bytes that the corpus repeats are cut out, and the text left.

    A character that a cut has split shows as the replacement character.
    """
    return cut_repeated_passages(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256",
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their five-word shingles."""
    return link_documents(documents(spark, tables_dir))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, exactly or nearly."""
    return drop_repeated_lines(documents(spark, tables_dir)).select("record.doc_id", "record.text", "removed_lines")


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A random shard and slot for each document; the shards' row counts differ by one at most."""
    return shuffle_into_shards(documents(spark, tables_dir)).select(
        "record.doc_id", "size", F.crc32(F.coalesce("record.text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def curve_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of similar documents, one row per piece of a document."""
    pieces = pack_along_curve(documents(spark, tables_dir), read_tokenizer(tokenizer_file()))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def quality_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts, repetition and compression ratios of each document, and whether it is kept."""
    return (documents(spark, tables_dir).select("doc_id", rating(F.col("text")).alias("rating"))
            .select("doc_id", "rating.*"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document names or quotes, and where it names them."""
    found = find_licenses(documents(spark, tables_dir))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    named = F.filter("found", lambda m: m["phrase"])
    starts = F.transform(named, lambda m: m["start"].cast("long"))
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda m: m["share"])), F.lit(0.0)).alias("score"))


WHITENED = """vec_id long, component int, n long, deviation long, whitened double, explained double,
    identity_error double"""


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding on the 16 widest directions of all embeddings, scaled to equal spread.

    ``deviation`` is the squared distance from the mean, in units that keep it a whole number.
    """
    embeddings = spark.read.parquet(table_path(tables_dir, "embeddings"))
    vectors = embeddings.select("vec_id", on_grid(F.col("embedding")).alias("x"))
    fit = fit_whitening(vectors)
    if fit is None:
        return spark.createDataFrame([], WHITENED)
    sums = F.array(*[F.lit(int(s)) for s in fit.sums])
    apart = F.aggregate(F.zip_with("x", sums, lambda x, s: fit.n * x - s), F.lit(0).cast("long"), lambda t, d: t + d * d)
    explained = F.array(*[F.lit(float(v / fit.total_variance)) for v in fit.variances])
    return (whiten(vectors, fit)
            .select("vec_id", apart.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("place")).alias("explained"),
                    F.lit(fit.identity_error).alias("identity_error")))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best, to find what leaked into the corpus."""
    return rank_documents(spark.read.parquet(table_path(tables_dir, "benchmark")), documents(spark, tables_dir))
