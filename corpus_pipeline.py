"""From raw documents to training sequences, in five stages over whole tables.

Each stage takes ``(spark, docs, tables_dir)``; its result is written and read again as the
next one's ``docs``.  All but the last return the columns of the documents.  A null text counts as
empty and is rejected by the first stage, and an empty table stays empty throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.compression_bands import rating
from cadence.llm.curve_packing import pack_along_curve
from cadence.llm.jobs import documents
from cadence.llm.mixing import mix_sources
from cadence.llm.near_documents import link_documents
from cadence.llm.repeated_lines import drop_repeated_lines
from cadence.llm.stored import stored
from cadence.llm.token_ids import read_tokenizer, tokenizer_file

#: Documents of the mix that packing may put in another order; a power of two.
STRETCH = 4_096


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or compress unlike prose."""
    return docs.where(rating(F.col("text"))["kept"])


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that repeat earlier ones, and documents that had nothing else."""
    left = drop_repeated_lines(docs).where("removed_lines = 0 or trim(record.text) <> ''").select("record.*")
    if "n_chars" not in docs.columns:
        return left
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; repeated rows are copies too."""
    row = F.monotonically_increasing_id()
    classes = link_documents(docs.select(row.alias("doc_id"), "text"))
    dropped = stored(classes.where("not kept").select(F.col("doc_id").alias("row")), "near-copies")
    return docs.select(row.alias("row"), F.struct("*").alias("record")).join(
        dropped, "row", "left_anti").select("record.*")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the documents in mixing order; documents of sources below their share come up again."""
    return (mix_sources(docs).repartitionByRange("position").sortWithinPartitions("position")
            .select("record.*"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of token ids in the order of the mix, similar documents of a stretch together."""
    return pack_along_curve(docs, read_tokenizer(tokenizer_file()), stretch=STRETCH)


STAGES = [("quality rules", keep_good_texts), ("line dedup", drop_lines), ("near dedup", keep_one_of_each),
          ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed sequences."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
