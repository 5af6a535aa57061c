"""Shuffling a corpus of any size into shards, in two passes.

The first pass scatters the records over buckets that fit into memory, by a seeded hash of
each record's place in the input.  The second shuffles every bucket by itself (Fisher-Yates)
and deals the records out in that order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def shuffle_into_shards(docs: DataFrame, n_shards: int = 40, seed: int = 17,
                        bucket_bytes: int = 8 << 20) -> DataFrame:
    """Random shards whose row counts differ by one at most.

    Returns ``record`` (a struct of the input's columns), ``size`` (bytes of its text and 16
    for the rest), ``shard`` and ``slot``, the record's place in the shard, from 0 without
    gaps.  Copies and repeated rows are records like any other, so a hot key spreads evenly.
    An empty table gives an empty result.  ``docs`` must give the same rows in the same
    order when it is read again, as a stored table does.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    total = docs.agg(F.sum(size)).first()[0] or 0
    n_buckets = max(1, math.ceil(total / bucket_bytes))
    place = F.monotonically_increasing_id()
    bucket = F.pmod(F.xxhash64(F.lit(seed), place), F.lit(n_buckets))

    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (docs.select(bucket.alias("bucket")).groupBy("bucket").count()
              .select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    records = docs.select(bucket.alias("bucket"), F.struct(
        place.alias("place"), size.alias("size"), F.struct("*").alias("record")).alias("row"))
    shuffled = (records.groupBy("bucket").agg(F.collect_list("row").alias("rows"))
                .select("bucket", F.shuffle(_by_place(F.col("rows")), seed).alias("rows")))
    dealt = (shuffled.join(starts, "bucket")
             .select("first", F.posexplode("rows").alias("at", "row"))
             .withColumn("turn", F.col("first") + F.col("at")))
    return dealt.select("row.record", "row.size",
                        (F.col("turn") % n_shards).cast("int").alias("shard"),
                        F.floor(F.col("turn") / n_shards).alias("slot"))


def _by_place(rows):
    """One order for a bucket's rows, whichever task delivered them first."""
    return F.array_sort(rows, lambda a, b: F.when(a["place"] < b["place"], -1)
                        .when(a["place"] > b["place"], 1).otherwise(0))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, each sorted by slot."""
    (sharded.select("record.*", F.col("shard").alias("shard_id"), F.col("slot").alias("shard_slot"))
     .repartition("shard_id").sortWithinPartitions("shard_id", "shard_slot")
     .write.partitionBy("shard_id").parquet(path))
