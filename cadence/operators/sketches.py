"""Approximate aggregates whose cost does not grow with the number of distinct values.

* Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``): a
  fixed-size sketch per group, merged map-side, so no (group, value) pairs are
  shuffled.  For small groups the sketch is in its exact list mode.
* Quantiles use ``percentile_approx`` (Greenwald-Khanna summaries merged across
  partitions).
* Heavy hitters use frequent-items summaries (``approx_top_k``): one bounded
  summary per task is shuffled, however many distinct keys the data holds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: str, value: str, lg_config_k: int = 14,
                    name: str = "estimate") -> DataFrame:
    """Estimated number of distinct ``value`` per ``group`` (relative error about 0.8%)."""
    return (df.groupBy(group)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_config_k)).alias(name)))


def approx_quartiles(df: DataFrame, features: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles of each feature, one row per feature.

    Rank error is at most ``1 / accuracy`` of the non-null count; nulls are ignored.
    """
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    wide = df.agg(*[F.percentile_approx(F.col(f).cast("double"), probs, accuracy).alias(f)
                    for f in features])
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("q")) for f in features])
    return (wide.select(F.explode(rows).alias("r"))
            .select(F.col("r.feature").alias("feature"),
                    F.try_element_at("r.q", F.lit(1)).alias("q25"),
                    F.try_element_at("r.q", F.lit(2)).alias("q50"),
                    F.try_element_at("r.q", F.lit(3)).alias("q75")))


def heavy_hitters(keys: DataFrame, key: str, fraction: float = 0.01, counters: int = 1000,
                  name: str = "estimate") -> DataFrame:
    """Keys holding at least ``fraction`` of all rows, with estimated counts.

    ``keys`` has one row per item (a null key counts toward the total but is
    never returned).  Every task keeps a summary of bounded size, merged map-side;
    a count is off by at most ``N / (counters + 1)``.  Keys whose estimate reaches
    ``fraction * N`` less half that error are returned, so no true heavy hitter is
    missed.
    """
    tracked = 8 * counters  # the summary's error is 3.5 / its size, rounded up to a power of two
    most = min(tracked, math.ceil(2 / fraction))  # at most 1 / fraction keys can qualify
    found = keys.select(F.col(key).cast("string").alias("key")).agg(
        F.count(F.lit(1)).alias("rows"), F.expr(f"approx_top_k(key, {most}, {tracked})").alias("top"))
    least = F.col("rows") * (fraction - 0.5 / (counters + 1))
    return (found.select("rows", F.explode("top").alias("hit"))
            .where(F.col("hit.item").isNotNull() & (F.col("hit.count") >= least))
            .select(F.col("hit.item").alias(key), F.col("hit.count").cast("long").alias(name)))
