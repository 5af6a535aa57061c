"""A reproducible exact train/test split and z-scoring with training statistics.

The split ranks rows by ``md5('<seed>:' || key)`` and puts exactly
``floor(train_size * n)`` rows with the smallest digests into training.  A
global ``row_number`` would run in a single task, so the rank is built in two
steps instead: rows are bucketed by the first hex digits of the digest (which
are uniform, so buckets are balanced for distinct keys), ranked within their
bucket, and offset by the cumulative size of the preceding buckets.  The
bucket-size table has at most ``16 ** prefix`` rows, which bounds its
broadcast.  The result depends only on the input rows and the seed, never on
how they are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions import md5_hex


def with_split(df: DataFrame, key: str, train_size: float = 0.82, seed: int = 42,
               prefix: int = 3, flag: str = "is_train") -> DataFrame:
    """Add a boolean ``flag``: true for the ``floor(train_size * n)`` smallest digests.

    ``key`` should be unique per row; equal keys fall into the same bucket.
    """
    if not 0.0 <= train_size <= 1.0:
        raise ValueError("train_size must lie in [0, 1]")
    hashed = (df.withColumn("_digest", md5_hex(seed, F.col(key)))
              .withColumn("_bucket", F.substring("_digest", 1, prefix)))
    sizes = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(everything).alias("_n"))
    within = Window.partitionBy("_bucket").orderBy("_digest", F.col(key))
    ranked = (hashed.join(F.broadcast(offsets), "_bucket")
              .withColumn("_rank", F.col("_offset") + F.row_number().over(within)))
    # A decimal, since 0.82 * 150 as doubles falls just short of 123.
    n_train = F.floor(F.lit(Decimal(str(train_size))) * F.col("_n"))
    return (ranked.withColumn(flag, F.col("_rank") <= n_train)
            .drop("_digest", "_bucket", "_offset", "_n", "_rank"))


def training_statistics(df: DataFrame, features: Sequence[str], flag: str | None = "is_train") -> dict:
    """Mean and population standard deviation of each feature over training rows.

    Training rows are those with ``flag`` true; with ``flag=None`` every row.

    One aggregate row is brought to the driver.  A deviation of 0 (or an
    undefined one) is replaced by 1, so a constant column scales to 0.
    """
    train = df.where(F.col(flag)) if flag else df
    row = train.agg(*[F.avg(F.col(f).cast("double")).alias(f"m_{f}") for f in features],
                    *[F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}") for f in features]).first()
    stats = {}
    for f in features:
        mean, std = row[f"m_{f}"], row[f"s_{f}"]
        if mean is None:
            raise ValueError(f"no training values for feature {f!r}")
        stats[f] = (float(mean), float(std) if std else 1.0)
    return stats


def standardize(df: DataFrame, stats: dict, keep: Sequence[str] = ()) -> DataFrame:
    """``(x - mean) / deviation`` per feature, with fitted statistics as literals."""
    return df.select(*keep, *[((F.col(f).cast("double") - F.lit(m)) / F.lit(s)).alias(f)
                              for f, (m, s) in stats.items()])


def standardize_sql(stats: dict, prefix: str = "z_") -> str:
    """The same z-scoring as a SQL statement over ``__THIS__`` (for a SQLTransformer)."""
    terms = ", ".join(f"(CAST(`{f}` AS DOUBLE) - ({m!r})) / ({s!r}) AS `{prefix}{f}`"
                      for f, (m, s) in stats.items())
    return f"SELECT *, {terms} FROM __THIS__"
