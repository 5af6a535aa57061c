"""The numbers behind the charts: top tracks, artists and genres, and feature profiles.

Nothing is drawn; each chart becomes a small table.  Rankings are top-N
selections (see :mod:`cadence.operators.ranking`); profiles are single-pass
aggregates reshaped to one row per feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.ranking import top_n
from cadence.schemas import PROFILE_FEATURES

KEY = "track_artist"
COUNT = "track_listen_count"
TITLE = "master_metadata_track_name"
ARTIST = "master_metadata_album_artist_name"


def filter_year(df: DataFrame, year: int | None = None) -> DataFrame:
    """Keep one year; ``None`` keeps all rows."""
    return df if year is None else df.where(F.col("year") == F.lit(year))


def top_tracks(tracks: DataFrame, topn: int = 10, extra: int = 2, year: int | None = None,
               by: Sequence[str] = ()) -> DataFrame:
    """The ``topn + extra`` tracks with the most plays (per group), ranked.

    The chart has always shown two more rows than asked; ``extra=0`` gives
    exactly ``topn``.
    """
    ordered = [F.col(COUNT).desc(), F.col(KEY).asc()]
    return top_n(filter_year(tracks, year), ordered, topn + extra, by)


def title_bars(chart: DataFrame) -> DataFrame:
    """One bar per distinct title: the mean count of the chart rows sharing it."""
    return chart.groupBy(TITLE).agg(F.avg(F.col(COUNT).cast("double")).alias("mean_listen_count"))


def top_by(tracks: DataFrame, column: str, topn: int = 10, year: int | None = None,
           by: Sequence[str] = (), name: str | None = None) -> DataFrame:
    """Top ``topn`` values of ``column`` by summed play count (per group), ranked.

    Rows with a null ``column`` are ignored.  The output names the grouped
    column ``name`` (default: the column itself) and the sum
    ``total_listen_count``.
    """
    name = name or column
    totals = (filter_year(tracks, year).where(F.col(column).isNotNull())
              .groupBy(*by, F.col(column).alias(name))
              .agg(F.sum(COUNT).cast("long").alias("total_listen_count")))
    ordered = [F.col("total_listen_count").desc(), F.col(name).asc()]
    return top_n(totals, ordered, topn, by)


def minmax_normalize(df: DataFrame, features: Sequence[str] = PROFILE_FEATURES,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Rescale each feature to ``(x - min) / (max - min)`` over the whole input.

    The minima and maxima are one small aggregate row brought to the driver and
    applied as literals, so the rescaling itself is a narrow projection.  A
    constant (or all-null) column becomes null.  The input is not changed.
    """
    stats = df.agg(*[F.min(f).cast("double").alias(f"min_{f}") for f in features],
                   *[F.max(f).cast("double").alias(f"max_{f}") for f in features]).first()
    scaled = []
    for f in features:
        lo, hi = stats[f"min_{f}"], stats[f"max_{f}"]
        if lo is None or hi is None or hi == lo:
            scaled.append(F.lit(None).cast("double").alias(f))
        else:
            scaled.append(((F.col(f).cast("double") - F.lit(lo)) / F.lit(hi - lo)).alias(f))
    return df.select(*keep, *scaled)


def feature_stats(df: DataFrame, features: Sequence[str] = PROFILE_FEATURES,
                  by: Sequence[str] = ()) -> DataFrame:
    """Mean and sample standard deviation of each feature (per group), one row per feature.

    Nulls are skipped; the deviation is null with fewer than two values.  One
    aggregation computes every feature; ``explode`` then reshapes the wide row.
    """
    wide = df.groupBy(*by).agg(*[F.avg(F.col(f).cast("double")).alias(f"mean_{f}") for f in features],
                               *[F.stddev_samp(F.col(f).cast("double")).alias(f"std_{f}")
                                 for f in features])
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"mean_{f}").alias("mean"),
                              F.col(f"std_{f}").alias("std")) for f in features])
    return wide.select(*by, F.explode(rows).alias("s")).select(*by, "s.feature", "s.mean", "s.std")
