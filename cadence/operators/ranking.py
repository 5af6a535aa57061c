"""Top-N selection, overall or per group.

Overall, ``orderBy(...).limit(n)`` plans as ``TakeOrderedAndProject``: every
partition keeps its own best ``n`` rows and only those reach the final merge.
Per group, ``row_number() <= n`` over a window partitioned by the group plans
with ``WindowGroupLimit`` in partial mode *before* the shuffle, so even a group
holding a third of all rows sends at most ``n`` rows per map task across the
network.  Spark applies that rewrite only up to
``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default), so
:func:`top_n` raises the setting to ``n`` when a larger per-group limit is asked
for; it never lowers it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def _allow_group_limit(df: DataFrame, n: int) -> None:
    conf = df.sparkSession.conf
    current = int(conf.get(GROUP_LIMIT_SETTING, "1000"))
    if 0 <= current < n:
        conf.set(GROUP_LIMIT_SETTING, str(n))


def top_n(df: DataFrame, order: Sequence[Column], n: int, by: Sequence[str] = (),
          rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` (per ``by`` group), numbered 1..n in ``rank_col``.

    ``order`` must be a total order on the rows of a group; ties then never
    add rows beyond ``n``.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    order = list(order)
    if by:
        _allow_group_limit(df, n)
        window = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= n)
    best = df.orderBy(*order).limit(n)
    # At most n rows remain, so an unpartitioned window over them is cheap.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
