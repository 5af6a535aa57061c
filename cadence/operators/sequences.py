"""What listeners play in a row: listening sessions, and which track follows which.

Both need every listener's plays in order.  One account can hold a large share of all plays, so
no task sorts a whole listener: timelines are cut into UTC days, each day is worked out alone, and
only the plays or sessions at the edges of days are compared across days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions import utc_date
from cadence.operators.popularity import KEY, TITLE, drop_unnamed_plays, with_track_key
from cadence.operators.ranking import top_n

# Columns that identify one play across copies and resent files.
PLAY_IDENTITY = ["listener_id", "ts", "track_uri", TITLE, "ms_played"]
GAP_MINUTES = 30


def distinct_plays(plays: DataFrame) -> DataFrame:
    """Named plays with a time, each once however often it was exported."""
    return drop_unnamed_plays(plays).where(F.col("ts").isNotNull()).select(*PLAY_IDENTITY).distinct()


def _longer(later: Column, earlier: Column, minutes: int) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier) > minutes * 60_000_000


def _joined(parts: DataFrame, by: list[str], minutes: int) -> DataFrame:
    """Merge the rows of each ``by`` group that lie at most ``minutes`` apart.

    Rows are stretches of time, from ``first_ts`` to ``last_ts``, that don't overlap.
    """
    in_order = Window.partitionBy(*by).orderBy("first_ts", "last_ts")
    new = F.coalesce(_longer(F.col("first_ts"), F.lag("last_ts").over(in_order), minutes), F.lit(True))
    numbered = parts.withColumn("_new", new.cast("long")).withColumn("_session", F.sum("_new").over(in_order))
    return numbered.groupBy(*by, "_session").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum("plays").alias("plays"), F.sum("ms_played").alias("ms_played"))


def listening_sessions(plays: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Each listener's sessions: ``listener_id, first_ts, last_ts, plays, ms_played``.

    A play more than ``gap_minutes`` after the one before starts a session; copies of a play count
    once.  Sessions are formed within days first.  Only a day's first and last one can go on in
    another day, so just those, at most two a day, are compared along the listener's timeline.
    """
    moments = (distinct_plays(plays).groupBy("listener_id", "ts")
               .agg(F.count(F.lit(1)).alias("plays"), F.sum("ms_played").alias("ms_played"))
               .select("listener_id", utc_date("ts").alias("day"), F.col("ts").alias("first_ts"),
                       F.col("ts").alias("last_ts"), "plays", "ms_played"))
    in_day = _joined(moments, ["listener_id", "day"], gap_minutes)
    last = F.max("_session").over(Window.partitionBy("listener_id", "day"))
    in_day = in_day.withColumn("at_edge", (F.col("_session") == 1) | (F.col("_session") == last))
    columns = ["listener_id", "first_ts", "last_ts", "plays", "ms_played"]
    across = _joined(in_day.where("at_edge").select(*columns), ["listener_id"], gap_minutes)
    return in_day.where("not at_edge").select(*columns).unionByName(across.select(*columns))


def next_tracks(plays: DataFrame, topn: int = 10, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """The tracks played most often right after each track: ``track_artist, rank, next_track, times, share``.

    A play follows the one before it if it comes at most ``gap_minutes`` later.  A track that follows
    itself isn't counted.  ``share`` is out of all followings of the track.  The first play of a day is
    compared with the last one of the listener's day before, from one row per listener and day.
    """
    keyed = (with_track_key(plays).where(F.col(KEY).isNotNull() & F.col("ts").isNotNull())
             .select("listener_id", "ts", KEY).distinct().withColumn("day", utc_date("ts")))
    play = F.struct("ts", KEY)
    in_day = Window.partitionBy("listener_id", "day").orderBy("ts", KEY)
    within = keyed.select(F.lag(play).over(in_day).alias("before"), play.alias("after"))
    days = keyed.groupBy("listener_id", "day").agg(F.min(play).alias("after"), F.max(play).alias("last"))
    across = days.select(F.lag("last").over(Window.partitionBy("listener_id").orderBy("day")).alias("before"), "after")
    follows = ~_longer(F.col("after.ts"), F.col("before.ts"), gap_minutes) & (F.col(f"before.{KEY}") != F.col(f"after.{KEY}"))
    times = (within.unionByName(across).where(follows)
             .groupBy(F.col(f"before.{KEY}").alias(KEY), F.col(f"after.{KEY}").alias("next_track"))
             .agg(F.count(F.lit(1)).alias("times")))
    totals = times.groupBy(KEY).agg(F.sum("times").alias("all_times"))
    ranked = top_n(times, [F.col("times").desc(), F.col("next_track").asc()], topn, by=[KEY])
    return ranked.join(totals, KEY).select(KEY, "rank", "next_track", "times", (F.col("times") / F.col("all_times")).alias("share"))
