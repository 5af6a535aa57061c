"""Play counting and popularity labelling.

A track is identified by its *track key*: title, `` - ``, artist, exactly as
stored (so re-releases under several URIs merge, and different title/artist
pairs that form the same text share a key).  Counting is a hash aggregation
with map-side partial counts, so a track holding a tenth of all plays costs one
partial row per map task rather than one hot reducer.

``by`` is an optional list of grouping columns (``year``, ``listener_id``, ...):
the same plan then labels every group independently in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions import track_key
from cadence.operators.ranking import top_n

TITLE = "master_metadata_track_name"
ARTIST = "master_metadata_album_artist_name"
KEY = "track_artist"
COUNT = "track_listen_count"
# Sort position of a play without a time: after every real time.
MISSING_TS_ORDER = 2 ** 63 - 1


def drop_unnamed_plays(plays: DataFrame) -> DataFrame:
    """Drop plays without a track name (podcast episodes); keep everything else."""
    return plays.where(F.col(TITLE).isNotNull())


def with_track_key(plays: DataFrame) -> DataFrame:
    """Add ``track_artist`` (null when the title or artist is null)."""
    return plays.withColumn(KEY, track_key(TITLE, ARTIST))


def play_counts(plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Plays per track key (per group); plays without a key are not counted.

    Every row counts once, repeats included, whatever ``ms_played`` is.
    """
    keyed = with_track_key(drop_unnamed_plays(plays)).where(F.col(KEY).isNotNull())
    return keyed.groupBy(*by, KEY).agg(F.count(F.lit(1)).alias(COUNT))


def with_listen_count(plays: DataFrame, by: Sequence[str] = (),
                      counts: DataFrame | None = None) -> DataFrame:
    """Every named play with ``track_artist`` and its key's total ``track_listen_count``.

    The count is null for a null key.  It is the count aggregate joined back on
    the key (and ``by``), not a window partitioned by the key, which would hold
    every play of the hottest track in one task.  Pass ``counts`` read from a
    written :func:`play_counts` table: the join then shuffles both sides, and
    adaptive execution splits the partition of a key holding a large share of
    the plays (it cannot when the counts come straight from an aggregate that is
    already partitioned by the key).  Small counts are broadcast instead.
    """
    keyed = with_track_key(drop_unnamed_plays(plays))
    counts = play_counts(plays, by) if counts is None else counts
    return keyed.join(counts, on=[*by, KEY], how="left")


def _first_play_struct():
    # Earliest play: ts ascending with nulls last, then track_uri ascending with
    # nulls last, then title and artist.  Struct comparison puts nulls first, so
    # each nullable field is preceded by its IS NULL flag.
    return F.min(F.struct(
        F.col("ts").isNull().alias("ts_missing"), F.col("ts").alias("ts"),
        F.col("track_uri").isNull().alias("uri_missing"), F.col("track_uri").alias("track_uri"),
        F.col(TITLE).alias(TITLE), F.col(ARTIST).alias(ARTIST)))


def track_summary(plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per track key (per group): its count and its first play, in one aggregation.

    ``min`` over a struct is an ordinary partial aggregate, so unlike a
    ``row_number`` window it never gathers a hot key's plays in one task.
    """
    keyed = with_track_key(drop_unnamed_plays(plays)).where(F.col(KEY).isNotNull())
    agg = keyed.groupBy(*by, KEY).agg(F.count(F.lit(1)).alias(COUNT),
                                      _first_play_struct().alias("first"))
    return agg.select(*by, KEY, COUNT, F.col("first.ts").alias("ts"),
                      F.col(f"first.{TITLE}").alias(TITLE),
                      F.col(f"first.{ARTIST}").alias(ARTIST),
                      F.col("first.track_uri").alias("track_uri"))


def first_play_per_track(plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """For each track key, the earliest play's ts, title, artist and URI."""
    return track_summary(plays, by).select(*by, KEY, "ts", TITLE, ARTIST, "track_uri")


def most_played(counts: DataFrame, topn: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """The ``topn`` keys with the most plays, ties broken by key; ranked 1..topn."""
    return top_n(counts, [F.col(COUNT).desc(), F.col(KEY).asc()], topn, by)


def least_played(counts: DataFrame, topn: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """The ``topn`` keys with the fewest plays, ties broken by key; ranked 1..topn."""
    return top_n(counts, [F.col(COUNT).asc(), F.col(KEY).asc()], topn, by)


def _ts_order(ts: str = "ts") -> Column:
    # Epoch microseconds with a missing time last: a fixed-width value, so its
    # minimum is a hash aggregate, unlike the minimum of a struct holding strings.
    return F.coalesce(F.unix_micros(F.col(ts)), F.lit(MISSING_TS_ORDER))


def label_popularity(plays: DataFrame, topn: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Label the ``topn`` most-played keys 1 and the ``topn`` least-played keys 0.

    One row per selected key (per group) with the first play's title, artist and
    URI and the key's count.  Rows with a null group value are dropped.  A key
    in both sets is labelled 1, so with ``topn`` or fewer keys every label is 1.

    Overall (no ``by``), the history is counted by a hash aggregation that also
    keeps each key's earliest time; only the plays of the at most ``2 * topn``
    selected keys at that earliest time are then read again (a broadcast semi
    join of parameter-bounded size) to settle the first play's URI and spelling.
    No aggregation sorts the whole history.

    Per group, one summary aggregate carries count and first play together; both
    rankings read it with the same columns, so the plan computes it once and
    reuses its shuffle, and the two selections (at most ``2 * topn`` rows per
    group) are merged by key.
    """
    if not by:
        return _label_overall(plays, topn)
    for group in by:
        plays = plays.where(F.col(group).isNotNull())
    return label_summary(track_summary(plays, by), topn, by)


def label_summary(summary: DataFrame, topn: int, by: Sequence[str]) -> DataFrame:
    """Label the ``topn`` most- and least-played keys of each group of a :func:`track_summary` table."""
    columns = [*by, TITLE, ARTIST, "track_uri", KEY, COUNT]
    top = most_played(summary, topn, by).select(*columns, F.lit(1).alias("popularity"))
    bottom = least_played(summary, topn, by).select(*columns, F.lit(0).alias("popularity"))
    return top.unionByName(bottom).groupBy(*columns).agg(F.max("popularity").alias("popularity"))


def _label_overall(plays: DataFrame, topn: int) -> DataFrame:
    keyed = with_track_key(drop_unnamed_plays(plays)).where(F.col(KEY).isNotNull())
    counts = keyed.groupBy(KEY).agg(F.count(F.lit(1)).alias(COUNT), F.min(_ts_order()).alias("_first_ts"))
    columns = [KEY, COUNT, "_first_ts"]
    top = most_played(counts, topn).select(*columns, F.lit(1).alias("popularity"))
    bottom = least_played(counts, topn).select(*columns, F.lit(0).alias("popularity"))
    labels = top.unionByName(bottom).groupBy(*columns).agg(F.max("popularity").alias("popularity"))
    # At most 2 * topn rows, so broadcasting them is bounded by the parameter.
    earliest = keyed.withColumn("_first_ts", _ts_order()).join(
        F.broadcast(labels.select(KEY, "_first_ts")), [KEY, "_first_ts"], "left_semi")
    first = track_summary(earliest).select(KEY, TITLE, ARTIST, "track_uri")
    return (labels.join(F.broadcast(first), KEY)
            .select(TITLE, ARTIST, "track_uri", KEY, COUNT, "popularity"))
