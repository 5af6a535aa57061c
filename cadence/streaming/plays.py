"""Structured Streaming jobs over play-history export files as they land.

Every job reads new export files from a landing folder with the declared plays
schema and keeps its progress in a checkpoint folder, so it can be stopped and
restarted any number of times: a restart resumes after the last committed
batch and neither loses nor repeats a row.

* Append-only outputs use the Parquet file sink, whose commit log makes each
  batch's files visible exactly once.
* Running counts are streaming aggregations whose state lives in the state
  store (RocksDB is recommended for large key sets, see
  :data:`cadence.session.RECOMMENDED_CONF`).  Each batch's *changed* counts are
  written with ``foreachBatch`` into ``changes/batch_id=N``, which a replayed
  batch simply overwrites with the same rows.  Every ``compact_every`` batches
  the latest snapshot and the newer change folders are merged into
  ``snapshots/upto=N``, so reading the current counts (the largest count per
  key, since counts only grow) touches one snapshot and at most
  ``compact_every`` change folders however long the stream has run.
* Deduplication keeps every seen play key in state, because copies may be
  resent arbitrarily late; a watermark would bound the state but drop late
  copies, which the job must not do.
* Daily counts are running counts too.  A play is late if it was logged after its
  day had closed, whatever else the stream has seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadence.functions import track_key, utc_date
from cadence.operators import lookups, ranking
from cadence.operators.popularity import ARTIST, KEY, TITLE
from cadence.operators.sequences import PLAY_IDENTITY
from cadence.schemas import PLAYS

# Columns of the clean plays table.
CLEAN_COLUMNS = ["ts", "listener_id", TITLE, ARTIST, "track_uri", "source_file"]


def read_play_stream(spark: SparkSession, landing_dir: str, file_glob: str = "*.parquet",
                     file_format: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """New export files in ``landing_dir`` as a stream of plays (declared schema)."""
    reader = (spark.readStream.schema(PLAYS).format(file_format)
              .option("pathGlobFilter", file_glob))
    if file_format == "json":
        reader = reader.option("multiLine", "true").option("mode", "FAILFAST")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir)


def _finish(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")
    return query


def _start(writer, checkpoint_dir: str, once: bool):
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer


def ingest(plays: DataFrame, output_dir: str, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Append every named play, projected to the clean columns, to a Parquet table."""
    clean = plays.where(F.col(TITLE).isNotNull()).select(*CLEAN_COLUMNS)
    query = _start(clean.writeStream.format("parquet").outputMode("append"), checkpoint_dir, once
                   ).start(output_dir)
    return _finish(query) if once else query


def enrich_stream(plays: DataFrame, genres: DataFrame, features: DataFrame, output_dir: str,
                  checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Append every named play with its genre and current audio fields (stream-static joins)."""
    enriched = lookups.enrich_plays(plays.where(F.col(TITLE).isNotNull()), genres, features)
    query = _start(enriched.writeStream.format("parquet").outputMode("append"), checkpoint_dir, once
                   ).start(output_dir)
    return _finish(query) if once else query


def _file_system(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def _numbered(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Sorted N of the ``prefix=N`` sub-folders of ``folder`` on any Hadoop file system."""
    path, fs = _file_system(spark, folder)
    if not fs.exists(path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(f"{prefix}="))


def _written(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write to ``folder`` completed (its success marker exists)."""
    path, fs = _file_system(spark, f"{folder}/_SUCCESS")
    return bool(fs.exists(path))


def _merged_counts(spark: SparkSession, output_dir: str, keys: list[str],
                   through: int | None = None) -> DataFrame:
    """Largest count per key over the latest snapshot and the change folders after it.

    With ``through``, only snapshots before that batch and changes up to it are used.
    """
    changes, snapshots = f"{output_dir}/changes", f"{output_dir}/snapshots"
    earlier = [n for n in _numbered(spark, snapshots, "upto") if through is None or n < through]
    upto = next((n for n in reversed(earlier) if _written(spark, f"{snapshots}/upto={n}")), -1)
    ids = [n for n in _numbered(spark, changes, "batch_id")
           if n > upto and (through is None or n <= through)]
    parts = []
    if upto >= 0:
        parts.append(spark.read.parquet(f"{snapshots}/upto={upto}"))
    if ids:
        parts.append(spark.read.option("basePath", changes)
                     .parquet(*[f"{changes}/batch_id={n}" for n in ids]).drop("batch_id"))
    if not parts:
        raise FileNotFoundError(f"no counts have been written under {output_dir}")
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.groupBy(*keys).agg(F.max("plays").alias("plays"))


def _write_changed_counts(output_dir: str, keys: list[str], compact_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/changes/batch_id={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            merged = _merged_counts(batch.sparkSession, output_dir, keys, through=batch_id)
            merged.write.mode("overwrite").parquet(f"{output_dir}/snapshots/upto={batch_id}")
    return write


def running_counts(plays: DataFrame, keys: list[str], output_dir: str, checkpoint_dir: str,
                   once: bool = True, compact_every: int = 100) -> StreamingQuery:
    """Keep per-key play counts in state; write each batch's changed counts.

    Every ``compact_every`` batches the counts so far are compacted into one
    snapshot (0 turns compaction off).
    """
    counts = plays.groupBy(*keys).agg(F.count(F.lit(1)).alias("plays"))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        _write_changed_counts(output_dir, keys, compact_every))
    query = _start(writer, checkpoint_dir, once).start()
    return _finish(query) if once else query


def current_counts(spark: SparkSession, output_dir: str, keys: list[str]) -> DataFrame:
    """The current count per key: the latest snapshot merged with the changes after it."""
    return _merged_counts(spark, output_dir, keys)


def keyed_plays(plays: DataFrame) -> DataFrame:
    """Named plays with a non-null track key."""
    return (plays.where(F.col(TITLE).isNotNull()).withColumn(KEY, track_key())
            .where(F.col(KEY).isNotNull()))


def track_counts(plays: DataFrame, output_dir: str, checkpoint_dir: str,
                 once: bool = True, compact_every: int = 100) -> StreamingQuery:
    """Running play counts per track key."""
    return running_counts(keyed_plays(plays), [KEY], output_dir, checkpoint_dir, once, compact_every)


def listener_track_counts(plays: DataFrame, output_dir: str, checkpoint_dir: str,
                          once: bool = True, compact_every: int = 100) -> StreamingQuery:
    """Running play counts per (listener, track key)."""
    return running_counts(keyed_plays(plays), ["listener_id", KEY], output_dir, checkpoint_dir, once,
                          compact_every)


def top_tracks_from_counts(counts: DataFrame, topn: int = 10) -> DataFrame:
    """Each listener's ``topn`` most-played tracks from current counts."""
    ranked = ranking.top_n(counts, [F.col("plays").desc(), F.col(KEY).asc()], topn, by=["listener_id"])
    return ranked.select("listener_id", "rank", KEY, "plays")


def dedupe(plays: DataFrame, output_dir: str, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Append each distinct play once, however late its copies arrive."""
    named = plays.where(F.col(TITLE).isNotNull() & F.col("ts").isNotNull())
    distinct = named.dropDuplicates(PLAY_IDENTITY).select(*PLAY_IDENTITY, ARTIST)
    query = _start(distinct.writeStream.format("parquet").outputMode("append"), checkpoint_dir, once
                   ).start(output_dir)
    return _finish(query) if once else query


def daily_plays(plays: DataFrame, output_dir: str, checkpoint_dir: str, lateness_days: int = 2,
                once: bool = True, compact_every: int = 100) -> StreamingQuery:
    """Running counts of plays per listener and UTC day.

    A day closes ``lateness_days`` after it ends.  Each play is judged by its own log
    time: one logged after its day closed is dropped, so neither the order of the files
    nor other listeners' plays matter.  Plays without a log time count.
    """
    named = plays.where(F.col(TITLE).isNotNull() & F.col("ts").isNotNull()).withColumn("day", utc_date("ts"))
    logged_on = F.coalesce(utc_date("logged_at"), F.col("day"))
    in_time = named.where(F.date_diff(logged_on, "day") <= lateness_days)
    return running_counts(in_time, ["listener_id", "day"], output_dir, checkpoint_dir, once, compact_every)
