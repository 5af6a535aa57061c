"""cadence: listening-history analytics and playlist recommendation on Spark.

The library turns music play-history exports and the lookup tables that
describe tracks and artists into labelled training data, charts, listener
statistics, a trained recommendation ensemble and playlists.  Every step is a
plain ``DataFrame -> DataFrame`` function built from Spark column expressions,
so one lazy plan covers a single listener's history or a whole service's log.

Subpackages:

* ``cadence.sources``   - reading and writing the tables (Parquet, JSON, CSV).
* ``cadence.functions`` - reusable column expressions (track keys, UTC years,
  array means, seeded hashes).
* ``cadence.operators`` - the relational building blocks (counting, labelling,
  enrichment joins, charts, statistics, catalogue search, evaluation, models).
* ``cadence.plans``     - end-to-end jobs over a folder of tables, one function
  per job, each taking ``(spark, tables_dir)``.
* ``cadence.streaming`` - Structured Streaming versions of the ingest and
  counting jobs, with checkpointed progress and exactly-once sinks.
"""

__version__ = "0.1.0"
