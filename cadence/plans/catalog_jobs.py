"""Jobs that search and sample the catalogue and build rule-based playlists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import track_id
from cadence.operators import catalog, lookups
from cadence.plans import tables, written

# Defaults of the catalogue searches.
PLAYLIST_GENRE = "synthwave"
DRAWS = 200
SEED = 42
NUM_SONGS = 10


def filter_catalog(spark: SparkSession, tables_dir: str, genre: str = PLAYLIST_GENRE,
                   **filters) -> DataFrame:
    """Catalogue items passing the search filters (tracks of one genre by default)."""
    items = catalog.filter_catalog(tables.catalog_items(spark, tables_dir), genre=genre, **filters)
    return items.select("uri", "item_type", "name", "genre", "release_year")


def match_wildcards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (pattern, track uri) whose lower-cased name matches one of the 78 patterns."""
    tracks = catalog.distinct_items(tables.catalog_items(spark, tables_dir), ["track"])
    return catalog.matched_patterns(tracks).select("pattern", "uri")


def pick_at_offset(spark: SparkSession, tables_dir: str, n: int = DRAWS, seed: int = SEED) -> DataFrame:
    """For each draw, the catalogue item at the drawn position among its pattern's matches."""
    draws = catalog.random_draws(spark, n, seed, types=["track"], offset_min=0, offset_max=20)
    picked = catalog.pick_at_offset(tables.catalog_items(spark, tables_dir), draws, max_offset=20)
    return picked.select("draw_id", "pattern", "offset", "uri", "name")


def sample_catalog(spark: SparkSession, tables_dir: str, n: int = DRAWS, seed: int = SEED,
                   genre: str | None = PLAYLIST_GENRE, types: Sequence[str] = ("track",),
                   offset_min: int = 0, offset_max: int = 20, **filters) -> DataFrame:
    """Random catalogue items of one genre: draws, filters, pattern match and offset pick.

    Each draw picks one of the item ``types`` (track, album, artist) and an offset within
    the range; ``filters`` are those of :func:`cadence.operators.catalog.filter_catalog`.
    """
    draws = catalog.random_draws(spark, n, seed, types, offset_min, offset_max)
    filtered = catalog.filter_catalog(tables.catalog_items(spark, tables_dir), types=types,
                                      genre=genre, **filters)
    picked = catalog.pick_at_offset(filtered, draws, max_offset=offset_max)
    return picked.select("draw_id", "uri", "item_type", "name")


def candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue tracks with display fields and the twelve model features (lazy)."""
    items = tables.catalog_items(spark, tables_dir)
    feats = lookups.current_audio_features(tables.track_features(spark, tables_dir))
    means = lookups.analysis_means(tables.track_analysis(spark, tables_dir))
    return catalog.candidate_tracks(items, feats, means)


def candidate_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue tracks ready for scoring."""
    return candidates(spark, tables_dir)


def genre_candidates(spark: SparkSession, tables_dir: str, genre: str | None = PLAYLIST_GENRE,
                     **filters) -> DataFrame:
    """Candidates whose catalogue item passes the filters.

    The lookups are narrowed to those tracks before their arrays are reduced.
    """
    items = catalog.filter_catalog(tables.catalog_items(spark, tables_dir), types=["track"],
                                   genre=genre, **filters)
    ids = items.select(track_id("uri").alias("track_id"))
    narrowed = lambda lookup: lookups.only_keys(lookup, "track_id", ids, "track_id")
    feats = lookups.current_audio_features(narrowed(tables.track_features(spark, tables_dir)))
    means = lookups.analysis_means(narrowed(tables.track_analysis(spark, tables_dir)))
    return catalog.candidate_tracks(items, feats, means)


def rule_playlist(spark: SparkSession, tables_dir: str, num_songs: int = NUM_SONGS,
                  genre: str | None = PLAYLIST_GENRE, seed: int = SEED, **filters) -> DataFrame:
    """The playlist job with a fixed rule (energetic and danceable) as the scorer."""
    pool = genre_candidates(spark, tables_dir, genre, **filters)
    liked = pool.where((F.col("energy") > 0.5) & (F.col("danceability") > 0.5))
    return catalog.pick_playlist(liked, num_songs, seed)


def random_draws(spark: SparkSession, tables_dir: str, n: int = DRAWS, seed: int = SEED,
                 types: Sequence[str] = ("track",), offset_min: int = 0, offset_max: int = 20) -> DataFrame:
    """Seeded search draws, each with the number of catalogue items that match its pattern and type."""
    draws = catalog.random_draws(spark, n, seed, types, offset_min, offset_max)
    items = catalog.distinct_items(tables.catalog_items(spark, tables_dir), types)
    matches = catalog.matched_patterns(items).groupBy("pattern", "item_type").agg(F.count(F.lit(1)).alias("matches"))
    return (draws.join(matches, ["pattern", "item_type"], "left")
            .select("draw_id", "pattern", "item_type", "offset", F.coalesce("matches", F.lit(0)).alias("matches")))


def discovery_shelves(spark: SparkSession, tables_dir: str, n: int = DRAWS, seed: int = SEED) -> DataFrame:
    """For every genre, a shelf of randomly drawn tracks, albums and artists."""
    draws = catalog.random_draws(spark, n, seed, ["track", "album", "artist"], 0, 20)
    return catalog.genre_shelves(tables.catalog_items(spark, tables_dir), draws, 20)


def written_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The candidates, written once per session for jobs that read them several times."""
    return written.once(spark, tables_dir, "candidates", lambda: candidates(spark, tables_dir))
