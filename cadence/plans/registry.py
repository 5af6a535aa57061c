"""Every job of the library by name, for the command line and the test suite."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cadence.plans import (catalog_jobs, chart_jobs, history_jobs, label_jobs, listener_jobs,
                           listener_playlist_jobs, lookup_jobs, model_jobs, stream_jobs)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "import_raw_exports": history_jobs.import_raw_exports,
    "listening_sessions": listener_jobs.listening_sessions,
    "up_next": listener_jobs.up_next,
    "recommend_from_listeners": listener_jobs.recommend_from_listeners,
    "similar_tracks": model_jobs.similar_tracks,
    "market_playlists": model_jobs.market_playlists,
    "predict_genres": model_jobs.predict_genres,
    "discovery_shelves": catalog_jobs.discovery_shelves,
    "random_draws": catalog_jobs.random_draws,
    "skip_rate_by_track": listener_jobs.skip_rate_by_track,
    "listening_by_hour": listener_jobs.listening_by_hour,
    "playlists_per_listener": listener_playlist_jobs.playlists_per_listener,
    "stream_ingest_history": stream_jobs.stream_ingest_history,
    "stream_enrich_plays": stream_jobs.stream_enrich_plays,
    "stream_play_counts": stream_jobs.stream_play_counts,
    "stream_dedupe_plays": stream_jobs.stream_dedupe_plays,
    "stream_daily_plays": stream_jobs.stream_daily_plays,
    "stream_top_tracks_per_listener": stream_jobs.stream_top_tracks_per_listener,
    "split_train_test": model_jobs.split_train_test,
    "standardize_features": model_jobs.standardize_features,
    "train_forest": model_jobs.train_forest,
    "train_network": model_jobs.train_network,
    "train_ensemble": model_jobs.train_ensemble,
    "evaluate_ensemble": model_jobs.evaluate_ensemble,
    "model_round_trip": model_jobs.model_round_trip,
    "soft_vote": model_jobs.soft_vote,
    "holdout_accuracy": model_jobs.holdout_accuracy,
    "classification_report": model_jobs.classification_report,
    "confusion_matrix": model_jobs.confusion_matrix,
    "score_catalog": model_jobs.score_catalog,
    "build_playlist": model_jobs.build_playlist,
    "filter_catalog": catalog_jobs.filter_catalog,
    "match_wildcards": catalog_jobs.match_wildcards,
    "pick_at_offset": catalog_jobs.pick_at_offset,
    "sample_catalog": catalog_jobs.sample_catalog,
    "candidate_features": catalog_jobs.candidate_features,
    "rule_playlist": catalog_jobs.rule_playlist,
    "genre_mix_by_listener": listener_jobs.genre_mix_by_listener,
    "listener_audio_profile": listener_jobs.listener_audio_profile,
    "yearly_feature_trend": listener_jobs.yearly_feature_trend,
    "artist_listener_reach": listener_jobs.artist_listener_reach,
    "listener_year_summary": listener_jobs.listener_year_summary,
    "top_tracks_per_listener": listener_jobs.top_tracks_per_listener,
    "top_artists_per_listener_year": listener_jobs.top_artists_per_listener_year,
    "rerelease_groups": listener_jobs.rerelease_groups,
    "key_collisions": listener_jobs.key_collisions,
    "new_tracks_by_listener_year": listener_jobs.new_tracks_by_listener_year,
    "track_play_span": listener_jobs.track_play_span,
    "genre_plays_by_year": listener_jobs.genre_plays_by_year,
    "late_play_report": listener_jobs.late_play_report,
    "approx_distinct_listeners_per_artist": listener_jobs.approx_distinct_listeners_per_artist,
    "approx_feature_quantiles": listener_jobs.approx_feature_quantiles,
    "heavy_hitter_tracks": listener_jobs.heavy_hitter_tracks,
    "track_chart": chart_jobs.track_chart,
    "title_bars": chart_jobs.title_bars,
    "artist_chart": chart_jobs.artist_chart,
    "genre_chart": chart_jobs.genre_chart,
    "minmax_normalize": chart_jobs.minmax_normalize,
    "feature_profile": chart_jobs.feature_profile,
    "feature_profile_by_popularity": chart_jobs.feature_profile_by_popularity,
    "track_chart_by_year": chart_jobs.track_chart_by_year,
    "top_artists_by_year": chart_jobs.top_artists_by_year,
    "artist_genre": lookup_jobs.artist_genre,
    "attach_genre": lookup_jobs.attach_genre,
    "current_audio_features": lookup_jobs.current_audio_features,
    "analysis_means": lookup_jobs.analysis_means,
    "attach_audio": lookup_jobs.attach_audio,
    "missing_audio": lookup_jobs.missing_audio,
    "pending_lookups": lookup_jobs.pending_lookups,
    "build_training_table": lookup_jobs.build_training_table,
    "training_table_round_trip": lookup_jobs.training_table_round_trip,
    "enrich_plays": lookup_jobs.enrich_plays,
    "ingest_history": history_jobs.ingest_history,
    "ingest_history_by_year": history_jobs.ingest_history_by_year,
    "export_history_csv": history_jobs.export_history_csv,
    "validate_history": history_jobs.validate_history,
    "plays_per_year": history_jobs.plays_per_year,
    "play_counts": label_jobs.play_counts,
    "listen_count_per_play": label_jobs.listen_count_per_play,
    "first_play_per_track": label_jobs.first_play_per_track,
    "most_played_tracks": label_jobs.most_played_tracks,
    "least_played_tracks": label_jobs.least_played_tracks,
    "label_popularity": label_jobs.label_popularity,
    "label_popularity_by_year": label_jobs.label_popularity_by_year,
    "label_popularity_by_listener": label_jobs.label_popularity_by_listener,
}
