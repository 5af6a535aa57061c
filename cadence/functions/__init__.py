"""Reusable column expressions; all are built-in Spark functions (JVM-side)."""

from cadence.functions.columns import (
    array_mean,
    first_genre,
    md5_hex,
    nested_array_mean,
    seeded_choice,
    track_id,
    track_key,
    utc_date,
    utc_month,
    utc_year,
)

__all__ = ["array_mean", "first_genre", "md5_hex", "nested_array_mean", "seeded_choice",
           "track_id", "track_key", "utc_date", "utc_month", "utc_year"]
