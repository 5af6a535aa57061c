"""Column expressions shared by the operators.

Everything here returns a ``Column`` made of built-in functions, so it stays
inside whole-stage code generation (higher-order array functions are
interpreted, but still run in the JVM without a Python round trip).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def track_key(title: str | Column = "master_metadata_track_name",
              artist: str | Column = "master_metadata_album_artist_name") -> Column:
    """``title - artist`` exactly as stored; null when either part is null.

    ``concat`` (not ``concat_ws``) keeps the null: a play without an artist has
    no track key and is never counted or labelled.
    """
    return F.concat(_col(title), F.lit(" - "), _col(artist))


def track_id(uri: str | Column = "track_uri") -> Column:
    """The bare id: text after the last ``:``, the whole value if there is none."""
    return F.substring_index(_col(uri), ":", -1)


def utc_date(ts: str | Column = "ts") -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone.

    The day number is taken from the epoch value, so the result does not depend
    on ``spark.sql.session.timeZone``.
    """
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_year(ts: str | Column = "ts") -> Column:
    """Calendar year of a timestamp in UTC, as INT."""
    return F.year(utc_date(ts)).cast("int")


def utc_month(ts: str | Column = "ts") -> Column:
    """First day of the UTC calendar month of a timestamp, as DATE."""
    return F.trunc(utc_date(ts), "month")


def array_mean(values: str | Column) -> Column:
    """Plain mean of the non-null elements; null for a null, empty or all-null array."""
    present = F.filter(_col(values), lambda x: x.isNotNull())
    total = F.aggregate(present, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double"))
    return F.try_divide(total, F.size(present).cast("double"))


def nested_array_mean(structs: str | Column, field: str) -> Column:
    """One mean over every element of ``field`` (an array) of every struct.

    The inner lists are pooled, so a struct with an empty or null list adds
    nothing; the result is null when no value is present at all.
    """
    inner = F.transform(_col(structs), lambda s: s.getField(field))
    pooled = F.flatten(F.filter(inner, lambda a: a.isNotNull()))
    return array_mean(pooled)


def first_genre(genres: str | Column = "genres") -> Column:
    """First entry of a genre list; null when the list is null or empty."""
    return F.try_element_at(_col(genres), F.lit(1))


def md5_hex(seed: int | str, value: str | Column) -> Column:
    """Lower-case hex MD5 of ``'<seed>:' || value``: a stable, layout-free order key."""
    return F.md5(F.concat(F.lit(f"{seed}:"), _col(value).cast("string")))


def seeded_choice(seed: int | str, field: str, row_id: str | Column, choices: int) -> Column:
    """A reproducible pseudo-random integer in ``[0, choices)`` for one row.

    The first 32 bits of ``md5('<seed>:<field>:<row_id>')`` taken modulo
    ``choices``; the same seed, field and id give the same value on any cluster
    layout.
    """
    text = F.concat(F.lit(f"{seed}:{field}:"), _col(row_id).cast("string"))
    word = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return F.pmod(word, F.lit(choices)).cast("int")
