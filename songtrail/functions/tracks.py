"""Conversions between catalogue payloads, the raw zone and the history."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of supporting artist names in the raw zone.
SUPPORTING_SEPARATOR = ", "
# A track id that failed to resolve is written as this text.
MISSING_ID_TEXT = "None"
# Link prefix of a track in a playlist.
TRACK_URI_PREFIX = "spotify:track:"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def first_artist(artists) -> Column:
    """The main artist struct; null for a null or empty list."""
    return F.get(_c(artists), 0)


def join_supporting(artists) -> Column:
    """Names after the first joined with ', '; null with fewer than two."""
    a = _c(artists)
    return F.when(
        F.size(a) > 1,
        F.array_join(F.transform(F.slice(a, 2, F.size(a) - 1), lambda x: x["name"]), SUPPORTING_SEPARATOR),
    )


def split_supporting(text) -> Column:
    """Raw text back to an array, split at every ', '; null stays null."""
    return F.split(_c(text), SUPPORTING_SEPARATOR)


def round_half_away(x) -> Column:
    """Nearest integer, halves away from zero, as BIGINT."""
    return F.round(_c(x), 0).cast("bigint")


def duration_seconds(duration_ms) -> Column:
    return round_half_away(_c(duration_ms) / F.lit(1000.0))


def nan_to_null(x) -> Column:
    c = _c(x)
    return F.when(~F.isnan(c), c)


def empty_to_null(x) -> Column:
    return F.nullif(_c(x), F.lit(""))


def found_track_id(track_id) -> Column:
    """Track id with the written text 'None' read back as null."""
    return F.nullif(_c(track_id), F.lit(MISSING_ID_TEXT))
