"""The fixed title rules that split a post title into artist and track.

Every rule is a native column expression, so parsing stays inside
whole-stage code generation.  Positions count characters from 1 and nothing
is trimmed: the stray spaces next to the dash are part of the stored output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A title whose first 12 characters, lower-cased, equal this is a discussion post.
DISCUSSION_TAG = "[discussion]"
# Only the ASCII hyphen-minus splits a title; en and em dashes do not.
DASH = "-"
# A featured guest in the artist text starts here (case-sensitive).
FEATURE_MARK = "ft."


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def dash_position(title) -> Column:
    """1-based position of the first ASCII dash, 0 when absent."""
    return F.instr(_c(title), DASH)


def title_gate(title) -> Column:
    """True when the title has a dash and is not a discussion post."""
    t = _c(title)
    return (dash_position(t) > 0) & (F.lower(F.substring(t, 1, 12)) != F.lit(DISCUSSION_TAG))


def artist_start(title) -> Column:
    """Where the artist starts: after a leading ``[tag] `` or at character 1."""
    t = _c(title)
    return F.when(t.startswith("["), F.instr(t, "]") + 2).otherwise(F.lit(1))


def raw_artist(title) -> Column:
    t = _c(title)
    a = artist_start(t)
    return F.substring(t, a, F.greatest(dash_position(t) - a, F.lit(0)))


def raw_track(title) -> Column:
    t = _c(title)
    return F.substring(t, dash_position(t) + 1, F.length(t))


def last_paren_position(title) -> Column:
    """1-based position of the last ``(`` of the title, 0 when absent."""
    t = _c(title)
    from_end = F.instr(F.reverse(t), "(")
    return F.when(from_end > 0, F.length(t) - from_end + 1).otherwise(F.lit(0))


def track_strip_suffix(title) -> Column:
    """Raw track cut before a trailing ``(`` extra, then before a ``[`` tag.

    The bracket cut also loses the character in front of the ``[``; a track
    that starts with ``[`` loses its last character instead.
    """
    t = _c(title)
    d = dash_position(t)
    p = last_paren_position(t)
    track = F.when(p > d, F.substring(t, d + 1, p - d - 1)).otherwise(raw_track(t))
    b = F.instr(track, "[")
    return (
        F.when(b == 0, track)
        .when(b == 1, F.substring(track, 1, F.length(track) - 1))
        .otherwise(F.substring(track, 1, b - 2))
    )


def artist_strip_feature(artist) -> Column:
    """Artist text cut before its first ``ft.``, even inside a word."""
    return F.substring_index(_c(artist), FEATURE_MARK, 1)


def parsed_artist(title) -> Column:
    """Artist of a title after all rules; empty text becomes null."""
    t = _c(title)
    return F.when(title_gate(t), F.nullif(artist_strip_feature(raw_artist(t)), F.lit("")))


def parsed_track(title) -> Column:
    """Track of a title after all rules; empty text becomes null."""
    t = _c(title)
    return F.when(title_gate(t), F.nullif(track_strip_suffix(t), F.lit("")))


def match_key(text) -> Column:
    """Lookup key: lower-cased, white-space runs collapsed, ends trimmed."""
    return F.trim(F.regexp_replace(F.lower(_c(text)), r"(?U)\s+", " "))


# Reference SQL (DuckDB) of the title rules over a relation ``{source}`` with a
# ``title`` column; an independent statement of the same positions and cuts.
TITLE_RULES_SQL = r"""
SELECT title, gate, raw_artist, raw_track, track_cut, artist_cut,
       CASE WHEN gate THEN nullif(artist_cut, '') END AS artist,
       CASE WHEN gate THEN nullif(track_cut, '') END AS track
FROM (
  SELECT *,
         CASE WHEN strpos(raw_artist, 'ft.') > 0
              THEN substring(raw_artist, 1, strpos(raw_artist, 'ft.') - 1) ELSE raw_artist END AS artist_cut,
         CASE WHEN b = 0 THEN t1
              WHEN b = 1 THEN substring(t1, 1, length(t1) - 1)
              ELSE substring(t1, 1, b - 2) END AS track_cut
  FROM (
    SELECT *, strpos(t1, '[') AS b
    FROM (
      SELECT *,
             substring(title, a, greatest(d - a, 0)) AS raw_artist,
             substring(title, d + 1, length(title)) AS raw_track,
             CASE WHEN p > d THEN substring(title, d + 1, p - d - 1)
                  ELSE substring(title, d + 1, length(title)) END AS t1
      FROM (
        SELECT title, d,
               CASE WHEN starts_with(title, '[') THEN strpos(title, ']') + 2 ELSE 1 END AS a,
               CASE WHEN strpos(title, '(') > 0
                    THEN length(regexp_extract(title, '(?s)^(.*)\(', 1)) + 1 ELSE 0 END AS p,
               coalesce(d > 0 AND lower(substring(title, 1, 12)) <> '[discussion]', false) AS gate
        FROM (SELECT title, strpos(title, '-') AS d FROM {source})
      )
    )
  )
)
"""

# Reference SQL (DuckDB) of the lookup key of a text column ``{column}``.
MATCH_KEY_SQL = r"trim(regexp_replace(lower({column}), '\s+', ' ', 'g'))"

DISTINCT_TITLES_SQL = "(SELECT DISTINCT title FROM listings)"

PARSE_TITLES_SQL = "SELECT title, artist, track FROM (" + TITLE_RULES_SQL.format(source=DISTINCT_TITLES_SQL) + ")"

TITLE_GATE_SQL = (
    "SELECT title, gate AS is_candidate FROM ("
    + TITLE_RULES_SQL.format(source=DISTINCT_TITLES_SQL)
    + ") WHERE title IS NOT NULL"
)

TITLE_SPLIT_SQL = (
    "SELECT title, raw_artist, raw_track FROM (" + TITLE_RULES_SQL.format(source=DISTINCT_TITLES_SQL) + ") WHERE gate"
)

TRACK_STRIP_SUFFIX_SQL = (
    "SELECT title, track_cut AS track FROM (" + TITLE_RULES_SQL.format(source=DISTINCT_TITLES_SQL) + ") WHERE gate"
)

ARTIST_STRIP_FEATURE_SQL = (
    "SELECT title, artist_cut AS artist FROM (" + TITLE_RULES_SQL.format(source=DISTINCT_TITLES_SQL) + ") WHERE gate"
)

TITLE_MATCH_KEYS_SQL = (
    "SELECT title, "
    + MATCH_KEY_SQL.format(column="artist")
    + " AS artist_key, "
    + MATCH_KEY_SQL.format(column="track")
    + " AS track_key FROM ("
    + PARSE_TITLES_SQL
    + ") WHERE artist IS NOT NULL AND track IS NOT NULL"
)
