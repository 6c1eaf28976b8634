"""Feed selection and the daily top posts of each community."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songtrail.functions import titles
from songtrail.operators.util import broadcast_if_small, scalar


def feed_keys(feeds: DataFrame) -> DataFrame:
    """Distinct (sub, post_count) pairs of the configured feeds."""
    return feeds.select("sub", "post_count").dropDuplicates(["sub"])


def select_feeds(listings: DataFrame, feeds: DataFrame) -> DataFrame:
    """Listing rows of configured communities, with the feed's post count.

    The feed list is tiny and its size is checked before it is broadcast.
    """
    return listings.join(broadcast_if_small(feed_keys(feeds)), "sub")


def top_count(feeds: DataFrame) -> int:
    """The post count of the configuration, as a literal for the top-k limit."""
    value = scalar(feeds.agg(F.max("post_count").alias("n")), "n")
    return int(value) if value is not None else 0


def top_posts(listings: DataFrame, feeds: DataFrame) -> DataFrame:
    """The first ``post_count`` distinct listing rows of each (dt, sub).

    Rows are ordered by rank, then id.  The bound is a literal, so Spark runs
    a partial top-k before the shuffle and a hot community ships at most
    ``post_count`` rows per map task.
    """
    n = top_count(feeds)
    w = Window.partitionBy("dt", "sub").orderBy("rank", "id")
    return (
        select_feeds(listings, feeds)
        .dropDuplicates()
        .withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= F.lit(n))
        .where(F.col("position") <= F.col("post_count"))
        .select("dt", "sub", "id", "rank", "position")
    )


def latest_fetch(listings: DataFrame, *carry: str) -> DataFrame:
    """One row per (dt, sub, id): the latest fetch, then the highest score.

    Exact repeats collapse here as well.  A hash aggregate with a map-side
    partial step replaces a sort-based window.
    """
    order = F.struct(
        F.col("fetched_at"),
        F.col("score"),
        (-F.col("rank")).alias("neg_rank"),
        F.col("title"),
        F.col("upvote_ratio"),
    )
    return (
        listings.groupBy("dt", "sub", "id", *carry)
        .agg(F.max_by(F.struct("title", "score", "upvote_ratio", "rank", "fetched_at"), order).alias("r"))
        .select("dt", "sub", "id", *carry, "r.*")
    )


def snapshot_rows(listings: DataFrame, feeds: DataFrame) -> DataFrame:
    """Kept listing rows before title rejection: latest fetch, then top-k."""
    n = top_count(feeds)
    w = Window.partitionBy("dt", "sub").orderBy("rank", "id")
    return (
        latest_fetch(select_feeds(listings, feeds), "post_count")
        .withColumn("_pos", F.row_number().over(w))
        .where(F.col("_pos") <= F.lit(n))
        .where(F.col("_pos") <= F.col("post_count"))
        .drop("_pos")
    )


def project_posts(kept: DataFrame) -> DataFrame:
    """The post snapshot columns with artist and track parsed from the title."""
    return kept.select(
        "dt",
        "sub",
        F.col("id").alias("post_id"),
        "title",
        F.col("sub").alias("subreddit"),
        "score",
        "upvote_ratio",
        titles.parsed_artist("title").alias("artist"),
        titles.parsed_track("title").alias("track"),
    )


def valid_title(title="title"):
    t = F.col(title)
    return t.isNotNull() & (t != F.lit(""))


def accepted_posts(kept: DataFrame) -> DataFrame:
    """The posts of kept listing rows that have a title."""
    return project_posts(kept.where(valid_title()))


def untitled_posts(kept: DataFrame) -> DataFrame:
    """Kept listing rows whose title is null or empty."""
    return kept.where(~valid_title())


def ingest_posts(listings: DataFrame, feeds: DataFrame) -> DataFrame:
    """The daily post snapshot; rows with a null or empty title are left out."""
    return accepted_posts(snapshot_rows(listings, feeds))


def rejected_posts(listings: DataFrame, feeds: DataFrame) -> DataFrame:
    """Kept rows whose title is null or empty: the snapshot's quarantine."""
    return untitled_posts(snapshot_rows(listings, feeds))


# Reference SQL (DuckDB) of the feed list with the top-level post count.
FEEDS_SQL = """
SELECT p.sub AS sub, p.playlist AS playlist, p.uri AS uri, post_count
FROM (SELECT post_count, unnest(playlists) AS p FROM feed_config)
WHERE p IS NOT NULL AND p.sub IS NOT NULL
"""

SELECT_FEEDS_SQL = f"""
SELECT l.id, l.sub, l.dt, l.rank, l.score, f.post_count
FROM listings l JOIN (SELECT DISTINCT sub, post_count FROM ({FEEDS_SQL})) f ON l.sub = f.sub
"""

TOP_POSTS_SQL = f"""
SELECT dt, sub, id, rank, position FROM (
  SELECT *, row_number() OVER (PARTITION BY dt, sub ORDER BY rank, id) AS position
  FROM (SELECT DISTINCT l.*, f.post_count FROM listings l
        JOIN (SELECT DISTINCT sub, post_count FROM ({FEEDS_SQL})) f ON l.sub = f.sub)
) WHERE position <= post_count
"""

# Kept listing rows before title rejection: latest fetch per post, then top-k.
KEPT_LISTINGS_SQL = f"""
SELECT * EXCLUDE (pos) FROM (
  SELECT *, row_number() OVER (PARTITION BY dt, sub ORDER BY rank, id) AS pos
  FROM (
    SELECT * EXCLUDE (rn) FROM (
      SELECT l.*, f.post_count,
             row_number() OVER (PARTITION BY l.dt, l.sub, l.id
                                ORDER BY l.fetched_at DESC, l.score DESC, l.rank ASC,
                                         l.title DESC NULLS LAST, l.upvote_ratio DESC NULLS LAST) AS rn
      FROM listings l JOIN (SELECT DISTINCT sub, post_count FROM ({FEEDS_SQL})) f ON l.sub = f.sub
    ) WHERE rn = 1
  )
) WHERE pos <= post_count
"""

INGEST_POSTS_SQL = (
    "WITH kept AS (" + KEPT_LISTINGS_SQL + "), parsed AS ("
    + titles.TITLE_RULES_SQL.format(source="(SELECT DISTINCT title FROM kept)")
    + ") SELECT k.dt, k.sub, k.id AS post_id, k.title, k.sub AS subreddit, k.score, k.upvote_ratio,"
    " p.artist, p.track FROM kept k JOIN parsed p ON k.title = p.title"
    " WHERE k.title IS NOT NULL AND k.title <> ''"
)
