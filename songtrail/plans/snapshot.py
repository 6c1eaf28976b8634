"""The whole chain as one plan: listings to post snapshot to history.

``snapshot_history`` computes, without writing anything, the history that
running the daily chain for every listed day gives.  It is the input of the
reports; ``daily.run_daily`` is the job that also lands files and stores it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from songtrail.operators import catalog as cat
from songtrail.operators import feeds as fd
from songtrail.operators import history as hist
from songtrail.session import new_work_dir
from songtrail.sources.feeds import expand_feeds


@dataclass
class Snapshot:
    posts: DataFrame
    enriched: DataFrame
    stage: DataFrame
    failed: DataFrame
    history: DataFrame

    @property
    def post_tracks(self) -> DataFrame:
        return self.enriched.select(*cat.ENRICH_COLUMNS)


def snapshot(
    listings: DataFrame,
    config: DataFrame,
    catalog: DataFrame,
    features: DataFrame,
    work_dir: str | None = None,
) -> Snapshot:
    """Snapshot, enrichment, validation and history of every listed day.

    The enriched snapshot is stored once under ``work_dir`` (a fresh folder
    under the shared checkpoint folder by default): validation and the
    history both read it, and its lineage is cut there.
    """
    spark = listings.sparkSession
    feeds = expand_feeds(config)
    posts = fd.ingest_posts(listings, feeds)
    enriched = cat.enrich_posts(posts, catalog, features)
    path = f"{work_dir or new_work_dir(spark, 'snapshot')}/enriched"
    enriched.write.mode("overwrite").parquet(path)
    enriched = spark.read.parquet(path)
    stage = hist.stage_columns(enriched)
    failed = hist.failed_days(stage)
    history = hist.range_load(hist.good_stage(stage, failed))
    return Snapshot(enriched.select(*POST_COLUMNS), enriched, stage, failed, history)


POST_COLUMNS = ["dt", "sub", "post_id", "title", "subreddit", "score", "upvote_ratio", "artist", "track"]


def snapshot_history(listings: DataFrame, config: DataFrame, catalog: DataFrame, features: DataFrame) -> DataFrame:
    """The post history after the daily chain ran for every listed day."""
    return snapshot(listings, config, catalog, features).history


# Reference SQL (DuckDB) of the history the daily chain gives over all listed days.
SNAPSHOT_HISTORY_SQL = (
    "WITH posts AS (" + fd.INGEST_POSTS_SQL + "), enriched AS (" + cat.ENRICHED_POSTS_SQL + "),"
    " stage AS (" + hist.STAGE_FROM_ENRICHED_SQL + "),"
    " bad_days AS (SELECT CAST(NULL AS DATE) AS _meta_dt WHERE false) "
    + hist.RANGE_LOAD_SQL
)
