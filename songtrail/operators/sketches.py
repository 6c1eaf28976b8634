"""Approximate reports that stay cheap over the whole history.

Distinct counts use HyperLogLog++ and quantiles Greenwald-Khanna summaries,
both merged from map-side partial aggregates.  Heavy hitters use Spark's
frequent-items summaries, so no task holds an exact count of every track.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Items that a heavy-hitter summary follows; an estimate is off by at most HEAVY_ERROR of all rows.
TRACKED_ITEMS = 50_000
HEAVY_ERROR = 0.0001
SUMMARIES = 64


def approx_distinct_artists(history: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    rows = history.where(F.col("is_found") & F.col("artist_id").isNotNull())
    return (
        rows.withColumn("month", F.trunc("_meta_dt", "month").cast("date"))
        .groupBy("subreddit", "month")
        .agg(F.approx_count_distinct("artist_id", rsd).cast("double").alias("artists_est"))
    )


def approx_score_quantiles(posts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("score", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return posts.groupBy("sub").agg(F.count("*").alias("n"), q.alias("q")).select(
        "sub", "n", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90")
    )


def approx_top_tracks(history: DataFrame, share: float = 0.001) -> DataFrame:
    """Tracks that hold more than ``share`` of all found rows, with an estimate of their rows.

    Partitions are summarised in ``SUMMARIES`` groups before the last merge, so
    no single task has to merge the summary of every partition.
    """
    rows = history.where(F.col("is_found")).select("track_id", (F.spark_partition_id() % SUMMARIES).alias("part"))
    parts = rows.groupBy("part").agg(
        F.expr(f"approx_top_k_accumulate(track_id, {TRACKED_ITEMS})").alias("summary"), F.count("*").alias("n")
    )
    most = int(2 / share)
    # grouped by a constant, as summaries of no rows at all can't be merged
    merged = parts.withColumn("all", F.lit(True)).groupBy("all").agg(
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(summary, {TRACKED_ITEMS}), {most})").alias("top"),
        F.sum("n").alias("total"),
    )
    tracks = merged.select("total", F.explode("top").alias("t"))
    return tracks.where(F.col("t.count") >= (share - HEAVY_ERROR) * F.col("total")).select(
        F.col("t.item").alias("track_id"), F.col("t.count").cast("double").alias("rows_est")
    )
