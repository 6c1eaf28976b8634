"""The feed configuration: one document with a post count and feed entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songtrail import schemas


def scan_config(spark: SparkSession, path: str) -> DataFrame:
    """Read the configuration, a multi-line JSON document or a Parquet table."""
    if path.rstrip("/").endswith(".json"):
        return spark.read.schema(schemas.FEED_CONFIG).option("multiLine", True).json(path)
    return spark.read.parquet(path)


def expand_feeds(config: DataFrame) -> DataFrame:
    """One row per configured feed; the top-level post count always wins."""
    return (
        config.select(F.col("post_count").alias("_top"), F.explode("playlists").alias("f"))
        .where(F.col("f").isNotNull() & F.col("f.sub").isNotNull())
        .select(
            F.col("f.sub").alias("sub"),
            F.col("f.playlist").alias("playlist"),
            F.col("f.uri").alias("uri"),
            F.col("_top").alias("post_count"),
        )
    )
