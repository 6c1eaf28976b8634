"""Catalogue responses shaped as envelopes: ``{"tracks": [...]}`` and ``{"audio_features": [...]}``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songtrail import schemas

TRACKS_ENVELOPE = T.StructType([T.StructField("tracks", T.ArrayType(schemas.TRACK_PAYLOAD))])
FEATURES_ENVELOPE = T.StructType([T.StructField("audio_features", T.ArrayType(schemas.FEATURE_PAYLOAD))])


def unwrap_tracks(docs: DataFrame, column: str = "value") -> DataFrame:
    """Track payloads from JSON envelope text; null elements vanish."""
    env = F.from_json(F.col(column), TRACKS_ENVELOPE)
    return docs.select(F.explode(env["tracks"]).alias("t")).where(F.col("t").isNotNull()).select("t.*")


def unwrap_features(docs: DataFrame, column: str = "value") -> DataFrame:
    """Feature payloads from JSON envelope text; null elements vanish."""
    env = F.from_json(F.col(column), FEATURES_ENVELOPE)
    return docs.select(F.explode(env["audio_features"]).alias("f")).where(F.col("f").isNotNull()).select("f.*")


def scan_catalog(spark: SparkSession, tracks_path: str, features_path: str) -> tuple[DataFrame, DataFrame]:
    """Read envelope documents (one JSON document per line) into the two tables."""
    tracks = unwrap_tracks(spark.read.text(tracks_path))
    features = unwrap_features(spark.read.text(features_path))
    return tracks, features


def envelope_kinds(track_docs: DataFrame, feature_docs: DataFrame) -> DataFrame:
    """(kind, id) of every non-null element of both envelope kinds."""
    t = unwrap_tracks(track_docs).select(F.lit("track").alias("kind"), "id")
    f = unwrap_features(feature_docs).select(F.lit("features").alias("kind"), "id")
    return t.unionByName(f)
