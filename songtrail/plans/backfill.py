"""Repair of landed posts that never got a track row.

A lookup that failed leaves a day's posts without their track file, and the
history then holds them as not found for good.  The repair enriches just these
posts, brings their days in the history up to date and lands the missing rows as
further files, next to those already there.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songtrail.operators import catalog as cat
from songtrail.operators import history as hist
from songtrail.plans.load import LoadReport, upsert_stage
from songtrail.sources import raw_zone

KEY = ["dt", "sub", "post_id"]


@dataclass
class Backfill:
    """The track rows that were missing, and what loading their days did; no report if none were."""

    landed: DataFrame
    report: LoadReport | None


def missing_tracks(posts: DataFrame, tracks: DataFrame, catalog: DataFrame, features: DataFrame) -> DataFrame:
    """Track rows, found or not, of the landed posts that no landed track row names.

    Both inputs are typed rows with ``_bad``.  A track row that breaks the load
    still counts as landed: it has to be mended, not doubled.
    """
    without = raw_zone.good_rows(posts, "posts").join(tracks.select(*KEY), KEY, "left_anti")
    return cat.enrich_tracks(without.dropDuplicates(KEY), catalog, features)


def backfill_tracks(
    spark: SparkSession,
    posts: DataFrame,
    tracks: DataFrame,
    catalog: DataFrame,
    features: DataFrame,
    tracks_root: str,
    master_path: str,
    work_dir: str,
) -> Backfill:
    """Complete the track rows of all landed posts, in the history first and then below ``tracks_root``.

    ``posts`` and ``tracks`` are all landed rows as ``raw_zone.parse_lines`` or
    ``raw_zone.read_raw_tsv`` give them.  A run that stops before the files are
    landed finds the same rows again and loads them once more, which changes
    nothing; a finished one leaves none to find.  Days that fail their checks
    are reported and left alone.
    """
    # every step below reads the landed rows again: parse them once
    posts, tracks = posts.persist(), tracks.persist()
    path = f"{work_dir.rstrip('/')}/backfill-{uuid.uuid4().hex[:10]}"
    missing_tracks(posts, tracks, catalog, features).write.parquet(path)
    missing = spark.read.parquet(path)
    if missing.isEmpty():
        posts.unpersist()
        tracks.unpersist()
        return Backfill(missing, None)
    days = missing.select("dt").distinct()
    of_days = lambda rows: rows.join(F.broadcast(days), "dt", "left_semi")
    complete = raw_zone.good_rows(of_days(tracks), "tracks").unionByName(missing)
    stage = hist.stage_records(raw_zone.good_rows(of_days(posts), "posts"), complete)
    bad = raw_zone.bad_lines(of_days(posts)).select("dt").unionByName(raw_zone.bad_lines(of_days(tracks)).select("dt")).distinct()
    bad = bad.select(F.col("dt").alias("_meta_dt"), F.array(F.lit("bad_line")).alias("reasons"))
    report = upsert_stage(spark, master_path, stage, work_dir, extra_failed=bad)
    posts.unpersist()
    tracks.unpersist()
    raw_zone.write_raw_tsv(missing, tracks_root, "tracks", add=True)
    return Backfill(missing, report)
