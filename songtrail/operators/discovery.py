"""New music to listen to: by shared taste, by who shares it first, and by sound."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songtrail import schemas
from songtrail.operators import catalog as cat
from songtrail.operators import reports
from songtrail.session import shared_root

TOP = 10

# --- by shared taste -----------------------------------------------------------------


def recommend_tracks(history: DataFrame, top: int = TOP) -> DataFrame:
    """For each community the ``top`` tracks it never shared, by the similarity of those that did.

    A track's score is the sum of the Jaccard similarities between the community
    and all others that shared it.  Tracks shared by the same communities have the
    same scores, so scores are worked out once for each such set of communities,
    and of its tracks only the first ``top`` can matter.
    """
    pairs = reports.community_overlap(history).select("sub_a", "sub_b", "jaccard")
    both = pairs.unionByName(pairs.select(F.col("sub_b").alias("sub_a"), F.col("sub_a").alias("sub_b"), "jaccard"))
    sharers = reports.found(history).groupBy("track_id").agg(F.array_sort(F.collect_set("subreddit")).alias("subs"))
    first = Window.partitionBy("subs").orderBy("track_id")
    tracks = sharers.withColumn("place", F.row_number().over(first)).where(F.col("place") <= top).drop("place")
    scores = (
        sharers.select("subs")
        .distinct()
        .select("subs", F.explode("subs").alias("sub_b"))
        .join(both, "sub_b")
        .where(~F.array_contains("subs", F.col("sub_a")))
        .groupBy("subs", F.col("sub_a").alias("subreddit"))
        .agg(F.round(F.sum("jaccard"), 9).alias("score"))
        .where("score > 0")
    )
    best = Window.partitionBy("subreddit").orderBy(F.desc("score"), "track_id")
    chosen = scores.join(tracks, "subs").withColumn("position", F.row_number().over(best)).where(F.col("position") <= top)
    names = reports.found(history).groupBy("track_id").agg(F.any_value("track_name").alias("track_name"), F.any_value("artist_name").alias("artist_name"))
    return chosen.join(names, "track_id").select("subreddit", "position", "track_id", "track_name", "artist_name", "score")


# --- by who shares first ---------------------------------------------------------------


def tastemakers(history: DataFrame, details: DataFrame) -> DataFrame:
    """How many tracks each author shared first, and how many other authors followed.

    Authors who were first with a single track that others picked up have exactly
    that track's followers, so these are counted once per track; only the
    others' followers are gathered over their tracks.
    """
    shared_root(history.sparkSession)
    known = details.where(F.col("author").isNotNull()).select(
        F.col("id").alias("post_id"), F.col("dt").alias("_meta_dt"), F.col("sub").alias("subreddit"), "author"
    )
    posts = reports.found(history).select("post_id", "_meta_dt", "subreddit", "track_id")
    shared = posts.join(known, ["post_id", "_meta_dt", "subreddit"]).groupBy("author", "track_id").agg(F.min("_meta_dt").alias("day"))
    shared = shared.checkpoint()
    tracks = shared.groupBy("track_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    shares = shared.join(tracks, "track_id")
    is_first = F.col("day") == F.col("first")
    led = is_first & (F.col("last") > F.col("first"))
    authors = shares.groupBy("author").agg(
        F.count("*").alias("tracks"),
        F.count_if(is_first).alias("first_shared"),
        F.count_if(led).alias("picked_up"),
        F.max(F.when(led, F.col("track_id"))).alias("track"),
    )
    one = F.col("picked_up") == 1
    leader = F.struct(one.alias("one"), F.when(one, F.col("track")).otherwise(F.col("author")).alias("name"))
    authors = authors.withColumn("leader", leader)
    leaders = shares.where(led).select("author", "track_id").join(authors.select("author", "leader"), "author")
    followers = shares.where(~is_first).select("track_id", F.col("author").alias("follower"))
    counts = (
        leaders.select("leader", "track_id")
        .distinct()
        .join(followers, "track_id")
        .groupBy("leader")
        .agg(F.count_distinct("follower").alias("followers"))
    )
    return authors.join(counts, "leader", "left").select(
        "author", "tracks", "first_shared", "picked_up", F.coalesce("followers", F.lit(0)).cast("bigint").alias("followers")
    )


# --- by sound ------------------------------------------------------------------------

CELL = 2_000  # candidates in a cell of the index, about
CENTRES = 16_384  # most cells
PROBES = 24  # cells next to a track that are searched
BLOCK = 20_000  # most candidates or tracks that one group of a task takes


def scaled_sounds(catalog: DataFrame, features: DataFrame) -> DataFrame:
    """(track_id, sound) of all catalogue tracks with nine finite measures, each scaled to mean 0 and deviation 1.

    A measure that is the same for all tracks is left out.
    """
    finite = [F.col(m).isNotNull() & ~F.isnan(m) & (F.abs(m) < float("inf")) for m in schemas.MEASURES]
    ids = catalog.select(F.col("id").alias("track_id")).distinct()
    known = cat.distinct_features(features).withColumnRenamed("id", "track_id").join(ids, "track_id", "left_semi")
    for condition in finite:
        known = known.where(condition)
    spread = known.agg(*(F.avg(m).alias(f"{m}_mean") for m in schemas.MEASURES), *(F.stddev_pop(m).alias(f"{m}_dev") for m in schemas.MEASURES)).first()
    used = [m for m in schemas.MEASURES if spread[f"{m}_dev"]]
    sound = F.array(*((F.col(m) - spread[f"{m}_mean"]) / spread[f"{m}_dev"] for m in used)).cast("array<double>")
    return known.select("track_id", sound.alias("sound"))


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``x`` from all rows of ``y``, one measure at a time and so exact."""
    total = np.zeros((len(x), len(y)))
    for a, b in zip(x.T, y.T, strict=True):
        total += (a[:, None] - b[None, :]) ** 2
    return total


def _matrix(sounds: pd.Series) -> np.ndarray:
    return np.array(sounds.tolist(), dtype=np.float64).reshape(len(sounds), -1)


def _nearest_cells(centres: np.ndarray, probes: int):
    """Adds ``cells``: the ``probes`` cells whose centres are next to a sound, in any order.

    A sound's own length is the same for all centres, so it is left out of the distances.
    """
    lengths = (centres**2).sum(axis=1)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                far = lengths - 2 * _matrix(part.sound) @ centres.T
                near = np.argpartition(far, min(probes, len(centres)) - 1, axis=1)[:, :probes]
                yield part.assign(cells=list(near.astype(np.int32)))

    return assign


def _search(top: int):
    """The ``top`` nearest candidates of each asking track within a block of a cell."""

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"track_id": [], "similar_id": [], "distance": []})]
        if len(held):
            ids, place = held.track_id.to_numpy(), _matrix(held.sound)
            for start in range(0, len(asked), 500):
                part = asked.iloc[start : start + 500]
                squares = _squares(_matrix(part.sound), place)
                last = np.partition(squares, min(top, len(ids)) - 1, axis=1)[:, min(top, len(ids)) - 1]
                row, column = np.nonzero(squares <= last[:, None])
                near = pd.DataFrame({"track_id": part.track_id.to_numpy()[row], "similar_id": ids[column], "distance": np.sqrt(squares[row, column])})
                found.append(near.sort_values(["track_id", "distance", "similar_id"]).groupby("track_id").head(top))
        return pd.concat(found)

    return search


def similar_tracks(shared: DataFrame, catalog: DataFrame, features: DataFrame, top: int = TOP) -> DataFrame:
    """For each shared track the ``top`` catalogue tracks that nobody shared and that sound most like it.

    ``shared`` holds the ids as ``track_id``.  The candidates are dealt to cells
    around centres drawn from among them.  A track searches the cells next to it,
    and all cells if those hold too few; its distances are exact.  Up to
    ``PROBES`` cells, thus some ``PROBES * CELL`` candidates, the search is
    exhaustive.  Crowded cells are split into blocks.
    """
    sounds = scaled_sounds(catalog, features)
    shared = shared.select("track_id").distinct()
    candidates, asking = sounds.join(shared, "track_id", "left_anti"), sounds.join(shared, "track_id", "left_semi")
    size = candidates.count()
    cells = min(CENTRES, -(-size // CELL))
    schema = "track_id string, similar_id string, position int, distance double"
    if not size:
        return shared.sparkSession.createDataFrame([], schema)
    drawn = candidates.orderBy(F.xxhash64("track_id"), "track_id").limit(cells)
    centres = _matrix(drawn.toPandas().sound)
    block = lambda parts: F.pmod(F.xxhash64("track_id", F.lit(1)), F.col(parts)).cast("int")
    with_cells = "track_id string, sound array<double>, cells array<int>"
    held = candidates.mapInPandas(_nearest_cells(centres, 1), with_cells).select("track_id", "sound", F.get("cells", F.lit(0)).alias("cell"))

    def nearest(tracks: DataFrame, probes: int) -> DataFrame:
        asked = tracks.mapInPandas(_nearest_cells(centres, probes), with_cells).select("track_id", "sound", F.explode("cells").alias("cell"))
        parts = lambda rows, name: rows.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
        grid = F.broadcast(parts(held, "held_parts").join(parts(asked, "asked_parts"), "cell"))
        every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
        left = asked.join(grid, "cell").withColumns({"part": every("held_parts"), "slice": block("asked_parts")})
        right = held.join(grid, "cell").withColumns({"slice": every("asked_parts"), "part": block("held_parts")})
        keys = ["cell", "part", "slice"]
        near = left.select(*keys, "track_id", "sound").groupBy(*keys).cogroup(right.select(*keys, "track_id", "sound").groupBy(*keys))
        near = near.applyInPandas(_search(top), "track_id string, similar_id string, distance double")
        order = Window.partitionBy("track_id").orderBy("distance", "similar_id")
        return near.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top).select("track_id", "similar_id", "position", "distance")

    found = nearest(asking, PROBES)
    if cells <= PROBES:
        return found
    full = found.where(F.col("position") == min(top, size)).select("track_id")
    return found.join(full, "track_id", "left_semi").unionByName(nearest(asking.join(full, "track_id", "left_anti"), cells))
