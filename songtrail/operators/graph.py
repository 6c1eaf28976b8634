"""Connected components of the artist collaboration graph.

Artists on one track are linked to the track's smallest artist id, which
keeps the edge list linear in the list lengths.  Labels then shrink by
min-propagation with pointer jumping until no label changes; each round
is cut from the lineage with a reliable checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def artist_edges(catalog: DataFrame) -> DataFrame:
    """Undirected links (a, b) with a the smallest artist id of a track."""
    tracks = catalog.dropDuplicates(["id"]).select(
        F.array_distinct(F.filter(F.transform("artists", lambda x: x["id"]), lambda x: x.isNotNull())).alias("ids")
    ).where(F.size("ids") > 0)
    hub = tracks.select(F.array_min("ids").alias("hub"), F.explode("ids").alias("v"))
    return hub.select(F.col("hub").alias("a"), F.col("v").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label): label is the smallest node id reachable from node."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.checkpoint()
    labels = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("label")).withColumnRenamed("a", "node")
    labels = labels.checkpoint()
    while True:
        # neighbours' labels
        spread = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy("a")
            .agg(F.min("label").alias("nl"))
            .withColumnRenamed("a", "node")
        )
        # pointer jumping: the label of my label
        jump = labels.alias("l").join(
            labels.select(F.col("node").alias("label"), F.col("label").alias("jl")), "label", "left"
        )
        new = (
            jump.join(spread, "node", "left")
            .select("node", F.least("label", F.coalesce("jl", "label"), F.coalesce("nl", "label")).alias("label"))
            .checkpoint()
        )
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    return labels


def artist_clusters(catalog: DataFrame) -> DataFrame:
    """Each artist's cluster (smallest reachable id) and the cluster's size."""
    labels = connected_components(artist_edges(catalog))
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("artist_id"), F.col("label").alias("cluster"), F.col("size").cast("bigint").alias("size")
    )
