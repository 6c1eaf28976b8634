"""Connected components of a stored link table, by alternating star contractions.

Each round links every vertex straight to the smallest vertex it can see, so
the rounds grow with the logarithm of a component's length, not its size.
Links stay in Spark.  What a vertex is linked to is stored before it is joined
with the links, so that the join is a broadcast where that is small and can
split the links of a hub where it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songtrail.llm.common import stored


def _settled(links: DataFrame) -> bool:
    """Whether every vertex is either a root or has one link, straight to its root."""
    ends = links.select(F.col("a").alias("vertex"), F.lit(1).alias("up")).unionByName(links.select(F.col("b").alias("vertex"), F.lit(0).alias("up")))
    seen = ends.groupBy("vertex").agg(F.sum("up").alias("ups"), F.min("up").alias("root"))
    return seen.where("ups > 1 or (ups = 1 and root = 0)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked vertex; component is the smallest id reachable.

    ``links`` has the ids ``a`` and ``b``.  Vertices without a link to another
    one do not come back, nor do links with a null end.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    while not _settled(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least")
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("least"))
        moved = large.join(lower, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(moved.unionByName(lower.select("a", F.col("least").alias("b"))).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
