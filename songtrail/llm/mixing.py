"""Mixing sources to target weights by capped water-filling, in DataFrame operations only.

Every source asks for its weight's share of the mix.  Sources that would need
more than the allowed number of epochs are clamped there, and what they leave
is shared among the others by weight until no source is above its limit.  Each
source then repeats all its documents a whole number of times and a seeded part
of them once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songtrail.llm.common import WORD, free_name, stored
from songtrail.sources.tables import read_table

SHARE = 1.5
EPOCHS = 2.0
# Weights of the sources in code-point order, repeating.
PATTERN = (5.0, 2.0, 1.0)
BUCKETS = 4096
ORDERS = 8


def words(text: str = "text") -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def pattern_weights(sources: DataFrame) -> DataFrame:
    """Adds ``weight`` to a table of one row per source: 5, 2, 1 and so on, null last."""
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(PATTERN)
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, PATTERN)), place + 1))


def fill(sources: DataFrame, share: float = SHARE, epochs: float = EPOCHS) -> DataFrame:
    """Adds ``target`` to (source, size, weight).

    ``level`` is the amount per unit of weight.  Each round clamps the sources
    whose limit lies below it and raises it for the rest; clamped sources never
    come free again, so the rounds end.  Sources of no weight or size get 0.
    """
    limit, weight = F.col("size") * epochs, F.col("weight")
    total = (sources.agg(F.sum("size")).first()[0] or 0) * share
    level, clamped = 0.0, -1
    while True:
        full = limit <= level * weight
        row = sources.agg(
            F.sum(F.when(full, limit).otherwise(0.0)).alias("held"),
            F.sum(F.when(full, 0.0).otherwise(weight)).alias("free"),
            F.count(F.when(full, 1)).alias("clamped"),
        ).first()
        if row.clamped == clamped or not row.free:
            break
        clamped, level = row.clamped, max(level, (total - row.held) / row.free)
    return sources.withColumn("target", F.least(limit, level * weight))


def _place(order: Column) -> Column:
    """A document's place, 0 to 2**62 - 1, in one of the seeded orders."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", order), 2)


def extra_cuts(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds to each source the order and the last place in it that get one more repetition.

    A histogram of places finds the bucket in which the wanted number of words
    is reached; only the documents of that bucket are then ordered, so a source
    that holds much of the corpus is never sorted in one task.  Of several
    seeded orders the one that comes closest is kept.
    """
    wanted = sources.select("source", (F.col("target") - F.floor(F.col("target") / F.greatest("size", F.lit(1))) * F.col("size")).alias("want"))
    wide = 62 - (BUCKETS.bit_length() - 1)
    placed = (
        sizes.where("size > 0")
        .select("source", "doc_id", "size", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("order"))
        .withColumn("place", _place(F.col("order")))
        .withColumn("bucket", F.shiftright("place", wide))
    )
    through = Window.partitionBy("source", "order").orderBy("bucket")
    edge = (
        placed.groupBy("source", "order", "bucket")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(through) - F.col("words"))
        .alias("b")
        .join(wanted.alias("w"), F.col("b.source").eqNullSafe(F.col("w.source")))
        .where("before <= want and want < before + words")
        .select("b.source", "order", "bucket", "before", "want")
    )
    edge = stored(edge, "mix-edges")
    inside = (
        placed.alias("p")
        .join(
            edge.alias("e"),
            F.col("p.source").eqNullSafe(F.col("e.source")) & (F.col("p.order") == F.col("e.order")) & (F.col("p.bucket") == F.col("e.bucket")),
        )
        .select("p.source", "p.order", "place", "size", "before", "want")
    )
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("source", "order").orderBy("place"))
    options = inside.select("source", "order", "place", F.abs(upto - F.col("want")).alias("miss")).unionByName(
        edge.select("source", "order", (F.shiftleft(F.col("bucket"), wide) - 1).alias("place"), (F.col("want") - F.col("before")).alias("miss"))
    )
    best = options.groupBy("source").agg(F.min_by(F.struct("order", "place"), F.struct("miss", "order", "place")).alias("cut"))
    return (
        sources.alias("s")
        .join(best.alias("c"), F.col("s.source").eqNullSafe(F.col("c.source")), "left")
        .select("s.*", F.coalesce("c.cut.order", F.lit(0)).alias("order"), F.coalesce("c.cut.place", F.lit(-1)).alias("cut"))
    )


def plan_mix(docs: DataFrame, share: float = SHARE, epochs: float = EPOCHS) -> DataFrame:
    """One row per source: size, weight, target, and which documents get how many repetitions."""
    sizes = stored(docs.select("doc_id", "source", words().alias("size")), "mix-sizes")
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("size")), "mix-sources")
    return stored(extra_cuts(sizes, stored(fill(pattern_weights(totals), share, epochs), "mix-targets")), "mix-plan")


def mix(docs: DataFrame, share: float = SHARE, epochs: float = EPOCHS) -> DataFrame:
    """Every document with, as its last column, struct ``mix``: size, source_size, target, repeats.

    Needs doc_id, source and text.  Where the documents have a column of that
    name, the struct is called ``mix_``, and so on.  Null sources form one source of their own, texts without words have size 0, and
    rows that share an id get the same number of repetitions.
    """
    plan = plan_mix(docs, share, epochs)
    name = free_name(docs, "mix")
    chosen = F.struct(*(F.col(c).alias(f"_{c}") for c in ("source", "size", "target", "order", "cut"))).alias(name)
    joined = docs.join(plan.select(chosen), docs["source"].eqNullSafe(F.col(f"{name}._source")))
    got = lambda field: F.col(f"{name}._{field}")
    whole = F.floor(got("target") / F.greatest(got("size"), F.lit(1)))
    repeats = whole + (_place(got("order")) <= got("cut")).cast("bigint")
    found = F.struct(words().alias("size"), got("size").alias("source_size"), got("target").alias("target"), repeats.alias("repeats"))
    return joined.withColumn(name, found)


def mix_documents(spark, root: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from each document."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return mix(docs).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.repeats")).alias("taken")
    )
