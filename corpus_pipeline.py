"""Cleans a document table for training: five stages, each stored before the next.

Toxic documents go, one document of each near-duplicate group stays, documents
that hold benchmark items go, secrets are blotted out, and the sources are mixed
to their target weights.  Each stage takes (spark, docs, folder of input tables)
and returns the table it leaves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songtrail.llm import leakage, mixing, near_text, secret_scan, toxicity
from songtrail.llm.common import stored
from songtrail.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity lies below the rejection score; texts that are null or empty stay."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < toxicity.REJECT_AT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id, null last, of each group that shares four fifths of its five-word shingles.

    Texts without words are in no group and stay.  Where ids are missing,
    repeated or shared by different texts, a stored copy gives every row a
    number of its own; otherwise the documents are not written again.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        groups = near_text.near_duplicates(docs)
        dropped = stored(groups.where(~F.col("kept")).select(F.col("doc_id").alias("dropped_id")), "dropped")
        return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
    rows = stored(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "rows")
    groups = near_text.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc.doc_id"), "row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    firsts = stored(members.groupBy("component_id").agg(F.min_by("row", order).alias("row")).select("row"), "firsts")
    return rows.join(firsts, "row", "left_semi").select("doc.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return docs.where(F.size(leakage.leaks(F.col("text"), read_table(spark, sf_dir, "benchmark"))) == 0)


def blot_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their text replaced by a mark."""
    found = secret_scan.scan(docs.select(F.struct(*docs.columns).alias("doc"), "text"))
    clean = secret_scan.redacted(F.col("text"), F.col("spans"))
    values = {"text": clean, "n_chars": F.when(F.size("spans") > 0, F.length(clean).cast("bigint")).otherwise(F.col("doc.n_chars"))}
    return found.select(*(values.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it.

    The last column, ``mix`` or the next free name, numbers a document's copies
    from 1 in ``copy`` and holds what that was worked out from.
    """
    mixed = mixing.mix(docs)
    name = mixed.columns[-1]
    repeats = F.sequence(F.lit(1).cast("bigint"), F.col(name)["repeats"])
    copies = F.transform(repeats, lambda k: F.col(name).withField("copy", k))
    taken = mixed.where(F.col(name)["repeats"] > 0)
    return taken.select(*(F.col(f"`{c}`") for c in docs.columns), F.explode(copies).alias(name))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("secrets", blot_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
