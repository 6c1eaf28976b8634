"""Exact copies of texts by an extendible-hash index on shared files.

A text's key is a hash of its normalised form.  The index directory starts as
one bucket and doubles as long as a bucket holds more keys than it should, so
every bucket covers one range of keys.  Texts whose key no other text has need
no further look.  The others go, collapsed where they already lie together, to
the task that owns their bucket; there, texts with one key form a chain in which
only equal bytes count as equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songtrail.llm.common import stored
from songtrail.operators.util import broadcast_if_small
from songtrail.sources.tables import read_table

DEPTH = 16  # most doublings of the directory, which thus has at most 65,536 slots
CAPACITY = 10_000  # keys that a bucket may hold before it is split
BROADCAST = 2_000_000  # shared keys, at 16 bytes each, that are broadcast; more are shuffled
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column | str) -> Column:
    """The text with A-Z in lower case and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def directory(keys: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """First slot of each slot's bucket, given the number of keys in each of the 2 ** k slots.

    All slots begin in one bucket.  Each doubling halves the buckets that hold
    more than ``capacity`` keys, until none does or a bucket is a single slot.
    """
    slots = np.arange(len(keys))
    first, width = np.zeros(len(keys), dtype=np.int64), len(keys)
    while width > 1:
        held = np.bincount(first, keys, len(keys))[first]
        overfull = held > capacity
        if not overfull.any():
            break
        width //= 2
        first[overfull] = slots[overfull] // width * width
    return first


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal texts of a batch as one record with the largest id and the number of rows."""
    names = ["bucket", "key", "text_sha256", "text"]
    for batch in batches:
        found = pa.Table.from_batches([batch]).group_by(names).aggregate([("doc_id", "max"), ("rows", "sum")])
        yield from found.select([*names, "doc_id_max", "rows_sum"]).rename_columns([*names, "doc_id", "rows"]).to_batches()


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of equal texts in the buckets of a task, whose records come sorted by key."""
    schema = pa.schema([("key", pa.int64()), ("text_sha256", pa.string()), ("keep_id", pa.int64()), ("group_size", pa.int64())])
    done: list[tuple] = []
    chain: list[list] = []
    last = None
    for batch in batches:
        for key, digest, text, doc_id, rows in zip(*(batch.column(c).to_pylist() for c in ("key", "text_sha256", "text", "doc_id", "rows")), strict=True):
            if key != last:
                done += [(last, *link[1:]) for link in chain]
                chain, last = [], key
            link = next((link for link in chain if link[0] == text), None)
            if link is None:
                chain.append([text, digest, doc_id, rows])
            else:
                link[2] = doc_id if link[2] is None else max(link[2], link[2] if doc_id is None else doc_id)
                link[3] += rows
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in done], schema=schema)
        done = []
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (last, *link[1:]), strict=True)) for link in chain], schema=schema)


def exact_copies(docs: DataFrame) -> DataFrame:
    """Group of each row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical but for the case of A-Z; null and
    empty texts are equal.  The largest doc_id of a group stays.  Rows that share
    that id all stay, and a group without any id keeps all its rows, with a null
    keep_id.  Needs doc_id and text; other columns are ignored.
    """
    text = normalised("text")
    hashed = docs.select("doc_id", text.alias("text")).withColumn("text_sha256", F.sha2("text", 256))
    hashed = hashed.withColumn("key", F.xxhash64("text"))
    rows = stored(hashed.select("doc_id", "key", "text_sha256"), "text-keys")
    slot = F.shiftrightunsigned("key", 64 - DEPTH).cast("int").alias("slot")
    keys = stored(rows.groupBy("key").agg((F.count("*") > 1).alias("shared")), "distinct-keys")
    counts = np.zeros(1 << DEPTH, dtype=np.int64)
    for row in keys.groupBy(slot).count().collect():
        counts[row["slot"]] = row["count"]
    buckets = docs.sparkSession.createDataFrame(
        pa.table({"slot": pa.array(range(1 << DEPTH), pa.int32()), "bucket": pa.array(directory(counts), pa.int32())})
    )
    shared = keys.where("shared").select("key", slot).join(F.broadcast(buckets), "slot").select("key", "bucket")
    shared = broadcast_if_small(stored(shared, "shared-keys"), BROADCAST)
    record = "bucket int, key bigint, text_sha256 string, text string, doc_id bigint, rows bigint"
    members = hashed.join(shared, "key").select("bucket", "key", "text_sha256", "text", "doc_id", F.lit(1).cast("bigint").alias("rows"))
    records = members.mapInArrow(_collapse, record)
    owned = records.repartition("bucket").sortWithinPartitions("key")
    groups = stored(owned.mapInArrow(_own, "key bigint, text_sha256 string, keep_id bigint, group_size bigint"), "copy-index")
    alone = F.col("group_size").isNull()
    keep = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(groups, ["key", "text_sha256"], "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def copies_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are exact copies of one another, and which of them stays."""
    return exact_copies(read_table(spark, root, "documents"))
