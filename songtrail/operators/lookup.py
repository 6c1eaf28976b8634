"""Batched resolution of track ids, at most 50 ids per request.

Ids are dealt into requests inside each partition, so the number of
partitions bounds the number of concurrent requests and no id is sent twice.
``batched_lookup`` calls a caller-supplied ``fetch`` per request, for a
catalogue that is a remote service; ``request_plan`` exposes the grouping so
a catalogue stored as a table can be joined instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_SIZE = 50


def request_plan(ids: DataFrame, batch_size: int = BATCH_SIZE, id_col: str = "track_id") -> DataFrame:
    """(id, request) pairs: distinct ids dealt into requests of at most ``batch_size``."""
    distinct = ids.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()
    # the generated id holds the partition above bit 33 and the row's place in it below
    numbered = distinct.withColumn("_n", F.monotonically_increasing_id())
    place = F.floor(F.col("_n").bitwiseAND((1 << 33) - 1) / batch_size)
    request = F.concat_ws("-", F.shiftright("_n", 33).cast("string"), place.cast("string"))
    return numbered.select(F.col("id").alias(id_col), request.alias("request"))


def batched_lookup(
    ids: DataFrame,
    fetch: Callable[[list[str]], pd.DataFrame],
    schema: T.StructType | str,
    batch_size: int = BATCH_SIZE,
    id_col: str = "track_id",
) -> DataFrame:
    """Resolve distinct ids through ``fetch``, one call per request of at most ``batch_size``.

    ``fetch`` receives a list of ids and returns a pandas frame in ``schema``;
    results of all calls are concatenated.
    """
    distinct = ids.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[str] = []
        for pdf in batches:
            pending.extend(pdf["id"].tolist())
            while len(pending) >= batch_size:
                chunk, pending = pending[:batch_size], pending[batch_size:]
                yield fetch(chunk)
        if pending:
            yield fetch(pending)

    return distinct.mapInPandas(run, schema)
