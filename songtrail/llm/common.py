"""What the corpus operators share: word rule, labelled samples, batch helpers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songtrail.session import new_work_dir

# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def held_out(doc_id: Column | str) -> Column:
    """True for the third of all documents that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 3 == 1


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int, each: bool = False) -> DataFrame:
    """(doc_id, text, label): about ``limit`` labelled rows outside the held-out third, or that many of each label.

    Rows are chosen by a hash of their id, so every run picks the same ones.
    Null labels and null ids are left out and repeated labels count once.  The
    chosen ids number about ``limit`` whatever the size of the tables, which
    bounds the broadcast; ``docs`` is scanned once and never shuffled.
    """
    known = (
        labels.where(F.col(label).isNotNull() & ~held_out("doc_id"))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    place = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 20))
    if each:
        sizes = known.groupBy("label").agg(F.count("*").alias("n"))
        chosen = known.join(sizes, "label").where(place * F.col("n") < F.lit(limit << 20)).drop("n")
    else:
        chosen = known.where(place < int(min(1.0, limit / max(1, known.count())) * (1 << 20)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as keep it apart from the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(texts: pd.Series, most: int = 16 << 20) -> Iterator[pd.Series]:
    """Cut a batch of texts into runs of about ``most`` characters, whole texts each."""
    if len(texts):
        ends = texts.str.len().fillna(0).to_numpy(dtype="int64").cumsum()
        for _, part in texts.groupby(ends // most, sort=True):
            yield part


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * np.asarray(x))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet in the cluster's shared folder and read back.

    Cuts the lineage, survives lost executors, and gives the planner true sizes,
    so that it broadcasts the result only where it is small.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def runs(batches: Iterator[pd.DataFrame], *keys: str) -> Iterator[pd.DataFrame]:
    """Whole groups of rows with equal keys from a partition that is sorted by them.

    Cheaper than one call per group where there are very many small ones; only
    the group at a batch's end is held over.
    """
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if not len(batch):
            continue
        new = np.zeros(len(batch), dtype=bool)
        for key in keys:
            values = batch[key].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        starts = np.concatenate([[0], np.flatnonzero(new)])
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            yield batch.iloc[start:end]
        rest = batch.iloc[starts[-1] :].reset_index(drop=True)
    if rest is not None:
        yield rest
