"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast by hand.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``limit`` rows.

    The check reads at most ``limit + 1`` rows; larger sides are left to the
    adaptive planner, which picks a shuffled join.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def scalar(df: DataFrame, column: str):
    """The single value of a one-row aggregate."""
    row = df.select(column).first()
    return None if row is None else row[0]
