"""Joins with a checked broadcast side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a dimension may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger side is
    returned unchanged and Spark plans a shuffle join (adaptive execution
    may still broadcast it if its runtime size turns out small).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal ``keys``, NULL matching NULL, keeping the left key columns.

    The right side's keys are renamed before the join, so a right side
    derived from the left (an aggregate joined back) resolves unambiguously.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_right_{k}")
    cond = None
    for k in keys:
        m = F.col(k).eqNullSafe(F.col(f"_right_{k}"))
        cond = m if cond is None else cond & m
    return left.join(renamed, cond, how).drop(*[f"_right_{k}" for k in keys])
