"""Dropping exact repeated rows of wide tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators.materialize import stored

# Most hashes of repeated rows that are sent to every task.
REPEATED_MAX_HASHES = 1_000_000


def without_repeated_rows(df: DataFrame, max_hashes: int = REPEATED_MAX_HASHES) -> DataFrame:
    """One copy of each row of ``df``, NULL equal to NULL.

    A row whose 64-bit hash occurs once has no copy and stays where it is, so only
    hashes and rows that share one are shuffled; the latter are compared in full.
    With more than ``max_hashes`` shared hashes all rows are.  ``df`` is read three
    times and must give the same rows each time.
    """
    row_hash = F.xxhash64(*df.columns)
    shared = stored(df.groupBy(row_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash"), "repeated_rows")
    if shared.count() > max_hashes:
        return df.dropDuplicates()
    shared = F.broadcast(shared)
    same = row_hash == F.col("_hash")
    return df.join(shared, same, "left_anti").union(df.join(shared, same, "left_semi").dropDuplicates())
