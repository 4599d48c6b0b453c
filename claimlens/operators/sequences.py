"""Ordered sequences per group (a patient's visits in time order) without
sorting a whole group in one task.

Rows get global positions in (group, order) order from a range-partitioned
sort, so a patient holding a tenth of all visits is spread over many tasks.
The previous row of a group is found by an equi-join on position - 1, which
is evenly distributed, and running counts within a group come from global
running sums minus the group's value before its first row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.operators.joins import join_on_keys
from claimlens.operators.ranking import global_row_number, global_running_sum


def positioned(df: DataFrame, group_cols: list[str], order_cols: list[Column]) -> DataFrame:
    """``df`` with ``_pos`` (global 1..n in group, order) and ``_first`` (the
    position of the group's first row)."""
    numbered = global_row_number(df, [F.asc_nulls_first(c) for c in group_cols] + list(order_cols), "_pos")
    starts = numbered.groupBy(*group_cols).agg(F.min("_pos").alias("_first"))
    return join_on_keys(numbered, starts, list(group_cols))


def with_previous(rows: DataFrame, cols: list[str], prefix: str = "prev_") -> DataFrame:
    """Add the previous row's ``cols`` within the same group (NULL on a
    group's first row) and ``_is_first``."""
    prev = rows.select((F.col("_pos") + 1).alias("_pos"), *[F.col(c).alias(prefix + c) for c in cols])
    joined = rows.join(prev, "_pos", "left")
    first = F.col("_pos") == F.col("_first")
    out = joined.withColumn("_is_first", first)
    for c in cols:
        out = out.withColumn(prefix + c, F.when(~first, F.col(prefix + c)))
    return out


def running_count_in_group(rows: DataFrame, flag_col: str, name: str) -> DataFrame:
    """``name`` = number of rows with ``flag_col`` = 1 from the group's first
    row up to this row, in position order."""
    summed = global_running_sum(rows, [F.asc("_pos")], flag_col, rank_name="_rank2", sum_name="_cum")
    summed = summed.withColumn("_cum", F.col("_cum").cast("long")).drop("_rank2")
    base = summed.where(F.col("_pos") == F.col("_first")).select(
        F.col("_first").alias("_gfirst"), (F.col("_cum") - F.col(flag_col)).alias("_before"))
    joined = summed.join(base, F.col("_first") == F.col("_gfirst"), "inner")
    return joined.withColumn(name, F.col("_cum") - F.col("_before")).drop("_gfirst", "_before", "_cum")
