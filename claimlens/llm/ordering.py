"""Positions and running totals in a global order, without sorting in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.tables import stored


def running_totals(df: DataFrame, order: list[Column], value: str, place: str = "row") -> DataFrame:
    """``df`` with its ``place`` (a column of that name, from 0) and ``before`` (sum of ``value`` over earlier rows) in the given order.

    The rows are range-partitioned and written once; only one row for each
    partition (its count and sum) is gathered.  Rows that tie in all of
    ``order`` are numbered in any order.
    """
    sorted_rows = df.orderBy(*order).withColumn("_part", F.spark_partition_id())
    parts = stored(sorted_rows, "ordered")
    inside = Window.partitionBy("_part").orderBy(*order)
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
    previous = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)   # one row for each partition
    offsets = totals.select("_part", F.coalesce(F.sum("_rows").over(previous), F.lit(0)).alias("_row0"),
                            F.coalesce(F.sum("_sum").over(previous), F.lit(0)).alias("_sum0"))
    return (parts.withColumn(place, F.row_number().over(inside) - 1)
            .withColumn("before", F.coalesce(F.sum(value).over(earlier), F.lit(0)))
            .join(F.broadcast(offsets), "_part")
            .withColumn(place, F.col(place) + F.col("_row0")).withColumn("before", F.col("before") + F.col("_sum0"))
            .drop("_part", "_row0", "_sum0"))
