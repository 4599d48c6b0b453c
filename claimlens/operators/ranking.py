"""Global row numbers and running totals without a single-partition window.

A window with no PARTITION BY moves every row into one task.  Instead the
rows are sorted with a range-partitioned ``orderBy`` (partition i holds
keys before partition i+1), each row takes its position inside its
partition from ``monotonically_increasing_id`` (which counts rows of a
partition in order), and each partition is offset by the row counts of the
partitions before it.  Only one number per partition reaches the driver.
The sorted rows are written to a table first, so positions and counts come from
the same materialized order even if a task is retried.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimlens.operators.joins import join_on_keys
from claimlens.operators.materialize import stored

_PART_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def _positioned(df: DataFrame, order_cols: list[Column]) -> DataFrame:
    ordered = stored(df.orderBy(*order_cols).withColumn("_mono", F.monotonically_increasing_id()), "ordered")
    return (ordered
            .withColumn("_part", F.shiftright(F.col("_mono"), _PART_BITS))
            .withColumn("_local", F.col("_mono") - F.shiftleft(F.col("_part"), _PART_BITS)))


def _partition_offsets(positioned: DataFrame, sums: dict[str, Column] | None = None) -> DataFrame:
    """Per partition: rows (and named sums) of all earlier partitions."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for name, col in (sums or {}).items():
        aggs.append(F.sum(col).alias(name))
    per_part = positioned.groupBy("_part").agg(*aggs).orderBy("_part").collect()
    names = list((sums or {}).keys())
    running = {"_rows": 0, **{n: 0 for n in names}}
    rows = []
    for r in per_part:
        rows.append((int(r["_part"]), running["_rows"], *[Decimal(running[n]) for n in names]))
        running["_rows"] += int(r["_rows"])
        for n in names:
            running[n] = running[n] + (r[n] or 0)
    # Running sums are of exact money, kept as decimal(38,2).
    schema = ", ".join(["_part long", "_rows_before long"] + [f"{n}_before decimal(38,2)" for n in names])
    spark = positioned.sparkSession
    return F.broadcast(spark.createDataFrame(rows, schema))


def global_row_number(df: DataFrame, order_cols: list[Column], name: str = "row_number") -> DataFrame:
    """``df`` with ``name`` = 1..n in the order of ``order_cols``.

    Ties are numbered in the order the sort leaves them; add columns to
    ``order_cols`` for a total order.
    """
    pos = _positioned(df, order_cols)
    offsets = _partition_offsets(pos)
    out = pos.join(offsets, "_part", "left")
    return out.withColumn(name, F.col("_rows_before") + F.col("_local") + 1) \
        .drop("_mono", "_part", "_local", "_rows_before")


def global_running_sum(df: DataFrame, order_cols: list[Column], value_col: str,
                       rank_name: str = "rank", sum_name: str = "running_sum") -> DataFrame:
    """Row numbers plus the running sum of an exact decimal ``value_col``.

    Within a partition the running sum is a window over that partition
    only; partitions are then offset by the sums of earlier partitions.
    """
    pos = _positioned(df, order_cols)
    offsets = _partition_offsets(pos, {"_sum": F.col(value_col)})
    w = (Window.partitionBy("_part").orderBy("_local")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = (pos.withColumn("_local_sum", F.sum(F.col(value_col)).over(w))
           .join(offsets, "_part", "left"))
    return (out.withColumn(rank_name, F.col("_rows_before") + F.col("_local") + 1)
            .withColumn(sum_name, (F.col("_sum_before") + F.col("_local_sum")).cast("decimal(28,2)"))
            .drop("_mono", "_part", "_local", "_rows_before", "_sum_before", "_local_sum"))


def grouped_row_number(df: DataFrame, group_cols: list[str], order_cols: list[Column],
                       name: str = "row_number") -> DataFrame:
    """``name`` = 1..n within each group, in the order of ``order_cols``.

    Rows are numbered globally in (group, order) order, so one group can
    span many range partitions; each group's first global position is then
    subtracted.  Unlike a window partitioned by the group, a group holding a
    third of all rows is not sorted in one task.
    """
    numbered = global_row_number(df, [F.asc_nulls_first(c) for c in group_cols] + list(order_cols), "_pos")
    starts = numbered.groupBy(*group_cols).agg(F.min("_pos").alias("_start"))
    joined = join_on_keys(numbered, starts, list(group_cols))
    return joined.select(*df.columns, (F.col("_pos") - F.col("_start") + 1).alias(name))
