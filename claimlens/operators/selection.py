"""Exact ranked selection without a global sort.

``value_at_rank`` finds, per group, the value at a given position of the
ascending order of an integer column (cents, days).  It narrows an interval
around the answer with one histogram pass per round: each pass counts the
values of the current interval in ``BUCKETS`` equal-width buckets, keeps the
bucket that holds the wanted position and repeats until the interval is a
single value.  Integers in a range R need about log(R)/log(BUCKETS) passes
(four for twelve-digit cents).  Every pass is a scan plus a partial
aggregation of at most groups x targets x BUCKETS rows; no group is ever
gathered into one task, so a group holding a third of all rows costs the
same as any other.

Nearest-rank percentiles, the k-th largest patient cost and top-k sums are
built on it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimlens.operators.joins import BROADCAST_MAX_ROWS, join_on_keys
from claimlens.operators.materialize import small_or_checkpoint
from claimlens.session import ensure_checkpoint_dir

BUCKETS = 1024
# Up to this many rows a bounded top-k (each task keeps k rows) is cheaper
# than histogram passes; beyond it the k rows would crowd one task.
TOP_K_LIMIT = 10_000
_ONE_GROUP = "_all_rows"
def value_at_rank(values: DataFrame, value_col: str, group_cols: list[str],
                  targets: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Per group and target, the value at an ascending 1-based position.

    ``values`` has ``group_cols`` and an integer ``value_col`` (NULLs are
    ignored).  ``targets`` has ``group_cols``, a ``target`` label (unique
    within a group) and a ``position`` in 1..count of non-NULL values of
    the group; other
    positions give no row.  Group keys match NULL-safely, so a NULL key is
    a group of its own.  Returns ``group_cols``, ``target``, ``value``.
    """
    spark = values.sparkSession
    ensure_checkpoint_dir(spark)
    keys = list(group_cols) or [_ONE_GROUP]
    vals = values.select(*[F.col(c) for c in group_cols], F.col(value_col).cast("long").alias("_v"))
    tgt = targets
    if not group_cols:
        vals = vals.withColumn(_ONE_GROUP, F.lit(0))
        tgt = tgt.withColumn(_ONE_GROUP, F.lit(0))
    vals = vals.where(F.col("_v").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bounds = vals.groupBy(*keys).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"),
                                         F.count(F.lit(1)).alias("_n"))
        t = tgt.select(*keys, "target", F.col("position").cast("long").alias("_rank"))
        state, _ = small_or_checkpoint(join_on_keys(t, bounds, keys)
                                .select(*keys, "target", "_rank", "_lo", "_hi", "_n")
                                .where((F.col("_rank") >= 1) & (F.col("_rank") <= F.col("_n")))
                                .drop("_n"))
        for _ in range(max_rounds):
            active = state.where(F.col("_lo") < F.col("_hi"))
            n_active = active.count()
            if n_active == 0:
                break
            done = state.where(F.col("_lo") >= F.col("_hi"))
            act = active.withColumn(
                "_w", F.call_function("div", F.col("_hi") - F.col("_lo"), F.lit(BUCKETS)) + 1)
            # The state has one row per group and target; it is broadcast
            # when that count is small, else joined by group key.
            act = F.broadcast(act) if n_active <= BROADCAST_MAX_ROWS else act
            hist = (join_on_keys(vals, act, keys)
                    .where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
                    .groupBy(*keys, "target", "_rank", "_lo", "_hi", "_w",
                             F.call_function("div", F.col("_v") - F.col("_lo"), F.col("_w")).alias("_b"))
                    .agg(F.count(F.lit(1)).alias("_c")))
            w = (Window.partitionBy(*keys, "target").orderBy("_b")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
            hist = hist.withColumn("_cum", F.sum("_c").over(w))
            chosen = hist.where((F.col("_cum") >= F.col("_rank"))
                                & (F.col("_cum") - F.col("_c") < F.col("_rank")))
            narrowed = chosen.select(
                *keys, "target",
                (F.col("_rank") - (F.col("_cum") - F.col("_c"))).alias("_rank"),
                (F.col("_lo") + F.col("_b") * F.col("_w")).alias("_lo"),
                F.least(F.col("_hi"), F.col("_lo") + (F.col("_b") + 1) * F.col("_w") - 1).alias("_hi"))
            state, _ = small_or_checkpoint(done.unionByName(narrowed))
        else:
            raise RuntimeError("ranked selection did not converge")
        # The state is materialized, so the result no longer needs the cached values.
        out = state.select(*keys, "target", F.col("_lo").alias("value"))
        if not group_cols:
            out = out.drop(_ONE_GROUP)
        return out
    finally:
        vals.unpersist()


def nearest_rank_position(count: Column, percent: float) -> Column:
    """Position of the nearest-rank percentile: ceil(percent/100 x count), at least 1.

    The product is exact decimal arithmetic, so 90% of 10 is position 9.
    """
    p = F.lit(str(percent)).cast("decimal(10,6)") / F.lit(100)
    return F.greatest(F.ceil(p * count.cast("decimal(20,0)")).cast("long"), F.lit(1).cast("long"))


def nearest_rank_percentiles(values: DataFrame, value_col: str, group_cols: list[str],
                             percents: dict[str, float]) -> DataFrame:
    """Nearest-rank percentiles per group: the smallest value with at least
    p% of the group's non-NULL values at or below it.

    ``percents`` maps an output label to p (0 < p <= 100).  Returns
    ``group_cols`` plus one column per label; groups with no value are
    absent.
    """
    counts = (values.where(F.col(value_col).isNotNull())
              .groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n")))
    targets = None
    for label, pct in percents.items():
        t = counts.select(*group_cols, F.lit(label).alias("target"),
                          nearest_rank_position(F.col("_n"), pct).alias("position"))
        targets = t if targets is None else targets.unionByName(t)
    picked = value_at_rank(values, value_col, group_cols, targets)
    return picked.groupBy(*group_cols).pivot("target", list(percents)).agg(F.first("value"))


def kth_largest(values: DataFrame, value_col: str, k: int, n: int | None = None) -> int | None:
    """The k-th largest non-NULL value of an integer column (1-based).

    Used as a cutoff: with c the k-th largest, the k largest values are all
    values above c plus as many copies of c as needed, whatever the ties.
    ``n``, when given, is the number of non-NULL values (saves a count).
    """
    present = values.where(F.col(value_col).isNotNull())
    n = present.count() if n is None else n
    if k < 1 or k > n:
        return None
    if k <= TOP_K_LIMIT:
        top = present.select(F.col(value_col).cast("long").alias("_v")).orderBy(F.desc("_v")).limit(k)
        return int(top.agg(F.min("_v")).first()[0])
    targets = values.sparkSession.createDataFrame(
        [("k", n - k + 1)], "target string, position long")
    row = value_at_rank(values, value_col, [], targets).first()
    return None if row is None else int(row["value"])
