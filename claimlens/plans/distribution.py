"""How cost is distributed: exact percentiles, concentration (Gini and the
Pareto curve), ranks within age and sex cells, the high-cost cohort's
diagnoses and iterative outlier trimming.

Orderings over all patients use range-partitioned numbering and exact
ranked selection (``claimlens.operators``); nothing is sorted in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.classify import age_band
from claimlens.functions.money import MONEY, parse_money
from claimlens.functions.rounding import ratio_half_up
from claimlens.operators.joins import broadcast_if_small, join_on_keys
from claimlens.operators.materialize import small_or_checkpoint
from claimlens.operators.ranking import global_running_sum
from claimlens.operators.selection import nearest_rank_percentiles
from claimlens.plans.audits import distinct_by_key
from claimlens.plans.metrics import top_cost_decile_patients
from claimlens.session import ensure_checkpoint_dir

SUM_MONEY = "decimal(28,2)"
WIDE = "decimal(38,0)"
COUNT = "decimal(20,0)"


def encounter_cost_percentiles_by_class(encounters: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of encounter cost
    per site of care (repeats included), with the count and maximum."""
    from pyspark import StorageLevel
    ensure_checkpoint_dir(encounters.sparkSession)
    costs = encounters.select(F.col("ENCOUNTERCLASS").alias("encounter_class"),
                              (parse_money(F.col("TOTAL_CLAIM_COST")) * 100).cast("long").alias("_cents")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats, _ = small_or_checkpoint(costs.groupBy("encounter_class").agg(
            F.count("_cents").alias("valued"), F.max("_cents").alias("_max")))
        pct, _ = small_or_checkpoint(nearest_rank_percentiles(
            costs, "_cents", ["encounter_class"], {"p50": 50, "p90": 90, "p99": 99}))
    finally:
        costs.unpersist()
    joined = join_on_keys(stats, pct, ["encounter_class"], "left")

    def money(c: str):
        return (F.col(c).cast(WIDE) / F.lit(100)).cast(MONEY)
    return joined.select("encounter_class", "valued", money("p50").alias("p50"), money("p90").alias("p90"),
                         money("p99").alias("p99"), money("_max").alias("max_cost"))


def patient_cost_gini(patient_costs: DataFrame) -> DataFrame:
    """Gini coefficient of patient total cost, zeros included.

    With n patients, a cost x that c patients have and that p patients fall
    below adds x * c * (2p + c - n) to half the sum of all differences.
    Patients are first counted by cost, so that very many equal costs, such as
    zero, are one row of the distributed running sum.
    """
    costs = patient_costs.groupBy("total_cost").agg(F.count(F.lit(1)).cast(SUM_MONEY).alias("_c"))
    placed = global_running_sum(costs, [F.asc("total_cost")], "_c", sum_name="_upto")
    cents, c = (F.col("total_cost") * 100).cast(WIDE), F.col("_c").cast(COUNT)
    below = (F.col("_upto") - F.col("_c")).cast(COUNT)
    sums = placed.agg(F.coalesce(F.sum(c), F.lit(0)).cast(COUNT).alias("_n"), F.sum(cents * c).cast(WIDE).alias("_sum"),
                      F.sum(cents * c * (below * 2 + c).cast(COUNT)).cast(WIDE).alias("_placed"))
    spread = F.col("_placed") - F.col("_sum") * F.col("_n")
    return sums.select(
        F.col("_n").cast("long").alias("patients"),
        F.coalesce(F.col("_sum") / 100, F.lit(0)).cast(SUM_MONEY).alias("total_cost"),
        F.when(F.col("_sum") != 0, spread.cast("double") / (F.col("_n").cast("double") * F.col("_sum").cast("double"))).alias("gini"))


def patient_cost_pareto_curve(patient_costs: DataFrame) -> DataFrame:
    """Cumulative share of cost by patient rank, costliest first."""
    totals = patient_costs.agg(F.count(F.lit(1)).alias("_n"), F.sum("total_cost").alias("_sum"))
    order = [F.desc("total_cost"), F.asc_nulls_first("patient_id"), F.asc_nulls_first("gender"),
             F.asc_nulls_first("age")]
    curve = global_running_sum(patient_costs.select("patient_id", "gender", "age", "total_cost"), order,
                               "total_cost", rank_name="rank", sum_name="cumulative_cost")
    t = F.col("_t")
    curve = curve.withColumn("_t", totals.agg(F.struct(F.first("_n").alias("n"), F.first("_sum").alias("s"))).scalar())
    return curve.select(
        F.col("rank").cast("long").alias("rank"), "patient_id", "total_cost", "cumulative_cost",
        F.when(t["s"] != 0, F.col("cumulative_cost").cast("double") * 100 / t["s"].cast("double"))
        .alias("cumulative_pct"),
        (F.col("rank").cast("double") * 100 / t["n"].cast("double")).alias("patient_pct"))


def cost_rank_within_age_sex(patient_costs: DataFrame) -> DataFrame:
    """Each patient's rank by cost within its age band and sex cell (ties
    share a rank) and share of the cell's cost.

    Patients are counted by cell and cost.  A distributed running sum of these
    counts gives the number of costlier patients in the cell, so equal costs
    never gather in one partition of a sort.
    """
    cell = ["age_band", "gender"]
    patients = patient_costs.select(age_band(F.col("age")).alias("age_band"), "gender", "patient_id", "total_cost")
    costs = patients.groupBy(*cell, "total_cost").agg(F.count(F.lit(1)).cast(SUM_MONEY).alias("_c"))
    placed = global_running_sum(costs, [F.asc_nulls_first("age_band"), F.asc_nulls_first("gender"), F.desc("total_cost")], "_c", sum_name="_upto") \
        .withColumn("_before", F.col("_upto") - F.col("_c"))
    cells = placed.groupBy(*cell).agg(F.min("_before").alias("_start"), F.sum(F.col("total_cost") * F.col("_c")).cast(SUM_MONEY).alias("_cell_total"))
    ranks = join_on_keys(placed.select(*cell, "total_cost", "_before"), cells, cell).select(
        *cell, "total_cost", (F.col("_before") - F.col("_start") + 1).cast("int").alias("rank_in_cell"), "_cell_total")
    return join_on_keys(patients, ranks, [*cell, "total_cost"]).select(
        *cell, "patient_id", "total_cost", "rank_in_cell",
        ratio_half_up(F.col("total_cost"), F.col("_cell_total"), 100, 2).alias("pct_of_cell"))


def high_cost_cohort_conditions(conditions: DataFrame, patient_costs: DataFrame) -> DataFrame:
    """Diagnoses of the costliest tenth of patients, with the share of the
    cohort carrying each."""
    cohort = top_cost_decile_patients(patient_costs).select(F.col("patient_id").alias("_pid")).distinct()
    size = cohort.agg(F.count(F.lit(1))).scalar()
    rows = conditions.join(broadcast_if_small(cohort), F.col("PATIENT") == F.col("_pid"), "left_semi")
    g = rows.groupBy(F.col("CODE").alias("snomed_code"), F.col("DESCRIPTION").alias("condition")).agg(
        F.countDistinct("PATIENT").alias("cohort_patients"), F.count(F.lit(1)).alias("records"))
    return g.withColumn("_size", size).select(
        "snomed_code", "condition", "cohort_patients", "records",
        ratio_half_up(F.col("cohort_patients"), F.col("_size"), 100, 1).alias("share_of_cohort"))


# Map key standing for a NULL site of care (map keys cannot be NULL).
_NULL_CLASS_KEY = "\u0000"


def _class_key() -> F.Column:
    return F.coalesce(F.col("encounter_class"), F.lit(_NULL_CLASS_KEY))


def _trim_interval(n: int, s1: int, s2: int, sigmas: int) -> tuple[int, int]:
    """The cents x that pass a round: (n x - S1)^2 <= sigmas^2 (n S2 - S1^2).

    With R = isqrt(sigmas^2 (n S2 - S1^2)), an integer n x - S1 passes iff
    |n x - S1| <= R, so x lies in [ceil((S1 - R) / n), floor((S1 + R) / n)].
    Exact integer arithmetic; no square root of a float.
    """
    r = math.isqrt(sigmas * sigmas * (n * s2 - s1 * s1))
    return -((r - s1) // n), (s1 + r) // n


def _interval_lookup(bounds: dict, index: int) -> F.Column:
    entries = []
    for cls, pair in bounds.items():
        entries += [F.lit(cls), F.lit(pair[index]).cast("long")]
    return F.element_at(F.create_map(*entries), _class_key())


def _outside(bounds: dict) -> F.Column:
    """True when the row's cents fall outside its class's interval."""
    return (F.col("_x") < _interval_lookup(bounds, 0)) | (F.col("_x") > _interval_lookup(bounds, 1))


def encounter_cost_outlier_trimming(encounters: DataFrame, sigmas: int = 3) -> DataFrame:
    """Flag extreme encounter costs per site of care by repeated trimming.

    Each round computes, per class, the mean m and population standard
    deviation s of the kept costs and removes every kept cost with
    |cost - m| > sigmas x s, until a round removes nothing.  The test is
    exact: with n kept costs in cents, sum S1 and sum of squares S2, a cost
    x stays when (n x - S1)^2 <= sigmas^2 (n S2 - S1^2), which is an integer
    interval of x per class.

    The kept rows after any round are those inside the intersection of the
    class's intervals so far, itself an interval.  Each round is therefore
    one range filter over the cached rows and one map-side-combined
    aggregate (one result row per class, collected); no row is rewritten.
    The round of removal is the first round whose interval excludes a row.
    """
    from pyspark import StorageLevel
    ensure_checkpoint_dir(encounters.sparkSession)
    rows = distinct_by_key(encounters, "Id", ["ENCOUNTERCLASS", "TOTAL_CLAIM_COST"]).select(
        F.col("Id").alias("encounter_id"), F.col("ENCOUNTERCLASS").alias("encounter_class"),
        parse_money(F.col("TOTAL_CLAIM_COST")).alias("cost"))
    rows = (rows.where(F.col("cost").isNotNull()).withColumn("_x", (F.col("cost") * 100).cast("long"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    rounds: list[dict] = []
    kept_bounds: dict = {}
    counts: dict = {}
    try:
        while True:   # each round but the last removes a row
            kept = rows.where(~_outside(kept_bounds)) if kept_bounds else rows
            current = kept.groupBy(_class_key().alias("_key")).agg(
                F.count(F.lit(1)).alias("n"), F.sum("_x").cast("decimal(38,0)").alias("s1"),
                F.sum(F.col("_x").cast("decimal(38,0)") * F.col("_x")).cast("decimal(38,0)").alias("s2")).collect()
            now = {r["_key"]: r["n"] for r in current}
            if rounds and now == counts:
                break
            counts = now
            this_round = {r["_key"]: _trim_interval(int(r["n"]), int(r["s1"]), int(r["s2"]), sigmas)
                          for r in current}
            rounds.append(this_round)
            kept_bounds = {k: (max(lo, kept_bounds.get(k, (lo, hi))[0]), min(hi, kept_bounds.get(k, (lo, hi))[1]))
                           for k, (lo, hi) in this_round.items()}
    finally:
        rows.unpersist()
    if not kept_bounds:   # no row has a cost
        return rows.select("encounter_id", "encounter_class", "cost", F.lit(False).alias("outlier"), F.lit(None).cast("int").alias("round_removed"))
    # The intervals are constants, so the result is one scan of the encounters.
    removed = F.coalesce(*[F.when(_outside(bounds), F.lit(i)) for i, bounds in enumerate(rounds, start=1)])
    return rows.withColumn("round_removed", removed).select(
        "encounter_id", "encounter_class", "cost", F.col("round_removed").isNotNull().alias("outlier"), "round_removed")
