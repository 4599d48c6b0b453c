"""Headline metrics: volumes, coverage split, top sites of care, cost
concentration in the costliest tenth of patients, and charge reconciliation.

Each metric is a one-row (or few-row) DataFrame.  Several metrics combine
one-row aggregates; they are attached as scalar subqueries rather than
joined, so no join without keys is planned.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.money import MONEY, parse_money
from claimlens.functions.rounding import ratio_half_even, ratio_half_up
from claimlens.operators.ranking import global_row_number
from claimlens.operators.selection import kth_largest
from claimlens.plans.reports import by_encounter_class

TOP_SITES = 3
COHORT_FRACTION = 0.10


def _one_row(spark: SparkSession) -> DataFrame:
    return spark.range(1).select()


def dataset_volume(patients: DataFrame, encounters: DataFrame, claims: DataFrame) -> DataFrame:
    """Stored row counts of patients, encounters and claim transactions."""
    spark = patients.sparkSession
    return _one_row(spark).select(
        patients.agg(F.count(F.lit(1))).scalar().alias("patients"),
        encounters.agg(F.count(F.lit(1))).scalar().alias("encounters"),
        claims.agg(F.count(F.lit(1))).scalar().alias("claim_transactions"))


def load_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and its stored ``row_count``."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _coverage_totals(enc: DataFrame):
    return enc.agg(F.struct(
        F.round(F.sum("total_cost"), 0).alias("billed"),
        F.round(F.sum("payer_coverage"), 0).alias("covered"))).scalar()


def coverage_split(enc: DataFrame) -> DataFrame:
    """Total billed, payer-covered amount and whole-percent shares.

    Totals are rounded to whole units first and the percents (halves to
    even) come from the rounded totals; the patient part is billed minus
    covered, not a sum of patient responsibility.
    """
    totals = _one_row(enc.sparkSession).select(_coverage_totals(enc).alias("_t"))
    billed, covered = F.col("_t.billed"), F.col("_t.covered")
    return totals.select(
        billed.cast("double").alias("total_billed"),
        covered.cast("double").alias("payer_covered"),
        ratio_half_even(covered, billed, 100).alias("pct_payer"),
        ratio_half_even(billed - covered, billed, 100).alias("pct_patient"))


def top_sites_of_care(enc: DataFrame, n: int = TOP_SITES) -> DataFrame:
    """The ``n`` costliest sites of care with their share of all spend."""
    return by_encounter_class(enc).select("encounter_class", "total_cost", "pct_of_total_cost").limit(n)


def cohort_size(n: int, fraction: float = COHORT_FRACTION) -> int:
    """max(1, round half to even of the double n x fraction): 4, 15, 25, 35
    and 113 patients give 1, 2, 2, 4 and 11."""
    return max(1, round(n * fraction))


def _cents(df: DataFrame) -> DataFrame:
    return df.withColumn("_cents", (F.col("total_cost") * F.lit(100)).cast("long"))


def _cached_costs(patient_costs: DataFrame) -> DataFrame:
    """Patient costs with cents, cached: the count, the cutoff search and the
    final pass all read the model once instead of rebuilding it each time."""
    return _cents(patient_costs).persist(StorageLevel.MEMORY_AND_DISK)


def top_cost_cutoff(costs: DataFrame, fraction: float = COHORT_FRACTION):
    """(n, k, cutoff in cents) over patient costs with a ``_cents`` column:
    the k-th largest patient cost, exact.

    The patient count is taken first, since it fixes the cohort size; the
    cutoff comes from ranked selection, not a sort of all patients.  Every
    total_cost is non-NULL in the patient model.
    """
    n = costs.count()
    k = cohort_size(n, fraction)
    cutoff = kth_largest(costs, "_cents", k, n) if n else None
    return n, k, cutoff


def cost_concentration(patient_costs: DataFrame, fraction: float = COHORT_FRACTION) -> DataFrame:
    """Share of all patient cost held by the costliest ``fraction`` of patients.

    With the cutoff c the k-th largest cost, the top-k sum is the sum of the
    costs above c plus (k - their count) x c, which ties at c cannot change.
    The one-row result is computed while the costs are cached.
    """
    spark = patient_costs.sparkSession
    costs = _cached_costs(patient_costs)
    try:
        n, k, cutoff = top_cost_cutoff(costs, fraction)
        c = F.lit(cutoff if cutoff is not None else 0).cast("long")
        stats = costs.agg(
            F.sum("total_cost").cast("decimal(28,2)").alias("total"),
            F.coalesce(F.sum(F.when(F.col("_cents") > c, F.col("total_cost"))), F.lit(0)).cast("decimal(28,2)")
            .alias("above"),
            F.count(F.when(F.col("_cents") > c, F.lit(1))).alias("n_above")).first()
    finally:
        costs.unpersist()
    row = spark.createDataFrame(
        [(n, k, None if n == 0 else (100 * k) // n, stats["total"], stats["above"], stats["n_above"])],
        "patients bigint, top_patients bigint, pct_of_patients bigint, _total decimal(28,2), "
        "_above decimal(28,2), _n_above bigint")
    top_sum = F.col("_above") + (F.col("top_patients") - F.col("_n_above")).cast("decimal(20,0)") \
        * (c.cast("decimal(20,0)") / 100).cast(MONEY)
    share = ratio_half_up(top_sum, F.col("_total"), 100, 1) if cutoff is not None else F.lit(None)
    return row.select("patients", "top_patients", "pct_of_patients",
                      share.cast("double").alias("pct_of_total_cost"))


def top_cost_decile_patients(patient_costs: DataFrame, fraction: float = COHORT_FRACTION) -> DataFrame:
    """The costliest ``fraction`` of patients, ranked 1..k.

    Order: unrounded cost descending, then patient id, gender and age
    ascending (NULLs first).  Only patients at or above the cutoff are
    ranked, with a distributed global numbering (which checkpoints them, so
    the cached costs can be released).
    """
    cols = ["patient_id", "gender", "age", "encounters", "total_cost"]
    costs = _cached_costs(patient_costs)
    try:
        n, k, cutoff = top_cost_cutoff(costs, fraction)
        if cutoff is None:
            return patient_costs.select(F.lit(None).cast("int").alias("cohort_rank"), *cols).limit(0)
        candidates = costs.where(F.col("_cents") >= F.lit(cutoff)).drop("_cents")
        ranked = global_row_number(
            candidates,
            [F.desc("total_cost"), F.asc_nulls_first("patient_id"), F.asc_nulls_first("gender"),
             F.asc_nulls_first("age")],
            name="cohort_rank")
    finally:
        costs.unpersist()
    return ranked.where(F.col("cohort_rank") <= k).select(
        F.col("cohort_rank").cast("int").alias("cohort_rank"), *cols)


def charge_reconciliation(claims: DataFrame) -> DataFrame:
    """Charge lines, total charged and total paid, with the paid percentage.

    Charges are all rows whose TYPE is exactly 'CHARGE', with or without a
    code; payments sum PAYMENTS over every row.  Totals keep their cents.
    """
    is_charge = F.col("TYPE") == F.lit("CHARGE")
    totals = claims.agg(
        F.count(F.when(is_charge, F.lit(1))).alias("charge_lines"),
        F.sum(F.when(is_charge, parse_money(F.col("AMOUNT")))).cast("decimal(28,2)").alias("total_charged"),
        F.sum(parse_money(F.col("PAYMENTS"))).cast("decimal(28,2)").alias("total_paid"))
    return totals.select(
        "charge_lines", "total_charged", "total_paid",
        ratio_half_even(F.col("total_paid"), F.col("total_charged"), 100).alias("pct_paid"))


def claims_headline_findings(patients: DataFrame, encounters: DataFrame, claims: DataFrame,
                             enc: DataFrame, patient_costs: DataFrame) -> DataFrame:
    """All headline findings in one row.

    The patient count is computed before the cohort size is chosen; the
    other figures are scalar subqueries over their own aggregates.
    """
    conc = cost_concentration(patient_costs).first()
    volume = dataset_volume(patients, encounters, claims)
    cover = coverage_split(enc)
    recon_row = charge_reconciliation(claims).agg(F.struct(
        F.first("charge_lines").alias("charge_lines"), F.first("total_charged").alias("total_charged"),
        F.first("total_paid").alias("total_paid"), F.first("pct_paid").alias("pct_paid"))).scalar()
    cover_row = cover.agg(F.struct(*[F.first(c).alias(c) for c in cover.columns])).scalar()
    cov, recon = F.col("_cov"), F.col("_recon")
    return volume.select("*", cover_row.alias("_cov"), recon_row.alias("_recon")).select(
        "patients", "encounters", "claim_transactions",
        cov["total_billed"].alias("total_billed"), cov["payer_covered"].alias("payer_covered"),
        cov["pct_payer"].alias("pct_payer"), cov["pct_patient"].alias("pct_patient"),
        F.lit(conc["top_patients"]).cast("long").alias("top_patients"),
        F.lit(conc["pct_of_patients"]).cast("long").alias("pct_of_patients"),
        F.lit(conc["pct_of_total_cost"]).cast("double").alias("cohort_pct_of_cost"),
        recon["charge_lines"].alias("charge_lines"), recon["total_charged"].alias("total_charged"),
        recon["total_paid"].alias("total_paid"), recon["pct_paid"].alias("pct_paid"))
