"""Spend over time and by payer class: yearly panels, first-visit cohorts,
payer mix by year, monthly running totals, the costliest patients per year,
persistence of the high-cost tenth, rollups and per-payer-type slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimlens.functions.money import parse_money
from claimlens.functions.rounding import ratio_half_up
from claimlens.functions.text import is_blank
from claimlens.functions.time import parse_utc_timestamp
from claimlens.operators.joins import join_on_keys
from claimlens.operators.ranking import grouped_row_number
from claimlens.plans.audits import distinct_by_key
from claimlens.plans.finance import SUM_MONEY, _zero
from claimlens.plans.metrics import COHORT_FRACTION

TOP_PER_YEAR = 10


def _year() -> F.Column:
    return F.substring(F.col("START"), 1, 4)


def _exact_sum(col: str) -> F.Column:
    return F.sum(col).cast(SUM_MONEY)


def patient_yearly_cost(encounters: DataFrame) -> DataFrame:
    """Per patient and service year: visits and cost (repeats included)."""
    return encounters.groupBy(F.col("PATIENT").alias("patient_id"), _year().alias("year")).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.coalesce(F.sum(parse_money(F.col("TOTAL_CLAIM_COST"))), _zero()).cast(SUM_MONEY).alias("total_cost"))


def _distinct_patient_years(encounters: DataFrame) -> DataFrame:
    """Deduplicated encounters summed per (patient, year)."""
    enc = distinct_by_key(encounters, "Id", ["PATIENT", "START", "TOTAL_CLAIM_COST"])
    return enc.groupBy(F.col("PATIENT").alias("patient_id"), _year().alias("year")).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.coalesce(F.sum(parse_money(F.col("TOTAL_CLAIM_COST"))), _zero()).cast(SUM_MONEY).alias("total_cost"))


def first_visit_cohorts(encounters: DataFrame) -> DataFrame:
    """Patients by year of first visit, followed through later service years."""
    py = _distinct_patient_years(encounters)
    first = py.groupBy("patient_id").agg(F.min("year").alias("cohort_year"))
    joined = join_on_keys(py, first, ["patient_id"])
    return joined.groupBy("cohort_year", F.col("year").alias("service_year")).agg(
        F.count(F.lit(1)).alias("active_patients"),
        F.sum("encounters").cast("long").alias("encounters"),
        F.coalesce(F.sum("total_cost"), _zero()).cast(SUM_MONEY).alias("total_cost"))


def payer_mix_by_year(enc: DataFrame) -> DataFrame:
    """Cost and coverage rate per service year and payer type."""
    g = enc.groupBy("year", "payer_type").agg(
        F.count(F.lit(1)).alias("encounters"),
        _exact_sum("total_cost").alias("total_cost"),
        _exact_sum("payer_coverage").alias("payer_covered"))
    return g.withColumn("pct_covered", ratio_half_up(F.col("payer_covered"), F.col("total_cost"), 100, 1))


def spend_by_year_and_class(enc: DataFrame) -> DataFrame:
    """Encounters and cost per service year and site of care."""
    return enc.groupBy("year", "encounter_class").agg(
        F.count(F.lit(1)).alias("encounters"),
        _exact_sum("total_cost").alias("total_cost"),
        _exact_sum("payer_coverage").alias("payer_covered"),
        _exact_sum("patient_resp").alias("patient_responsibility"))


def cost_by_payer_type(totals: DataFrame) -> DataFrame:
    """Cost, coverage and distinct patients per payer type, from totals by patient."""
    g = totals.groupBy("payer_type").agg(
        F.sum("encounters").alias("encounters"),
        F.countDistinct("patient_id").alias("patients"),
        _exact_sum("total_cost").alias("total_cost"),
        _exact_sum("payer_coverage").alias("payer_covered"),
        _exact_sum("patient_resp").alias("patient_responsibility"))
    return g.withColumn("pct_covered", ratio_half_up(F.col("payer_covered"), F.col("total_cost"), 100, 1))


def coverage_by_class_and_payer(enc: DataFrame) -> DataFrame:
    """Coverage rate for every site of care and payer name."""
    g = enc.groupBy("encounter_class", "payer_name").agg(
        F.count(F.lit(1)).alias("encounters"),
        _exact_sum("total_cost").alias("total_cost"),
        _exact_sum("payer_coverage").alias("payer_covered"))
    return g.withColumn("pct_covered", ratio_half_up(F.col("payer_covered"), F.col("total_cost"), 100, 1))


def spend_rollup_class_payer_type(enc: DataFrame) -> DataFrame:
    """Spend by (site of care, payer type), by site of care, and in total.

    A rollup: one aggregation pass computes all three levels; the grouping
    id tells a real NULL class apart from a subtotal.
    """
    g = enc.rollup("encounter_class", "payer_type").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("encounters"),
        _exact_sum("total_cost").alias("total_cost"),
        _exact_sum("payer_coverage").alias("payer_covered"))
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return g.select(level.cast("int").alias("level"), "encounter_class", "payer_type",
                    "encounters", "total_cost", "payer_covered")


def uninsured_patient_burden(totals: DataFrame) -> DataFrame:
    """Per patient, cost and patient responsibility of uninsured encounters, from totals by patient."""
    return totals.where(F.col("payer_type") == F.lit("Uninsured")).select(
        "patient_id", "encounters", F.col("total_cost").cast(SUM_MONEY).alias("total_cost"),
        F.col("patient_resp").cast(SUM_MONEY).alias("patient_responsibility"))


def condition_cost_by_payer_type(conditions: DataFrame, enc: DataFrame) -> DataFrame:
    """Encounter cost attached to each diagnosis, split by payer type."""
    cond = conditions.select("ENCOUNTER", "PATIENT", "CODE", "DESCRIPTION")
    costs = enc.select("encounter_id", "payer_type", "total_cost")
    joined = cond.join(costs, cond["ENCOUNTER"] == costs["encounter_id"], "inner")
    return joined.groupBy(F.col("CODE").alias("snomed_code"), F.col("DESCRIPTION").alias("condition"),
                          "payer_type").agg(
        F.countDistinct("PATIENT").alias("patients"),
        F.count(F.lit(1)).alias("records"),
        _exact_sum("total_cost").alias("encounter_cost"))


def monthly_spend_running_total(encounters: DataFrame) -> DataFrame:
    """Monthly encounter spend with a running total.

    Months are few (twelve a year), so the running total is a window over
    the monthly aggregate, which holds one row per month.
    """
    ts = parse_utc_timestamp(F.col("START"))
    # START is UTC text, so the UTC month of a parseable value is its prefix.
    monthly = (encounters.select(F.when(ts.isNotNull(), F.substring(F.col("START"), 1, 7)).alias("month"),
                                 parse_money(F.col("TOTAL_CLAIM_COST")).alias("cost"))
               .where(F.col("month").isNotNull())
               .groupBy("month").agg(F.count(F.lit(1)).alias("encounters"),
                                     F.coalesce(F.sum("cost"), _zero()).cast(SUM_MONEY).alias("total_cost")))
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("running_total", F.sum("total_cost").over(w).cast(SUM_MONEY))


def top_patients_per_year(encounters: DataFrame, n: int = TOP_PER_YEAR) -> DataFrame:
    """The ``n`` costliest patients of each service year.

    A window partitioned by year ranks the (patient, year) totals under a
    ``row_number <= n`` filter, which Spark turns into a per-task group
    limit before the shuffle: each task sends at most n rows per year.
    """
    py = _distinct_patient_years(encounters)
    w = Window.partitionBy("year").orderBy(F.desc("total_cost"), F.asc_nulls_first("patient_id"))
    ranked = py.withColumn("year_rank", F.row_number().over(w))
    return ranked.where(F.col("year_rank") <= n).select(
        "year", F.col("year_rank").cast("int").alias("year_rank"), "patient_id", "encounters", "total_cost")


def high_cost_persistence(encounters: DataFrame, fraction: float = COHORT_FRACTION) -> DataFrame:
    """How many of a year's costliest tenth stay in it the next year.

    Per year Y the top set is the first k_Y patients by cost, then patient
    id; k_Y = max(1, round half to even of n_Y x fraction).  Positions
    within a year come from a range-partitioned numbering, so a year with
    very many patients is spread over many tasks.
    """
    py = _distinct_patient_years(encounters)
    counts = py.groupBy("year").agg(F.count(F.lit(1)).alias("_n"))
    k = F.greatest(F.lit(1), F.bround(F.col("_n").cast("double") * F.lit(fraction), 0).cast("long"))
    sized = counts.select("year", k.alias("_k"))
    ranked = grouped_row_number(py, ["year"], [F.desc("total_cost"), F.asc_nulls_first("patient_id")], "_r")
    top = ranked.join(sized, "year").where(F.col("_r") <= F.col("_k")).select("year", "patient_id", "_k")
    following = top.select(F.col("year").alias("_next_year"), F.col("patient_id").alias("_kept"))
    years = counts.select(F.col("year").alias("_y"))
    with_next = top.join(years, (F.col("year").try_cast("int") + 1).cast("string") == F.col("_y"), "inner")
    kept = with_next.join(
        following, (F.col("_y") == F.col("_next_year")) & F.col("patient_id").eqNullSafe(F.col("_kept")), "left")
    return kept.groupBy("year").agg(
        F.first("_k").cast("long").alias("top_patients"),
        F.count("_kept").alias("persisting")).withColumn(
        "pct_persisting", ratio_half_up(F.col("persisting"), F.col("top_patients"), 100, 1))


def spend_by_organization(encounters: DataFrame) -> DataFrame:
    """Spend, visits and patients per care organization."""
    enc = distinct_by_key(encounters, "Id", ["ORGANIZATION", "PATIENT", "TOTAL_CLAIM_COST"])
    g = enc.groupBy(F.col("ORGANIZATION").alias("organization_id")).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.countDistinct("PATIENT").alias("patients"),
        F.coalesce(F.sum(parse_money(F.col("TOTAL_CLAIM_COST"))), _zero()).cast(SUM_MONEY).alias("total_cost"),
        F.count(parse_money(F.col("TOTAL_CLAIM_COST"))).alias("_valued"))
    return g.select("organization_id", "encounters", "patients", "total_cost",
                    _avg_cents(F.col("total_cost"), F.col("_valued")).alias("avg_cost"))


def _avg_cents(total: F.Column, count: F.Column) -> F.Column:
    """total / count rounded half away from zero to cents, exactly."""
    cents = (total * F.lit(100)).cast("decimal(38,0)")
    q = F.call_function("div", F.abs(cents) * F.lit(2) + count, count * F.lit(2))
    signed = F.when(cents < 0, -q).otherwise(q)
    return F.when(count > 0, (signed.cast("decimal(38,0)") / F.lit(100)).cast("decimal(18,2)"))


def spend_by_encounter_reason(encounters: DataFrame) -> DataFrame:
    """Encounter cost by the recorded reason for the visit."""
    enc = distinct_by_key(encounters, "Id", ["REASONCODE", "REASONDESCRIPTION", "PATIENT", "TOTAL_CLAIM_COST"])
    enc = enc.where(~is_blank(F.col("REASONCODE")))
    return enc.groupBy(F.col("REASONCODE").alias("reason_code")).agg(
        F.max("REASONDESCRIPTION").alias("reason"),
        F.count(F.lit(1)).alias("encounters"),
        F.countDistinct("PATIENT").alias("patients"),
        F.coalesce(F.sum(parse_money(F.col("TOTAL_CLAIM_COST"))), _zero()).cast(SUM_MONEY).alias("total_cost"))
