"""Fast approximate answers for very large exports.

Distinct patients per code use HyperLogLog sketches (hll_sketch_agg), which
merge map-side and never hold a group's ids; a sketch keeps exact coupons
while a group is small and switches to registers as it grows; patient cost quantiles use
Spark's quantile summaries (percentile_approx); the top-decile share uses an
approximate cutoff instead of a global sort; spend by site of care can be
estimated from a Bernoulli sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.money import parse_money
from claimlens.plans.metrics import cohort_size
from claimlens.plans.reports import charge_lines

# log2 of the sketch registers: 2^14 registers give a relative standard
# error near 0.8%, so estimates fall within 5% with overwhelming probability.
SKETCH_LG_K = 14
# Accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 100_000
QUANTILES = (0.5, 0.9, 0.99)
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20240101


def _distinct_estimate(col: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), SKETCH_LG_K)).cast("double").alias("patients_est")


def approx_distinct_patients_by_condition(conditions: DataFrame) -> DataFrame:
    """Per diagnosis code: exact records and estimated distinct patients."""
    return conditions.where(F.col("CODE").isNotNull()).groupBy(F.col("CODE").alias("snomed_code")).agg(
        F.count(F.lit(1)).alias("records"),
        _distinct_estimate("PATIENT"))


def approx_distinct_patients_by_procedure(claims: DataFrame) -> DataFrame:
    """Per procedure code on charge lines: exact lines and estimated patients."""
    return charge_lines(claims).groupBy(F.col("PROCEDURECODE").alias("procedure_code")).agg(
        F.count(F.lit(1)).alias("claim_lines"),
        _distinct_estimate("PATIENTID"))


def approx_patient_cost_quantiles(patient_costs: DataFrame, quantiles=QUANTILES) -> DataFrame:
    """Approximate median, 90th and 99th percentile of patient total cost."""
    qs = list(quantiles)
    stats = patient_costs.agg(
        F.count(F.lit(1)).alias("patients"),
        F.percentile_approx(F.col("total_cost").cast("double"), qs, QUANTILE_ACCURACY).alias("_est"))
    return stats.select(
        F.posexplode("_est").alias("_i", "cost_est"), "patients").select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"),
        "patients", F.col("cost_est").cast("double").alias("cost_est"))


def approx_top_decile_share(patient_costs: DataFrame, fraction: float = 0.10) -> DataFrame:
    """Approximate cost share of the costliest tenth of patients.

    The cutoff c is the approximate (1 - k/n) quantile; the top-k sum is
    the sum above c plus (k - count above c) x c, so a cutoff off by a few
    ranks changes the sum by a few costs near c.  One count, one sketch
    pass and one sum; no sort.
    """
    n = patient_costs.count()
    k = cohort_size(n, fraction)
    if n == 0:
        return patient_costs.sparkSession.createDataFrame(
            [(0, k, None)], "patients bigint, top_patients bigint, share_est double")
    cutoff = patient_costs.agg(F.percentile_approx(
        F.col("total_cost").cast("double"), max(0.0, 1.0 - k / n), QUANTILE_ACCURACY)).scalar()
    cost = F.col("total_cost").cast("double")
    patient_costs = patient_costs.withColumn("_cutoff", cutoff)
    cutoff = F.col("_cutoff")
    stats = patient_costs.agg(
        F.sum(cost).alias("_total"),
        F.sum(F.when(cost > cutoff, cost).otherwise(0.0)).alias("_above"),
        F.count(F.when(cost > cutoff, 1)).alias("_n_above"),
        F.first("_cutoff").alias("_cut"))
    top_sum = F.col("_above") + (F.lit(k) - F.col("_n_above")) * F.col("_cut")
    return stats.select(
        F.lit(n).cast("long").alias("patients"), F.lit(k).cast("long").alias("top_patients"),
        F.when(F.col("_total") != 0, top_sum * 100 / F.col("_total")).alias("share_est"))


def sampled_spend_by_class(encounters: DataFrame, fraction: float = SAMPLE_FRACTION,
                           seed: int = SAMPLE_SEED) -> DataFrame:
    """Spend by site of care estimated from a Bernoulli sample of encounters.

    Each encounter is kept with probability ``fraction`` (no shuffle); counts
    and sums are scaled by 1 / fraction.  The standard error of the spend
    estimate is sqrt((1 - f) / f x sum of squared costs) for Bernoulli
    sampling, estimated from the sample.
    """
    sample = encounters.sample(withReplacement=False, fraction=fraction, seed=seed)
    cost = parse_money(F.col("TOTAL_CLAIM_COST")).cast("double")
    g = sample.groupBy(F.col("ENCOUNTERCLASS").alias("encounter_class")).agg(
        F.count(F.lit(1)).alias("sampled_encounters"),
        F.sum(cost).alias("_sum"),
        F.sum(cost * cost).alias("_sq"))
    scale = 1.0 / fraction
    return g.select(
        "encounter_class", "sampled_encounters",
        (F.col("sampled_encounters") * scale).alias("est_encounters"),
        (F.col("_sum") * scale).alias("est_total_cost"),
        F.sqrt(F.col("_sq") * ((1 - fraction) / (fraction * fraction))).alias("est_total_cost_se"),
        F.lit(fraction).alias("sample_fraction"))
