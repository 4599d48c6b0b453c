"""The six standard cost and utilization reports.

Money is summed exactly and rounded half away from zero only after
aggregating; shares are exact ratios of the unrounded sums.  Each report is
ordered as it is published: by the rounded measure, then its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimlens.functions.classify import age_band
from claimlens.functions.money import parse_money
from claimlens.functions.rounding import ratio_half_up, round_money

TOP_CONDITIONS = 20
TOP_PROCEDURES = 20


def by_encounter_class(enc: DataFrame) -> DataFrame:
    """Spend and utilization by site of care.

    Per encounter class (as given; NULL is its own group): encounters,
    total, average (over non-NULL costs), payer and patient parts, and the
    class's share of all encounter cost to one decimal.  The grand total is
    the sum of the group sums, taken by a window over the aggregated rows
    (one row per site of care), so the encounters are scanned once.
    """
    groups = enc.groupBy("encounter_class").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.sum("total_cost").alias("_cost"),
        F.count("total_cost").alias("_valued"),
        F.sum("payer_coverage").alias("_covered"),
        F.sum("patient_resp").alias("_resp"))
    groups = groups.withColumn("_grand", F.sum("_cost").over(Window.partitionBy()))
    out = groups.select(
        "encounter_class", "encounters",
        round_money(F.col("_cost")).alias("total_cost"),
        ratio_half_up(F.col("_cost"), F.col("_valued"), multiplier=1, digits=0).alias("avg_cost"),
        round_money(F.col("_covered")).alias("payer_covered"),
        round_money(F.col("_resp")).alias("patient_responsibility"),
        ratio_half_up(F.col("_cost"), F.col("_grand"), multiplier=100, digits=1).alias("pct_of_total_cost"))
    return out.orderBy(F.desc_nulls_last("total_cost"), F.asc_nulls_first("encounter_class"))


def by_payer(enc: DataFrame) -> DataFrame:
    """Payer mix per payer name and payer type, with the coverage rate.

    Unknown or NULL payer ids form the (NULL, 'Private') group.  The
    coverage rate is a ratio of sums (a weighted rate), NULL at zero cost.
    """
    groups = enc.groupBy("payer_name", "payer_type").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.sum("total_cost").alias("_cost"),
        F.sum("payer_coverage").alias("_covered"),
        F.sum("patient_resp").alias("_resp"))
    out = groups.select(
        "payer_name", "payer_type", "encounters",
        round_money(F.col("_cost")).alias("total_cost"),
        round_money(F.col("_covered")).alias("payer_covered"),
        round_money(F.col("_resp")).alias("patient_responsibility"),
        ratio_half_up(F.col("_covered"), F.col("_cost"), multiplier=100, digits=1).alias("pct_covered"))
    return out.orderBy(F.desc_nulls_last("total_cost"), F.asc_nulls_first("payer_name"),
                       F.asc_nulls_first("payer_type"))


def top_conditions_by_cost(conditions: DataFrame, enc: DataFrame, n: int = TOP_CONDITIONS) -> DataFrame:
    """The ``n`` diagnoses carrying the most encounter cost.

    Every condition record carries the whole cost of its encounter, so the
    figures are not additive across diagnoses.  Records of unknown
    encounters drop out.  Groups are (DESCRIPTION, CODE) exactly as given.
    """
    cond = conditions.select(F.col("ENCOUNTER"), F.col("PATIENT"),
                             F.col("DESCRIPTION").alias("condition"),
                             F.col("CODE").alias("snomed_code"))
    costs = enc.select("encounter_id", "total_cost")
    joined = cond.join(costs, cond["ENCOUNTER"] == costs["encounter_id"], "inner")
    groups = joined.groupBy("condition", "snomed_code").agg(
        F.countDistinct("PATIENT").alias("patients"),
        F.count(F.lit(1)).alias("condition_records"),
        round_money(F.sum("total_cost")).alias("encounter_cost"))
    return groups.orderBy(F.desc_nulls_last("encounter_cost"), F.asc_nulls_first("condition"),
                          F.asc_nulls_first("snomed_code")).limit(n)


def high_cost_patients(patient_costs: DataFrame) -> DataFrame:
    """Every patient ranked by total cost, with the share of all patient cost.

    No cutoff.  The share uses the unrounded total; the order uses the
    rounded one, then patient id.  The global sort is range-partitioned.
    """
    grand = patient_costs.agg(F.sum("total_cost")).scalar()
    out = patient_costs.withColumn("_grand", grand).select(
        "patient_id", "gender", "age", "encounters",
        round_money(F.col("total_cost")).alias("total_cost"),
        ratio_half_up(F.col("total_cost"), F.col("_grand"), multiplier=100, digits=2).alias("pct_of_total_cost"))
    return out.orderBy(F.desc_nulls_last("total_cost"), F.asc_nulls_first("patient_id"))


def charge_lines(claims: DataFrame) -> DataFrame:
    """Claim lines that are charges with a procedure code.

    TYPE must be exactly 'CHARGE' (case-sensitive) and PROCEDURECODE neither
    NULL nor ''; a code of spaces is kept as given.  Repeated rows stay.
    """
    return claims.where((F.col("TYPE") == F.lit("CHARGE"))
                        & F.col("PROCEDURECODE").isNotNull()
                        & (F.col("PROCEDURECODE") != F.lit("")))


def top_procedures_by_charges(claims: DataFrame, n: int = TOP_PROCEDURES) -> DataFrame:
    """The ``n`` procedure codes with the most charged amount.

    The description is the greatest NOTES text of the code (binary order),
    not the most common one.
    """
    lines = charge_lines(claims)
    groups = lines.groupBy(F.col("PROCEDURECODE").alias("procedure_code")).agg(
        F.max("NOTES").alias("description"),
        F.count(F.lit(1)).alias("claim_lines"),
        round_money(F.sum(parse_money(F.col("AMOUNT")))).alias("total_charged"))
    return groups.orderBy(F.desc_nulls_last("total_charged"),
                          F.asc_nulls_first("procedure_code")).limit(n)


def cost_by_age_sex(patient_costs: DataFrame) -> DataFrame:
    """Total and average cost per patient by age band and sex.

    Zero-cost patients count in the average.  A NULL age falls in '65+'
    and a negative one in '0-17'.  Empty cells are omitted.
    """
    banded = patient_costs.select(age_band(F.col("age")).alias("age_band"), "gender", "total_cost")
    groups = banded.groupBy("age_band", "gender").agg(
        F.count(F.lit(1)).alias("patients"),
        F.sum("total_cost").alias("_cost"))
    out = groups.select(
        "age_band", "gender", "patients",
        round_money(F.col("_cost")).alias("total_cost"),
        ratio_half_up(F.col("_cost"), F.col("patients"), multiplier=1, digits=0)
        .alias("avg_cost_per_patient"))
    return out.orderBy(F.asc_nulls_first("age_band"), F.asc_nulls_first("gender"))
