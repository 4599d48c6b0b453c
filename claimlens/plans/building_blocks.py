"""Each building block of the reports, applied on its own to the claims
tables so it can be checked in isolation: projections and predicates, the
joins, the aggregates, the orderings and the scalar rules.

The reports compose exactly these pieces; running one alone over whole
tables shows its behaviour on real rows (NULLs, repeats, junk values).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimlens.functions.classify import age_band as band_of
from claimlens.functions.money import parse_money
from claimlens.functions.rounding import ratio_half_even, ratio_half_up, round_money
from claimlens.functions.text import blank_to_null as null_if_blank
from claimlens.functions.time import (
    age_calendar, age_elapsed, fractional_days_between, parse_date, parse_utc_timestamp)
from claimlens.operators.joins import broadcast_if_small
from claimlens.plans.metrics import cohort_size
from claimlens.plans.models import latest_start_seconds, latest_start_text

SUM_MONEY = "decimal(28,2)"


# Projections and predicates ------------------------------------------------------

def project_rename(encounters: DataFrame) -> DataFrame:
    """Raw encounter columns under their analysis names."""
    return encounters.select(F.col("Id").alias("encounter_id"), F.col("PATIENT").alias("patient_id"),
                             F.col("START").alias("start_text"), F.col("ENCOUNTERCLASS").alias("encounter_class"))


def patient_responsibility(encounters: DataFrame) -> DataFrame:
    """Cost minus coverage per encounter; NULL if either is NULL, may be negative."""
    cost, cov = parse_money(F.col("TOTAL_CLAIM_COST")), parse_money(F.col("PAYER_COVERAGE"))
    return encounters.select(F.col("Id").alias("encounter_id"), cost.alias("total_cost"),
                             cov.alias("payer_coverage"), (cost - cov).cast("decimal(18,2)").alias("patient_resp"))


def age_bands(patient_costs: DataFrame) -> DataFrame:
    """Each patient's age and its band (NULL age in '65+', negative in '0-17')."""
    return patient_costs.select("patient_id", "age", band_of(F.col("age")).alias("age_band"))


def filter_charge_lines(claims: DataFrame) -> DataFrame:
    """TYPE exactly 'CHARGE' and PROCEDURECODE not ''; NULL codes fail too."""
    return claims.where((F.col("TYPE") == F.lit("CHARGE")) & (F.col("PROCEDURECODE") != F.lit(""))) \
        .select(F.col("ID").alias("transaction_id"), F.col("PROCEDURECODE").alias("procedure_code"))


def filter_code_present(claims: DataFrame) -> DataFrame:
    """Charge lines whose PROCEDURECODE is not NULL (an empty code is kept)."""
    return claims.where((F.col("TYPE") == F.lit("CHARGE")) & F.col("PROCEDURECODE").isNotNull()) \
        .select(F.col("ID").alias("transaction_id"), F.col("PROCEDURECODE").alias("procedure_code"))


# Joins ---------------------------------------------------------------------------

def join_encounter_payer(encounters: DataFrame, payers: DataFrame) -> DataFrame:
    """Encounters left-joined to payers; an unknown payer keeps its encounter."""
    pay = payers.select(F.col("Id").alias("_pid"), F.col("NAME").alias("payer_name"),
                        F.col("OWNERSHIP").alias("ownership"))
    return encounters.join(broadcast_if_small(pay), F.col("PAYER") == F.col("_pid"), "left").select(
        F.col("Id").alias("encounter_id"), F.col("PAYER").alias("payer_id"), "payer_name", "ownership")


def join_encounter_patient(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Encounters left-joined to patients (a shuffle join: patients grow with the data)."""
    pat = patients.select(F.col("Id").alias("_pat"), F.col("GENDER").alias("gender"),
                          F.col("BIRTHDATE").alias("birthdate"))
    return encounters.join(pat, F.col("PATIENT") == F.col("_pat"), "left").select(
        F.col("Id").alias("encounter_id"), F.col("PATIENT").alias("patient_id"), "gender", "birthdate")


def join_patient_encounters(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Patients left-joined to their encounters: patients without visits stay
    with a NULL encounter; orphan encounters drop out.

    An inner join, which adaptive execution can split at a patient with very
    many encounters, and beside it the patients that have none.
    """
    enc = encounters.select(F.col("Id").alias("encounter_id"), F.col("PATIENT").alias("_pat"))
    seen = enc.select("_pat").distinct()
    without = patients.join(seen, F.col("Id") == F.col("_pat"), "left_anti")
    return patients.join(enc, F.col("Id") == F.col("_pat")).select(F.col("Id").alias("patient_id"), "encounter_id").union(
        without.select("Id", F.lit(None).cast(enc.schema["encounter_id"].dataType)))


def join_condition_encounter(conditions: DataFrame, encounters: DataFrame) -> DataFrame:
    """Conditions inner-joined to encounters; orphan conditions drop out."""
    enc = encounters.select(F.col("Id").alias("encounter_id"), F.col("ENCOUNTERCLASS").alias("encounter_class"))
    return conditions.join(enc, F.col("ENCOUNTER") == F.col("encounter_id"), "inner").select(
        F.col("CODE").alias("snomed_code"), "encounter_id", "encounter_class")


def scalar_subquery(encounters: DataFrame) -> DataFrame:
    """Every encounter with two uncorrelated one-value subqueries attached:
    the latest START text and the total of all encounter cost."""
    total = encounters.agg(F.sum(parse_money(F.col("TOTAL_CLAIM_COST")))).scalar()
    return encounters.select(F.col("Id").alias("encounter_id"),
                             latest_start_text(encounters).alias("latest_start"),
                             total.cast(SUM_MONEY).alias("all_encounter_cost"))


# Aggregates ------------------------------------------------------------------------

def _cost() -> F.Column:
    return parse_money(F.col("TOTAL_CLAIM_COST"))


def group_by_keys(encounters: DataFrame) -> DataFrame:
    """Rows per (site of care, payer id, service year); NULL keys form groups."""
    return encounters.groupBy(F.col("ENCOUNTERCLASS").alias("encounter_class"), F.col("PAYER").alias("payer_id"),
                              F.substring("START", 1, 4).alias("year")).agg(F.count(F.lit(1)).alias("rows"))


def count_rows(encounters: DataFrame) -> DataFrame:
    """COUNT(*) per site of care."""
    return encounters.groupBy(F.col("ENCOUNTERCLASS").alias("encounter_class")).agg(
        F.count(F.lit(1)).alias("rows"))


def count_non_null(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Per patients row, the matching encounters counted by encounter id (0
    for a patient without visits).  Encounters are counted before the join."""
    visits = encounters.groupBy(F.col("PATIENT").alias("_pat")).agg(F.count("Id").alias("_visits"))
    rows = patients.groupBy(F.col("Id").alias("patient_id")).agg(F.count(F.lit(1)).alias("_rows"))
    return rows.join(visits, F.col("patient_id") == F.col("_pat"), "left").select(
        "patient_id", (F.col("_rows") * F.coalesce("_visits", F.lit(0))).alias("encounters"))


def count_distinct(conditions: DataFrame) -> DataFrame:
    """Exact distinct patients and records per diagnosis code."""
    return conditions.groupBy(F.col("CODE").alias("snomed_code")).agg(
        F.countDistinct("PATIENT").alias("patients"), F.count(F.lit(1)).alias("records"))


def sum_cost(encounters: DataFrame) -> DataFrame:
    """Exact cost per site of care; NULL when every cost is NULL."""
    return encounters.groupBy(F.col("ENCOUNTERCLASS").alias("encounter_class")).agg(
        F.sum(_cost()).cast(SUM_MONEY).alias("total_cost"))


def avg_cost(encounters: DataFrame) -> DataFrame:
    """Average cost per site of care over non-NULL costs, with both counts,
    rounded half away from zero to cents."""
    g = encounters.groupBy(F.col("ENCOUNTERCLASS").alias("encounter_class")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(_cost()).alias("valued"), F.sum(_cost()).alias("_sum"))
    return g.select("encounter_class", "rows", "valued",
                    ratio_half_up(F.col("_sum"), F.col("valued"), multiplier=1, digits=2).alias("avg_cost"))


def max_value(claims: DataFrame) -> DataFrame:
    """The greatest NOTES text (binary order) and latest FROMDATE text per type."""
    return claims.groupBy("TYPE").agg(F.max("NOTES").alias("max_notes"), F.max("FROMDATE").alias("max_fromdate")) \
        .withColumnRenamed("TYPE", "type")


def conditional_aggregate(claims: DataFrame) -> DataFrame:
    """Conditional count and sums in one pass over the claim lines."""
    is_charge = F.col("TYPE") == F.lit("CHARGE")
    return claims.agg(
        F.count_if(is_charge).alias("charge_lines"),
        F.sum(F.when(is_charge, parse_money(F.col("AMOUNT"))).otherwise(F.lit(0))).cast(SUM_MONEY)
        .alias("charged"),
        F.sum(F.when(F.col("TYPE") == F.lit("PAYMENT"), parse_money(F.col("PAYMENTS"))).otherwise(F.lit(0)))
        .cast(SUM_MONEY).alias("paid"))


def share_of_total(encounters: DataFrame) -> DataFrame:
    """Each site of care's share of all encounter cost, to two decimals."""
    g = sum_cost(encounters)
    g = g.withColumn("_all", F.sum("total_cost").over(Window.partitionBy()))
    return g.select("encounter_class", "total_cost",
                    ratio_half_up(F.col("total_cost"), F.col("_all"), 100, 2).alias("pct_of_total"))


def ratio_of_sums(encounters: DataFrame) -> DataFrame:
    """Weighted coverage rate per payer id: 100 x sum(coverage) / sum(cost)."""
    g = encounters.groupBy(F.col("PAYER").alias("payer_id")).agg(
        F.sum(_cost()).cast(SUM_MONEY).alias("total_cost"),
        F.sum(parse_money(F.col("PAYER_COVERAGE"))).cast(SUM_MONEY).alias("payer_covered"))
    return g.withColumn("pct_covered", ratio_half_up(F.col("payer_covered"), F.col("total_cost"), 100, 1))


# Orderings --------------------------------------------------------------------------

def sort_by_cost(patient_costs: DataFrame) -> DataFrame:
    """Patients by rounded cost descending (NULLs last), then id."""
    return patient_costs.select("patient_id", round_money(F.col("total_cost")).alias("total_cost")) \
        .orderBy(F.desc_nulls_last("total_cost"), F.asc_nulls_first("patient_id"))


def sort_multi_key(patient_costs: DataFrame) -> DataFrame:
    """Patients by age band, then gender, then id; the band labels sort in age order."""
    return patient_costs.select(band_of(F.col("age")).alias("age_band"), "gender", "patient_id") \
        .orderBy(F.asc_nulls_first("age_band"), F.asc_nulls_first("gender"), F.asc_nulls_first("patient_id"))


def top_k(claims: DataFrame, k: int = 20) -> DataFrame:
    """The k procedure codes on charge lines with the most lines (then code)."""
    g = filter_charge_lines(claims).groupBy("procedure_code").agg(F.count(F.lit(1)).alias("lines"))
    return g.orderBy(F.desc("lines"), F.asc_nulls_first("procedure_code")).limit(k)


# Scalar rules ---------------------------------------------------------------------------

def blank_to_null(encounters: DataFrame) -> DataFrame:
    """Blank or white-space-only text as NULL (coverage and payer id)."""
    return encounters.select(F.col("Id").alias("encounter_id"),
                             null_if_blank(F.col("PAYER_COVERAGE")).alias("payer_coverage_text"),
                             null_if_blank(F.col("PAYER")).alias("payer_id"))


def parse_money_values(encounters: DataFrame) -> DataFrame:
    """Money text to exact cents; junk and blanks are NULL."""
    return encounters.select(F.col("Id").alias("encounter_id"), F.col("TOTAL_CLAIM_COST").alias("raw"),
                             _cost().alias("total_cost"))


def coalesce_zero(patient_costs: DataFrame) -> DataFrame:
    """Patient totals where no cost at all counts as 0."""
    return patient_costs.select("patient_id", "encounters", "total_cost")


def year_prefix(encounters: DataFrame) -> DataFrame:
    """The first four characters of START as the service year."""
    return encounters.select(F.col("Id").alias("encounter_id"), F.substring("START", 1, 4).alias("year"))


def elapsed_days(encounters: DataFrame) -> DataFrame:
    """Fractional days from START to STOP; NULL if either is unparsable."""
    days = fractional_days_between(F.unix_seconds(parse_utc_timestamp(F.col("START"))),
                                   F.unix_seconds(parse_utc_timestamp(F.col("STOP"))))
    return encounters.select(F.col("Id").alias("encounter_id"), days.alias("days"))


def age_elapsed_rule(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Whole years of 365.25 days from birth to the latest START."""
    return patients.withColumn("_as_of", latest_start_seconds(encounters)).select(
        F.col("Id").alias("patient_id"),
        age_elapsed(parse_date(F.col("BIRTHDATE")), F.col("_as_of")).alias("age"))


def age_calendar_rule(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Year of the latest START minus the birth year."""
    return patients.withColumn("_as_of", latest_start_text(encounters)).select(
        F.col("Id").alias("patient_id"), age_calendar(F.col("BIRTHDATE"), F.col("_as_of")).alias("age"))


def round_measures(encounters: DataFrame) -> DataFrame:
    """Cost per site of care rounded half away from zero to 0, 1 and 2 decimals."""
    g = encounters.groupBy(F.col("ENCOUNTERCLASS").alias("encounter_class")).agg(F.sum(_cost()).alias("_s"))
    return g.select("encounter_class", round_money(F.col("_s"), 0).alias("cost_0"),
                    round_money(F.col("_s"), 1).alias("cost_1"), round_money(F.col("_s"), 2).alias("cost_2"))


def percent_arithmetic(patient_costs: DataFrame, claims: DataFrame) -> DataFrame:
    """The whole-number arithmetic of the headline findings: the cohort size
    k = max(1, round half to even of n x 0.1), floor(100 k / n), and the
    paid share of charges rounded half to even."""
    n = patient_costs.count()
    k = cohort_size(n)
    totals = claims.agg(
        F.sum(F.when(F.col("TYPE") == F.lit("CHARGE"), parse_money(F.col("AMOUNT")))).alias("_charged"),
        F.sum(parse_money(F.col("PAYMENTS"))).alias("_paid"))
    return totals.select(
        F.lit(n).cast("long").alias("patients"), F.lit(k).cast("long").alias("cohort_size"),
        (F.lit(None) if n == 0 else F.lit((100 * k) // n)).cast("long").alias("pct_of_patients"),
        ratio_half_even(F.col("_paid"), F.col("_charged"), 100).alias("pct_paid"))
