"""The two cleaned models every report reads.

``encounter_claims``: one row per encounter with its cost split into payer
and patient parts, the payer class and patient demographics.

``patient_cost``: one row per patient with age, visit count and total
encounter cost; patients without visits get 0 and 0.

Neither model deduplicates: a repeated payer or patient row multiplies the
encounters that join it, as a plain SQL join over the export would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.classify import payer_type
from claimlens.functions.money import MONEY, parse_money
from claimlens.functions.time import (
    age_calendar, age_elapsed, parse_date, parse_utc_timestamp)
from claimlens.operators.joins import broadcast_if_small

ENCOUNTER_CLAIMS_COLUMNS = (
    "encounter_id", "patient_id", "year", "encounter_class", "total_cost",
    "payer_coverage", "patient_resp", "payer_name", "payer_type", "gender", "birthdate")

PATIENT_COST_COLUMNS = ("patient_id", "gender", "age", "encounters", "total_cost")

AGE_RULES = ("elapsed", "calendar")


def payer_classes(payers: DataFrame) -> DataFrame:
    """Each payers row with its class: payer_id, payer_name, payer_type."""
    return payers.select(
        F.col("Id").alias("payer_id"),
        F.col("NAME").alias("payer_name"),
        payer_type(F.col("NAME"), F.col("OWNERSHIP")).alias("payer_type"))


def encounter_claims(encounters: DataFrame, payers: DataFrame, patients: DataFrame) -> DataFrame:
    """Encounter-level claims model.

    Encounters left-join payers on PAYER and patients on PATIENT; an
    unknown or NULL id keeps the encounter with NULL payer and patient
    fields (payer class 'Private').  Money is exact cents; the patient part
    is cost minus coverage and may be negative.

    The payer table is small and is broadcast behind a row-count check.
    The patient join is a shuffle join: patients grow with the data, and
    adaptive execution splits the partition of a patient with very many
    encounters.
    """
    enc = encounters.select(
        F.col("Id").alias("encounter_id"),
        F.col("PATIENT").alias("patient_id"),
        F.substring(F.col("START"), 1, 4).alias("year"),
        F.col("ENCOUNTERCLASS").alias("encounter_class"),
        parse_money(F.col("TOTAL_CLAIM_COST")).alias("total_cost"),
        parse_money(F.col("PAYER_COVERAGE")).alias("payer_coverage"),
        F.col("PAYER").alias("_payer"))
    pay = payers.select(F.col("Id").alias("_payer_key"), F.col("NAME").alias("payer_name"),
                        F.col("OWNERSHIP").alias("_ownership"))
    pat = patients.select(F.col("Id").alias("_patient_key"), F.col("GENDER").alias("gender"),
                          F.col("BIRTHDATE").alias("_birth_text"))
    joined = (enc
              .join(broadcast_if_small(pay), F.col("_payer") == F.col("_payer_key"), "left")
              .join(pat, F.col("patient_id") == F.col("_patient_key"), "left"))
    return joined.select(
        "encounter_id", "patient_id", "year", "encounter_class", "total_cost",
        "payer_coverage",
        (F.col("total_cost") - F.col("payer_coverage")).cast(MONEY).alias("patient_resp"),
        "payer_name",
        payer_type(F.col("payer_name"), F.col("_ownership")).alias("payer_type"),
        "gender",
        parse_date(F.col("_birth_text")).alias("birthdate"))


def payer_type_totals_by_patient(encounters: DataFrame, payers: DataFrame, patients: DataFrame) -> DataFrame:
    """The encounter claims added up per patient and payer type.

    Equal to grouping ``encounter_claims``, but encounters are aggregated
    before they meet patients; repeated patients rows multiply the sums.
    """
    pay = payers.select(F.col("Id").alias("_payer_key"), payer_type(F.col("NAME"), F.col("OWNERSHIP")).alias("_type"))
    cost, covered = parse_money(F.col("TOTAL_CLAIM_COST")), parse_money(F.col("PAYER_COVERAGE"))
    unknown = payer_type(F.lit(None).cast("string"), F.lit(None).cast("string"))
    sums = (encounters.select("PATIENT", "PAYER", cost.alias("total_cost"), covered.alias("payer_coverage"), (cost - covered).alias("patient_resp"))
            .join(broadcast_if_small(pay), F.col("PAYER") == F.col("_payer_key"), "left")
            .groupBy(F.col("PATIENT").alias("patient_id"), F.coalesce("_type", unknown).alias("payer_type"))
            .agg(F.count(F.lit(1)).alias("encounters"), *[F.sum(c).alias(c) for c in ("total_cost", "payer_coverage", "patient_resp")]))
    copies = patients.groupBy(F.col("Id").alias("_patient_key")).agg(F.count(F.lit(1)).alias("_copies"))
    times = F.coalesce("_copies", F.lit(1))
    return sums.join(copies, F.col("patient_id") == F.col("_patient_key"), "left").select(
        "patient_id", "payer_type", *[(F.col(c) * times).alias(c) for c in ("encounters", "total_cost", "payer_coverage", "patient_resp")])


def latest_start_seconds(encounters: DataFrame) -> Column:
    """Epoch seconds of the latest parseable START, as a scalar subquery."""
    return encounters.agg(
        F.max(F.unix_seconds(parse_utc_timestamp(F.col("START"))))).scalar()


def latest_start_text(encounters: DataFrame) -> Column:
    """The text maximum of START, as a scalar subquery."""
    return encounters.agg(F.max(F.col("START"))).scalar()


def encounter_totals_by_patient(encounters: DataFrame) -> DataFrame:
    """Visits and summed cost per PATIENT, aggregated before any join.

    Partial aggregation collapses a patient's rows on each executor before
    the shuffle, so a patient holding a large share of encounters costs one
    row per task rather than one per visit.
    """
    return encounters.groupBy(F.col("PATIENT").alias("_patient")).agg(
        F.count(F.lit(1)).alias("_visits"),
        F.sum(parse_money(F.col("TOTAL_CLAIM_COST"))).alias("_cost"))


def patient_cost(patients: DataFrame, encounters: DataFrame, age_rule: str = "elapsed") -> DataFrame:
    """Patient-level cost model.

    One row per distinct (Id, GENDER, BIRTHDATE text) of patients.  Each
    patients row joins all encounters with that PATIENT, so an exactly
    repeated patient row doubles the patient's visits and cost.  Orphan
    encounters are left out.

    ``age_rule='elapsed'``: whole years of 365.25 days from UTC midnight of
    BIRTHDATE to the latest START of all encounters, time of day counted.
    ``age_rule='calendar'``: the year of the text maximum of START minus the
    birth year.  Age is NULL when BIRTHDATE is missing or unparsable.
    """
    if age_rule not in AGE_RULES:
        raise ValueError(f"age_rule must be one of {AGE_RULES}")
    per_patient = encounter_totals_by_patient(encounters)
    pat = patients.select(F.col("Id"), F.col("GENDER"), F.col("BIRTHDATE"))
    joined = pat.join(per_patient, F.col("Id") == F.col("_patient"), "left")
    grouped = joined.groupBy("Id", "GENDER", "BIRTHDATE").agg(
        F.sum(F.coalesce(F.col("_visits"), F.lit(0))).cast("long").alias("encounters"),
        F.coalesce(F.sum(F.col("_cost")), F.lit(0)).cast(MONEY).alias("total_cost"))
    if age_rule == "elapsed":
        grouped = grouped.withColumn("_as_of", latest_start_seconds(encounters))
        age = age_elapsed(parse_date(F.col("BIRTHDATE")), F.col("_as_of"))
    else:
        grouped = grouped.withColumn("_as_of", latest_start_text(encounters))
        age = age_calendar(F.col("BIRTHDATE"), F.col("_as_of"))
    return grouped.select(
        F.col("Id").alias("patient_id"),
        F.col("GENDER").alias("gender"),
        age.cast("int").alias("age"),
        "encounters",
        "total_cost")


def patient_ages(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Both age rules side by side for every patients row."""
    elapsed = age_elapsed(parse_date(F.col("BIRTHDATE")), F.col("_as_of_seconds"))
    calendar = age_calendar(F.col("BIRTHDATE"), F.col("_as_of_text"))
    out = patients.withColumn("_as_of_seconds", latest_start_seconds(encounters)) \
        .withColumn("_as_of_text", latest_start_text(encounters)).select(F.col("Id").alias("patient_id"),
                          elapsed.alias("age_elapsed"), calendar.alias("age_calendar"))
    return out.withColumn(
        "rules_differ",
        F.when(F.col("age_elapsed").isNotNull() & F.col("age_calendar").isNotNull(),
               F.col("age_elapsed") != F.col("age_calendar")))
