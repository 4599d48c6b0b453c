"""Additive diagnosis cost: each encounter's cost split over its diagnoses.

In the standard diagnosis report every condition record carries its
encounter's whole cost, so diagnosis costs overlap.  Here an encounter's
cost is divided evenly over the distinct codes recorded at it, in whole
cents (truncated toward zero) with the remainder cents going to the first
codes in code order, so the attributed costs of an encounter add up exactly
to its cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.money import parse_money
from claimlens.operators.ranking import grouped_row_number
from claimlens.plans.audits import distinct_by_key

SUM_MONEY = "decimal(28,2)"


def truncating_quotient(a, b):
    """a / b for longs, truncated toward zero."""
    return F.call_function("div", a, b)


def condition_cost_attribution(conditions: DataFrame, encounters: DataFrame) -> DataFrame:
    """Per diagnosis code: encounters, distinct patients and attributed cost.

    Only encounters with a cost and at least one recorded code take part;
    encounters are deduplicated by Id and codes by (encounter, code).
    """
    codes = conditions.where(F.col("CODE").isNotNull()).select(
        F.col("ENCOUNTER").alias("_eid"), F.col("CODE").alias("snomed_code")).distinct()
    enc = distinct_by_key(encounters, "Id", ["PATIENT", "TOTAL_CLAIM_COST"]).select(
        F.col("Id").alias("_eid"), F.col("PATIENT").alias("patient_id"),
        (parse_money(F.col("TOTAL_CLAIM_COST")) * 100).cast("long").alias("_cents")) \
        .where(F.col("_cents").isNotNull())
    joined = codes.join(enc, "_eid", "inner")
    per_enc = joined.groupBy("_eid").agg(F.count(F.lit(1)).alias("_k"))
    ranked = grouped_row_number(joined.join(per_enc, "_eid"), ["_eid"], [F.asc("snomed_code")], "_i")
    base = truncating_quotient(F.col("_cents"), F.col("_k"))
    rest = F.col("_cents") - base * F.col("_k")
    share = base + F.when(F.col("_i") <= F.abs(rest), F.signum(rest).cast("long")).otherwise(0)
    return ranked.groupBy("snomed_code").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.countDistinct("patient_id").alias("patients"),
        (F.sum(share).cast("decimal(38,0)") / 100).cast(SUM_MONEY).alias("attributed_cost"))
