"""Data that may leave the house: encounter costs without patient identities."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.classify import payer_type
from claimlens.functions.money import parse_money
from claimlens.functions.text import blank_to_null
from claimlens.functions.time import age_elapsed, parse_date, parse_utc_timestamp
from claimlens.operators.joins import broadcast_if_small
from claimlens.operators.materialize import small_or_checkpoint
from claimlens.plans.audits import distinct_by_key

OLDEST_AGE = 90
_BLOCK = 64   # bytes that SHA-256 works on at once


def keyed_hash(value: Column, secret: bytes, purpose: str) -> Column:
    """HMAC-SHA-256 of a text; equal ids of different ``purpose`` get unlike keys."""
    key = (hashlib.sha256(secret).digest() if len(secret) > _BLOCK else secret).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.concat(inner, F.encode(F.concat(F.lit(purpose + ":"), value), "UTF-8"))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(message, 256))), 256)


def _only_value(col: Column) -> Column:
    """The one non-blank value of a group; NULL if there are several or none."""
    value = blank_to_null(col)
    return F.when(F.min(value) == F.max(value), F.min(value))


def deidentified_encounters(encounters: DataFrame, payers: DataFrame, patients: DataFrame, secret: bytes) -> DataFrame:
    """One row per encounter that can be shared without exposing patients.

    Ids become keyed hashes, so nobody can recompute them from a list of ids
    without the secret.  Service times become years, ages from 90 on become 90.
    A patient whose rows disagree on sex or birth date has none.  The query plan
    holds the secret: keep event logs as safe as the secret itself.
    """
    visits = distinct_by_key(encounters, "Id", ["PATIENT", "START", "ENCOUNTERCLASS", "PAYER", "TOTAL_CLAIM_COST", "PAYER_COVERAGE"])
    plans = payers.select(F.col("Id").alias("_payer"), "NAME", "OWNERSHIP").dropDuplicates(["_payer"])
    people, _ = small_or_checkpoint(patients.groupBy(F.col("Id").alias("_person")).agg(
        _only_value(F.upper("GENDER")).alias("gender"), _only_value(F.col("BIRTHDATE")).alias("_born")))
    joined = (visits.join(broadcast_if_small(plans), F.col("PAYER") == F.col("_payer"), "left")
              .join(people, F.col("PATIENT") == F.col("_person"), "left"))
    age = age_elapsed(parse_date(F.col("_born")), F.unix_seconds(parse_utc_timestamp(F.col("START"))))
    return joined.select(
        keyed_hash(F.col("Id"), secret, "encounter").alias("encounter_key"), keyed_hash(F.col("PATIENT"), secret, "patient").alias("patient_key"),
        F.substring("START", 1, 4).alias("year"), F.col("ENCOUNTERCLASS").alias("encounter_class"), payer_type(F.col("NAME"), F.col("OWNERSHIP")).alias("payer_type"),
        "gender", F.when(age >= OLDEST_AGE, OLDEST_AGE).otherwise(age).alias("age"),
        parse_money(F.col("TOTAL_CLAIM_COST")).alias("total_cost"), parse_money(F.col("PAYER_COVERAGE")).alias("payer_coverage"))
