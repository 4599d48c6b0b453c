"""Claim-line finance: settlement, collection gaps, reconciliation, balances
and posting lag.

Transactions are deduplicated on their ID (rows with one ID are copies) and
their TYPE is compared after trimming and upper-casing, so a stray 'charge'
still settles its line.  Money is summed exactly and kept in cents.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.money import parse_money
from claimlens.functions.rounding import ratio_half_up
from claimlens.functions.time import parse_utc_timestamp, utc_date, whole_days_between
from claimlens.operators.joins import join_on_keys
from claimlens.operators.materialize import small_or_checkpoint
from claimlens.operators.selection import nearest_rank_percentiles
from claimlens.plans.audits import distinct_by_key
from claimlens.plans.reports import charge_lines
from claimlens.session import ensure_checkpoint_dir

SUM_MONEY = "decimal(28,2)"
TOP_PAYMENT_CODES = 20


def _type() -> Column:
    return F.upper(F.trim(F.col("TYPE")))


def _zero() -> Column:
    return F.lit(0).cast(SUM_MONEY)


def _sum_when(cond: Column, money_col: str) -> Column:
    """Exact sum of a money column over rows meeting ``cond``; 0 when none."""
    return F.coalesce(F.sum(F.when(cond, parse_money(F.col(money_col)))), _zero()).cast(SUM_MONEY)


def charge_settlement(claims: DataFrame) -> DataFrame:
    """Per charge id: charged, paid, adjusted, transferred and the balance."""
    tx = distinct_by_key(claims, "ID", ["CHARGEID", "TYPE", "AMOUNT", "PAYMENTS", "ADJUSTMENTS", "TRANSFERS"])
    t = _type()
    per_charge = tx.groupBy(F.col("CHARGEID").alias("charge_id")).agg(
        F.max(t == F.lit("CHARGE")).alias("has_charge"),
        _sum_when(t == F.lit("CHARGE"), "AMOUNT").alias("charged"),
        _sum_when(t == F.lit("PAYMENT"), "PAYMENTS").alias("paid"),
        _sum_when(t == F.lit("ADJUSTMENT"), "ADJUSTMENTS").alias("adjusted"),
        _sum_when(t.isin("TRANSFEROUT", "TRANSFERIN"), "TRANSFERS").alias("transferred"))
    return per_charge.select(
        "charge_id", F.coalesce(F.col("has_charge"), F.lit(False)).alias("has_charge"),
        "charged", "paid", "adjusted", "transferred",
        (F.col("charged") - F.col("paid") - F.col("adjusted")).cast(SUM_MONEY).alias("balance"))


def payment_gap_by_procedure(claims: DataFrame) -> DataFrame:
    """Charged versus paid per procedure code.

    Every transaction takes the code of the CHARGE row of its charge id
    (NULL when there is none, or it is blank), so payments land on the
    procedure they settle.  The charge-id-to-code table has one row per
    charge and is joined by charge id.
    """
    tx = distinct_by_key(claims, "ID", ["CHARGEID", "TYPE", "PROCEDURECODE", "AMOUNT", "PAYMENTS"])
    t = _type()
    codes = (tx.where(t == F.lit("CHARGE"))
             .groupBy(F.col("CHARGEID").alias("_cid"))
             .agg(F.max(F.when(F.col("PROCEDURECODE") != F.lit(""), F.col("PROCEDURECODE"))).alias("procedure_code")))
    per_charge = tx.groupBy("CHARGEID").agg(
        F.count(F.when(t == F.lit("CHARGE"), 1)).alias("_lines"),
        F.sum(F.when(t == F.lit("CHARGE"), parse_money(F.col("AMOUNT")))).alias("_charged"),
        F.sum(F.when(t == F.lit("PAYMENT"), parse_money(F.col("PAYMENTS")))).alias("_paid"))
    joined = per_charge.join(codes, F.col("CHARGEID").eqNullSafe(F.col("_cid")), "left")
    out = joined.groupBy("procedure_code").agg(
        F.sum("_lines").cast("long").alias("charge_lines"),
        F.coalesce(F.sum("_charged"), _zero()).cast(SUM_MONEY).alias("charged"),
        F.coalesce(F.sum("_paid"), _zero()).cast(SUM_MONEY).alias("paid"))
    return out.withColumn("pct_paid", ratio_half_up(F.col("paid"), F.col("charged"), 100, 1))


def encounter_charge_reconciliation(encounters: DataFrame, claims: DataFrame) -> DataFrame:
    """Each encounter's billed total against the sum of its charge lines.

    Charge lines are aggregated per encounter before the join, so an
    encounter with very many lines is one row by then.
    """
    enc = distinct_by_key(encounters, "Id", ["TOTAL_CLAIM_COST"])
    tx = distinct_by_key(claims, "ID", ["APPOINTMENTID", "TYPE", "AMOUNT"]).where(_type() == F.lit("CHARGE"))
    lines = tx.groupBy(F.col("APPOINTMENTID").alias("_eid")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(parse_money(F.col("AMOUNT"))).alias("_sum"))
    joined = enc.join(lines, enc["Id"] == lines["_eid"], "left")
    billed = parse_money(F.col("TOTAL_CLAIM_COST"))
    line_charges = F.coalesce(F.col("_sum"), _zero()).cast(SUM_MONEY)
    return joined.select(
        F.col("Id").alias("encounter_id"), billed.alias("billed"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("charge_lines"),
        line_charges.alias("line_charges"),
        (billed - line_charges).cast(SUM_MONEY).alias("difference"))


def outstanding_by_payer_type(claims: DataFrame, enc: DataFrame) -> DataFrame:
    """Open balances on charge lines by the payer type of their encounter.

    Charge lines are summed per encounter first; the per-encounter totals
    then join the encounter model (repeated encounter or payer rows
    multiply, unknown encounters give payer type NULL).
    """
    tx = distinct_by_key(claims, "ID", ["APPOINTMENTID", "TYPE", "OUTSTANDING"]).where(_type() == F.lit("CHARGE"))
    per_enc = tx.groupBy(F.col("APPOINTMENTID").alias("_eid")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(parse_money(F.col("OUTSTANDING"))).alias("_out"))
    types = enc.select(F.col("encounter_id"), "payer_type")
    joined = per_enc.join(types, per_enc["_eid"] == types["encounter_id"], "left")
    return joined.groupBy("payer_type").agg(
        F.sum("_n").cast("long").alias("charge_lines"),
        F.coalesce(F.sum("_out"), _zero()).cast(SUM_MONEY).alias("outstanding"))


def posting_lag_by_type(claims: DataFrame) -> DataFrame:
    """Days from service to posting per transaction type: nearest-rank
    median and 95th percentile, maximum and the count over 90 days."""
    ensure_checkpoint_dir(claims.sparkSession)
    tx = distinct_by_key(claims, "ID", ["TYPE", "FROMDATE", "TODATE"])
    # The deduplicated lags feed three passes; build them (a shuffle of the
    # claim lines) once.
    lags = tx.select(
        _type().alias("type"),
        whole_days_between(F.unix_seconds(parse_utc_timestamp(F.col("FROMDATE"))),
                           F.unix_seconds(parse_utc_timestamp(F.col("TODATE")))).alias("lag_days")) \
        .where(F.col("lag_days").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = lags.groupBy("type").agg(
            F.count(F.lit(1)).alias("transactions"),
            F.max("lag_days").cast("int").alias("max_lag"),
            F.count(F.when(F.col("lag_days") > 90, 1)).alias("late_90"))
        stats, _ = small_or_checkpoint(stats)
        pct, _ = small_or_checkpoint(
            nearest_rank_percentiles(lags, "lag_days", ["type"], {"p50_lag": 50, "p95_lag": 95}))
    finally:
        lags.unpersist()
    joined = join_on_keys(stats, pct, ["type"], "left")
    return joined.select(
        "type", "transactions", F.col("p50_lag").cast("int").alias("p50_lag"),
        F.col("p95_lag").cast("int").alias("p95_lag"), "max_lag", "late_90")


def top_procedures_by_payments(claims: DataFrame, n: int = TOP_PAYMENT_CODES) -> DataFrame:
    """The ``n`` procedure codes collecting the most payments."""
    rows = claims.where((F.col("TYPE") == F.lit("PAYMENT")) & F.col("PROCEDURECODE").isNotNull()
                        & (F.col("PROCEDURECODE") != F.lit("")))
    groups = rows.groupBy(F.col("PROCEDURECODE").alias("procedure_code")).agg(
        F.count(F.lit(1)).alias("payment_lines"),
        F.sum(parse_money(F.col("PAYMENTS"))).cast(SUM_MONEY).alias("total_paid"))
    return groups.orderBy(F.desc_nulls_last("total_paid"), F.asc_nulls_first("procedure_code")).limit(n)


def procedure_charges_by_site_of_care(claims: DataFrame, encounters: DataFrame) -> DataFrame:
    """Charges per procedure code and the site of care of their encounter.

    Lines are summed per (encounter, code) before the join, and the
    encounter side is reduced to one row per encounter with its class and
    row count, so repeated encounter rows still multiply the lines.
    """
    lines = charge_lines(claims).groupBy(F.col("APPOINTMENTID").alias("_eid"), "PROCEDURECODE").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(parse_money(F.col("AMOUNT"))).alias("_sum"))
    enc = encounters.groupBy(F.col("Id").alias("_id"), F.col("ENCOUNTERCLASS").alias("encounter_class")) \
        .agg(F.count(F.lit(1)).alias("_copies"))
    joined = lines.join(enc, lines["_eid"] == enc["_id"], "left")
    copies = F.coalesce(F.col("_copies"), F.lit(1))
    return joined.groupBy("encounter_class", F.col("PROCEDURECODE").alias("procedure_code")).agg(
        F.sum(F.col("_n") * copies).cast("long").alias("claim_lines"),
        F.sum(F.col("_sum") * copies).cast(SUM_MONEY).alias("total_charged"))


def recurring_procedure_review(claims: DataFrame, encounters: DataFrame) -> DataFrame:
    """Procedures that patients receive on several days: how often, where and at what charge per day.

    Lines are first added up by patient, day and site.  What then meets in one
    task is bounded by the calendar: a patient's days with one procedure, and
    the different gaps between them.
    """
    lines = distinct_by_key(claims.where("TYPE = 'CHARGE' and PROCEDURECODE != ''"), "ID", ["PATIENTID", "APPOINTMENTID", "PROCEDURECODE", "FROMDATE", "AMOUNT"])
    sites = encounters.groupBy(F.col("Id").alias("APPOINTMENTID")).agg(F.max("ENCOUNTERCLASS").alias("encounter_class"))
    day = F.unix_date(utc_date(parse_utc_timestamp(F.col("FROMDATE"))))
    days = (lines.withColumn("day", day).where("day is not null").join(sites, "APPOINTMENTID", "left")
            .groupBy(F.col("PROCEDURECODE").alias("procedure_code"), "encounter_class", "PATIENTID", "day")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(parse_money(F.col("AMOUNT"))).alias("charged")))
    own = Window.partitionBy("procedure_code", "PATIENTID")
    before = own.orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    again = (days.withColumns({"gap": F.col("day") - F.max("day").over(before), "first": F.min("day").over(own), "last": F.max("day").over(own)})
             .where("first < last"))
    reviewed = again.groupBy("procedure_code", "encounter_class").agg(
        F.count_distinct("PATIENTID").alias("patients"), F.count(F.lit(1)).alias("patient_days"), F.sum("lines").alias("claim_lines"),
        F.coalesce(F.sum("charged"), _zero()).cast(SUM_MONEY).alias("total_charged"),
        F.expr("percentile_disc(0.5) within group (order by gap)").cast("int").alias("median_gap_days"))
    per_day = F.round(F.col("total_charged") / F.col("patient_days").cast("decimal(12,0)"), 2).cast(SUM_MONEY)
    return reviewed.select("procedure_code", "encounter_class", "patients", "patient_days", "claim_lines", "total_charged", per_day.alias("charge_per_day"), "median_gap_days")
