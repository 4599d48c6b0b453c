"""Figures for payers' contracts and collections: cost per member, case-mix
adjusted cost of care organizations, aging of open balances, and the steps
between the totals of the encounter and the patient reports.

Encounters are added up per patient, payer or kind of visit before any join,
so a patient with a large share of all visits costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.money import parse_money
from claimlens.functions.time import parse_date, parse_utc_timestamp, whole_days_between
from claimlens.operators.joins import join_on_keys
from claimlens.plans.audits import distinct_by_key
from claimlens.plans.finance import SUM_MONEY, _type, _zero, charge_settlement
from claimlens.plans.trends import _avg_cents

ROLLING_MONTHS = 12
# Upper limits in days of the age bands of open balances.
AGE_BANDS = ((30, "0-30"), (60, "31-60"), (90, "61-90"), (120, "91-120"), (365, "121-365"))


def _cost() -> Column:
    return parse_money(F.col("TOTAL_CLAIM_COST"))


def _money_sum(col: str) -> Column:
    return F.coalesce(F.sum(col), _zero()).cast(SUM_MONEY)


def _month_index(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def cost_per_member_month(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Monthly cost per living patient, with or without visits, and its twelve-month rate.

    A patient counts from the month of birth to the month of death; a missing
    date sets no limit.  Each patient adds one to the month it joins and takes
    one from the month after it leaves, so membership is a running sum over
    months, not a join of patients with months.
    """
    people = patients.where("Id is not null").groupBy("Id").agg(
        _month_index(F.min(parse_date(F.col("BIRTHDATE")))).alias("_from"),
        _month_index(F.max(parse_date(F.col("DEATHDATE")))).alias("_to"))
    lived = people.where("_from is null or _to is null or _from <= _to")
    changes = lived.select(F.inline(F.array(
        F.struct(F.coalesce("_from", F.lit(0)).alias("_m"), F.lit(1).alias("_change")),
        F.struct((F.col("_to") + 1).alias("_m"), F.lit(-1).alias("_change"))))).where("_m is not null")

    start = F.col("START")
    visits = (distinct_by_key(encounters, "Id", ["PATIENT", "START", "TOTAL_CLAIM_COST"])
              .where(parse_utc_timestamp(start).isNotNull())
              .groupBy("PATIENT", (F.substring(start, 1, 4).cast("int") * 12 + F.substring(start, 6, 2).cast("int") - 1).alias("_m"))
              .agg(F.count(F.lit(1)).alias("visits"), _money_sum_of_cost().alias("total_cost"))
              .join(people.select("Id"), F.col("PATIENT") == F.col("Id"), "left_semi")
              .groupBy("_m").agg(F.sum("visits").alias("visits"), F.sum("total_cost").alias("total_cost")))
    months = visits.agg(F.min("_m").alias("_first"), F.max("_m").alias("_last")).where("_first is not null") \
        .select(F.explode(F.sequence("_first", "_last")).alias("_m"))

    nothing = (F.lit(0).cast("long").alias("visits"), _zero().alias("total_cost"))
    by_month = (visits.select("_m", "visits", "total_cost", F.lit(0).alias("_change"), F.lit(False).alias("_shown"))
                .union(months.select("_m", *nothing, F.lit(0), F.lit(True)))
                .union(changes.groupBy("_m").agg(F.sum("_change").alias("_change")).select("_m", *nothing, "_change", F.lit(False)))
                .groupBy("_m").agg(F.sum("visits").alias("visits"), F.sum("total_cost").cast(SUM_MONEY).alias("total_cost"),
                                   F.sum("_change").alias("_change"), F.max("_shown").alias("_shown")))
    # From here on there is one row per month.
    so_far = Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    recent = Window.orderBy("_m").rowsBetween(1 - ROLLING_MONTHS, Window.currentRow)
    shown = by_month.withColumn("members", F.sum("_change").over(so_far)).where("_shown")
    return shown.select(
        F.concat_ws("-", F.lpad(F.floor(F.col("_m") / 12).cast("string"), 4, "0"), F.lpad((F.col("_m") % 12 + 1).cast("string"), 2, "0")).alias("month"),
        "members", "visits", "total_cost",
        _avg_cents(F.col("total_cost"), F.col("members")).cast(SUM_MONEY).alias("cost_per_member"),
        _avg_cents(F.sum("total_cost").over(recent).cast(SUM_MONEY), F.sum("members").over(recent)).cast(SUM_MONEY).alias("rolling_cost_per_member"))


def _money_sum_of_cost() -> Column:
    return F.coalesce(F.sum(_cost()), _zero()).cast(SUM_MONEY)


def organization_case_mix_cost(encounters: DataFrame) -> DataFrame:
    """Each care organization's cost against what its mix of visits costs on average.

    A kind of visit is a site of care with an encounter code.  Its average over
    all organizations is the expected cost of each visit of that kind.
    """
    rows = distinct_by_key(encounters, "Id", ["ORGANIZATION", "ENCOUNTERCLASS", "CODE", "TOTAL_CLAIM_COST"])
    kinds = ["ENCOUNTERCLASS", "CODE"]
    here = rows.withColumn("_cost", _cost()).where("_cost is not null").groupBy("ORGANIZATION", *kinds).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_cost").cast(SUM_MONEY).alias("_sum"))
    everywhere = here.groupBy(*kinds).agg((F.sum("_sum").cast("double") / F.sum("_n")).alias("_mean"))
    totals = join_on_keys(here, everywhere, kinds).groupBy(F.col("ORGANIZATION").alias("organization_id")).agg(
        F.sum("_n").alias("encounters"), F.sum("_sum").cast(SUM_MONEY).alias("actual_cost"),
        F.sum(F.col("_n") * F.col("_mean")).alias("expected_cost"))
    return totals.withColumn("cost_index", F.when(F.col("expected_cost") != 0, F.col("actual_cost").cast("double") / F.col("expected_cost")))


def receivables_aging_by_payer(claims: DataFrame, encounters: DataFrame, payers: DataFrame) -> DataFrame:
    """Open and credit balances of charge lines by payer and age.

    A line is as old as its first service time, seen from the latest service
    time of all transactions.
    """
    as_of = claims.agg(F.max(F.unix_seconds(parse_utc_timestamp(F.col("FROMDATE"))))).scalar()
    lines = claims.where(_type() == "CHARGE").groupBy(F.col("CHARGEID").alias("charge_id")).agg(
        F.min(F.unix_seconds(parse_utc_timestamp(F.col("FROMDATE")))).alias("_since"), F.min_by("APPOINTMENTID", "ID").alias("_visit"))
    still_open = charge_settlement(claims).where("has_charge and balance != 0").select("charge_id", "balance")
    payer_of = encounters.groupBy(F.col("Id").alias("_visit_id")).agg(F.min("PAYER").alias("_payer"))
    names = payers.groupBy(F.col("Id").alias("_payer_id")).agg(F.min("NAME").alias("payer_name"))
    rows = (join_on_keys(still_open, lines, ["charge_id"])
            .join(payer_of, F.col("_visit") == F.col("_visit_id"), "left")
            .join(names, F.col("_payer") == F.col("_payer_id"), "left")
            .withColumn("_as_of", as_of))
    days = whole_days_between(F.col("_since"), F.col("_as_of"))
    band = F.when(days.isNull(), "unknown")
    for most, label in AGE_BANDS:
        band = band.when(days <= most, label)
    owed, credit = F.col("balance") > 0, F.col("balance") < 0
    return rows.groupBy("payer_name", band.otherwise("366+").alias("age_band")).agg(
        F.count(F.when(owed, 1)).alias("open_lines"),
        F.coalesce(F.sum(F.when(owed, F.col("balance"))), _zero()).cast(SUM_MONEY).alias("open_balance"),
        F.count(F.when(credit, 1)).alias("credit_lines"),
        F.coalesce(F.sum(F.when(credit, F.col("balance"))), _zero()).cast(SUM_MONEY).alias("credit_balance"))


BRIDGE_STEPS = ("distinct encounters", "repeated encounters", "repeated payers", "repeated patients", "payers left out", "unknown patients")


def total_cost_bridge(encounters: DataFrame, payers: DataFrame, patients: DataFrame) -> DataFrame:
    """Why encounter and patient reports differ in total: one row for each cause.

    Repeated payers and patients rows multiply the encounters that join them,
    and the patient model leaves out visits of unknown patients.
    """
    once = distinct_by_key(encounters, "Id", ["TOTAL_CLAIM_COST"]).groupBy("Id").agg(F.max(_cost()).alias("_cost"))
    first = once.agg(F.struct(F.count(F.lit(1)).alias("n"), _money_sum("_cost").alias("cost"))).scalar()
    groups = encounters.groupBy("PATIENT", "PAYER").agg(F.count(F.lit(1)).alias("_n"), _money_sum_of_cost().alias("_cost"))
    copies = {name: df.groupBy(F.col("Id").alias(f"_{name}_id")).agg(F.count(F.lit(1)).alias(name)) for name, df in (("p", payers), ("q", patients))}
    joined = (groups.join(copies["p"], F.col("PAYER") == F.col("_p_id"), "left")
              .join(copies["q"], F.col("PATIENT") == F.col("_q_id"), "left"))
    p, q = F.coalesce("p", F.lit(1)), F.coalesce("q", F.lit(0))
    r = F.greatest(q, F.lit(1))
    times = (F.lit(1), p, p * r, r, q)
    sums = joined.agg(*[F.coalesce(F.sum(F.col("_n") * t), F.lit(0)).alias(f"n{i}") for i, t in enumerate(times)],
                      *[F.coalesce(F.sum(F.col("_cost") * t), F.lit(0)).cast(SUM_MONEY).alias(f"c{i}") for i, t in enumerate(times)])
    sums = sums.withColumn("_first", first)
    n = [F.col("_first.n"), *[F.col(f"n{i}") for i in range(len(times))]]
    cost = [F.col("_first.cost"), *[F.col(f"c{i}") for i in range(len(times))]]
    return sums.select(F.inline(F.array(*[F.struct(
        F.lit(i + 1).alias("step"), F.lit(reason).alias("reason"),
        n[i].alias("encounters"), (n[i] - n[i - 1] if i else n[i]).alias("encounters_change"),
        cost[i].alias("total_cost"), (cost[i] - cost[i - 1] if i else cost[i]).cast(SUM_MONEY).alias("cost_change"))
        for i, reason in enumerate(BRIDGE_STEPS)])))
