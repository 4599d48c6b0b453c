"""Care over time: the care managers' worklist, days in care, readmission
curves, diagnoses behind charges and pathways of care."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.money import parse_money
from claimlens.functions.text import is_blank
from claimlens.functions.time import date_start_seconds, parse_date, parse_utc_timestamp, utc_date, whole_days_between
from claimlens.operators.joins import broadcast_if_small
from claimlens.plans.audits import distinct_by_key
from claimlens.plans.finance import SUM_MONEY
from claimlens.plans.metrics import top_cost_decile_patients
from claimlens.plans.utilization import inpatient_readmissions

FACILITY_CLASSES = ("inpatient", "snf", "hospice")
PATHWAY_STEPS = 4
PATHWAY_GAP_SECONDS = 90 * 86_400
PATHWAY_SHARE = 0.05
PATHWAY_PERIOD = 4   # lengths of the longest sequence that are worked on together


def _sum(col: Column | str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(SUM_MONEY)


def care_management_worklist(encounters: DataFrame, conditions: DataFrame, patient_costs: DataFrame) -> DataFrame:
    """The costliest tenth of patients, with what a care manager needs to know.

    The main site of care is the one with the most cost, the main diagnosis the
    one recorded in the most encounters; ties go to the first in code-point
    order.  Visits are added up by site first, so a patient with very many
    visits costs no task more than a few rows.
    """
    cohort = top_cost_decile_patients(patient_costs).groupBy("patient_id").agg(F.min("cohort_rank").alias("cohort_rank")).where("patient_id is not null")
    cohort = broadcast_if_small(cohort)
    own = encounters.join(cohort, encounters["PATIENT"] == cohort["patient_id"], "left_semi")
    visits = distinct_by_key(own, "Id", ["PATIENT", "START", "ENCOUNTERCLASS", "TOTAL_CLAIM_COST", "PAYER_COVERAGE"])
    cost = parse_money(F.col("TOTAL_CLAIM_COST"))
    sites = visits.groupBy(F.col("PATIENT").alias("patient_id"), "ENCOUNTERCLASS").agg(
        F.count(F.lit(1)).alias("n"), _sum(cost).alias("cost"), _sum(cost - parse_money(F.col("PAYER_COVERAGE"))).alias("owed"), F.max(parse_utc_timestamp(F.col("START"))).alias("last"))
    spend = sites.groupBy("patient_id").agg(
        F.sum("n").alias("visits"), _sum("cost").alias("total_cost"), _sum("owed").alias("patient_owes"), F.max("last").alias("last_visit"),
        F.min(F.when(F.col("ENCOUNTERCLASS").isNotNull(), F.struct(-F.col("cost"), "ENCOUNTERCLASS")))["ENCOUNTERCLASS"].alias("main_site"))

    known = conditions.join(cohort, conditions["PATIENT"] == cohort["patient_id"], "left_semi").where("CODE is not null")
    codes = known.groupBy(F.col("PATIENT").alias("patient_id"), "CODE").agg(F.count_distinct("ENCOUNTER").alias("n"), F.max(is_blank(F.col("STOP"))).alias("open"))
    diagnoses = codes.groupBy("patient_id").agg(F.min(F.struct(-F.col("n"), "CODE"))["CODE"].alias("main_diagnosis"), F.count(F.when(F.col("open"), 1)).alias("open_diagnoses"))
    again = inpatient_readmissions(own).where("readmitted").groupBy("patient_id").agg(F.count(F.lit(1)).alias("readmissions"))
    zero = F.lit(0)
    return (cohort.join(spend, "patient_id", "left").join(diagnoses, "patient_id", "left").join(again, "patient_id", "left")
            .select("patient_id", "cohort_rank", F.coalesce("visits", zero).alias("visits"), F.coalesce("total_cost", zero).cast(SUM_MONEY).alias("total_cost"),
                    F.coalesce("patient_owes", zero).cast(SUM_MONEY).alias("patient_owes"), "last_visit", "main_site", "main_diagnosis",
                    F.coalesce("open_diagnoses", zero).alias("open_diagnoses"), F.coalesce("readmissions", zero).alias("readmissions")))


def time_to_readmission_curve(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Share of inpatients not yet readmitted, by days since discharge.

    A Kaplan-Meier estimate: a stay without a later admission is followed up to
    the last visit in the data or the patient's death, and counts as at risk
    until then.
    """
    stays = inpatient_readmissions(encounters)
    end = encounters.agg(F.max(F.unix_seconds(parse_utc_timestamp(F.col("START")))).alias("_end"))
    deaths = patients.groupBy(F.col("Id").alias("patient_id")).agg(F.max(date_start_seconds(parse_date(F.col("DEATHDATE")))).alias("_death")).where("_death is not null")
    followed = F.greatest(whole_days_between(F.unix_seconds("stop_ts"), F.least("_end", "_death")), F.lit(0))
    timed = (stays.join(deaths, "patient_id", "left").crossJoin(F.broadcast(end))   # the end is one row
             .select(F.coalesce("days_to_readmit", followed).cast("int").alias("day"), F.col("next_start").isNotNull().alias("again")))
    days = timed.groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("again"), 1)).alias("readmitted"))
    later = Window.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)   # one row for each day
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = days.withColumn("at_risk", F.sum("n").over(later)).where("readmitted > 0")
    return left.select("day", "at_risk", "readmitted", F.product(1 - F.col("readmitted") / F.col("at_risk")).over(earlier).alias("share_not_readmitted"))


def days_in_care(encounters: DataFrame) -> DataFrame:
    """Days that each patient spent in a facility per year; overlapping stays count once.

    Stays are laid out day by day and added up by patient and date before any
    other step, so the result needs no order and no patient's stays gather in one task.
    """
    stays = distinct_by_key(encounters.where(F.col("ENCOUNTERCLASS").isin(*FACILITY_CLASSES)), "Id", ["PATIENT", "START", "STOP"])
    start, stop = parse_utc_timestamp(F.col("START")), parse_utc_timestamp(F.col("STOP"))
    dated = stays.select("PATIENT", utc_date(start).alias("first"), utc_date(F.when(stop >= start, stop).otherwise(start)).alias("last")).where("first is not null")
    days = dated.select("PATIENT", "first", F.explode(F.sequence("first", "last")).alias("day"))
    opens = (F.col("day") == F.col("first")) | (F.dayofyear("day") == 1)   # a stay's first day in a year
    covered = days.groupBy("PATIENT", "day").agg(F.count(F.lit(1)).alias("n"), F.count(F.when(opens, 1)).alias("opened"))
    return covered.groupBy(F.col("PATIENT").alias("patient_id"), F.date_format("day", "yyyy").alias("year")).agg(
        F.sum("opened").alias("stays"), F.count(F.lit(1)).cast("int").alias("days_in_care"), F.count(F.when(F.col("n") > 1, 1)).cast("int").alias("overlap_days"))


def diagnosis_before_charge(claims_transactions: DataFrame, conditions: DataFrame) -> DataFrame:
    """Each charge line with the patient's latest diagnosis at the time of service.

    Charges and diagnoses are first reduced to the patient's dates.  Their number
    is bounded by the calendar, so even the busiest patient's dates are put in
    order within one task.
    """
    lines = distinct_by_key(claims_transactions.where("TYPE = 'CHARGE'"), "ID", ["PATIENTID", "PROCEDURECODE", "FROMDATE", "AMOUNT"]).select(
        F.col("ID").alias("transaction_id"), F.col("PATIENTID").alias("patient_id"), F.col("PROCEDURECODE").alias("procedure_code"),
        utc_date(parse_utc_timestamp(F.col("FROMDATE"))).alias("service_date"), parse_money(F.col("AMOUNT")).alias("charged"))
    known = conditions.select(F.col("PATIENT").alias("patient_id"), parse_date(F.col("START")).alias("service_date"), "CODE")
    served = lines.select("patient_id", "service_date", F.lit(None).cast("string").alias("CODE"))
    dates = known.union(served).where("service_date is not null").groupBy("patient_id", "service_date").agg(F.min("CODE").alias("code"))
    so_far = Window.partitionBy("patient_id").orderBy("service_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.last(F.when(F.col("code").isNotNull(), F.struct("code", "service_date")), ignorenulls=True).over(so_far)
    found = dates.select("patient_id", "service_date", latest.alias("diagnosis"))
    return lines.join(found, ["patient_id", "service_date"], "left").select(
        "transaction_id", "patient_id", "procedure_code", "service_date", "charged", F.col("diagnosis.code").alias("diagnosis_code"),
        F.col("diagnosis.service_date").alias("diagnosis_date"), F.datediff("service_date", "diagnosis.service_date").alias("days_since"))


class _Recent:
    """Union of the bit sets added since a given second, which never goes back.

    Sets past that second leave ``old`` from its end, where each is kept as the union
    of itself and all later ones; so a step costs the same however many visits lie in it.
    """

    def __init__(self) -> None:
        self.old, self.new, self.union = [], [], 0

    def add(self, second: int, bits: int) -> None:
        self.new.append((second, bits))
        self.union |= bits

    def since(self, second: int) -> int:
        while self.old and self.old[-1][0] < second:
            self.old.pop()
        if not self.old:
            union = 0
            for when, bits in reversed(self.new):
                if when < second:
                    break
                union |= bits
                self.old.append((when, union))
            self.new, self.union = [], 0
        return (self.old[-1][1] if self.old else 0) | self.union


def _followed(steps: int, gap: int, sites: int):
    """From visits sorted by group and time: the different patterns that each group follows.

    Sites are numbered from 1.  A pattern is a number whose digits to the base
    ``sites`` + 1 are its sites, first site lowest; its last site stands at the highest
    place, zeros between.  Sets of patterns are bits of whole numbers, so a visit goes on
    from all of them at once.
    """
    base = sites + 1
    longer = [((1 << base ** n) - (1 << base ** (n - 1)), base ** n) for n in range(1, steps - 1)]   # patterns of n sites, place of the next

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, recent, now, ending, before, found = None, _Recent(), None, 0, 0, {}
        for batch in batches:
            out = []
            for patient, period, second, site in zip(*(batch.column(c).to_pylist() for c in ("PATIENT", "period", "second", "site")), strict=True):
                if (patient, period) != group:
                    if found:
                        out.append((group[0], found))
                    group, recent, now, ending, before, found = (patient, period), _Recent(), second, 0, 0, {}
                if second != now:   # visits at one time never follow each other
                    recent.add(now, ending)
                    now, ending, before = second, 0, recent.since(second - gap)
                ending |= 1 << site
                if before:
                    found[site] = found.get(site, 0) | before
                    for patterns, place in longer:
                        ending |= (before & patterns) << site * place
            yield _patterns(out, base ** (steps - 1))
        yield _patterns([(group[0], found)] if found else [], base ** (steps - 1))

    return run


def _patterns(groups: list[tuple[str, dict[int, int]]], place: int) -> pa.RecordBatch:
    """One row per patient and pattern, from the sets of patterns that each site followed."""
    patients, codes = [], []
    for patient, found in groups:
        for site, bits in found.items():
            held = np.frombuffer(bits.to_bytes(bits.bit_length() // 8 + 1, "little"), np.uint8)
            codes.append(np.flatnonzero(np.unpackbits(held, bitorder="little")) + site * place)
            patients.append(patient)
    rows = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
    return pa.record_batch([pa.array(patients, pa.string()).take(pa.array(rows, pa.int64())), pa.array(np.concatenate([*codes, np.array([], np.int64)]), pa.int64())], names=["PATIENT", "code"])


def care_pathway_patterns(encounters: DataFrame, steps: int = PATHWAY_STEPS, gap: int = PATHWAY_GAP_SECONDS, least_share: float = PATHWAY_SHARE) -> DataFrame:
    """Sequences of two to ``steps`` sites of care that many patients go through.

    Each visit of a sequence starts later than the one before, by at most ``gap``
    seconds; other visits may lie between.  A site that too few patients visit is in
    no common sequence, so its visits are left out first.  A sequence is no longer
    than (steps - 1) * gap.  So a patient's history is cut into periods that overlap
    by that length, and very busy patients spread over several tasks.  A task holds
    only the patterns of one period.
    """
    length = (steps - 1) * gap
    visits = encounters.select("PATIENT", F.col("ENCOUNTERCLASS").alias("site"), F.unix_seconds(parse_utc_timestamp(F.col("START"))).alias("second")).where("PATIENT is not null and site is not null and second is not null")
    visited = visits.select("PATIENT", F.explode(F.array("site", F.lit(None))).alias("site")).groupBy("site").agg(F.count_distinct("PATIENT").alias("n"))
    visitors = {r["site"]: r["n"] for r in visited.collect()}   # one row per site
    everyone = visitors.pop(None, 0)
    sites = sorted(site for site, n in visitors.items() if n / everyone >= least_share)
    names = F.array(*map(F.lit, sites)).cast("array<string>")
    period = [F.floor((F.col("second") + late) / (PATHWAY_PERIOD * length)) for late in (0, length)]
    dealt = (visits.withColumn("site", F.array_position(names, F.col("site"))).where("site > 0")
             .select("*", F.explode(F.array_distinct(F.array(*period))).alias("period")))
    followed = (dealt.repartition("PATIENT", "period").sortWithinPartitions("PATIENT", "period", "second")
                .mapInArrow(_followed(steps, gap, len(sites)), "PATIENT string, code bigint").distinct())
    counts = followed.groupBy("code").agg(F.count(F.lit(1)).alias("patients"))
    digits = [F.floor(F.col("code") / (len(sites) + 1) ** place) % (len(sites) + 1) for place in range(steps)]
    pattern = F.concat_ws(" > ", *[F.get(names, digit.cast("int") - 1) for digit in digits])   # a zero is no site
    return counts.select(pattern.alias("pattern"), "patients", (F.col("patients") / F.lit(everyone)).alias("share")).where(F.col("share") >= least_share)
