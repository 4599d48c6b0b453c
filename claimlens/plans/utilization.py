"""Patient-level utilization: visit mix, diagnosis burden, return intervals,
payer switching, episodes of care and inpatient readmissions.

Encounters are deduplicated on Id.  Time-ordered logic per patient runs on
global positions (see ``claimlens.operators.sequences``), so one patient
with a large share of all visits does not pin a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.classify import ENCOUNTER_CLASSES
from claimlens.functions.money import parse_money
from claimlens.functions.text import is_blank
from claimlens.functions.time import (
    fractional_days_between, parse_date, parse_utc_timestamp, whole_days_between)
from claimlens.operators.sequences import positioned, running_count_in_group, with_previous
from claimlens.plans.audits import distinct_by_key
from claimlens.plans.finance import SUM_MONEY, _zero

EPISODE_GAP_SECONDS = 30 * 86_400
READMISSION_WINDOW_SECONDS = 30 * 86_400


def _timed_visits(encounters: DataFrame, columns: list[str]) -> DataFrame:
    enc = distinct_by_key(encounters, "Id", ["PATIENT", "START"] + columns)
    return enc.withColumn("start_ts", parse_utc_timestamp(F.col("START"))).where(F.col("start_ts").isNotNull())


def patient_utilization_profile(encounters: DataFrame) -> DataFrame:
    """Per patient: visits at each of the ten sites of care, and the rest."""
    enc = distinct_by_key(encounters, "Id", ["PATIENT", "ENCOUNTERCLASS"])
    cls = F.col("ENCOUNTERCLASS")
    counts = [F.count(F.when(cls == F.lit(c), 1)).alias(c) for c in ENCOUNTER_CLASSES]
    other = F.count(F.when(~F.coalesce(cls.isin(*ENCOUNTER_CLASSES), F.lit(False)), 1)).alias("other_class")
    return enc.groupBy(F.col("PATIENT").alias("patient_id")).agg(
        F.count(F.lit(1)).alias("encounters"), *counts, other)


def patient_condition_burden(conditions: DataFrame) -> DataFrame:
    """Per patient: distinct diagnoses, records, first onset and open conditions."""
    return conditions.groupBy(F.col("PATIENT").alias("patient_id")).agg(
        F.countDistinct("CODE").alias("distinct_codes"),
        F.count(F.lit(1)).alias("records"),
        F.min(parse_date(F.col("START"))).alias("first_onset"),
        F.count(F.when(is_blank(F.col("STOP")), 1)).alias("open_conditions"))


def _visit_sequence(encounters: DataFrame, columns: list[str]) -> DataFrame:
    visits = _timed_visits(encounters, columns)
    return positioned(visits, ["PATIENT"], [F.asc("start_ts"), F.asc_nulls_first("Id")])


def visit_interval_stats(encounters: DataFrame) -> DataFrame:
    """Per patient: visits, first and last visit, mean and longest gap in days."""
    seq = with_previous(_visit_sequence(encounters, []), ["start_ts"])
    gap = fractional_days_between(F.unix_seconds(F.col("prev_start_ts")), F.unix_seconds(F.col("start_ts")))
    g = seq.groupBy(F.col("PATIENT").alias("patient_id")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.min("start_ts").alias("first_visit"),
        F.max("start_ts").alias("last_visit"),
        F.max(gap).alias("max_gap_days"))
    span = fractional_days_between(F.unix_seconds(F.col("first_visit")), F.unix_seconds(F.col("last_visit")))
    return g.select("patient_id", "visits", "first_visit", "last_visit",
                    F.when(F.col("visits") > 1, span / (F.col("visits") - 1)).alias("mean_gap_days"),
                    F.when(F.col("visits") > 1, F.col("max_gap_days")).alias("max_gap_days"))


def payer_switching_patients(encounters: DataFrame) -> DataFrame:
    """Per patient: payers used, payer changes between consecutive visits and
    the payer of the last visit."""
    seq = with_previous(_visit_sequence(encounters, ["PAYER"]), ["PAYER"])
    switched = ~F.col("_is_first") & ~F.col("PAYER").eqNullSafe(F.col("prev_PAYER"))
    return seq.groupBy(F.col("PATIENT").alias("patient_id")).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.countDistinct("PAYER").alias("distinct_payers"),
        F.count(F.when(switched, 1)).alias("switches"),
        F.max_by("PAYER", "_pos").alias("last_payer"))


def care_episodes(encounters: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS) -> DataFrame:
    """Episodes of care: a new episode starts after more than ``gap_seconds``
    without a visit.  One row per (patient, episode)."""
    seq = with_previous(_visit_sequence(encounters, ["TOTAL_CLAIM_COST"]), ["start_ts"])
    opens = F.col("_is_first") | (
        (F.unix_seconds(F.col("start_ts")) - F.unix_seconds(F.col("prev_start_ts"))) > F.lit(gap_seconds))
    flagged = seq.withColumn("_opens", F.when(opens, 1).otherwise(0))
    numbered = running_count_in_group(flagged, "_opens", "episode_no")
    return numbered.groupBy(F.col("PATIENT").alias("patient_id"),
                            F.col("episode_no").cast("int").alias("episode_no")).agg(
        F.min("start_ts").alias("start_ts"),
        F.max("start_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("encounters"),
        F.coalesce(F.sum(parse_money(F.col("TOTAL_CLAIM_COST"))), _zero()).cast(SUM_MONEY).alias("total_cost"))


def inpatient_readmissions(encounters: DataFrame,
                           window_seconds: int = READMISSION_WINDOW_SECONDS) -> DataFrame:
    """Inpatient stays and the next inpatient admission after discharge.

    Stays are rows with class exactly 'inpatient' and parseable START and
    STOP.  Each discharge is placed in one time order with the patient's
    admissions (an admission at the very discharge time sorts before it, as
    it is not after it).  Admissions are numbered in that order; the next
    admission after a discharge is the admission numbered one more than the
    admissions before it, found by an equi-join on that number.
    """
    enc = distinct_by_key(encounters, "Id", ["PATIENT", "START", "STOP", "ENCOUNTERCLASS"])
    stays = enc.where(F.col("ENCOUNTERCLASS") == F.lit("inpatient")).select(
        "Id", "PATIENT", parse_utc_timestamp(F.col("START")).alias("start_ts"),
        parse_utc_timestamp(F.col("STOP")).alias("stop_ts")) \
        .where(F.col("start_ts").isNotNull() & F.col("stop_ts").isNotNull())
    admissions = stays.select("PATIENT", F.col("start_ts").alias("_t"), F.lit(0).alias("_kind"),
                              F.col("Id").alias("_adm_id"), F.lit(None).cast("string").alias("_stay_id"))
    discharges = stays.select("PATIENT", F.col("stop_ts").alias("_t"), F.lit(1).alias("_kind"),
                              F.lit(None).cast("string").alias("_adm_id"), F.col("Id").alias("_stay_id"))
    events = admissions.unionByName(discharges).withColumn(
        "_is_adm", F.when(F.col("_kind") == 0, 1).otherwise(0))
    seq = positioned(events, ["PATIENT"], [F.asc("_t"), F.asc("_kind"), F.asc_nulls_first("_adm_id"),
                                          F.asc_nulls_first("_stay_id")])
    counted = running_count_in_group(seq, "_is_adm", "_adms_so_far")
    adm = counted.where(F.col("_kind") == 0).select(
        F.col("PATIENT").alias("_p"), F.col("_adms_so_far").alias("_ord"),
        F.col("_t").alias("next_start"), F.col("_adm_id").alias("_next_id"))
    # The stay's own admission never counts, so the two that follow are looked up.
    dis = counted.where(F.col("_kind") == 1).withColumn(
        "_wanted", F.explode(F.array(F.col("_adms_so_far") + 1, F.col("_adms_so_far") + 2)))
    cand = dis.join(adm, F.col("PATIENT").eqNullSafe(F.col("_p")) & (F.col("_ord") == F.col("_wanted"))) \
        .where(F.col("_next_id") != F.col("_stay_id"))
    nxt = cand.groupBy("_stay_id").agg(F.min("next_start").alias("next_start"))
    out = stays.join(nxt, F.col("Id") == F.col("_stay_id"), "left")
    gap = F.unix_seconds(F.col("next_start")) - F.unix_seconds(F.col("stop_ts"))
    return out.select(
        F.col("Id").alias("encounter_id"), F.col("PATIENT").alias("patient_id"), "stop_ts", "next_start",
        (F.col("next_start").isNotNull() & (gap <= F.lit(window_seconds))).alias("readmitted"),
        whole_days_between(F.unix_seconds(F.col("stop_ts")), F.unix_seconds(F.col("next_start")))
        .cast("int").alias("days_to_readmit"))


def readmission_rate_by_payer_type(encounters: DataFrame, payers: DataFrame) -> DataFrame:
    """30-day inpatient readmission rate per payer type of the index stay.

    Index stays and readmissions are those of ``inpatient_readmissions``; the
    payer type comes from the stay's PAYER (an unknown or NULL payer is
    'Private', a repeated payer row counts once).  Rate to one decimal.
    """
    from claimlens.functions.classify import payer_type
    from claimlens.functions.rounding import ratio_half_up
    from claimlens.operators.joins import broadcast_if_small
    stays = inpatient_readmissions(encounters)
    payer_of = distinct_by_key(encounters, "Id", ["PAYER"]).select(F.col("Id").alias("_eid"), "PAYER")
    kinds = payers.select(F.col("Id").alias("_pid"), "NAME", "OWNERSHIP").dropDuplicates(["_pid"])
    typed = (stays.join(payer_of, F.col("encounter_id") == F.col("_eid"), "left")
             .join(broadcast_if_small(kinds), F.col("PAYER") == F.col("_pid"), "left")
             .withColumn("payer_type", payer_type(F.col("NAME"), F.col("OWNERSHIP"))))
    g = typed.groupBy("payer_type").agg(F.count(F.lit(1)).alias("index_stays"),
                                        F.count(F.when(F.col("readmitted"), 1)).alias("readmissions"))
    return g.withColumn("readmission_rate", ratio_half_up(F.col("readmissions"), F.col("index_stays"), 100, 1))


SWITCH_WINDOW_DAYS = 365


def payer_switch_cost_impact(encounters: DataFrame, days: int = SWITCH_WINDOW_DAYS) -> DataFrame:
    """A patient's spend in the ``days`` before and after each payer change.

    A switch is a visit whose PAYER differs from the previous visit's (NULL
    is a value of its own), in the order of START then Id.  cost_before sums
    the visits from ``days`` before the switching visit up to the visit just
    before it; cost_after sums the switching visit and the visits after it
    that start less than ``days`` later.  NULL costs count as 0.

    Each window is a difference of one global running sum of cost: marker
    rows at switch - days and switch + days are placed in the patient's time
    order (ahead of visits at the same instant), so the running sum at a
    marker is the cost of everything before that instant.  No window over a
    patient's visits and no pairing of visits is needed.
    """
    from claimlens.operators.ranking import global_running_sum
    span = F.expr(f"INTERVAL {int(days)} DAYS")
    seq = with_previous(_visit_sequence(encounters, ["PAYER", "TOTAL_CLAIM_COST"]), ["PAYER"])
    switches = seq.where(~F.col("_is_first") & ~F.col("PAYER").eqNullSafe(F.col("prev_PAYER"))).select(
        F.col("Id").alias("_sid"), "PATIENT", "start_ts",
        F.col("prev_PAYER").alias("from_payer"), F.col("PAYER").alias("to_payer"))
    cost = F.coalesce(parse_money(F.col("TOTAL_CLAIM_COST")), F.lit(0).cast("decimal(18,2)"))
    visits = seq.select("PATIENT", F.col("start_ts").alias("_t"), F.lit(1).alias("_kind"),
                        F.col("Id").alias("_id"), cost.alias("_c"), F.lit(None).cast("string").alias("_role"))
    markers = (switches.select("PATIENT", (F.col("start_ts") - span).alias("_t"), F.lit(0).alias("_kind"),
                               F.col("_sid").alias("_id"), F.lit(0).cast("decimal(18,2)").alias("_c"),
                               F.lit("lo").alias("_role"))
               .unionByName(switches.select("PATIENT", (F.col("start_ts") + span).alias("_t"), F.lit(0).alias("_kind"),
                                            F.col("_sid").alias("_id"), F.lit(0).cast("decimal(18,2)").alias("_c"),
                                            F.lit("hi").alias("_role"))))
    summed = global_running_sum(visits.unionByName(markers),
                                [F.asc_nulls_first("PATIENT"), F.asc("_t"), F.asc("_kind"), F.asc("_id"),
                                 F.asc_nulls_first("_role")], "_c", rank_name="_r", sum_name="_run")
    at_switch = summed.where(F.col("_kind") == 1).select(F.col("_id").alias("_vid"),
                                                          (F.col("_run") - F.col("_c")).alias("_before_switch"))
    lo = summed.where(F.col("_role") == "lo").select(F.col("_id").alias("_lo_id"), F.col("_run").alias("_at_lo"))
    hi = summed.where(F.col("_role") == "hi").select(F.col("_id").alias("_hi_id"), F.col("_run").alias("_at_hi"))
    out = (switches.join(at_switch, F.col("_sid") == F.col("_vid"))
           .join(lo, F.col("_sid") == F.col("_lo_id")).join(hi, F.col("_sid") == F.col("_hi_id")))
    return out.select(
        F.col("PATIENT").alias("patient_id"), F.col("_sid").alias("encounter_id"),
        F.col("start_ts").alias("switch_ts"), "from_payer", "to_payer",
        (F.col("_before_switch") - F.col("_at_lo")).cast("decimal(28,2)").alias("cost_before"),
        (F.col("_at_hi") - F.col("_before_switch")).cast("decimal(28,2)").alias("cost_after"))
