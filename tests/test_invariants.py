"""Laws the reports obey, and the shape of their physical plans."""

from __future__ import annotations

import pytest

from claimlens import jobs
from claimlens.plans import metrics, models, pipeline, reports
from claimlens.sources.tables import ClaimsTables


def _sum(df, col):
    return sum(r[col] for r in df.collect())


def test_counts_add_up(spark, sf001):
    t = ClaimsTables(spark, sf001)
    enc = models.encounter_claims(t.encounters, t.payers, t.patients)
    n_enc = enc.count()
    assert _sum(reports.by_encounter_class(enc), "encounters") == n_enc
    assert _sum(reports.by_payer(enc), "encounters") == n_enc
    pc = models.patient_cost(t.patients, t.encounters)
    assert _sum(reports.cost_by_age_sex(pc), "patients") == pc.count()
    assert abs(_sum(reports.high_cost_patients(pc), "pct_of_total_cost") - 100) < 1


def test_concentration_never_falls_as_the_fraction_grows(spark, sf001):
    pc = models.patient_cost(ClaimsTables(spark, sf001).patients, ClaimsTables(spark, sf001).encounters)
    shares = [metrics.cost_concentration(pc, f).first()["pct_of_total_cost"] for f in (0.02, 0.1, 0.25, 0.5)]
    assert shares == sorted(shares)


def test_repartitioning_changes_nothing(spark, sf001):
    t = ClaimsTables(spark, sf001)
    base = reports.by_payer(models.encounter_claims(t.encounters, t.payers, t.patients)).collect()
    shuffled = reports.by_payer(models.encounter_claims(
        t.encounters.repartition(13), t.payers.repartition(3), t.patients.repartition(5))).collect()
    assert base == shuffled


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["by_encounter_class", "by_payer", "top_conditions_by_cost",
                                  "top_procedures_by_charges", "patient_cost", "money_parse_audit",
                                  "charge_settlement_by_charge", "care_episodes_30d"])
def test_no_python_in_plans(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_payers_broadcast_and_top_k_plans(spark, sf001):
    t = ClaimsTables(spark, sf001)
    enc = models.encounter_claims(t.encounters, t.payers, t.patients)
    assert "BroadcastHashJoin" in _plan(enc) or "BroadcastExchange" in _plan(enc)
    top = reports.top_procedures_by_charges(t.claims_transactions)
    assert "TakeOrderedAndProject" in top._jdf.queryExecution().sparkPlan().toString()


def test_per_year_top_k_limits_before_the_shuffle(spark, sf001):
    plan = jobs.top_patients_per_year(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_warehouse_reports_equal_calendar_age_reports(spark, sf0001):
    inferred = pipeline._InferredTables(spark, sf0001)
    built = pipeline.standard_reports(inferred, age_rule="calendar")
    assert _rows(built["by_encounter_class"]) == _rows(jobs.by_encounter_class(spark, sf0001))
    assert _rows(built["cost_by_age_sex"]) == _rows(jobs.cost_by_age_sex_calendar(spark, sf0001))
    assert _rows(built["top_procedures_by_charges"]) == _rows(jobs.top_procedures_by_charges(spark, sf0001))


def test_attributed_condition_cost_adds_up(spark, sf001):
    from decimal import Decimal

    from tests.compare import duck
    got = sum((r["attributed_cost"] for r in jobs.condition_cost_attribution(spark, sf001).collect()), Decimal(0))
    want = duck(sf001).execute(
        "SELECT sum(c) FROM (SELECT DISTINCT Id, TRY_CAST(trim(TOTAL_CLAIM_COST) AS DECIMAL(18,2)) AS c "
        "FROM encounters WHERE Id IN (SELECT ENCOUNTER FROM conditions WHERE CODE IS NOT NULL) "
        "AND regexp_full_match(trim(TOTAL_CLAIM_COST), '[+-]?[0-9]+(\\.[0-9]+)?'))").fetchone()[0]
    assert got == want
