"""Approximate queries stay within their stated error of exact answers."""

from __future__ import annotations

import math

from claimlens import jobs
from claimlens.plans import approx
from claimlens.sources.tables import ClaimsTables
from tests.compare import duck


def test_distinct_patients_by_condition_within_5pct(spark, sf001):
    got = {r["snomed_code"]: (r["records"], r["patients_est"])
           for r in jobs.approx_distinct_patients_by_condition(spark, sf001).collect()}
    exact = duck(sf001).execute(
        "SELECT CODE, count(*), count(DISTINCT PATIENT) FROM conditions WHERE CODE IS NOT NULL GROUP BY CODE").fetchall()
    assert len(got) == len(exact)
    for code, records, patients in exact:
        assert got[code][0] == records
        assert abs(got[code][1] - patients) <= 0.05 * patients


def test_distinct_patients_by_procedure_within_5pct(spark, sf001):
    got = {r["procedure_code"]: (r["claim_lines"], r["patients_est"])
           for r in jobs.approx_distinct_patients_by_procedure(spark, sf001).collect()}
    exact = duck(sf001).execute(
        "SELECT PROCEDURECODE, count(*), count(DISTINCT PATIENTID) FROM claims_transactions "
        "WHERE TYPE = 'CHARGE' AND PROCEDURECODE <> '' GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for code, lines, patients in exact:
        assert got[code][0] == lines
        assert abs(got[code][1] - patients) <= 0.05 * patients


def _patient_totals(spark, data_dir):
    return sorted(float(r["total_cost"]) for r in jobs.patient_cost(spark, data_dir).collect())


def test_patient_cost_quantiles_within_2pct(spark, sf001):
    totals = _patient_totals(spark, sf001)
    rows = jobs.approx_patient_cost_quantiles(spark, sf001).collect()
    assert [r["q"] for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        exact = totals[math.ceil(r["q"] * len(totals)) - 1]
        assert r["patients"] == len(totals)
        assert abs(r["cost_est"] - exact) <= 0.02 * abs(exact)


def test_top_decile_share_within_1pct(spark, sf001):
    totals = _patient_totals(spark, sf001)
    k = max(1, round(len(totals) * 0.1))
    exact = 100 * sum(totals[-k:]) / sum(totals)
    r = jobs.approx_top_decile_share(spark, sf001).first()
    assert (r["patients"], r["top_patients"]) == (len(totals), k)
    assert abs(r["share_est"] - exact) <= 0.01 * exact


def test_sampled_spend(spark, sf001):
    enc = ClaimsTables(spark, sf001).encounters
    full = {r["encounter_class"]: r for r in approx.sampled_spend_by_class(enc, fraction=1.0).collect()}
    exact = dict(duck(sf001).execute(
        "SELECT ENCOUNTERCLASS, count(*) FROM encounters GROUP BY 1").fetchall())
    assert {k: v["est_encounters"] for k, v in full.items()} == {k: float(v) for k, v in exact.items()}
    est = approx.sampled_spend_by_class(enc, fraction=0.3).collect()
    total_est = sum(r["est_total_cost"] or 0 for r in est)
    total = sum(r["est_total_cost"] or 0 for r in full.values())
    assert abs(total_est - total) <= 0.15 * total
