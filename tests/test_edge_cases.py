"""Hand-worked results on the tiny edge-case export, in published order."""

from __future__ import annotations

import pytest

from claimlens import jobs
from tests.edge_tables import write_edge_tables


@pytest.fixture(scope="module")
def edge_dir(tmp_path_factory):
    return write_edge_tables(str(tmp_path_factory.mktemp("edge")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_by_encounter_class(spark, edge_dir):
    # Halves round up, the average skips NULL cost, responsibility may be negative.
    assert rows(jobs.by_encounter_class(spark, edge_dir)) == [
        ("inpatient", 1, 1001.0, 1001.0, 800.0, 201.0, 74.1),
        ("ambulatory", 3, 300.0, 150.0, 0.0, 100.0, 22.2),
        ("wellness", 1, 50.0, 50.0, 60.0, -10.0, 3.7)]


def test_by_payer(spark, edge_dir):
    # The unknown payer is (NULL, Private) and sorts last on its NULL cost.
    assert rows(jobs.by_payer(spark, edge_dir)) == [
        ("PublicPlan", "Government", 1, 1001.0, 800.0, 201.0, 80.0),
        ("Acme", "Private", 2, 250.0, 60.0, -10.0, 24.0),
        ("NO_INSURANCE", "Uninsured", 1, 100.0, 0.0, 100.0, 0.0),
        (None, "Private", 1, None, None, None, None)]


def test_top_conditions_by_cost(spark, edge_dir):
    # Each record carries its encounter's whole cost; the orphan condition drops out.
    assert rows(jobs.top_conditions_by_cost(spark, edge_dir)) == [
        ("Alpha", "111", 2, 3, 1301.0), ("Beta", "222", 1, 1, 1001.0)]


def test_high_cost_patients(spark, edge_dir):
    # The divisor is the cost of known patients (1300.50), not all cost.
    assert rows(jobs.high_cost_patients(spark, edge_dir)) == [
        ("p1", "F", 65, 2, 1201.0, 92.31), ("p2", "M", 17, 1, 100.0, 7.69),
        ("p3", "F", None, 1, 0.0, 0.0), ("p4", "M", 34, 0, 0.0, 0.0)]


def test_top_procedures_by_charges(spark, edge_dir):
    # Leading zeros kept, binary MAX picks the lower-case label, blank codes drop.
    assert rows(jobs.top_procedures_by_charges(spark, edge_dir)) == [
        ("007", "scan, repeat", 2, 301.0), ("900", "Visit", 1, None)]


def test_cost_by_age_sex(spark, edge_dir):
    # A NULL age lands in 65+; zero-cost patients count in the average.
    assert rows(jobs.cost_by_age_sex(spark, edge_dir)) == [
        ("0-17", "M", 1, 100.0, 100.0), ("18-34", "M", 1, 0.0, 0.0), ("65+", "F", 2, 1201.0, 600.0)]


def test_calendar_ages(spark, edge_dir):
    got = {r["patient_id"]: r["age"] for r in jobs.patient_cost_calendar_age(spark, edge_dir).collect()}
    assert got == {"p1": 65, "p2": 18, "p3": None, "p4": 34}


def test_headline_metrics(spark, edge_dir):
    assert rows(jobs.dataset_volume(spark, edge_dir)) == [(4, 5, 5)]
    assert rows(jobs.coverage_split(spark, edge_dir)) == [(1351.0, 860.0, 64.0, 36.0)]
    assert rows(jobs.top_sites_of_care(spark, edge_dir)) == [
        ("inpatient", 1001.0, 74.1), ("ambulatory", 300.0, 22.2), ("wellness", 50.0, 3.7)]
    assert rows(jobs.cost_concentration(spark, edge_dir)) == [(4, 1, 25, 92.3)]
    from decimal import Decimal
    assert rows(jobs.charge_reconciliation(spark, edge_dir)) == [(4, Decimal("350.50"), Decimal("280.40"), 80.0)]


def test_top_cost_decile(spark, edge_dir):
    got = rows(jobs.top_cost_decile_patients(spark, edge_dir))
    assert [(r[0], r[1]) for r in got] == [(1, "p1")]
