"""Models, reports and each of their building blocks against results worked out by hand.

The tables are those of ``small_claims``.  Money is written as text, to the cent.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from claimlens import jobs
from tests.small_claims import write_small_claims

N = None
WORKED = {
    "encounter_claims": [
        ("e1", "p1", "2020", "inpatient", "100.01", "60.00", "40.01", "State", "Government", "F", "1950-03-01"),
        ("e2", "p1", "2021", "home", "50.00", N, N, "NO_INSURANCE", "Uninsured", "F", "1950-03-01"),
        ("e3", "p2", "2021", "home", "10.00", "15.00", "-5.00", "Acme", "Private", "M", "2010-06-15"),
        ("e4", "p9", "2020", N, N, "1.00", N, N, "Private", N, N)],
    # 100.01 of 160.01 is 62.5 %; reports show whole amounts.
    "by_encounter_class": [("inpatient", 1, 100.0, 100.0, 60.0, 40.0, 62.5), ("home", 2, 60.0, 30.0, 15.0, -5.0, 37.5), (N, 1, N, N, 1.0, N, N)],
    "by_payer": [("State", "Government", 1, 100.0, 60.0, 40.0, 60.0), ("NO_INSURANCE", "Uninsured", 1, 50.0, N, N, N),
                 ("Acme", "Private", 1, 10.0, 15.0, -5.0, 150.0), (N, "Private", 1, N, 1.0, N, N)],
    "condition_cost_by_payer_type": [("7", "Ache", "Government", 1, 1, "100.01"), ("7", "Ache", "Uninsured", 1, 1, "50.00"),
                                     ("7", "Ache", "Private", 1, 1, "10.00"), ("8", "Burn", "Private", 1, 1, "10.00")],
    # The private payers' coverage includes visit e4, which has no cost: 16 of 10.
    "cost_by_payer_type": [("Government", 1, 1, "100.01", "60.00", "40.01", 60.0), ("Private", 2, 2, "10.00", "16.00", "-5.00", 160.0), ("Uninsured", 1, 1, "50.00", N, N, N)],
    "coverage_by_class_and_payer": [("home", "NO_INSURANCE", 1, "50.00", N, N), ("inpatient", "State", 1, "100.01", "60.00", 60.0),
                                    ("home", "Acme", 1, "10.00", "15.00", 150.0), (N, N, 1, N, "1.00", N)],
    # 76 of 160 is 47.5 % and the rest 52.5 %: halves go to the even number.
    "coverage_split": [(160.0, 76.0, 48.0, 52.0)],
    "outstanding_by_payer_type": [("Government", 1, "80.00"), ("Private", 2, "5.00"), ("Uninsured", 1, "20.00")],
    "payer_mix_by_year": [("2020", "Government", 1, "100.01", "60.00", 60.0), ("2021", "Private", 1, "10.00", "15.00", 150.0),
                          ("2020", "Private", 1, N, "1.00", N), ("2021", "Uninsured", 1, "50.00", N, N)],
    "spend_by_year_and_class": [("2020", "inpatient", 1, "100.01", "60.00", "40.01"), ("2021", "home", 2, "60.00", "15.00", "-5.00"), ("2020", N, 1, N, "1.00", N)],
    "spend_rollup_class_payer_type": [
        (0, N, N, 4, "160.01", "76.00"), (1, "home", N, 2, "60.00", "15.00"), (1, "inpatient", N, 1, "100.01", "60.00"), (1, N, N, 1, N, "1.00"),
        (2, "home", "Private", 1, "10.00", "15.00"), (2, "home", "Uninsured", 1, "50.00", N), (2, "inpatient", "Government", 1, "100.01", "60.00"), (2, N, "Private", 1, N, "1.00")],
    "top_conditions_by_cost": [("Ache", "7", 2, 3, 160.0), ("Burn", "8", 1, 1, 10.0)],
    "uninsured_patient_burden": [("p1", 1, "50.00", N)],
    # The costliest patient has 150.01 of 160.01.
    "claims_headline_findings": [(3, 4, 5, 160.0, 76.0, 48.0, 52.0, 1, 33, 93.8, 4, "120.00", "60.00", 50.0)],
    "top_sites_of_care": [("inpatient", 100.0, 62.5), ("home", 60.0, 37.5), (N, N, N)],
    "claims_report_export": [("by_encounter_class", 3), ("by_payer", 4), ("top_conditions_by_cost", 2), ("high_cost_patients", 3), ("top_procedures_by_charges", 1), ("cost_by_age_sex", 3)],
    "csv_report_sink": [("inpatient", "1", "100.0", "100.0", "60.0", "40.0", "62.5"), ("home", "2", "60.0", "30.0", "15.0", "-5.0", "37.5"), (N, "1", N, N, "1.0", N, N)],

    "project_rename": [("e1", "p1", "2020-01-01T00:00:00Z", "inpatient"), ("e2", "p1", "2021-03-01T00:00:00Z", "home"),
                       ("e3", "p2", "2021-05-05 10:00:00", "home"), ("e4", "p9", "2020-02-02T00:00:00Z", N)],
    "patient_responsibility": [("e1", "100.01", "60.00", "40.01"), ("e2", "50.00", N, N), ("e3", "10.00", "15.00", "-5.00"), ("e4", N, "1.00", N)],
    "filter_charge_lines": [("t1", "01"), ("t5", "01")],
    "filter_code_present": [("t1", "01"), ("t3", ""), ("t5", "01")],
    "join_encounter_payer": [("e1", "y2", "State", "GOVERNMENT"), ("e2", "y1", "NO_INSURANCE", "NO_INSURANCE"), ("e3", "y3", "Acme", N), ("e4", "y9", N, N)],
    "join_encounter_patient": [("e1", "p1", "F", "1950-03-01"), ("e2", "p1", "F", "1950-03-01"), ("e3", "p2", "M", "2010-06-15"), ("e4", "p9", N, N)],
    "join_patient_encounters": [("p1", "e1"), ("p1", "e2"), ("p2", "e3"), ("p3", N)],
    "join_condition_encounter": [("7", "e1", "inpatient"), ("7", "e2", "home"), ("7", "e3", "home"), ("8", "e3", "home")],
    "scalar_subquery": [(e, "2021-05-05 10:00:00", "160.01") for e in ("e1", "e2", "e3", "e4")],
    "group_by_keys": [("home", "y1", "2021", 1), ("home", "y3", "2021", 1), ("inpatient", "y2", "2020", 1), (N, "y9", "2020", 1)],
    "count_rows": [("inpatient", 1), ("home", 2), (N, 1)],
    "count_non_null": [("p1", 2), ("p2", 1), ("p3", 0)],
    "count_distinct": [("7", 2, 3), ("8", 1, 2)],
    "sum_cost": [("inpatient", "100.01"), ("home", "60.00"), (N, N)],
    "avg_cost": [("inpatient", 1, 1, 100.01), ("home", 2, 2, 30.0), (N, 1, 0, N)],
    "max_value": [("CHARGE", "visit", "2021-05-05T00:00:00Z"), ("PAYMENT", "Scan", "2020-01-01T00:00:00Z")],
    "conditional_aggregate": [(4, "120.00", "60.00")],
    "share_of_total": [("inpatient", "100.01", 62.5), ("home", "60.00", 37.5), (N, N, N)],
    "ratio_of_sums": [("y1", "50.00", N, N), ("y2", "100.01", "60.00", 60.0), ("y3", "10.00", "15.00", 150.0), ("y9", N, "1.00", N)],
    "top_k": [("01", 2)],
    "coalesce_zero": [("p1", 2, "150.01"), ("p2", 1, "10.00"), ("p3", 0, "0.00")],
    "year_prefix": [("e1", "2020"), ("e2", "2021"), ("e3", "2021"), ("e4", "2020")],
    "elapsed_days": [("e1", 0.5), ("e2", 2.0), ("e3", N), ("e4", N)],
    # A tenth of three patients is at least one, 33 % of them; 60 of 120 is paid.
    "percent_arithmetic": [(3, 1, 33, 50.0)],
}
IN_ORDER = {
    "sort_by_cost": [("p1", 150.0), ("p2", 10.0), ("p3", 0.0)],   # whole amounts
    "sort_multi_key": [("0-17", "M", "p2"), ("65+", N, "p3"), ("65+", "F", "p1")],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_small_claims(spark, str(tmp_path_factory.mktemp("claims")))


def _rows(spark, folder, name):
    return [tuple(str(v) if isinstance(v, (Decimal, datetime.date)) else v for v in r) for r in getattr(jobs, name)(spark, folder).collect()]


@pytest.mark.parametrize("name", WORKED)
def test_worked_by_hand(spark, folder, name):
    assert sorted(_rows(spark, folder, name), key=repr) == sorted(WORKED[name], key=repr)


@pytest.mark.parametrize("name", IN_ORDER)
def test_orderings_worked_by_hand(spark, folder, name):
    assert _rows(spark, folder, name) == IN_ORDER[name]
