"""Contracting figures on small made-up tables, worked by hand, and their laws on the test tables."""

from __future__ import annotations

from decimal import Decimal

import pytest

from claimlens import jobs
from claimlens.plans import contracting, pipeline
from claimlens.sources.csv import csv_ready, read_claims_csv
from claimlens.sources.landing import audited_count, ingest_csv


def _encounters(spark, rows):
    """Made-up visits: id, patient, start, cost, payer, organization, site, code."""
    return spark.createDataFrame(rows, "Id string, PATIENT string, START string, TOTAL_CLAIM_COST string, PAYER string, "
                                       "ORGANIZATION string, ENCOUNTERCLASS string, CODE string")


VISITS = [("e1", "a", "2020-01-05T00:00:00Z", "100.00", "p", "x", "home", "1"),
          ("e1", "a", "2020-01-05T00:00:00Z", "100.00", "p", "x", "home", "1"),
          ("e2", "a", "2020-03-05 10:00:00", "50", "p", "y", "home", "1"),
          ("e3", "b", "2020-03-31T23:59:59Z", "30", None, "y", None, None),
          ("e4", "nobody", "2020-05-01T00:00:00Z", "999", "p", "x", "home", "1"),
          ("e5", "b", "some day", "7", "p", None, "snf", "2")]


def test_cost_per_member_counts_patients_without_visits(spark):
    people = spark.createDataFrame([("a", "1950-01-01", ""), ("b", "", "2020-02-10"), ("c", "2020-02-29", None), ("c", "junk", None)],
                                   "Id string, BIRTHDATE string, DEATHDATE string")
    got = {r["month"]: tuple(r)[1:] for r in contracting.cost_per_member_month(people, _encounters(spark, VISITS)).collect()}
    assert got == {
        "2020-01": (2, 1, Decimal("100.00"), Decimal("50.00"), Decimal("50.00")),
        "2020-02": (3, 0, Decimal("0.00"), Decimal("0.00"), Decimal("20.00")),
        "2020-03": (2, 2, Decimal("80.00"), Decimal("40.00"), Decimal("25.71"))}


def test_no_visits_give_no_months(spark):
    people = spark.createDataFrame([("a", "1950-01-01", None)], "Id string, BIRTHDATE string, DEATHDATE string")
    assert contracting.cost_per_member_month(people, _encounters(spark, [])).count() == 0


def test_case_mix_compares_equal_kinds_of_visit(spark):
    got = {r["organization_id"]: r for r in contracting.organization_case_mix_cost(_encounters(spark, VISITS)).collect()}
    mean = (100 + 50 + 999) / 3
    assert got["x"]["actual_cost"] == 1099 and got["x"]["expected_cost"] == pytest.approx(2 * mean)
    assert got["y"]["expected_cost"] == pytest.approx(mean + 30)
    assert got[None]["cost_index"] == pytest.approx(1)


def test_bridge_ends_at_both_models(spark, odd_dir):
    steps = {r["step"]: r for r in jobs.total_cost_bridge(spark, odd_dir).collect()}
    by_visit = jobs.encounter_claims(spark, odd_dir).selectExpr("count(*)", "sum(total_cost)").first()
    by_patient = jobs.patient_cost(spark, odd_dir).selectExpr("sum(encounters)", "sum(total_cost)").first()
    assert (steps[4]["encounters"], steps[4]["total_cost"]) == tuple(by_visit)
    assert (steps[6]["encounters"], steps[6]["total_cost"]) == tuple(by_patient)


def test_aged_balances_add_up_to_all_open_balances(spark, odd_dir):
    aged = jobs.receivables_aging_by_payer(spark, odd_dir).selectExpr("sum(open_balance + credit_balance)", "sum(open_lines + credit_lines)").first()
    lines = jobs.charge_settlement_by_charge(spark, odd_dir).where("has_charge and balance != 0")
    assert tuple(aged) == tuple(lines.selectExpr("sum(balance)", "count(*)").first())


def test_warehouse_money_keeps_every_digit(spark):
    big = spark.createDataFrame([("007", "12345678.50"), ("", "1")], "CODE string, COST string")
    rows = pipeline.infer_types(big, keep_text=("CODE",), money=("COST",)).collect()
    assert [tuple(r) for r in rows] == [("007", Decimal("12345678.50")), (None, Decimal("1.00"))]


def test_warehouse_cells_follow_the_report(spark, sf0001, scratch_dir):
    cells = pipeline.warehouse_report_tables(spark, sf0001, scratch_dir).where("report = 'by_payer' and column_name = 'payer_name'")
    assert [r["value"] for r in cells.orderBy("row_no").collect()] == [r["payer_name"] for r in jobs.by_payer(spark, sf0001).collect()]


def test_headers_are_cleaned_and_must_stay_apart(spark, scratch_dir):
    with open(f"{scratch_dir}/payers.csv", "w") as f:   # made-up export
        f.write('Id,PAYER NAME\n007," a ""b"" "\n8,""\n')
    audit = ingest_csv(spark, scratch_dir, f"{scratch_dir}/out", ("payers",)).orderBy("position").collect()
    assert [tuple(r) for r in audit] == [("payers", 1, "Id", "Id", 2, 2, 4), ("payers", 2, "PAYER NAME", "PAYER_NAME", 2, 1, 7)]
    assert dict(read_claims_csv(spark, f"{scratch_dir}/payers.csv", infer_types=True).dtypes)["Id"] == "string"
    with open(f"{scratch_dir}/conditions.csv", "w") as f:
        f.write("A B,A_B\n1,2\n")
    with pytest.raises(ValueError, match="A_B"):
        read_claims_csv(spark, f"{scratch_dir}/conditions.csv")


def test_a_lost_row_fails_the_landing_audit():
    assert audited_count("payers", 3, 3) == 3
    with pytest.raises(RuntimeError, match="payers"):
        audited_count("payers", 3, 2)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_zero_is_written_plainly(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert [r[0] for r in csv_ready(spark.createDataFrame([(0.0,), (12.5,), (None,)], "v double")).collect()] == ["0.0", "12.5", None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
