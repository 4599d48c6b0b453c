"""Merges that lose nothing: empty and replayed batches, late patients, unreadable tables, busy patients."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from claimlens.plans import trends, utilization
from claimlens.sources.upsert import upsert
from claimlens.streaming.patient_cost_refresh import PatientCostRefresher

ENC = "Id string, PATIENT string, START string, STOP string, ENCOUNTERCLASS string, TOTAL_CLAIM_COST string"
PAT = "Id string, GENDER string, BIRTHDATE string"


def _visits(spark, rows):
    return spark.createDataFrame([(i, p, start, start, "wellness", cost) for i, p, start, cost in rows], ENC)


def test_empty_and_repeated_batches_change_nothing(spark, scratch_dir):
    target = f"{scratch_dir}/t"
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "key string, v int")
    for i, rows in enumerate((batch.limit(0), batch, batch, batch.limit(0))):
        upsert(rows, target, "key", f"{scratch_dir}/s{i}", buckets=4)
    assert sorted(tuple(r) for r in spark.read.parquet(target).select("key", "v").collect()) == [("a", 1), ("b", 2)]


def test_unreadable_table_is_not_replaced(spark, scratch_dir):
    target = f"{scratch_dir}/broken"
    os.makedirs(target)
    with open(f"{target}/part-0.parquet", "w") as f:
        f.write("made up for this test: not a Parquet file")
    with pytest.raises(Exception):
        upsert(spark.createDataFrame([("a", 1)], "key string, v int"), target, "key", f"{scratch_dir}/s", buckets=4)
    assert os.listdir(target) == ["part-0.parquet"]


def test_replayed_batch_and_patient_added_later(spark, scratch_dir):
    early = spark.createDataFrame([("p1", "F", "1950-01-01")], PAT)
    first = _visits(spark, [("e1", "p1", "2020-01-01T00:00:00Z", "10.00"), ("e2", "p2", "2020-01-02T00:00:00Z", "5.00")])
    model = PatientCostRefresher(spark, early, f"{scratch_dir}/m")
    model.merge(first, 0)
    model.merge(first, 0)   # replayed after a failure
    model.merge(_visits(spark, [("e3", "unknown", "2020-01-03T00:00:00Z", "1.00")]), 1)
    later = early.union(spark.createDataFrame([("p2", "M", None)], PAT))
    again = PatientCostRefresher(spark, later, f"{scratch_dir}/m")
    again.merge(_visits(spark, [("e4", "p2", "2021-01-01T00:00:00Z", "2.50")]), 2)
    got = {r.patient_id: (r.encounters, r.total_cost) for r in again.read_model().collect()}
    assert got == {"p1": (1, Decimal("10.00")), "p2": (2, Decimal("7.50"))}


def test_readmissions_of_a_busy_patient(spark):
    # One patient has a third of all stays; stay i lasts a day and the next begins i days later.
    rows, day, want = [], 0, {}
    for i in range(40):
        want[f"b{i:02}"] = None if i == 39 else i
        rows.append((f"b{i:02}", "busy", day, day + 1))
        day += 1 + i
    rows += [(f"s{i:02}", f"p{i}", i, i + 1) for i in range(80)]
    want |= {f"s{i:02}": None for i in range(80)}
    df = spark.createDataFrame(rows, "Id string, PATIENT string, a int, b int").selectExpr(
        "Id", "PATIENT", "concat(cast(date_add(date'2015-01-01', a) as string), 'T00:00:00Z') AS START",
        "concat(cast(date_add(date'2015-01-01', b) as string), 'T00:00:00Z') AS STOP", "'inpatient' AS ENCOUNTERCLASS")
    got = {r.encounter_id: (r.days_to_readmit, r.readmitted) for r in utilization.inpatient_readmissions(df).collect()}
    # A stay that begins at the very discharge time (i = 0) is not after it: the one that follows counts.
    want["b00"] = 2
    assert got == {k: (d, d is not None and d <= 30) for k, d in want.items()}


def test_start_that_is_no_time_is_harmless(spark):
    df = _visits(spark, [("e1", "p1", "2020-01-01T00:00:00Z", "10.00"), ("e2", "p1", "2021-01-01T00:00:00Z", "10.00"), ("e3", "p2", "unknown", "1.00")])
    assert {r.year: r.persisting for r in trends.high_cost_persistence(df).collect()} == {"2020": 1}
