"""Streams over arriving files: restarts, re-sent rows and late rows.

Every row below is made up for the tests.
"""

from __future__ import annotations

import os
from decimal import Decimal

import pandas as pd

from claimlens.plans import models
from claimlens.streaming import claims_streams as cs
from claimlens.streaming.patient_cost_refresh import refresh_patient_cost

TX_COLUMNS = ["ID", "CHARGEID", "PATIENTID", "TYPE", "AMOUNT", "FROMDATE", "TODATE", "PROCEDURECODE",
              "PAYMENTS", "APPOINTMENTID"]


def _tx(i, kind="CHARGE", code="100", amount="10.00", day="2020-01-01"):
    return (f"t{i}", i, "p1", kind, amount, f"{day}T10:00:00Z", f"{day}T12:00:00Z", code, None, "e1")


def _drop(folder, name, rows, columns):
    os.makedirs(folder, exist_ok=True)
    frame = pd.DataFrame(rows, columns=columns)
    if "CHARGEID" in frame:
        frame["CHARGEID"] = frame["CHARGEID"].astype("int64")
    frame.to_parquet(os.path.join(folder, f"{name}.parquet"), index=False)


def _schema(spark, folder):
    return spark.read.parquet(folder).schema


def test_charge_totals_restart_and_resent_rows(spark, scratch_dir):
    src, out, ck = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    _drop(src, "a", [_tx(1), _tx(2, code="200", amount="5.50"), _tx(3, kind="PAYMENT")], TX_COLUMNS)
    schema = _schema(spark, src)
    cs.use_rocksdb_state(spark)
    cs.complete_to_table(cs.charge_totals_by_procedure_stream(cs.read_stream(spark, src, schema)), out, ck)
    # Second arrival after a stop: a re-sent t1, a new line and a blank code.
    _drop(src, "b", [_tx(1), _tx(4, amount="2.25"), _tx(5, code="")], TX_COLUMNS)
    cs.complete_to_table(cs.charge_totals_by_procedure_stream(cs.read_stream(spark, src, schema)), out, ck)
    got = {r["procedure_code"]: (r["claim_lines"], r["total_charged"]) for r in spark.read.parquet(out).collect()}
    assert got == {"100": (2, Decimal("12.25")), "200": (1, Decimal("5.50"))}


def test_daily_totals_accept_late_postings(spark, scratch_dir):
    src, out, ck = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    _drop(src, "a", [_tx(1, day="2020-03-02"), _tx(2, day="2020-03-03")], TX_COLUMNS)
    schema = _schema(spark, src)
    cs.complete_to_table(cs.daily_charge_totals_stream(cs.read_stream(spark, src, schema)), out, ck)
    # A posting for an old day arrives later, with a re-sent row.
    _drop(src, "b", [_tx(3, day="2020-03-02", amount="1.00"), _tx(2, day="2020-03-03")], TX_COLUMNS)
    cs.complete_to_table(cs.daily_charge_totals_stream(cs.read_stream(spark, src, schema)), out, ck)
    got = {str(r["service_date"]): (r["charge_lines"], r["total_charged"]) for r in spark.read.parquet(out).collect()}
    assert got == {"2020-03-02": (2, Decimal("11.00")), "2020-03-03": (1, Decimal("10.00"))}


def test_landing_survives_restart_without_duplicates(spark, scratch_dir):
    src, out, ck = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    _drop(src, "a", [_tx(1), _tx(1)], TX_COLUMNS)
    schema = _schema(spark, src)
    cs.land_transactions(cs.read_stream(spark, src, schema), out, ck)
    cs.land_transactions(cs.read_stream(spark, src, schema), out, ck)
    _drop(src, "b", [_tx(2, amount=" 3.005 ")], TX_COLUMNS)
    cs.land_transactions(cs.read_stream(spark, src, schema), out, ck)
    rows = spark.read.parquet(out).collect()
    assert sorted(r["transaction_id"] for r in rows) == ["t1", "t1", "t2"]
    assert {r["transaction_id"]: r["amount"] for r in rows}["t2"] == Decimal("3.01")


ENC_COLUMNS = ["Id", "PATIENT", "START", "ENCOUNTERCLASS", "PAYER", "TOTAL_CLAIM_COST", "PAYER_COVERAGE"]


def test_watermark_drops_rows_that_arrive_too_late(spark, scratch_dir):
    src, out, ck = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    _drop(src, "a", [("e1", "p1", "2020-01-01T10:15:00Z", "wellness", None, "10", None)], ENC_COLUMNS)
    schema = _schema(spark, src)
    run = lambda: cs.append_to_table(cs.hourly_encounters_with_watermark(cs.read_stream(spark, src, schema)), out, ck)
    run()
    _drop(src, "b", [("e2", "p1", "2020-01-01T20:00:00Z", "wellness", None, "10", None)], ENC_COLUMNS)
    run()
    # 10:40 is ten hours behind the latest event time: dropped.
    _drop(src, "c", [("e3", "p1", "2020-01-01T10:40:00Z", "wellness", None, "10", None),
                     ("e4", "p1", "2020-01-02T01:00:00Z", "wellness", None, "10", None)], ENC_COLUMNS)
    run()
    got = {str(r["hour_start"]): r["encounters"] for r in spark.read.parquet(out).collect()}
    assert got["2020-01-01 10:00:00"] == 1


PAT_COLUMNS = ["Id", "GENDER", "BIRTHDATE"]


def test_incremental_patient_cost_equals_batch_model(spark, scratch_dir):
    tables = f"{scratch_dir}/tables"
    patients = [("p1", "F", "1950-01-01"), ("p1", "F", "1950-01-01"), ("p2", "M", "1990-06-01"),
                ("p3", "M", None)]
    _drop(tables, "patients", patients, PAT_COLUMNS)
    src = f"{scratch_dir}/arrivals"
    batches = [
        [("e1", "p1", "2020-01-01T00:00:00Z", "wellness", None, "100.00", None),
         ("e2", "p2", "2020-02-01T00:00:00Z", "wellness", None, "junk", None)],
        [("e3", "p2", "2023-05-01T00:00:00Z", "inpatient", None, "50.50", None),
         ("e4", "p9", "2021-01-01T00:00:00Z", "wellness", None, "7.00", None)],
    ]
    pat_df = spark.read.parquet(f"{tables}/patients.parquet")
    for i, rows in enumerate(batches):
        _drop(src, f"batch{i}", rows, ENC_COLUMNS)
        schema = _schema(spark, src)
        model = refresh_patient_cost(spark, pat_df, src, schema, f"{scratch_dir}/model", f"{scratch_dir}/ck")
    all_enc = spark.read.parquet(src)
    want = sorted(tuple(r) for r in models.patient_cost(pat_df, all_enc).collect())
    assert sorted(tuple(r) for r in model.collect()) == want


def test_incremental_refresh_restart_adds_nothing(spark, scratch_dir):
    tables = f"{scratch_dir}/tables"
    _drop(tables, "patients", [("p1", "F", "1970-01-01"), ("p2", "M", None)], PAT_COLUMNS)
    src = f"{scratch_dir}/arrivals"
    _drop(src, "b0", [("e1", "p1", "2021-01-01T00:00:00Z", "wellness", None, "10.00", None),
                      ("e2", "p1", "2021-02-01T00:00:00Z", "wellness", None, "5.25", None)], ENC_COLUMNS)
    pat_df = spark.read.parquet(f"{tables}/patients.parquet")
    schema = _schema(spark, src)
    args = (spark, pat_df, src, schema, f"{scratch_dir}/model", f"{scratch_dir}/ck")
    first = sorted(tuple(r) for r in refresh_patient_cost(*args).collect())
    again = sorted(tuple(r) for r in refresh_patient_cost(*args).collect())
    assert first == again
    assert dict((r[0], (r[3], r[4])) for r in first) == {"p1": (2, Decimal("15.25")), "p2": (0, Decimal("0.00"))}


def test_new_checkpoint_over_an_old_model_counts_each_visit_once(spark, scratch_dir):
    patients = spark.createDataFrame([("p1", "F", "1970-01-01")], "Id string, GENDER string, BIRTHDATE string")
    src = f"{scratch_dir}/arrivals"
    for n, cost in enumerate(("10.00", "5.25", "1.00")):
        _drop(src, f"b{n}", [(f"e{n}", "p1", "2021-01-01T00:00:00Z", "wellness", None, cost, None)], ENC_COLUMNS)
        schema = _schema(spark, src)
        # The third file arrives together with a new checkpoint.
        model = refresh_patient_cost(spark, patients, src, schema, f"{scratch_dir}/model", f"{scratch_dir}/ck{n // 2}")
    assert [(r[3], r[4]) for r in model.collect()] == [(3, Decimal("16.25"))]


def test_spend_by_class_restart_counts_each_row_once(spark, scratch_dir):
    src, out, ck = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    _drop(src, "a", [("e1", "p1", "2022-05-01T10:00:00Z", "wellness", None, "10.00", "8.00"),
                     ("e2", "p1", "2022-05-02T10:00:00Z", None, None, "", None)], ENC_COLUMNS)
    schema = _schema(spark, src)
    run = lambda: cs.complete_to_table(cs.spend_by_class_stream(cs.read_stream(spark, src, schema)), out, ck)
    run()
    run()
    # A late visit (old START) arrives after the restart.
    _drop(src, "b", [("e3", "p2", "2019-01-01T10:00:00Z", "wellness", None, "2.50", "")], ENC_COLUMNS)
    run()
    got = {r["encounter_class"]: (r["encounters"], r["total_cost"], r["payer_covered"])
           for r in spark.read.parquet(out).collect()}
    assert got == {"wellness": (2, Decimal("12.50"), Decimal("8.00")), None: (1, None, None)}
