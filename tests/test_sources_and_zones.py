"""Results do not depend on the session time zone, and a raw CSV export
runs through the same reports as Parquet tables."""

from __future__ import annotations

import os

from claimlens import jobs
from claimlens.plans import models, reports
from claimlens.sources.tables import ClaimsTables
from tests.edge_tables import write_edge_tables

ZONE_SENSITIVE = ["patient_cost", "monthly_spend_running_total", "care_episodes_30d",
                  "encounters_after_death", "stream_daily_charge_totals"]


def _rows(df):
    return sorted((tuple(str(v) for v in r) for r in df.collect()))


def test_session_time_zone_does_not_change_results(spark, sf0001):
    before = {n: _rows(getattr(jobs, n)(spark, sf0001)) for n in ZONE_SENSITIVE}
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        after = {n: _rows(getattr(jobs, n)(spark, sf0001)) for n in ZONE_SENSITIVE}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_reports_from_a_csv_export(spark, scratch_dir):
    parquet_dir = os.path.join(scratch_dir, "parquet")
    os.makedirs(parquet_dir)
    write_edge_tables(parquet_dir)
    csv_dir = os.path.join(scratch_dir, "csv")
    for name in ("patients", "payers", "encounters", "conditions", "claims_transactions"):
        spark.read.parquet(f"{parquet_dir}/{name}.parquet").coalesce(1).write.option("header", "true") \
            .option("escape", '"').csv(f"{csv_dir}/{name}.csv")
    from_csv = ClaimsTables(spark, csv_dir, fmt="csv")
    enc = models.encounter_claims(from_csv.encounters, from_csv.payers, from_csv.patients)
    assert [tuple(r) for r in reports.by_encounter_class(enc).collect()] == \
        [tuple(r) for r in jobs.by_encounter_class(spark, parquet_dir).collect()]
    assert [tuple(r) for r in reports.top_procedures_by_charges(from_csv.claims_transactions).collect()] == \
        [tuple(r) for r in jobs.top_procedures_by_charges(spark, parquet_dir).collect()]
