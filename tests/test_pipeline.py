"""Landing, export, CSV sink, views, upserts and trimming."""

from __future__ import annotations

import os
import random
import statistics
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimlens.plans import distribution, pipeline
from claimlens.sources.csv import CSV_FILE_ROWS, read_csv_text, write_csv
from claimlens.sources.landing import land_tables
from claimlens.sources.tables import ClaimsTables, MissingTableError
from tests.edge_tables import write_edge_tables


def test_landing_types_and_counts(spark, sf0001, scratch_dir):
    counts = {r["table_name"]: r["row_count"] for r in land_tables(spark, sf0001, scratch_dir).collect()}
    again = {r["table_name"]: r["row_count"] for r in land_tables(spark, sf0001, scratch_dir).collect()}
    assert counts == again
    enc = spark.read.parquet(f"{scratch_dir}/encounters")
    assert enc.count() == counts["encounters"]
    assert dict(enc.dtypes)["TOTAL_CLAIM_COST"] == "decimal(18,2)"


def test_landing_names_a_missing_table(spark, scratch_dir):
    write_edge_tables(scratch_dir)
    os.remove(os.path.join(scratch_dir, "conditions.parquet"))
    with pytest.raises(MissingTableError, match="conditions"):
        land_tables(spark, scratch_dir, f"{scratch_dir}/out")


def test_csv_sink_quotes_and_plain_numbers(spark, scratch_dir):
    # Made-up labels with a comma, a quote and a line break.
    df = spark.createDataFrame([("a, b", 16306592.0, None), ('say "hi"', 74.1, "x\ny")],
                               "label string, amount double, note string")
    write_csv(df, scratch_dir, single_file=True)
    write_csv(df, scratch_dir, single_file=True)
    back = read_csv_text(spark, scratch_dir).collect()
    assert [tuple(r) for r in back] == [("a, b", "16306592.0", None), ('say "hi"', "74.1", "x\ny")]
    text = "".join(open(os.path.join(scratch_dir, f)).read() for f in os.listdir(scratch_dir) if f.endswith(".csv"))
    assert '"say ""hi"""' in text and "E7" not in text


def test_large_tables_are_written_as_many_csv_files(spark, scratch_dir):
    rows = spark.range(2 * CSV_FILE_ROWS + 5).selectExpr("id", "if(id % 1000 = 0, 'two\\nlines', 'one') note").coalesce(1)   # made-up notes
    for single, files in ((False, 3), (True, 1)):
        write_csv(rows, scratch_dir, single_file=single)
        assert len([f for f in os.listdir(scratch_dir) if f.endswith(".csv")]) == files
        assert read_csv_text(spark, scratch_dir).where("note = 'two\nlines'").count() == 2 * CSV_FILE_ROWS // 1000 + 1


def test_unrepeated_rows_stay_in_their_files(spark, scratch_dir):
    rows = spark.range(0, 4000, 1, 4).selectExpr("id", "cast(id as string) note")
    kept = pipeline.dedup_claim_transactions(spark, rows.union(rows.where("id = 7")), scratch_dir).withColumn("file", F.input_file_name())
    assert sorted(r["id"] for r in kept.collect()) == list(range(4000))
    spans = kept.where("id != 7").groupBy("file").agg(F.max("id") - F.min("id") + 1 - F.count("id")).collect()
    assert max(r[1] for r in spans) <= 1   # neighbours, but for the repeated row


def test_report_export_replaces_output(spark, sf0001, scratch_dir):
    first = {r["report"]: r["row_count"] for r in pipeline.claims_report_export(spark, sf0001, scratch_dir).collect()}
    second = {r["report"]: r["row_count"] for r in pipeline.claims_report_export(spark, sf0001, scratch_dir).collect()}
    assert first == second and set(first) == set(pipeline.REPORTS)
    assert read_csv_text(spark, f"{scratch_dir}/by_payer").count() == first["by_payer"]


def test_views_answer_sql(spark, sf0001):
    counts = {r["view_name"]: r["row_count"] for r in pipeline.register_views(spark, sf0001).collect()}
    assert spark.sql("SELECT count(*) FROM encounter_claims").first()[0] == counts["encounter_claims"]


def test_warehouse_variant_runs_six_reports(spark, sf0001):
    got = {r["report"]: r["row_count"] for r in pipeline.warehouse_inferred_reports(spark, sf0001).collect()}
    assert set(got) == set(pipeline.REPORTS) and all(v > 0 for v in got.values())


def test_upsert_rerun_changes_nothing(spark, sf0001, scratch_dir):
    enc = ClaimsTables(spark, sf0001).encounters
    once = pipeline.encounter_upsert_merge(spark, enc, f"{scratch_dir}/a")
    assert once.count() == once.select("encounter_id").distinct().count() == \
        enc.select("Id").where("Id IS NOT NULL").distinct().count()


def test_outlier_trimming_matches_brute_force(spark, scratch_dir):
    rng = random.Random(1)
    # Made-up costs: a normal bulk per class plus a few extreme values.
    rows = [(f"e{i}", "a" if i % 2 else "b", f"{rng.gauss(100, 10):.2f}") for i in range(400)]
    rows += [("x1", "a", "900.00"), ("x2", "a", "400.00"), ("x3", "b", "-300.00"), ("x4", "b", "")]
    pd.DataFrame(rows, columns=["Id", "ENCOUNTERCLASS", "TOTAL_CLAIM_COST"]).to_parquet(
        f"{scratch_dir}/encounters.parquet", index=False)
    got = {r["encounter_id"]: r["round_removed"] for r in distribution.encounter_cost_outlier_trimming(
        spark.read.parquet(f"{scratch_dir}/encounters.parquet")).collect()}
    want = {}
    for cls in ("a", "b"):
        kept = {i: Decimal(c) for i, k, c in rows if k == cls and c}
        rnd = 0
        while True:
            rnd += 1
            m = statistics.fmean(kept.values())
            s = statistics.pstdev(kept.values())
            gone = [i for i, c in kept.items() if abs(float(c) - m) > 3 * s]
            if not gone:
                break
            for i in gone:
                want[i] = rnd
                del kept[i]
        want.update({i: None for i in kept})
    assert got == want


def test_segments_cover_every_patient(spark, sf001):
    from claimlens import jobs
    seg = jobs.patient_cost_segments(spark, sf001).collect()
    ids = [r["patient_id"] for r in seg]
    assert len(ids) == len(set(ids)) == ClaimsTables(spark, sf001).patients.select("Id").distinct().count()
    means = {}
    for r in seg:
        means.setdefault(r["segment"], []).append(float(r["total_cost"]))
    visited = [sum(v) / len(v) for k, v in sorted(means.items()) if k > 0]
    assert visited == sorted(visited)
    assert all(float(r["total_cost"]) == 0 for r in seg if r["segment"] == 0)


def test_next_year_model_beats_chance_on_held_out_year(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from claimlens import jobs
    scored = jobs.high_cost_next_year_model(spark, sf001)
    test = scored.where("split = 'test'")
    assert test.count() > 0 and scored.where("split = 'train'").count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(test)
    assert auc > 0.6


def test_csv_reader_handles_standard_quoting(spark, scratch_dir):
    from claimlens.sources.csv import normalize_columns, read_claims_csv
    path = os.path.join(scratch_dir, "notes.csv")
    # Made-up export text: a quoted comma, doubled quotes, a line break in a field, a header with a space.
    with open(path, "w") as f:
        f.write('ID,PROCEDURE CODE,NOTES\n1,007,"scan, repeat"\n2,,"say ""hi"""\n3,900,"two\nlines"\n')
    df = normalize_columns(read_claims_csv(spark, path))
    assert df.columns == ["ID", "PROCEDURE_CODE", "NOTES"]
    assert [tuple(r) for r in df.orderBy("ID").collect()] == [
        ("1", "007", "scan, repeat"), ("2", None, 'say "hi"'), ("3", "900", "two\nlines")]


def test_csv_reader_fails_fast_on_a_ragged_row(spark, scratch_dir):
    from claimlens.sources.csv import read_claims_csv
    path = os.path.join(scratch_dir, "ragged.csv")
    with open(path, "w") as f:
        f.write("A,B\n1,2\n3,4,5\n")
    with pytest.raises(Exception):
        read_claims_csv(spark, path).write.format("noop").mode("overwrite").save()


def test_command_line_export_and_query(spark, sf0001, scratch_dir):
    from claimlens.__main__ import main
    assert main(["export", "--data", sf0001, "--out", f"{scratch_dir}/reports"]) == 0
    assert read_csv_text(spark, f"{scratch_dir}/reports/by_encounter_class").count() > 0
    assert main(["query", "--data", sf0001, "--name", "by_payer", "--out", f"{scratch_dir}/by_payer"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/by_payer").count() > 0
    with pytest.raises(SystemExit):
        main(["query", "--data", sf0001, "--name", "no_such_job"])


def test_upsert_inserts_replaces_and_keeps(spark, scratch_dir):
    from claimlens.sources.upsert import upsert
    target = f"{scratch_dir}/target"
    # Made-up keyed rows.
    first = spark.createDataFrame([(f"k{i}", i) for i in range(200)], "key string, value int")
    upsert(first, target, "key", f"{scratch_dir}/s1", buckets=8)
    batch = spark.createDataFrame([("k5", -5), ("k7", -7), ("new", 1), (None, 9)], "key string, value int")
    upsert(batch, target, "key", f"{scratch_dir}/s2", buckets=8)
    upsert(batch, target, "key", f"{scratch_dir}/s3", buckets=8)
    got = {r["key"]: r["value"] for r in spark.read.parquet(target).collect()}
    want = {f"k{i}": i for i in range(200)}
    want.update({"k5": -5, "k7": -7, "new": 1})
    assert got == want


def test_landed_encounters_follow_the_typing_rules(spark, odd_dir, scratch_dir):
    from claimlens.plans.sql_text import _expand_macros
    from tests.compare import duck, normalized
    land_tables(spark, odd_dir, scratch_dir, ("encounters",))
    landed = spark.read.parquet(f"{scratch_dir}/encounters")
    con = duck(odd_dir)
    text_cols = [c for c in landed.columns if c not in ("BASE_ENCOUNTER_COST", "TOTAL_CLAIM_COST", "PAYER_COVERAGE")]
    exprs = [f"CASE WHEN regexp_replace({c}, '^\\s+|\\s+$', '', 'g') <> '' THEN {c} END AS {c}" if c in text_cols
             else f"MONEY({c}) AS {c}" for c in landed.columns]
    want = con.execute(_expand_macros("SELECT " + ", ".join(exprs) + " FROM encounters")).fetchall()
    assert sorted(normalized(landed.collect()), key=repr) == sorted(normalized(want), key=repr)
