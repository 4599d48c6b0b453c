"""Distributed operators agree with brute force on rows built here,
including a hot group holding a third of the rows, ties and NULLs."""

from __future__ import annotations

import math
import random
from collections import Counter
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimlens.functions.rounding import ratio_half_even, ratio_half_up
from claimlens.operators.ranking import global_row_number, global_running_sum, grouped_row_number
from claimlens.operators.repeats import without_repeated_rows
from claimlens.operators.selection import kth_largest, nearest_rank_percentiles, value_at_rank
from claimlens.operators.sequences import positioned, running_count_in_group, with_previous
from claimlens.plans.audits import KEYED_TABLES, duplicate_key_audit


def _values(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # A third of all rows share group "hot"; values repeat to force ties.
        g = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"g{i % 5}")
        rows.append((g, rng.randint(-50, 5000) if i % 11 else None))
    return rows


def test_value_at_rank_matches_sorting(spark):
    rows = _values()
    df = spark.createDataFrame(rows, "g string, v long")
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    targets = [(g, f"t{j}", pos) for g, vals in groups.items()
               for j, pos in enumerate((1, len(vals) // 2 + 1, len(vals)))]
    got = value_at_rank(df, "v", ["g"], spark.createDataFrame(targets, "g string, target string, position long"))
    got_map = {(r["g"], r["value"]) for r in got.collect()}
    want = {(g, sorted(groups[g])[pos - 1]) for g, _, pos in targets}
    assert got_map == want


def test_nearest_rank_percentiles(spark):
    rows = _values(seed=3)
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r["g"]: (r["p50"], r["p90"]) for r in nearest_rank_percentiles(df, "v", ["g"], {"p50": 50, "p90": 90}).collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        assert got[g] == (vals[math.ceil(len(vals) * 0.5) - 1], vals[math.ceil(len(vals) * 0.9) - 1])


def test_kth_largest_both_paths(spark, monkeypatch):
    rows = _values(seed=5)
    df = spark.createDataFrame(rows, "g string, v long")
    vals = sorted((v for _, v in rows if v is not None), reverse=True)
    assert kth_largest(df, "v", 10) == vals[9]
    from claimlens.operators import selection
    monkeypatch.setattr(selection, "TOP_K_LIMIT", 0)
    assert kth_largest(df, "v", 300) == vals[299]


def test_global_and_grouped_numbering(spark):
    rows = [(g, v, i) for i, (g, v) in enumerate(_values(seed=11))]
    df = spark.createDataFrame(rows, "g string, v long, i long").repartition(7)
    numbered = global_row_number(df, [F.asc_nulls_first("v"), F.asc("i")], "rn").collect()
    want = sorted(rows, key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0, r[2]))
    assert [r["i"] for r in sorted(numbered, key=lambda r: r["rn"])] == [r[2] for r in want]
    grouped = grouped_row_number(df, ["g"], [F.desc_nulls_last("v"), F.asc("i")], "rn").collect()
    by_group = {}
    for r in grouped:
        by_group.setdefault(r["g"], []).append((r["rn"], r["i"]))
    for g, items in by_group.items():
        want_g = sorted((r for r in rows if r[0] == g),
                        key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
        assert [i for _, i in sorted(items)] == [r[2] for r in want_g]


def test_running_sum(spark):
    rows = [(i, Decimal(f"{(i * 37) % 101}.25")) for i in range(500)]
    df = spark.createDataFrame(rows, "i long, x decimal(18,2)").repartition(5)
    got = global_running_sum(df, [F.asc("i")], "x", "rank", "cum").orderBy("rank").collect()
    running = Decimal(0)
    for r, (i, x) in zip(got, rows):
        running += x
        assert (r["rank"], r["i"], r["cum"]) == (i + 1, i, running)


def test_sequences_previous_and_running_count(spark):
    rows = [("hot" if i % 2 else f"p{i % 7}", i, 1 if i % 4 == 0 else 0) for i in range(400)]
    df = spark.createDataFrame(rows, "p string, t long, f int").repartition(6)
    seq = with_previous(positioned(df, ["p"], [F.asc("t")]), ["t"])
    counted = running_count_in_group(seq, "f", "c").collect()
    for r in counted:
        earlier = [x for x in rows if x[0] == r["p"] and x[1] < r["t"]]
        assert r["prev_t"] == (max(x[1] for x in earlier) if earlier else None)
        assert r["c"] == sum(x[2] for x in earlier) + r["f"]


@settings(max_examples=60, deadline=None)
@given(st.integers(-10**9, 10**9), st.integers(-10**9, 10**9), st.integers(0, 2))
def test_ratio_rounding_is_exact(spark, a, b, digits):
    row = spark.range(1).select(
        ratio_half_up(F.lit(a).cast("decimal(18,0)"), F.lit(b).cast("decimal(18,0)"), 100, digits).alias("u"),
        ratio_half_even(F.lit(a).cast("decimal(18,0)"), F.lit(b).cast("decimal(18,0)"), 100).alias("e")).first()
    if b == 0:
        assert row["u"] is None and row["e"] is None
        return
    exact = Decimal(100 * a) / Decimal(b)
    q = Decimal(1).scaleb(-digits)
    assert row["u"] == float(exact.quantize(q, rounding="ROUND_HALF_UP"))
    assert row["e"] == float(exact.quantize(Decimal(1), rounding="ROUND_HALF_EVEN"))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(-10**12, 10**12), min_size=1, max_size=60),
       st.lists(st.sampled_from([0, 1, 7]), min_size=1, max_size=40))
def test_selection_matches_sorting_on_generated_values(spark, spread, repeats):
    values = spread + repeats
    df = spark.createDataFrame([(v,) for v in values], "v long")
    ordered = sorted(values)
    positions = sorted({1, len(values), (len(values) + 1) // 2})
    targets = spark.createDataFrame([(f"t{p}", p) for p in positions], "target string, position long")
    got = {r["target"]: r["value"] for r in value_at_rank(df, "v", [], targets).collect()}
    assert got == {f"t{p}": ordered[p - 1] for p in positions}
    p90 = nearest_rank_percentiles(df.withColumn("g", F.lit("all")), "v", ["g"], {"p90": 90}).first()["p90"]
    assert p90 == ordered[math.ceil(0.9 * len(values)) - 1]


def test_one_copy_of_each_row_is_kept(spark):
    rows = [("a", None, "b"), ("a", "b", None), (None, "a", "b"), ("", None, None), (None, None, None), ("ab", "", "c"), ("a", "b", "c")]
    df = spark.createDataFrame(rows + rows[:5] + rows[:2], "x string, y string, z string")
    for most in (0, 100):
        assert Counter(map(tuple, without_repeated_rows(df, most).collect())) == Counter(rows)


def test_key_audit_compares_whole_rows_without_shuffling_text(spark, capsys):
    rows = [("k", None, "b", 1), ("k", "b", None, 1), ("k", "", "b", 1), ("k", "", "b", 2), ("k", "", "b", 2), ("m", "ab", "c", 1), ("m", "a", "bc", 1), ("n", "a", "b", None), ("n", "a", "b", None), (None, "a", "b", 1), (None, "a", "c", 1)]
    table = spark.createDataFrame(rows, "Id string, NOTES string, LABEL string, SIZE long")
    audit = duplicate_key_audit({name: table.withColumnRenamed("Id", key) for name, key in KEYED_TABLES})
    assert {tuple(r)[1:] for r in audit.collect()} == {(11, 3, 3, 2, 2)}
    audit.explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("NOTES" in line for line in shuffles)
