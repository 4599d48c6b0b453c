"""Provider ranks, recurring procedures and payment matching against plain Python; all small rows are made up."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from claimlens import jobs
from claimlens.plans import network
from claimlens.streaming.payment_matching import match_payments

VISIT = "Id string, PATIENT string, PROVIDER string, START string"


def _time(text):
    if text is None or not re.fullmatch(r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\dZ?", text):
        return None
    return datetime.fromisoformat(text[:19].replace("T", " "))


def _money(text):
    text = (text or "").strip()
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) if re.fullmatch(r"[+-]?\d+(\.\d+)?", text) else None


def _rows(folder, name):
    frame = pd.read_parquet(os.path.join(folder, f"{name}.parquet")).drop_duplicates()
    return frame.astype(object).where(frame.notna(), None).to_dict("records")


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, sf0001, odd_dir):
    return {"sf0.001": sf0001, "odd": odd_dir}[request.param]


def _solved(visits):
    """Moves and ranks of (id, patient, provider, time) by solving the equations directly."""
    names = sorted({v[2] for v in visits})
    place = {p: i for i, p in enumerate(names)}
    moves = np.zeros((len(names), len(names)))
    last = {}
    for _, patient, provider, _ in sorted(visits, key=lambda v: (v[3], v[0])):
        if last.get(patient, provider) != provider:
            moves[place[last[patient]], place[provider]] += 1
        last[patient] = provider
    out = moves.sum(1)
    handed = np.where(out[:, None] > 0, moves / np.maximum(out, 1)[:, None], 1 / len(names))
    rank = np.linalg.solve(np.eye(len(names)) - 0.85 * handed.T, np.full(len(names), 0.15 / len(names)))
    return {p: (moves[:, i].sum(), out[i], rank[i]) for p, i in place.items()}


def test_provider_ranks_solve_their_equations(spark, folder):
    visits = [(e["Id"], e["PATIENT"], e["PROVIDER"], _time(e["START"])) for e in _rows(folder, "encounters")]
    want = _solved([v for v in visits if v[2] and v[3]])
    got = {r[0]: r[1:] for r in jobs.provider_referral_rank(spark, folder).collect()}
    assert got.keys() == want.keys()
    for name, numbers in got.items():
        assert numbers == pytest.approx(want[name], rel=1e-7)


def test_ranks_without_moves_or_visits(spark):
    rows = [("a", "p", "x", "2020-01-01T00:00:00Z"), ("b", "p", "x", "2020-01-02T00:00:00Z"), ("c", "q", "y", "2020-01-01 00:00:00"), ("d", "q", "", "2020-01-02T00:00:00Z"), ("e", "q", "z", "soon")]
    assert sorted(map(tuple, network.provider_referral_rank(spark.createDataFrame(rows, VISIT)).collect())) == [("x", 0, 0, 0.5), ("y", 0, 0, 0.5)]
    assert network.provider_referral_rank(spark.createDataFrame([], VISIT)).collect() == []


def test_recurring_procedures_equal_plain_python(spark, folder):
    site = {e["Id"]: e["ENCOUNTERCLASS"] for e in _rows(folder, "encounters")}
    lines = [(t["PROCEDURECODE"], site.get(t["APPOINTMENTID"]), t["PATIENTID"], _time(t["FROMDATE"]), _money(t["AMOUNT"]))
             for t in _rows(folder, "claims_transactions") if t["TYPE"] == "CHARGE" and t["PROCEDURECODE"]]
    days, groups = defaultdict(set), defaultdict(list)
    for code, _, patient, when, _ in lines:
        if when:
            days[code, patient].add(when.date())
    for code, where, patient, when, charged in lines:
        if when and len(days[code, patient]) > 1:
            groups[code, where].append((patient, when.date(), charged or 0))
    want = set()
    for (code, where), found in groups.items():
        seen = {(p, d) for p, d, _ in found}
        gaps = sorted((d - max(x for x in days[code, p] if x < d)).days for p, d in seen if d > min(days[code, p]))
        total = Decimal(sum(c for _, _, c in found)).quantize(Decimal("0.01"))
        want.add((code, where, len({p for p, _ in seen}), len(seen), len(found), total, (total / len(seen)).quantize(Decimal("0.01"), ROUND_HALF_UP),
                  gaps[(len(gaps) - 1) // 2] if gaps else None))
    assert want
    assert {tuple(r) for r in jobs.recurring_procedure_review(spark, folder).collect()} == want


def _matched(rows):
    """All charges with their payments, by comparing each pair of a charge id."""
    latest = max((_time(t["TODATE"]) for t in rows if _time(t["TODATE"])), default=None)
    payments = defaultdict(list)
    for t in rows:
        if t["TYPE"] == "PAYMENT" and _time(t["TODATE"]):
            payments[t["CHARGEID"]].append(t)
    found = Counter()
    for t in rows:
        start = _time(t["FROMDATE"])
        if t["TYPE"] != "CHARGE" or not start:
            continue
        charge = (t["CHARGEID"], start, _money(t["AMOUNT"]))
        paid = [p for p in payments[t["CHARGEID"]] if 0 <= (_time(p["TODATE"]) - start).total_seconds() <= 7_776_000]
        found.update((t["ID"], p["ID"], *charge, _time(p["TODATE"]), _money(p["PAYMENTS"])) for p in paid)
        if not paid and (latest - start).total_seconds() > 7_776_000:
            found[(t["ID"], None, *charge, None, None)] += 1
    return found


def test_matched_payments_equal_comparing_all(spark, folder):
    assert Counter(map(tuple, jobs.stream_payments_after_charges(spark, folder).collect())) == _matched(_rows(folder, "claims_transactions"))


def test_payments_match_whatever_order_they_arrive_in(spark, scratch_dir):
    columns = ["ID", "CHARGEID", "PATIENTID", "APPOINTMENTID", "TYPE", "PROCEDURECODE", "AMOUNT", "PAYMENTS", "FROMDATE", "TODATE"]

    def line(i, charge, kind, day, money="5.00"):
        return (i, charge, "p", "e", kind, "1", money if kind == "CHARGE" else None, money if kind == "PAYMENT" else None, f"{day}T00:00:00Z", f"{day}T00:00:00Z")

    arrivals = [[line("pay1", 1, "PAYMENT", "2020-03-31"), line("c2", 2, "CHARGE", "2020-01-01"), line("c3", 3, "CHARGE", "2020-01-01")],
                [line("c1", 1, "CHARGE", "2020-01-01"), line("c2", 2, "CHARGE", "2020-01-01"), line("pay3", 3, "PAYMENT", "2020-04-01")],
                [line("late", 2, "PAYMENT", "2020-01-01"), line("pay1", 1, "PAYMENT", "2020-03-31"), line("c4", 4, "CHARGE", "2020-04-01")]]
    source, seen = f"{scratch_dir}/in", []
    os.makedirs(source)
    for n, rows in enumerate(arrivals):
        pd.DataFrame(rows, columns=columns).to_parquet(f"{source}/{n}.parquet", index=False)
        schema = spark.read.parquet(source).schema
        seen.append({(r[0], r[1]) for r in match_payments(spark, source, schema, f"{scratch_dir}/out").collect()})
    assert seen == [set(), {("c1", "pay1"), ("c2", None), ("c3", None)}, {("c1", "pay1"), ("c2", "late"), ("c3", None)}]
    assert {(r[0], r[1]) for r in match_payments(spark, source, schema, f"{scratch_dir}/out").collect()} == seen[-1]
