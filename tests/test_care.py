"""Care over time against plain Python, on the test tables and on small made-up ones."""

from __future__ import annotations

import hashlib
import hmac
import itertools
import os
import random
import re
import time
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pandas as pd
import pytest

from claimlens import jobs
from claimlens.plans import care, release

STAMP = re.compile(r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\dZ?")
VISIT = "Id string, PATIENT string, START string, STOP string, ENCOUNTERCLASS string, PAYER string, TOTAL_CLAIM_COST string, PAYER_COVERAGE string"


def _time(text):
    if text is None or not STAMP.fullmatch(text):
        return None
    return datetime.fromisoformat(text[:19].replace("T", " "))


def _table(folder, name):
    frame = pd.read_parquet(os.path.join(folder, f"{name}.parquet")).drop_duplicates()
    return frame.astype(object).where(frame.notna(), None).to_dict("records")


def _visits(spark, rows):
    """Made-up visits: id, patient, start, stop, site, payer, cost, covered."""
    return spark.createDataFrame([tuple(r) + (None,) * (8 - len(r)) for r in rows], VISIT)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf001, odd_dir):
    return {"sf0.01": sf001, "odd": odd_dir}[request.param]


def test_days_in_care_equals_counting_day_by_day(spark, folder):
    covered, stays = defaultdict(Counter), Counter()
    for e in _table(folder, "encounters"):
        start, stop = _time(e["START"]), _time(e["STOP"])
        if e["ENCOUNTERCLASS"] not in ("inpatient", "snf", "hospice") or not start:
            continue
        stop = stop if stop and stop >= start else start
        days = [start.date() + timedelta(n) for n in range((stop.date() - start.date()).days + 1)]
        covered[e["PATIENT"]].update(days)
        stays.update({(e["PATIENT"], d.year) for d in days})
    want = {(p, f"{y:04d}", n, sum(d.year == y for d in covered[p]), sum(d.year == y and k > 1 for d, k in covered[p].items())) for (p, y), n in stays.items()}
    assert {tuple(r) for r in jobs.days_in_care(spark, folder).collect()} == want


def test_overlapping_stays_and_new_year(spark):
    rows = [("a", "p", "2019-12-30T10:00:00Z", "2020-01-02 09:00:00", "inpatient"), ("b", "p", "2020-01-02T23:00:00Z", "junk", "snf"), ("c", "p", "2020-01-05T00:00:00Z", "2019-01-01T00:00:00Z", "hospice"),
            ("d", "p", "2020-01-01T00:00:00Z", None, "home"), ("e", "q", "some day", None, "snf")]
    assert sorted(map(tuple, care.days_in_care(_visits(spark, rows)).collect())) == [("p", "2019", 1, 2, 0), ("p", "2020", 3, 3, 1)]


def test_latest_diagnosis_equals_search_for_each_charge(spark, folder):
    known = defaultdict(list)
    for c in _table(folder, "conditions"):
        if re.fullmatch(r"\d{4}-\d\d-\d\d", c["START"] or ""):
            known[c["PATIENT"]].append((date.fromisoformat(c["START"]), c["CODE"]))
    want = set()
    for t in _table(folder, "claims_transactions"):
        if t["TYPE"] == "CHARGE":
            served = _time(t["FROMDATE"])
            served = served and served.date()
            past = [k for k in known[t["PATIENTID"]] if served and k[0] <= served]
            latest = max((d for d, _ in past), default=None)
            code = min((c for d, c in past if d == latest), default=None)
            want.add((t["ID"], t["PATIENTID"], t["PROCEDURECODE"], served, code, latest, latest and (served - latest).days))
    rows = jobs.diagnosis_before_charge(spark, folder).drop("charged").collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def _pathways(visits, steps=4, gap=7_776_000):
    """All patterns by trying every chain of visits."""
    followed, everyone = defaultdict(set), set()
    for patient, own in itertools.groupby(sorted(visits), key=lambda v: v[0]):
        own = [(t, site) for _, t, site in own]
        everyone.add(patient)
        chains = {(t, (site,)) for t, site in own}
        for _ in range(steps - 1):
            chains = {(t2, (*p, site)) for t, p in chains for t2, site in own if 0 < t2 - t <= gap}
            for _, p in chains:
                followed[" > ".join(p)].add(patient)
    return {p: len(who) for p, who in followed.items()}, len(everyone)


def test_pathways_equal_trying_every_chain(spark):
    rng = random.Random(5)
    day, begin = 86_400, int(datetime(2018, 1, 1).timestamp())
    visits = {(f"p{i}", begin + rng.randrange(900) * day, rng.choice(["home", "snf", "inpatient"])) for i in range(25) for _ in range(rng.choice([1, 3, 12]))}
    visits |= {("x", begin, "home"), ("x", begin + 90 * day, "snf"), ("y", begin, "home"), ("y", begin + 90 * day + 1, "snf"), ("z", begin, "home"), ("z", begin, "snf")}
    rows = [(str(i), p, datetime.fromtimestamp(t).strftime("%Y-%m-%dT%H:%M:%SZ"), None, site) for i, (p, t, site) in enumerate(sorted(visits))]
    want, everyone = _pathways(visits)
    got = care.care_pathway_patterns(_visits(spark, rows + rows[:9]).repartition(3), least_share=0.0).collect()
    assert {r.pattern: r.patients for r in got} == want
    assert all(r.share == r.patients / everyone for r in got)
    common = care.care_pathway_patterns(_visits(spark, rows)).collect()
    assert {r.pattern for r in common} == {p for p, n in want.items() if n >= 0.05 * everyone}


def test_pathways_of_a_very_busy_patient_take_seconds(spark):
    """20,000 made-up visits to twelve sites within 80 days follow every possible sequence."""
    rng = random.Random(3)
    sites = [f"site {c}" for c in "abcdefghijkl"]
    rows = [(str(i), "p", datetime.fromtimestamp(1_600_000_000 + i * 345).strftime("%Y-%m-%dT%H:%M:%SZ"), None, rng.choice(sites)) for i in range(20_000)]
    visits = _visits(spark, rows).cache()
    visits.count()
    begun = time.monotonic()
    assert care.care_pathway_patterns(visits).count() == 12 ** 2 + 12 ** 3 + 12 ** 4
    assert time.monotonic() - begun < 30


def test_readmission_curve_by_hand(spark):
    """Five stays: readmitted after 10 and 20 days; followed for 15 (death), 20 and 100 days."""
    rows = [("a1", "a", "2020-01-01T00:00:00Z", "2020-01-05T00:00:00Z", "inpatient"), ("a2", "a", "2020-01-15T00:00:00Z", "2020-01-20T00:00:00Z", "inpatient"),
            ("a3", "a", "2020-02-09T06:00:00Z", "2020-02-20T00:00:00Z", "inpatient"), ("b1", "b", "2020-01-01T00:00:00Z", "2020-05-10T00:00:00Z", "inpatient"),
            ("c1", "c", "2020-02-01T00:00:00Z", "2020-02-10T00:00:00Z", "inpatient"), ("z", "c", "2020-05-30T12:00:00Z", None, "home")]
    people = spark.createDataFrame([("c", "2020-02-25"), ("c", None), ("a", ""), ("b", "junk")], "Id string, DEATHDATE string")
    got = [tuple(r) for r in care.time_to_readmission_curve(_visits(spark, rows + rows[:2]), people).orderBy("day").collect()]
    assert [r[:3] for r in got] == [(10, 5, 1), (20, 3, 1)]
    assert [r[3] for r in got] == pytest.approx([0.8, 0.8 * 2 / 3])


def test_worklist_picks_main_site_and_diagnosis(spark):
    day = "2020-01-{:02d}T00:00:00Z".format
    visits = _visits(spark, [("1", "a", day(1), day(3), "snf", None, "50", "20"), ("2", "a", day(9), day(10), "inpatient", None, "25.00", None), ("3", "a", day(12), day(13), "inpatient", None, "25", "30"),
                             ("3", "a", day(12), day(13), "inpatient", None, "25", "30"), ("4", "a", "junk", None, None, None, "900", "1"), ("5", "b", day(1), None, "home", None, "1", "0")])
    conditions = spark.createDataFrame([("a", "1", "7", ""), ("a", "1", "7", None), ("a", "2", "7", "2020-02-01"), ("a", "1", "60", "2020-02-01"), ("a", "3", "60", "2020-02-01"), ("b", "5", "7", None)],
                                       "PATIENT string, ENCOUNTER string, CODE string, STOP string")
    costs = spark.createDataFrame([("a", "F", 50, 5, Decimal(1000)), ("b", "M", 50, 1, Decimal(1))], "patient_id string, gender string, age int, encounters long, total_cost decimal(28,2)")
    rows = care.care_management_worklist(visits, conditions, costs).withColumn("last_visit", care.F.col("last_visit").cast("string")).collect()
    assert [tuple(r) for r in rows] == [("a", 1, 4, Decimal("1000.00"), Decimal("924.00"), "2020-01-12 00:00:00", "inpatient", "60", 1, 1)]


def test_worklist_covers_the_cohort(spark, folder):
    cohort = {r.patient_id for r in jobs.top_cost_decile_patients(spark, folder).collect()}
    rows = jobs.care_management_worklist(spark, folder).collect()
    again = Counter(r.patient_id for r in jobs.inpatient_readmissions_30d(spark, folder).where("readmitted").collect())
    visits = Counter(e["PATIENT"] for e in _table(folder, "encounters"))
    assert len(rows) == len(cohort) and {r.patient_id for r in rows} == cohort
    assert all(r.readmissions == again[r.patient_id] and r.visits == visits[r.patient_id] for r in rows)


def test_release_hides_ids_and_rare_ages(spark):
    visits = _visits(spark, [("e1", "old", "2020-06-01T00:00:00Z", None, "home", "y", "10", "4"), ("e2", "two", "2020-06-01 00:00:00", None, "home", "y", "5", None), ("e2", "two", "2020-06-01 00:00:00", None, "home", "y", "5", None),
                             ("e3", "old", "2000-06-01T00:00:00Z", None, None, "?", "x", "1"), ("old", None, "", None, None, None, None, None)])
    plans = spark.createDataFrame([("y", "State", "GOVERNMENT")] * 2, "Id string, NAME string, OWNERSHIP string")
    people = spark.createDataFrame([("old", "f", "1920-01-01"), ("old", "F", None), ("two", "F", "1990-01-01"), ("two", "M", "1991-01-01")], "Id string, GENDER string, BIRTHDATE string")
    # The secret is made up for the test.
    rows = {r.encounter_key: tuple(r)[1:] for r in release.deidentified_encounters(visits, plans, people, b"made up").collect()}

    def key(text):
        return hmac.new(b"made up", text.encode(), hashlib.sha256).hexdigest()

    assert rows == {key("encounter:e1"): (key("patient:old"), "2020", "home", "Government", "F", 90, Decimal("10.00"), Decimal("4.00")),
                    key("encounter:e2"): (key("patient:two"), "2020", "home", "Government", None, None, Decimal("5.00"), None),
                    key("encounter:e3"): (key("patient:old"), "2000", None, "Private", "F", 80, None, Decimal("1.00")),
                    key("encounter:old"): (None, "", None, "Private", None, None, None, None)}
    other = release.deidentified_encounters(visits, plans, people, b"another" * 20)
    assert other.count() == 4 and not {r.encounter_key for r in other.collect()} & set(rows)
