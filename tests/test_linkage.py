"""Record linkage on the test tables with planted copies; the typing errors and twins are made up."""

from __future__ import annotations

import random

import pytest

from claimlens.plans.linkage import duplicate_patient_records


def _mistyped(text: str, rng: random.Random) -> str:
    at = rng.randrange(len(text) - 1)
    other = rng.choice("0123456789" if text[at].isdigit() else "abcdefghijklmnop")
    return rng.choice([text[:at] + other + text[at + 1:], text[:at] + text[at + 1:], text[:at] + text[at] + text[at:], text[:at] + text[at + 1] + text[at] + text[at + 2:]])


@pytest.mark.parametrize(("scale", "share"), [("sf0.1", 0.01), ("sf0.1", 0.1)])
def test_planted_copies_are_found_and_others_stay_apart(spark, sf001, scale, share):
    rng = random.Random(share)
    people = spark.read.parquet(f"{sf001.rsplit('/', 1)[0]}/{scale}/patients.parquet")
    rows = {r.Id: r.asDict() for r in people.collect()}
    full = [r for r in rows.values() if r["FIRST"] and r["LAST"] and r["BIRTHDATE"]]
    planted, twins = [], []
    for n, r in enumerate(rng.sample(full, int(share * len(full)))):
        field = rng.choice(["FIRST", "LAST", "BIRTHDATE"])
        planted.append({**r, "Id": f"copy-{n}", field: _mistyped(r[field], rng)})
        planted[-1]["FIRST"] = f" {planted[-1]['FIRST'].upper()} "
        planted[-1]["_of"] = r["Id"]
    for n, r in enumerate(rng.sample(full, 20)):
        twins.append({**r, "Id": f"twin-{n}", "FIRST": "Quwenzolt"})
    added = spark.createDataFrame([tuple(r[c] for c in people.columns) for r in planted + twins], people.schema)
    found = {r.patient_id: r.person_id for r in duplicate_patient_records(people.union(added)).collect()}
    assert set(found) == set(rows) | {r["Id"] for r in planted + twins}
    changed = [r for r in planted if r["Id"] in found]
    right = sum(found[r["Id"]] == found[r["_of"]] for r in changed)
    groups: dict[str, int] = {}
    for person in found.values():
        groups[person] = groups.get(person, 0) + 1
    together = sum(n * (n - 1) // 2 for n in groups.values())
    assert right >= 0.95 * len(planted)
    assert right >= 0.95 * together
    assert all(found[r["Id"]] == r["Id"] for r in twins)


def test_missing_values_and_empty_tables(spark):
    schema = "Id string, FIRST string, LAST string, BIRTHDATE string, GENDER string"
    rows = [("c", "Anna", "Berg", "1990-01-02", None), ("b", " anna", "BERG", "1990-01-12", "F"), ("b", "x", None, None, None), ("a", None, "Berg", "1990-01-02", "F"), ("d", "Anna", "Berg", None, "F")]
    people = spark.createDataFrame(rows, schema)
    assert {tuple(r) for r in duplicate_patient_records(people).collect()} == {("a", "a"), ("b", "b"), ("c", "b"), ("d", "d")}
    assert duplicate_patient_records(people.limit(0)).count() == 0
