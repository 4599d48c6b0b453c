"""Personal data against plain regular expressions; all people, numbers and addresses are made up."""

from __future__ import annotations

import random
import re

from claimlens.llm.personal_data import find_personal_data

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in doubled) % 10 == 0


def _strict(text: str | None) -> list[tuple[str, int, int]]:
    valid = {"email": lambda m: True, "ip": lambda m: all(int(part) <= 255 for part in m.split(".")),
             "card": lambda m: 16 <= len(re.sub("[ -]", "", m)) <= 19 and _luhn(re.sub("[ -]", "", m)), "phone": lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15}
    return [(kind, m.start(), m.end()) for kind, form in FORMS.items() for m in re.finditer(form, text or "") if valid[kind](m[0])]


def _found(df, strict=True):
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.strict or not strict] for r in df.collect()}


def test_strict_forms_equal_plain_expressions(spark):
    rng = random.Random(1)
    parts = ["a@b.c.d@e.f", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "+1 (017) - 555 . 7713", "4929348385146306", "4929 3483-8514 6306", "+1", "300.1.1.1", "x.@y..z", "(",
             "- ", "0001.2.3.255", "@", "+", " ", "é😀", "\n"]
    texts = ["".join(rng.choices("ab@..  --++()0123456789 9\n\t_é😀,:", k=rng.randint(0, 120))) for _ in range(1500)]
    texts += [" ".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(500)]
    texts += [None, "", "7 " * 300_000, "a" * 2000, "1.1.1.1 " * 20_000, "+ ( " * 50_000]
    docs = spark.createDataFrame([(i, t, "k", 0, "p") for i, t in enumerate(texts)], "doc_id long, text string, kind string, at int, place string")
    assert _found(find_personal_data(docs)) == {i: _strict(t) for i, t in enumerate(texts)}


def test_long_words_take_no_longer(spark):
    """The plain expression would try every start of such a word."""
    docs = spark.createDataFrame([(1, "a" * 3_000_000), (2, "9" * 3_000_000), (3, "a" * 3_000_000 + "@b.c")], "doc_id long, text string")
    assert _found(find_personal_data(docs)) == {1: [], 2: [], 3: [("email", 0, 3_000_004)]}


def test_contexts_reveal_identifiers_without_a_strict_form(spark):
    rows = [f"please call me at +49 30 5550{i:04d} today" for i in range(12)] + [f"from host 10.0.{i}.7 came" for i in range(12)]
    rows += ["you can call me at 555-0142, thanks", "it was 555-0142 again", "from host 2001:db8::17 came", "order 555-0199 was sent", "from host 7 came", "in 2015 we had 300 of them"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = _found(find_personal_data(docs), strict=False)
    named = {i: [(kind, rows[i][start:end]) for kind, start, end in spans] for i, spans in got.items() if i >= 24}
    assert named == {24: [("phone", "555-0142")], 25: [("phone", "555-0142")], 26: [("ip", "2001:db8::17")], 27: [], 28: [], 29: []}


def test_copies_lend_no_trust_and_odd_rows_stay(spark):
    rows = [(1, "call me at +49 30 55500001")] * 40 + [(2, "call me at 555-0142"), (None, "x a@b.example y"), (None, None), (3, "")]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert sum(len(r.spans) for r in got) == 41
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
