"""Ranked search against scoring every document for every item, on made-up words."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from claimlens.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _ranked(docs, items, best=10):
    terms = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    n, total, holding = sum(1 for _, c in terms if c), sum(c.total() for _, c in terms), Counter(w for _, c in terms for w in c)
    out = []
    for item, text in set(items):
        scores = []
        for doc, count in terms:
            m = 100 - 75 + (75 * count.total() * n) // total
            score = sum(k * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * ((10**9 * count[w]) // (1000 * count[w] + 8 * m))
                        for w, k in Counter(TERM.findall((text or "").translate(LOWER))).items() if count[w])
            scores += [(-score, doc is None, doc)] if score else []
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("block_bytes", [8 << 20, 300])   # the second searches in several passes
def test_search_equals_brute_force(spark, block_bytes):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcDÉñ7", k=rng.randint(1, 3))) for _ in range(120)]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 30, 200])))) for i in range(300)]
    docs += [(400, None), (401, ""), (402, "?! -"), (5, docs[5][1]), (None, docs[6][1]), (403, " ".join(rng.choices(words, k=60_000))), *((500 + i, docs[7][1]) for i in range(30))]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 8, 40])))) for i in range(25)] + [(30, None), (31, ""), (32, "unheardof"), (33, docs[7][1]), (33, docs[7][1]), (34, "a.a_a")]
    found = rank_documents(spark.createDataFrame([(*r, 1, 2) for r in docs], "doc_id long, text string, score int, item int").repartition(5),
                           spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    assert sorted(map(tuple, found.collect()), key=repr) == _ranked(docs, items)


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert rank_documents(none, one.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert rank_documents(one, none.withColumnRenamed("doc_id", "item_id")).count() == 0
