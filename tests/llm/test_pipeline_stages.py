"""Each stage of the corpus pipeline on a few made-up documents with null, reused and repeated ids."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(words))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], SCHEMA).repartition(3)


def _left(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


@pytest.fixture()
def tables(spark, scratch_dir):
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, _prose(900, 40)), (2, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_quality_stage_keeps_good_documents(spark, tables):
    texts = [_prose(i) if i % 3 else " ".join(w + "%%%" for w in _prose(i).split()) for i in range(600)]
    rows = [(i if i < 500 else None, t, "s") for i, t in enumerate(texts)]
    left = _left(corpus_pipeline.good_quality(spark, _docs(spark, rows), tables))
    right = sum((left[(i, t)] > 0) == ("%%%" not in t) for i, t, _ in rows)
    assert right >= 0.98 * len(rows)


def test_one_of_each_group_stays_and_no_text_is_lost(spark, tables):
    a, b, c, d = (_prose(i) for i in range(4))
    near = b + " end"
    rows = [(1, a), (1, b), (2, a), (3, near), (None, c), (None, d), (None, a), (5, c), (6, d), (6, d), (7, None), (8, None), (9, ""), (9, "")]
    left = _left(corpus_pipeline.one_of_each_group(spark, _docs(spark, [(*r, "s") for r in rows]), tables))
    assert left == Counter([(1, a), (1, b), (5, c), (6, d), (7, None), (8, None), (9, "")])


def test_only_contaminated_texts_go(spark, tables):
    leak = "see " + _prose(900, 40) + " there"
    rows = [(1, leak), (1, _prose(1)), (None, leak), (None, _prose(2)), (3, _prose(3)), (3, _prose(3)), (4, None)]
    left = _left(corpus_pipeline.without_benchmark(spark, _docs(spark, [(*r, "s") for r in rows]), tables))
    assert left == Counter([(1, _prose(1)), (None, _prose(2)), (3, _prose(3)), (3, _prose(3)), (4, None)])


def test_mix_and_token_stages(spark, tables):
    rows = [(i if i % 4 else None, _prose(i, 20), "ab"[i % 2]) for i in range(100)]
    mixed = corpus_pipeline.mixed(spark, _docs(spark, rows), tables)
    assert mixed.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert 100 < mixed.count() < 200
    tokens = corpus_pipeline.tokenised(spark, mixed, tables)
    assert Counter(r.doc_id for r in tokens.collect()) == Counter(r.doc_id for r in mixed.collect())
