"""Every query with reference SQL returns the same rows as DuckDB.

Runs on the sf0.01 tables and on the odd tables (nulls, repeated rows and
keys, junk money and timestamps).
"""

from __future__ import annotations

import pytest

from claimlens import jobs
from claimlens.plans.sql_text import available, load_sql
from tests.compare import duck, spark_vs_sql

QUERIES = [name for name in available() if hasattr(jobs, name)]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql_sf001(spark, sf001, name):
    s, o, cols, ocols = spark_vs_sql(getattr(jobs, name)(spark, sf001), duck(sf001), load_sql(name))
    assert cols == ocols
    assert s == o


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql_odd(spark, odd_dir, name):
    s, o, cols, ocols = spark_vs_sql(getattr(jobs, name)(spark, odd_dir), duck(odd_dir), load_sql(name))
    assert cols == ocols
    assert s == o
