"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime
import decimal

import duckdb

CLAIMS = ("patients", "payers", "encounters", "conditions", "claims_transactions")


def duck(data_dir: str):
    con = duckdb.connect()
    for t in CLAIMS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rows]


def spark_vs_sql(df, con, sql: str, ordered: bool = False):
    """(spark rows, sql rows, spark columns, sql columns), normalized."""
    s = normalized(df.collect())
    cur = con.execute(sql)
    o = normalized(cur.fetchall())
    cols = [c[0] for c in cur.description]
    if not ordered:
        s, o = sorted(s, key=repr), sorted(o, key=repr)
    return s, o, df.columns, cols
