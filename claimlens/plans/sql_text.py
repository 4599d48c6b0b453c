"""Reference SQL for the claims queries, as DuckDB text.

Each ``<name>.sql`` file beside this module states in plain SQL what the
query of the same name returns, over the raw tables registered as views
(patients, payers, encounters, conditions, claims_transactions).  Tests run
it in DuckDB and compare with the Spark result.

The files share a few spelled-out rules, written as macros and expanded
here before use:

* ``MONEY(x)``: trimmed plain decimal text to DECIMAL(18,2), else NULL;
* ``TS(x)``: ISO text ('T' or space, optional 'Z') to a UTC timestamp;
* ``DATEVAL(x)``: 'yyyy-mm-dd' text to a date;
* ``HALF_UP(a, b, m, d)``: m x a / b rounded half away from zero to d
  decimals, exactly, for numbers with at most two decimals;
* ``HALF_EVEN(a, b, m)``: m x a / b rounded to a whole number, halves to even;
* ``{{name}}``: the text of ``name.sql`` (a model used as a CTE).
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

_TRIM = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
_MACROS = {
    "MONEY": lambda x: (
        f"(CASE WHEN regexp_full_match({_TRIM.format(x=x)}, '[+-]?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST({_TRIM.format(x=x)} AS DECIMAL(18,2)) END)"),
    "TS": lambda x: (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z?') "
        f"THEN try_strptime(replace(substr({x}, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END)"),
    "DATEVAL": lambda x: (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)"),
    "HALF_UP": lambda a, b, m, d: (
        f"(CASE WHEN CAST(({b}) * 100 AS HUGEINT) <> 0 THEN "
        f"(CASE WHEN (({a}) < 0) <> (({b}) < 0) THEN -1 ELSE 1 END) * "
        f"CAST((2 * abs(CAST(({a}) * 100 AS HUGEINT)) * {m} * (10 ** {d})::HUGEINT "
        f"+ abs(CAST(({b}) * 100 AS HUGEINT))) // (2 * abs(CAST(({b}) * 100 AS HUGEINT))) AS DOUBLE) "
        f"/ (10 ** {d}) END)"),
    "HALF_EVEN": lambda a, b, m: _half_even(
        f"(abs(CAST(({a}) * 100 AS HUGEINT)) * {m})", f"abs(CAST(({b}) * 100 AS HUGEINT))", a, b),
}


def _half_even(num: str, den: str, a: str, b: str) -> str:
    q = f"({num} // {den})"
    twice_rest = f"(2 * ({num} - {q} * {den}))"
    bump = (f"(CASE WHEN {twice_rest} > {den} THEN 1 "
            f"WHEN {twice_rest} = {den} AND {q} % 2 = 1 THEN 1 ELSE 0 END)")
    return (f"(CASE WHEN {den} <> 0 THEN (CASE WHEN (({a}) < 0) <> (({b}) < 0) THEN -1 ELSE 1 END) "
            f"* CAST({q} + {bump} AS DOUBLE) END)")


def _split_args(text: str) -> list[str]:
    args, depth, cur = [], 0, []
    for ch in text:
        if ch == "," and depth == 0:
            args.append("".join(cur).strip())
            cur = []
            continue
        depth += ch == "("
        depth -= ch == ")"
        cur.append(ch)
    args.append("".join(cur).strip())
    return args


def _expand_macros(sql: str) -> str:
    pattern = re.compile(r"\b(" + "|".join(_MACROS) + r")\(")
    while True:
        m = pattern.search(sql)
        if not m:
            return sql
        start, i, depth = m.start(), m.end(), 1
        while depth:
            depth += sql[i] == "("
            depth -= sql[i] == ")"
            i += 1
        args = _split_args(sql[m.end():i - 1])
        sql = sql[:start] + _MACROS[m.group(1)](*args) + sql[i:]


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def load_sql(name: str) -> str:
    """The expanded DuckDB text of ``name.sql``, with models inlined."""
    text = _strip_comments((SQL_DIR / f"{name}.sql").read_text())
    text = re.sub(r"\{\{(\w+)\}\}", lambda m: "(" + load_sql(m.group(1)).rstrip().rstrip(";") + ")", text)
    return _expand_macros(text).strip().rstrip(";")


def available() -> list[str]:
    """Names of all queries with reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
