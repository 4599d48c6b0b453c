"""Landing raw claims tables as typed tables.

Landing is a full refresh: each table is read by name, blank text becomes
NULL, money columns become decimal(18,2), ids, codes and labels stay text
(case and leading zeros kept), and the table is written in place of the
previous load.  No row is dropped or deduplicated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.money import parse_money
from claimlens.functions.text import blank_to_null
from claimlens.sources.csv import normalize_columns
from claimlens.sources.tables import (
    CLAIMS_TABLES, MONEY_COLUMNS, check_columns, read_table)


def typed_table(df: DataFrame, name: str) -> DataFrame:
    """Blank text to NULL and money text to decimal(18,2); other types kept."""
    money = set(MONEY_COLUMNS.get(name, ()))
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.name in money:
            cols.append(parse_money(c).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            cols.append(blank_to_null(c).alias(field.name))
        else:
            cols.append(c)
    return df.select(*cols)


def land_tables(spark: SparkSession, source_dir: str, target_dir: str,
                tables=CLAIMS_TABLES, fmt: str = "parquet") -> DataFrame:
    """Land each raw table under ``target_dir/<table>`` and audit row counts.

    Returns one row per table (``table_name``, ``row_count``): the rows of the
    landed table, counted from the Parquet footers.  The source is counted on
    its own, and a table that lost or gained rows stops the run.  Tables are
    opened before anything is written, so a missing one stops the run
    naming it and leaves no partial load.
    """
    frames = {name: check_columns(read_table(spark, source_dir, name, fmt), name)
              for name in tables}
    counts = []
    for name, df in frames.items():
        path = f"{target_dir.rstrip('/')}/{name}"
        typed_table(df, name).write.mode("overwrite").parquet(path)
        counts.append((name, audited_count(name, df.count(), spark.read.parquet(path).count())))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def audited_count(name: str, read: int, written: int) -> int:
    """The row count of a landed table, or an error if it isn't that of its source."""
    if read != written:
        raise RuntimeError(f"claims table '{name}' has {read} rows, but {written} were landed")
    return written


def ingest_csv(spark: SparkSession, source_dir: str, target_dir: str, tables=CLAIMS_TABLES) -> DataFrame:
    """Load a raw CSV export as text tables with clean column names, and audit every column.

    Empty fields become NULL and all other text stays as it is.  All tables are
    opened and their headers checked before the first is written.

    Result, read from the written tables: table_name, position, source_header,
    column_name, rows, filled (not NULL) and characters (of all values).
    """
    raw = {name: read_table(spark, source_dir, name, "csv", clean_headers=False) for name in tables}
    clean = {name: normalize_columns(df) for name, df in raw.items()}
    audits = []
    for name, df in clean.items():
        path = f"{target_dir.rstrip('/')}/{name}"
        df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in df.columns]).write.mode("overwrite").parquet(path)
        landed = spark.read.parquet(path)
        facts = [F.struct(
            F.lit(i).alias("position"), F.lit(header).alias("source_header"), F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("rows"), F.count(c).alias("filled"), F.coalesce(F.sum(F.length(c)), F.lit(0)).alias("characters"))
            for i, (header, c) in enumerate(zip(raw[name].columns, df.columns, strict=True), 1)]
        audits.append(landed.agg(F.array(*facts).alias("_facts")).select(F.lit(name).alias("table_name"), F.inline("_facts")))
    return reduce(DataFrame.unionAll, audits)
