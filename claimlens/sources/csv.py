"""CSV in and out.

Claims exports are standard quoted CSV: a header, quoted commas, doubled
quotes and line breaks inside fields.  Spark's CSV defaults mangle doubled
quotes and line breaks, so the options are spelled out here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.text import landed_name
from claimlens.sources.tables import TEXT_COLUMNS

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}

# A file whose fields may hold line breaks is read by one task, so large tables are written as many files.
CSV_FILE_ROWS = 200_000

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "maxRecordsPerFile": str(CSV_FILE_ROWS),
}


def read_claims_csv(spark: SparkSession, path: str, infer_types: bool = False,
                    multi_line: bool = True, clean_headers: bool = True, **options: str) -> DataFrame:
    """Read a claims CSV (file, folder or glob) with every column as text.

    Header names are cleaned: 'TOTAL CLAIM COST' loads as TOTAL_CLAIM_COST.
    ``infer_types=True`` is the warehouse variant: blank fields load as NULL
    and types are inferred from the data, but ids, codes and labels stay text.
    Fields may hold line breaks, so each file is read by one task; deliver large
    tables as folders of many files.  ``multi_line`` can be turned off for inputs
    without embedded line breaks, which lets Spark split each file across tasks.
    """
    opts = dict(CSV_READ_OPTIONS)
    opts["multiLine"] = "true" if multi_line else "false"
    opts["inferSchema"] = "true" if infer_types else "false"
    opts.update(options)
    df = spark.read.options(**opts).csv(path)
    if infer_types:
        schema = T.StructType([T.StructField(f.name, T.StringType() if landed_name(f.name) in TEXT_COLUMNS else f.dataType)
                               for f in df.schema.fields])
        df = spark.read.options(**opts | {"inferSchema": "false"}).schema(schema).csv(path)
    return normalize_columns(df) if clean_headers else df


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its landed name (non-word characters to '_').

    Two headers that clean to one name are an error.
    """
    names = [landed_name(c) for c in df.columns]
    twice = sorted({n for n in names if names.count(n) > 1})
    if twice:
        raise ValueError(f"several columns clean to one name: {twice}")
    return df.toDF(*names)


def csv_ready(df: DataFrame) -> DataFrame:
    """Cast report columns so CSV text is plain: doubles become decimals.

    Spark writes large doubles in exponent form (1.6306592E7); an exact
    decimal prints as 16306592.0 with the same value.
    """
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(F.col(field.name).isNull(), F.lit(None).cast("string"))
                        .otherwise(_plain_double_text(F.col(field.name))).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def _plain_double_text(col):
    """Shortest round-trip text of a double without an exponent.

    A double converts to the decimal of its shortest text, so ten places,
    stripped of trailing zeros but keeping one, print the same digits as
    Python's repr for report values (16306592.0, 74.1, 0.25).
    """
    text = col.cast("decimal(38,10)").cast("string")
    stripped = F.regexp_replace(text, r"0+$", "")
    plain = F.when(stripped.endswith("."), F.concat(stripped, F.lit("0"))).otherwise(stripped)
    return F.when(col == 0, "0.0").otherwise(plain)   # a zero decimal may print as 0E-10


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a CSV folder with a header, replacing earlier output.

    NULL is an empty field; fields holding a comma, a quote or a line break
    are quoted with inner quotes doubled.  ``single_file`` writes one part
    (for small reports whose row order matters to readers).
    """
    out, options = csv_ready(df), CSV_WRITE_OPTIONS
    if single_file:
        out, options = out.coalesce(1), options | {"maxRecordsPerFile": "0"}   # no limit
    out.write.mode("overwrite").options(**options).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a written report folder back with every column as text."""
    opts = dict(CSV_READ_OPTIONS)
    opts["inferSchema"] = "false"
    return spark.read.options(**opts).csv(path)
