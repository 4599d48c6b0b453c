"""End-to-end jobs: landing, report export, CSV sink, session views, the
warehouse variant with inferred types, deduplication, encounter validation
and keyed upserts.

Each job writes under an output folder it is given and reads back what it
wrote, so its result is what a downstream reader sees.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.money import parse_money
from claimlens.functions.text import blank_to_null, is_blank, trimmed
from claimlens.functions.time import parse_utc_timestamp
from claimlens.operators.ranking import global_row_number
from claimlens.operators.repeats import without_repeated_rows
from claimlens.plans import models, reports
from claimlens.plans.audits import validate_encounters
from claimlens.sources.csv import read_csv_text, write_csv
from claimlens.sources.landing import land_tables
from claimlens.sources.tables import CLAIMS_TABLES, MONEY_COLUMNS, REQUIRED_COLUMNS, TEXT_COLUMNS, ClaimsTables
from claimlens.sources.upsert import upsert

REPORTS = ("by_encounter_class", "by_payer", "top_conditions_by_cost", "high_cost_patients",
           "top_procedures_by_charges", "cost_by_age_sex")
# Reports small enough to write as a single ordered CSV file.
SINGLE_FILE_REPORTS = ("by_encounter_class", "by_payer", "top_conditions_by_cost",
                       "top_procedures_by_charges", "cost_by_age_sex")


def claims_raw_landing(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Land the five raw tables as typed Parquet under ``out_dir``; returns
    the per-table row count (rows read = rows written)."""
    return land_tables(spark, data_dir, out_dir, CLAIMS_TABLES)


class ReportSet(dict):
    """The six reports by name, sharing cached models; ``release()`` frees them."""

    def __init__(self, reports_by_name: dict[str, DataFrame], cached: list[DataFrame]):
        super().__init__(reports_by_name)
        self._cached = cached

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()


def standard_reports(tables: ClaimsTables, age_rule: str = "elapsed") -> ReportSet:
    """The six reports, built on models persisted once for all of them."""
    enc = models.encounter_claims(tables.encounters, tables.payers, tables.patients) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    pc = models.patient_cost(tables.patients, tables.encounters, age_rule).persist(StorageLevel.MEMORY_AND_DISK)
    return ReportSet({
        "by_encounter_class": reports.by_encounter_class(enc),
        "by_payer": reports.by_payer(enc),
        "top_conditions_by_cost": reports.top_conditions_by_cost(tables.conditions, enc),
        "high_cost_patients": reports.high_cost_patients(pc),
        "top_procedures_by_charges": reports.top_procedures_by_charges(tables.claims_transactions),
        "cost_by_age_sex": reports.cost_by_age_sex(pc),
    }, [enc, pc])


def export_reports(spark: SparkSession, reports_by_name: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each report as a CSV folder ``out_dir/<report>`` replacing earlier
    output; returns (report, row_count), the data rows read back from the
    written folder."""
    counts = []
    for name, df in reports_by_name.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_csv(df, path, single_file=name in SINGLE_FILE_REPORTS)
        counts.append((name, read_csv_text(spark, path).count()))
    return spark.createDataFrame(counts, "report string, row_count bigint")


def claims_report_export(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Raw tables to the six standard reports as CSV folders."""
    built = standard_reports(ClaimsTables(spark, data_dir))
    try:
        return export_reports(spark, built, out_dir)
    finally:
        built.release()


def csv_report_sink(spark: SparkSession, report: DataFrame, out_dir: str) -> DataFrame:
    """Write a report as a CSV folder (twice: the second write replaces the
    first) and read it back as text."""
    write_csv(report, out_dir, single_file=True)
    write_csv(report, out_dir, single_file=True)
    return read_csv_text(spark, out_dir)


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``encounter_claims`` and ``patient_cost`` as session views and
    return, through SQL over them, each view's row count."""
    t = ClaimsTables(spark, data_dir)
    models.encounter_claims(t.encounters, t.payers, t.patients).createOrReplaceTempView("encounter_claims")
    models.patient_cost(t.patients, t.encounters).createOrReplaceTempView("patient_cost")
    return spark.sql(
        "SELECT 'encounter_claims' AS view_name, count(*) AS row_count FROM encounter_claims "
        "UNION ALL SELECT 'patient_cost', count(*) FROM patient_cost")


# Text patterns a warehouse loader recognizes when it infers column types.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?[0-9]+\.[0-9]+$"
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?$"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def infer_types(df: DataFrame, keep_text=(), money=()) -> DataFrame:
    """Type text columns the way a warehouse loader's autodetect would.

    One aggregation pass counts, per column, the non-blank values and those
    matching integer, decimal, timestamp and date text; a column whose every
    non-blank value matches becomes that type.  Empty text becomes NULL.
    Columns in ``keep_text`` (ids, codes, labels) are not inferred, so a
    code such as '007' keeps its leading zeros.  Columns in ``money`` become
    exact decimals, so large amounts keep every digit.
    """
    text_cols = [f.name for f in df.schema.fields
                 if isinstance(f.dataType, T.StringType) and f.name not in keep_text and f.name not in money]
    checks = []
    for c in text_cols:
        v = trimmed(F.col(c))
        present = ~is_blank(F.col(c))
        checks += [F.count(F.when(present, 1)).alias(f"{c}__n"),
                   F.count(F.when(present & v.rlike(_INTEGER_TEXT), 1)).alias(f"{c}__int"),
                   F.count(F.when(present & (v.rlike(_INTEGER_TEXT) | v.rlike(_DECIMAL_TEXT)), 1)).alias(f"{c}__num"),
                   F.count(F.when(present & F.col(c).rlike(_TIMESTAMP_TEXT), 1)).alias(f"{c}__ts"),
                   F.count(F.when(present & F.col(c).rlike(_DATE_TEXT), 1)).alias(f"{c}__date")]
    stats = df.agg(*checks).first() if checks else None
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in money:
            cols.append(parse_money(c).alias(f.name))
            continue
        if f.name in keep_text:
            cols.append(F.when(c != "", c).alias(f.name))
            continue
        if f.name not in text_cols:
            cols.append(c)
            continue
        n = stats[f"{f.name}__n"]
        value = blank_to_null(c)
        if n and stats[f"{f.name}__int"] == n:
            cols.append(trimmed(value).try_cast("long").alias(f.name))
        elif n and stats[f"{f.name}__num"] == n:
            cols.append(trimmed(value).try_cast("double").alias(f.name))
        elif n and stats[f"{f.name}__ts"] == n:
            cols.append(parse_utc_timestamp(value).alias(f.name))
        elif n and stats[f"{f.name}__date"] == n:
            cols.append(F.try_to_date(value, "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(value.alias(f.name))
    return df.select(*cols)


# The reports compare START and cut its year from it, and read BIRTHDATE by their own rule.
_REPORT_TEXT = TEXT_COLUMNS | {"START", "BIRTHDATE"}
_REPORT_COLUMNS = {**REQUIRED_COLUMNS, "claims_transactions": ("TYPE", "PROCEDURECODE", "NOTES", "AMOUNT")}


class _InferredTables(ClaimsTables):
    """The columns that the reports use, with inferred types."""

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = infer_types(super().table(name).select(*_REPORT_COLUMNS[name]), _REPORT_TEXT, MONEY_COLUMNS[name])
        return self._cache[name]


def warehouse_inferred_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse variant: tables loaded with inferred types, then the six
    reports with the calendar-year age rule.  Returns (report, row_count)."""
    built = standard_reports(_InferredTables(spark, data_dir), age_rule="calendar")
    try:
        counts = [(name, df.count()) for name, df in built.items()]
    finally:
        built.release()
    return spark.createDataFrame(counts, "report string, row_count bigint")


# The measure that each report starts with the largest of; the others follow their first columns.
REPORT_MEASURES = {
    "by_encounter_class": "total_cost",
    "by_payer": "total_cost",
    "top_conditions_by_cost": "encounter_cost",
    "high_cost_patients": "total_cost",
    "top_procedures_by_charges": "total_charged",
}


def _plain_text(df: DataFrame, name: str) -> Column:
    """A report value as text: numbers without exponent or needless zeros."""
    if isinstance(df.schema[name].dataType, T.DoubleType):
        # Reports round to two places at most; adding 0.0 turns -0.0 into 0.0.
        return F.when(F.col(name).isNotNull(), F.regexp_replace(F.format_string("%.4f", F.col(name) + F.lit(0.0)), r"\.?0+$", ""))
    return F.col(name).cast("string")


def warehouse_report_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the warehouse variant's six reports as tables and return their cells.

    Each table ``out_dir/<report>`` replaces an earlier one and numbers its
    rows in the report's order; ties follow all columns from left to right.
    Returns report, row_no, column_name, value.
    """
    built = standard_reports(_InferredTables(spark, data_dir), age_rule="calendar")
    cells = []
    try:
        for name, df in built.items():
            order = [F.desc_nulls_last(REPORT_MEASURES[name])] if name in REPORT_MEASURES else []
            order += [F.asc_nulls_first(c) for c in df.columns]
            path = f"{out_dir.rstrip('/')}/{name}"
            global_row_number(df, order, "row_no").write.mode("overwrite").parquet(path)
            table = spark.read.parquet(path)
            pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _plain_text(table, c).alias("value")) for c in df.columns])
            cells.append(table.select(F.lit(name).alias("report"), "row_no", F.inline(pairs)))
    finally:
        built.release()
    return reduce(DataFrame.unionAll, cells)


def dedup_claim_transactions(spark: SparkSession, claims: DataFrame, out_dir: str) -> DataFrame:
    """Write claim transactions with exact repeated rows removed; read back."""
    without_repeated_rows(claims).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def quarantine_invalid_encounters(spark: SparkSession, tables: ClaimsTables, out_dir: str) -> DataFrame:
    """Split encounters into a clean table and a quarantine with the broken
    rule per row; returns the quarantine as written."""
    clean, quarantine = validate_encounters(tables.encounters, tables.patients, tables.payers)
    clean.write.mode("overwrite").parquet(f"{out_dir}/clean")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine")


def cleaned_encounters(encounters: DataFrame) -> DataFrame:
    """Encounters typed for storage: ids as text, UTC timestamps, exact money."""
    return encounters.select(
        blank_to_null(F.col("Id")).alias("encounter_id"),
        blank_to_null(F.col("PATIENT")).alias("patient_id"),
        blank_to_null(F.col("PAYER")).alias("payer_id"),
        blank_to_null(F.col("ENCOUNTERCLASS")).alias("encounter_class"),
        parse_utc_timestamp(F.col("START")).alias("start_ts"),
        parse_utc_timestamp(F.col("STOP")).alias("stop_ts"),
        parse_money(F.col("TOTAL_CLAIM_COST")).alias("total_cost"),
        parse_money(F.col("PAYER_COVERAGE")).alias("payer_coverage"))


def encounter_upsert_merge(spark: SparkSession, encounters: DataFrame, out_dir: str) -> DataFrame:
    """Upsert cleaned encounters into a table keyed by encounter id, then
    apply the same input again: re-sent rows replace, never duplicate."""
    batch = cleaned_encounters(encounters)
    target = f"{out_dir}/encounters"
    upsert(batch, target, "encounter_id", f"{out_dir}/staging-1")
    upsert(batch, target, "encounter_id", f"{out_dir}/staging-2")
    return spark.read.parquet(target).drop("bucket")
