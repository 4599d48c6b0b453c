"""The five raw claims tables.

A claims export delivers ``patients``, ``payers``, ``encounters``,
``conditions`` and ``claims_transactions``.  Columns are used by name and
extra columns are carried along untouched.  Tables are opened lazily, so a
job scans only the tables and columns it uses (Catalyst prunes the rest at
the Parquet scan).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CLAIMS_TABLES = ("patients", "payers", "encounters", "conditions", "claims_transactions")

# Columns each operator needs, by table.
REQUIRED_COLUMNS = {
    "patients": ("Id", "GENDER", "BIRTHDATE"),
    "payers": ("Id", "NAME", "OWNERSHIP"),
    "encounters": ("Id", "PATIENT", "START", "ENCOUNTERCLASS", "PAYER",
                   "TOTAL_CLAIM_COST", "PAYER_COVERAGE"),
    "conditions": ("PATIENT", "ENCOUNTER", "CODE", "DESCRIPTION"),
    "claims_transactions": ("TYPE", "PROCEDURECODE", "NOTES", "AMOUNT", "PAYMENTS"),
}

# Money columns of the export, by table; landed as decimal(18,2).
MONEY_COLUMNS = {
    "patients": ("HEALTHCARE_EXPENSES", "HEALTHCARE_COVERAGE"),
    "payers": (),
    "encounters": ("BASE_ENCOUNTER_COST", "TOTAL_CLAIM_COST", "PAYER_COVERAGE"),
    "conditions": (),
    "claims_transactions": ("AMOUNT", "PAYMENTS", "ADJUSTMENTS", "TRANSFERS", "OUTSTANDING"),
}

# Ids, codes and labels: text even where every value looks like a number, so '007' keeps its zeros.
TEXT_COLUMNS = frozenset((
    "Id", "ID", "PATIENT", "PATIENTID", "PAYER", "ENCOUNTER", "CLAIMID", "APPOINTMENTID", "ORGANIZATION", "PROVIDER",
    "PROVIDERID", "PATIENTINSURANCEID", "PLACEOFSERVICE", "DEPARTMENTID", "CODE", "PROCEDURECODE", "REASONCODE",
    "MODIFIER1", "DIAGNOSISREF1", "SYSTEM", "ZIP", "PHONE", "DESCRIPTION", "REASONDESCRIPTION", "NOTES", "NAME",
    "OWNERSHIP", "GENDER", "TYPE", "METHOD", "ENCOUNTERCLASS"))


class MissingTableError(FileNotFoundError):
    """A claims table the job needs is not in the data folder."""


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet",
               **options: str) -> DataFrame:
    """Read ``<data_dir>/<name>.<fmt>``; a missing table raises naming it.

    ``fmt`` is ``parquet`` or ``csv``.  CSV is read as text with a header,
    quoted fields, doubled quotes and embedded line breaks, failing fast on
    malformed rows.
    """
    path = table_path(data_dir, name, fmt)
    try:
        if fmt == "parquet":
            return spark.read.parquet(path)
        if fmt == "csv":
            from claimlens.sources.csv import read_claims_csv
            return read_claims_csv(spark, path, **options)
        raise ValueError(f"unsupported table format {fmt!r}")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingTableError(f"claims table '{name}' is missing: {path}") from exc
        raise


def check_columns(df: DataFrame, name: str, required=None) -> DataFrame:
    """Fail naming the table and columns when required columns are absent."""
    needed = REQUIRED_COLUMNS.get(name, ()) if required is None else required
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError(f"claims table '{name}' lacks columns {missing}")
    return df


class ClaimsTables:
    """Lazy accessor for the claims tables in one folder.

    ``tables.encounters`` opens the table on first use and keeps the
    DataFrame, so every query of one job shares the same scan definition.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet",
                 **options: str):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self.options = options
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name, self.fmt,
                                           **self.options)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in CLAIMS_TABLES:
            return self.table(name)
        raise AttributeError(name)
