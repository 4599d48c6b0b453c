"""Data-quality audits of a raw claims export.

Money parsing, landed column names, referential integrity, duplicate keys,
claim/encounter patient agreement, visits after death, encounter validation
with a quarantine, and label variants per procedure code.  Every audit is a
distributed aggregation; id links are checked after collapsing each child
table to one row per id, so a hot id costs one row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.classify import ENCOUNTER_CLASSES
from claimlens.functions.money import has_subcent, is_plain_decimal
from claimlens.functions.text import is_blank, landed_name
from claimlens.functions.time import parse_date, parse_utc_timestamp, utc_date
from claimlens.operators.joins import broadcast_if_small
from claimlens.sources.tables import MONEY_COLUMNS


def distinct_by_key(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Exact repeated rows dropped, keeping ``key`` and ``columns``.

    Rows that share ``key`` are copies in a claims export, so distinct rows
    over the key and the needed columns are the projection of distinct whole
    rows; only the needed columns are read.
    """
    cols = [key] + [c for c in columns if c != key]
    return df.select(*cols).dropDuplicates()


def money_parse_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per money column: rows, blank, parsed, rejected and sub-cent values."""
    parts = []
    for table, columns in MONEY_COLUMNS.items():
        if not columns or table not in tables:
            continue
        df = tables[table]
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in columns:
            col = F.col(c)
            aggs += [F.count(F.when(is_blank(col), 1)).alias(f"{c}__blank"),
                     F.count(F.when(is_plain_decimal(col), 1)).alias(f"{c}__parsed"),
                     F.count(F.when(has_subcent(col), 1)).alias(f"{c}__subcent")]
        stats = df.agg(*aggs)
        rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__blank").alias("blank"),
                         F.col(f"{c}__parsed").alias("parsed"), F.col(f"{c}__subcent").alias("subcent"))
                for c in columns]
        exploded = stats.select("rows", F.explode(F.array(*rows)).alias("m")).select(
            F.lit(table).alias("table_name"), F.col("m.column_name").alias("column_name"), "rows",
            F.col("m.blank").alias("blank"), F.col("m.parsed").alias("parsed"),
            (F.col("rows") - F.col("m.blank") - F.col("m.parsed")).alias("rejected"),
            F.col("m.subcent").alias("subcent"))
        parts.append(exploded)
    return reduce(DataFrame.unionByName, parts)


def normalize_column_names(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Landed name of every source column, from the tables' schemas."""
    rows = [(name, i + 1, col, landed_name(col))
            for name, df in tables.items() for i, col in enumerate(df.columns)]
    return spark.createDataFrame(
        rows, "table_name string, position int, source_column string, landed_column string")


# (link, child table, child column, parent table, parent column)
ID_LINKS = (
    ("encounters.PATIENT->patients.Id", "encounters", "PATIENT", "patients", "Id"),
    ("encounters.PAYER->payers.Id", "encounters", "PAYER", "payers", "Id"),
    ("conditions.ENCOUNTER->encounters.Id", "conditions", "ENCOUNTER", "encounters", "Id"),
    ("conditions.PATIENT->patients.Id", "conditions", "PATIENT", "patients", "Id"),
    ("claims_transactions.APPOINTMENTID->encounters.Id", "claims_transactions", "APPOINTMENTID",
     "encounters", "Id"),
    ("claims_transactions.PATIENTID->patients.Id", "claims_transactions", "PATIENTID", "patients", "Id"),
)


def orphan_reference_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per id link: child rows, NULL or blank ids, orphans and matches.

    The child is first collapsed to one row per id with its row count (a
    partial aggregation), then matched against the distinct parent ids.
    """
    parts = []
    for link, child, ccol, parent, pcol in ID_LINKS:
        ids = tables[child].groupBy(F.col(ccol).alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
        parents = tables[parent].select(F.col(pcol).alias("_pid")).where(F.col("_pid").isNotNull()).distinct()
        matched = ids.join(parents, ids["_id"] == parents["_pid"], "left")
        blank = is_blank(F.col("_id"))
        parts.append(matched.agg(
            F.sum("_n").alias("child_rows"),
            F.sum(F.when(blank, F.col("_n")).otherwise(0)).alias("null_rows"),
            F.sum(F.when(~blank & F.col("_pid").isNull(), F.col("_n")).otherwise(0)).alias("orphan_rows"))
            .select(F.lit(link).alias("link"),
                    F.coalesce("child_rows", F.lit(0)).cast("long").alias("child_rows"),
                    F.coalesce("null_rows", F.lit(0)).cast("long").alias("null_rows"),
                    F.coalesce("orphan_rows", F.lit(0)).cast("long").alias("orphan_rows"))
            .withColumn("matched_rows", F.col("child_rows") - F.col("null_rows") - F.col("orphan_rows")))
    return reduce(DataFrame.unionByName, parts)


KEYED_TABLES = (("patients", "Id"), ("payers", "Id"), ("encounters", "Id"), ("claims_transactions", "ID"))


def _text_digest(columns: list[str]) -> Column:
    """SHA-256 of several text columns; each value carries its length, so NULL, '' and shifted text differ."""
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def duplicate_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per keyed table: rows, distinct keys, repeated keys, exact repeats and
    keys carrying two or more different whole rows.

    Whole rows are compared by key, the digest of their other text and their
    remaining columns, so that long text isn't shuffled.
    """
    parts = []
    for name, key in KEYED_TABLES:
        df = tables[name]
        text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name != key]
        others = [c for c in df.columns if c != key and c not in text]
        versions = df.select(F.col(key).alias("_key"), _text_digest(text).alias("_text"), *others).groupBy("_key", "_text", *others).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = versions.groupBy("_key").agg(
            F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions"))
        parts.append(per_key.agg(
            F.sum("_rows").alias("rows"),
            F.count(F.when(F.col("_key").isNotNull(), 1)).alias("distinct_keys"),
            F.count(F.when(F.col("_key").isNotNull() & (F.col("_rows") > 1), 1)).alias("repeated_keys"),
            (F.sum("_rows") - F.sum("_versions")).alias("exact_repeats"),
            F.count(F.when(F.col("_key").isNotNull() & (F.col("_versions") >= 2), 1)).alias("conflicting_keys"))
            .select(F.lit(name).alias("table_name"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("rows", "distinct_keys", "repeated_keys", "exact_repeats", "conflicting_keys")]))
    return reduce(DataFrame.unionByName, parts)


def claim_patient_consistency(claims: DataFrame, encounters: DataFrame) -> DataFrame:
    """Claim transactions whose patient differs from their encounter's patient."""
    tx = distinct_by_key(claims, "ID", ["APPOINTMENTID", "PATIENTID"])
    enc = distinct_by_key(encounters, "Id", ["PATIENT"]).select(
        F.col("Id").alias("_enc_id"), F.col("PATIENT").alias("encounter_patient"))
    joined = tx.join(enc, F.col("APPOINTMENTID") == F.col("_enc_id"), "inner")
    return joined.where(~F.col("PATIENTID").eqNullSafe(F.col("encounter_patient"))).select(
        F.col("ID").alias("transaction_id"), F.col("APPOINTMENTID").alias("encounter_id"),
        F.col("PATIENTID").alias("claim_patient"), "encounter_patient")


def encounters_after_death(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Encounters whose UTC service date is later than the patient's death date."""
    enc = distinct_by_key(encounters, "Id", ["PATIENT", "START"]).select(
        "Id", "PATIENT", parse_utc_timestamp(F.col("START")).alias("start_ts"))
    pat = patients.select(F.col("Id").alias("_pid"), parse_date(F.col("DEATHDATE")).alias("death_date")) \
        .where(F.col("death_date").isNotNull())
    joined = enc.join(pat, enc["PATIENT"] == pat["_pid"], "inner").where(F.col("start_ts").isNotNull())
    start_date = utc_date(F.col("start_ts"))
    return joined.where(start_date > F.col("death_date")).select(
        F.col("Id").alias("encounter_id"), F.col("PATIENT").alias("patient_id"), "start_ts", "death_date",
        F.datediff(start_date, F.col("death_date")).alias("days_after"))


def _rule_checks(encounters: DataFrame, patients: DataFrame, payers: DataFrame) -> DataFrame:
    pat_ids = patients.select(F.col("Id").alias("_pat")).where(F.col("_pat").isNotNull()).distinct()
    pay_ids = payers.select(F.col("Id").alias("_pay")).where(F.col("_pay").isNotNull()).distinct()
    enc = encounters.join(pat_ids, encounters["PATIENT"] == pat_ids["_pat"], "left") \
        .join(broadcast_if_small(pay_ids), encounters["PAYER"] == pay_ids["_pay"], "left")
    money_bad = None
    for c in ("TOTAL_CLAIM_COST", "PAYER_COVERAGE"):
        bad = ~is_blank(F.col(c)) & ~is_plain_decimal(F.col(c))
        money_bad = bad if money_bad is None else money_bad | bad
    rules = [
        ("bad_start", parse_utc_timestamp(F.col("START")).isNull()),
        ("bad_money", money_bad),
        ("unknown_patient", F.col("PATIENT").isNull() | F.col("_pat").isNull()),
        ("unknown_payer", F.col("PAYER").isNotNull() & F.col("_pay").isNull()),
        ("bad_class", ~F.coalesce(F.col("ENCOUNTERCLASS").isin(*ENCOUNTER_CLASSES), F.lit(False))),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return enc.withColumn("_reasons", reasons).drop("_pat", "_pay")


def validate_encounters(encounters: DataFrame, patients: DataFrame, payers: DataFrame):
    """(clean, quarantine): clean encounters break no rule; the quarantine has
    one row per (encounter row, broken rule) with encounter_id and reason."""
    checked = _rule_checks(encounters, patients, payers)
    clean = checked.where(F.size("_reasons") == 0).drop("_reasons")
    quarantine = checked.where(F.size("_reasons") > 0).select(
        F.col("Id").alias("encounter_id"), F.explode("_reasons").alias("reason"))
    return clean, quarantine


def procedure_description_variants(claims: DataFrame) -> DataFrame:
    """Per procedure code on charge lines: label variants, the most common
    label (ties to the smallest) and the greatest label."""
    from claimlens.plans.reports import charge_lines
    lines = charge_lines(claims)
    per_label = lines.groupBy("PROCEDURECODE", "NOTES").agg(F.count(F.lit(1)).alias("_n"))
    return per_label.groupBy(F.col("PROCEDURECODE").alias("procedure_code")).agg(
        F.sum("_n").cast("long").alias("lines"),
        F.count("NOTES").alias("variants"),
        F.min_by("NOTES", F.when(F.col("NOTES").isNotNull(),
                                 F.struct((-F.col("_n")).alias("n"), F.col("NOTES").alias("t"))))
        .alias("common_label"),
        F.max("NOTES").alias("greatest_label"))
