"""Structured Streaming jobs over arriving claims files.

Every stream reads Parquet files with the fixed schema of its table from a
folder (or a glob naming one table file), keeps its progress and state in a
checkpoint folder, and writes to a table folder:

* running aggregates (spend by site of care, charges per procedure, charges
  per service day) run in complete mode; each micro-batch replaces the
  result table, so a restart from the checkpoint neither loses nor doubles
  a row;
* re-sent transactions are dropped by ID across the whole stream
  (``dropDuplicates`` keeps the seen IDs in the state store);
* landing appends typed rows through the exactly-once file sink;
* hourly encounter counts use an event-time watermark and drop rows that
  arrive later than the watermark allows.

``run_to_completion`` drives a stream with an available-now trigger, which
processes what has arrived in bounded micro-batches and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimlens.functions.money import parse_money
from claimlens.functions.text import blank_to_null
from claimlens.functions.time import parse_utc_timestamp, utc_date

SUM_MONEY = "decimal(28,2)"
# Files per micro-batch, so a large backlog is processed in bounded steps.
MAX_FILES_PER_TRIGGER = 64
# State store that keeps state on local disk with checkpointed snapshots;
# needed when the set of seen transaction ids is large.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_glob(data_dir: str, name: str) -> str:
    """A stream source path naming one table: its folder, or its single file
    (written as a one-character class so the file source treats it as a glob
    and uses the parent folder as its base)."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, source: str, schema) -> DataFrame:
    """Stream Parquet files with a fixed schema, oldest files first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
            .option("latestFirst", "false")
            .parquet(source))


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store unless the session already chose one."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def run_to_completion(writer: DataStreamWriter, checkpoint: str) -> str:
    """Start with an available-now trigger and wait until all input is done.

    Returns the stream's id, which stays the same for one checkpoint.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return str(query.id)


def _replace_table(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def complete_to_table(agg: DataFrame, table: str, checkpoint: str) -> None:
    """Run a streaming aggregate in complete mode; each micro-batch replaces
    the result table with the updated totals."""
    run_to_completion(agg.writeStream.outputMode("complete").foreachBatch(_replace_table(table)), checkpoint)


def spend_by_class_stream(events: DataFrame) -> DataFrame:
    """Running encounters, cost and coverage per site of care (repeats and
    late rows included)."""
    return events.groupBy(F.col("ENCOUNTERCLASS").alias("encounter_class")).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.sum(parse_money(F.col("TOTAL_CLAIM_COST"))).cast(SUM_MONEY).alias("total_cost"),
        F.sum(parse_money(F.col("PAYER_COVERAGE"))).cast(SUM_MONEY).alias("payer_covered"))


def unique_transactions(events: DataFrame) -> DataFrame:
    """Transactions with re-sent rows (an ID seen before) dropped."""
    return events.dropDuplicates(["ID"])


def charge_totals_by_procedure_stream(events: DataFrame) -> DataFrame:
    """Running charge lines and charged amount per procedure code."""
    charges = unique_transactions(events.where(
        (F.col("TYPE") == F.lit("CHARGE")) & F.col("PROCEDURECODE").isNotNull()
        & (F.col("PROCEDURECODE") != F.lit(""))))
    return charges.groupBy(F.col("PROCEDURECODE").alias("procedure_code")).agg(
        F.count(F.lit(1)).alias("claim_lines"),
        F.sum(parse_money(F.col("AMOUNT"))).cast(SUM_MONEY).alias("total_charged"))


def daily_charge_totals_stream(events: DataFrame) -> DataFrame:
    """Running charge lines and amount per UTC service date; a late posting
    still updates its day, since the aggregate keeps every day's state."""
    charges = unique_transactions(events.where(F.col("TYPE") == F.lit("CHARGE"))).select(
        utc_date(parse_utc_timestamp(F.col("FROMDATE"))).alias("service_date"),
        parse_money(F.col("AMOUNT")).alias("_amount")).where(F.col("service_date").isNotNull())
    return charges.groupBy("service_date").agg(
        F.count(F.lit(1)).alias("charge_lines"),
        F.coalesce(F.sum("_amount"), F.lit(0).cast(SUM_MONEY)).cast(SUM_MONEY).alias("total_charged"))


def landed_transactions(events: DataFrame) -> DataFrame:
    """Claim transactions typed for the landed table; blank text is NULL."""
    return events.select(
        blank_to_null(F.col("ID")).alias("transaction_id"),
        F.col("CHARGEID").alias("charge_id"),
        blank_to_null(F.col("PATIENTID")).alias("patient_id"),
        blank_to_null(F.col("APPOINTMENTID")).alias("encounter_id"),
        blank_to_null(F.col("TYPE")).alias("type"),
        blank_to_null(F.col("PROCEDURECODE")).alias("procedure_code"),
        parse_utc_timestamp(F.col("FROMDATE")).alias("from_ts"),
        parse_utc_timestamp(F.col("TODATE")).alias("to_ts"),
        parse_money(F.col("AMOUNT")).alias("amount"),
        parse_money(F.col("PAYMENTS")).alias("payments"))


def land_transactions(events: DataFrame, table: str, checkpoint: str) -> None:
    """Append typed transactions to ``table`` with the exactly-once file sink."""
    run_to_completion(landed_transactions(events).writeStream.outputMode("append")
                      .format("parquet").option("path", table), checkpoint)


def hourly_encounters_with_watermark(events: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Encounters per hour of START; rows later than ``lateness`` behind the
    latest event time seen are dropped, and an hour is emitted once the
    watermark passes its end."""
    timed = events.select(parse_utc_timestamp(F.col("START")).alias("start_ts"),
                          parse_money(F.col("TOTAL_CLAIM_COST")).alias("_cost")) \
        .where(F.col("start_ts").isNotNull())
    return (timed.withWatermark("start_ts", lateness)
            .groupBy(F.window("start_ts", "1 hour").alias("_w"))
            .agg(F.count(F.lit(1)).alias("encounters"),
                 F.sum("_cost").cast(SUM_MONEY).alias("total_cost"))
            .select(F.col("_w.start").alias("hour_start"), F.col("_w.end").alias("hour_end"),
                    "encounters", "total_cost"))


def append_to_table(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Append finalized rows to ``table`` with the exactly-once file sink."""
    run_to_completion(stream.writeStream.outputMode("append").format("parquet").option("path", table),
                      checkpoint)
