"""Keep the patient cost model current as encounter files arrive.

The stored table has one row per PATIENT value of the encounters: visits,
cost and latest service time.  Each micro-batch is aggregated per PATIENT,
and only the buckets holding changed patients are rewritten (see
``claimlens.sources.upsert``).  Every row records the batch that last changed
it, so a batch replayed after a failure is recognized and not added twice.
Each stream keeps totals of its own, named by its id: a new checkpoint reads
all files again, so it also starts new totals.
The patients table is joined when the model is read.  So patients who are
added later bring along all visits that arrived before them, and ages follow
the latest service time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.money import MONEY, parse_money
from claimlens.functions.time import age_elapsed, parse_date, parse_utc_timestamp
from claimlens.sources.upsert import has_table, upsert
from claimlens.streaming.claims_streams import read_stream, run_to_completion

TOTALS = "patient_key string, encounters long, total_cost decimal(18,2), latest_seconds long, last_batch long"


class PatientCostRefresher:
    """Stateful merge target for encounter micro-batches."""

    def __init__(self, spark: SparkSession, patients: DataFrame, model_dir: str):
        self.spark = spark
        self.patients = patients
        self.model_dir = model_dir

    def _totals(self, stream: str | None) -> str:
        """The folder of a stream's totals; batches merged outside any stream share one."""
        return f"{self.model_dir}/totals-{stream}" if stream else f"{self.model_dir}/totals"

    def _stored(self, stream: str | None) -> DataFrame:
        if has_table(self.spark, self._totals(stream)):
            return self.spark.read.parquet(self._totals(stream)).drop("bucket")
        return self.spark.createDataFrame([], TOTALS)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Add one micro-batch of encounters to the totals of its stream."""
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Visits without a patient still set the latest service time.
        new = batch.groupBy(F.coalesce(F.col("PATIENT"), F.lit("\u0000")).alias("patient_key")).agg(
            F.count(F.lit(1)).alias("_visits"),
            F.coalesce(F.sum(parse_money(F.col("TOTAL_CLAIM_COST"))), F.lit(0).cast(MONEY)).alias("_cost"),
            F.max(F.unix_seconds(parse_utc_timestamp(F.col("START")))).alias("_latest"))
        known = new.join(self._stored(stream), "patient_key", "left")
        upsert(known.where(F.col("last_batch").isNull() | (F.col("last_batch") < F.lit(batch_id))).select(
            "patient_key",
            (F.coalesce("encounters", F.lit(0)) + F.col("_visits")).cast("long").alias("encounters"),
            (F.coalesce("total_cost", F.lit(0)) + F.col("_cost")).cast(MONEY).alias("total_cost"),
            F.greatest("latest_seconds", "_latest").alias("latest_seconds"),
            F.lit(batch_id).cast("long").alias("last_batch")), self._totals(stream), "patient_key", f"{self.model_dir}/staging-{stream}-{batch_id}")

    def read_model(self, stream: str | None = None) -> DataFrame:
        """One row per distinct patients row, with the age at the latest service time that ``stream`` has seen."""
        totals = self._stored(stream)
        as_of = totals.agg(F.max("latest_seconds")).scalar()
        people = self.patients.groupBy("Id", "GENDER", "BIRTHDATE").agg(F.count(F.lit(1)).alias("_copies"))
        both = people.join(totals, F.col("Id") == F.col("patient_key"), "left").withColumn("_as_of", as_of)
        return both.select(
            F.col("Id").alias("patient_id"), F.col("GENDER").alias("gender"),
            age_elapsed(parse_date(F.col("BIRTHDATE")), F.col("_as_of")).cast("int").alias("age"),
            (F.coalesce("encounters", F.lit(0)) * F.col("_copies")).cast("long").alias("encounters"),
            (F.coalesce("total_cost", F.lit(0)) * F.col("_copies")).cast(MONEY).alias("total_cost"))


def refresh_patient_cost(spark: SparkSession, patients: DataFrame, source: str, schema,
                         model_dir: str, checkpoint: str) -> DataFrame:
    """Run the refresh over all encounter files that have arrived; returns
    the stored model.  Rerunning with the same checkpoint resumes after the
    last completed micro-batch; a new one builds the model anew from all files."""
    refresher = PatientCostRefresher(spark, patients, model_dir)
    events = read_stream(spark, source, schema)
    stream = run_to_completion(events.writeStream.foreachBatch(refresher.merge), checkpoint)
    return refresher.read_model(stream)
