"""Keyed upsert into a Parquet table partitioned by key bucket.

A plain Parquet folder has no MERGE, so the table is laid out in
``bucket=<b>`` partitions, b = pmod(xxhash64(key), buckets).  An upsert
rewrites only the buckets its batch touches: the new content of those
buckets (stored rows whose key is not in the batch, plus the batch) is
first written to a staging folder, then copied over the touched partitions
with dynamic partition overwrite.  Untouched buckets are never read or
written, a rerun of the same batch leaves the same rows, and an empty batch
changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def has_table(spark: SparkSession, path: str) -> bool:
    """False only if nothing is stored at ``path``; any other read error is raised."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def bucket_of(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def upsert(batch: DataFrame, target: str, key: str, staging: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Insert new keys and replace stored rows of keys present in ``batch``.

    ``batch`` must hold one row per key (rows sharing a key are reduced to
    one).  Rows with a NULL key are not stored.  A table keeps the number of
    buckets it was created with: pass the same one each time, some rows in
    the hundred thousands to a bucket.
    """
    spark = batch.sparkSession
    incoming = (batch.where(F.col(key).isNotNull()).dropDuplicates([key])
                .withColumn("bucket", bucket_of(key, buckets)))
    if not incoming.take(1):
        return
    if not has_table(spark, target):
        incoming.repartition("bucket").write.partitionBy("bucket").parquet(target)
        return
    touched = incoming.select("bucket").distinct()
    stored = spark.read.parquet(target).join(F.broadcast(touched), "bucket", "left_semi")
    kept = stored.join(incoming.select(key), key, "left_anti")
    merged = kept.unionByName(incoming.select(*kept.columns))
    merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(staging)
    (spark.read.parquet(staging).repartition("bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(target))
