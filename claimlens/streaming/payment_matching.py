"""Match charges with payments while both arrive.

Payments may be posted before, with or long after their charge, so no row is
ever too late: the join keeps both sides in its state store and appends each
pair once.  A second stream lands all transactions.  Charges without a match
are told apart when the result is read, once the latest posting shows that
their time to be paid has passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.money import parse_money
from claimlens.functions.time import parse_utc_timestamp
from claimlens.streaming.claims_streams import append_to_table, land_transactions, read_stream, unique_transactions, use_rocksdb_state

PAYMENT_SECONDS = 90 * 86_400
MATCH = ("charge_transaction string, payment_transaction string, charge_id long, charged_at timestamp, charged decimal(18,2), "
         "paid_at timestamp, paid decimal(18,2)")


def matched_payments(charge_events: DataFrame, payment_events: DataFrame, within_seconds: int = PAYMENT_SECONDS) -> DataFrame:
    """Each charge with each payment of the same charge id made within ``within_seconds`` after it."""
    charges = unique_transactions(charge_events.where("TYPE = 'CHARGE'")).select(
        F.col("ID").alias("charge_transaction"), F.col("CHARGEID").alias("charge_id"),
        parse_utc_timestamp(F.col("FROMDATE")).alias("charged_at"), parse_money(F.col("AMOUNT")).alias("charged"))
    payments = unique_transactions(payment_events.where("TYPE = 'PAYMENT'")).select(
        F.col("ID").alias("payment_transaction"), F.col("CHARGEID").alias("paid_charge"),
        parse_utc_timestamp(F.col("TODATE")).alias("paid_at"), parse_money(F.col("PAYMENTS")).alias("paid"))
    waited = F.unix_seconds("paid_at") - F.unix_seconds("charged_at")
    pairs = charges.join(payments, (F.col("charge_id") == F.col("paid_charge")) & waited.between(0, within_seconds))
    return pairs.select("charge_transaction", "payment_transaction", "charge_id", "charged_at", "charged", "paid_at", "paid")


def with_unpaid(matches: DataFrame, landed: DataFrame, within_seconds: int = PAYMENT_SECONDS) -> DataFrame:
    """``matches`` and the landed charges that got no payment in time."""
    latest = landed.agg(F.max(F.unix_seconds("to_ts"))).scalar()
    charges = landed.where("type = 'CHARGE' and from_ts is not null").select("transaction_id", "charge_id", "from_ts", "amount").distinct()
    unpaid = (charges.join(matches, F.col("transaction_id") == F.col("charge_transaction"), "left_anti")
              .where(latest - F.unix_seconds("from_ts") > within_seconds))
    return matches.unionByName(unpaid.select(
        F.col("transaction_id").alias("charge_transaction"), F.lit(None).cast("string").alias("payment_transaction"), "charge_id",
        F.col("from_ts").alias("charged_at"), F.col("amount").alias("charged"),
        F.lit(None).cast("timestamp").alias("paid_at"), F.lit(None).cast("decimal(18,2)").alias("paid")))


def match_payments(spark: SparkSession, source: str, schema, folder: str) -> DataFrame:
    """Process what has arrived at ``source`` and return all matches and unpaid charges so far.

    ``folder`` keeps the tables and the progress; calling again with the same
    one goes on where the last run ended.
    """
    use_rocksdb_state(spark)
    # Landing comes first: a file that arrives in between can only add matches, never a false unpaid charge.
    land_transactions(read_stream(spark, source, schema), f"{folder}/landed", f"{folder}/landed-progress")
    pairs = matched_payments(read_stream(spark, source, schema), read_stream(spark, source, schema))
    append_to_table(pairs, f"{folder}/matches", f"{folder}/matches-progress")
    return with_unpaid(spark.read.schema(MATCH).parquet(f"{folder}/matches"), spark.read.parquet(f"{folder}/landed"))
