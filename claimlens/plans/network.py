"""How patients move between providers, and which providers they gather at."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.time import parse_utc_timestamp
from claimlens.operators.joins import BROADCAST_MAX_ROWS
from claimlens.operators.materialize import stored
from claimlens.operators.sequences import positioned, with_previous
from claimlens.plans.audits import distinct_by_key

FOLLOWED = 0.85          # share of a provider's rank that goes where its patients go
RANK_ERROR = 1e-11       # summed over all providers, at most


def provider_visits(encounters: DataFrame) -> DataFrame:
    """Each visit once, with its provider and start; visits without either are left out."""
    visits = distinct_by_key(encounters, "Id", ["PATIENT", "PROVIDER", "START"])
    return (visits.withColumn("start_ts", parse_utc_timestamp(F.col("START"))).drop("START")
            .where("PROVIDER != '' and start_ts is not null"))


def patient_moves(visits: DataFrame) -> DataFrame:
    """source, target and moves: how often a patient's next visit was at another provider."""
    steps = with_previous(positioned(visits.where("PATIENT is not null"), ["PATIENT"], [F.asc("start_ts"), F.asc_nulls_first("Id")]), ["PROVIDER"])
    return (steps.where("prev_PROVIDER != PROVIDER")
            .groupBy(F.col("prev_PROVIDER").alias("source"), F.col("PROVIDER").alias("target")).agg(F.count(F.lit(1)).alias("moves")))


def provider_referral_rank(encounters: DataFrame) -> DataFrame:
    """Rank providers by the patients that reach them from other, highly ranked providers.

    A provider hands ``FOLLOWED`` of its rank on to where its patients go next,
    in proportion to their moves, and the rest to all providers alike; one that
    no patient leaves hands all of it to all.  Ranks add up to 1.  Each round is
    a written table with one row per provider, and the moves are only read, so
    a lost executor costs at most a round.
    """
    visits = stored(provider_visits(encounters), "provider_visits")
    moves = stored(patient_moves(visits), "patient_moves")
    out = moves.groupBy(F.col("source").alias("provider_id")).agg(F.sum("moves").alias("moves_out"))
    into = moves.groupBy(F.col("target").alias("provider_id")).agg(F.sum("moves").alias("moves_in"))
    providers = stored(visits.select(F.col("PROVIDER").alias("provider_id")).distinct()
                       .join(into, "provider_id", "left").join(out, "provider_id", "left").fillna(0, ["moves_in", "moves_out"])
                       .select("provider_id", "moves_in", "moves_out"), "providers")
    n = providers.count()
    ranks = providers.withColumns({"rank": F.lit(1.0 / max(n, 1)), "change": F.lit(1.0)})
    while True:
        unmoved, change = ranks.agg(F.sum(F.when(F.col("moves_out") == 0, F.col("rank"))), F.sum(F.abs("change"))).first()
        # Each round shrinks the distance to the solution at least by the factor FOLLOWED.
        if (change or 0) * FOLLOWED / (1 - FOLLOWED) <= RANK_ERROR:
            return ranks.drop("change")
        shares = ranks.where("moves_out > 0").select(F.col("provider_id").alias("source"), (F.col("rank") / F.col("moves_out")).alias("share"))
        shares = F.broadcast(shares) if n <= BROADCAST_MAX_ROWS else shares
        handed = moves.join(shares, "source").groupBy(F.col("target").alias("provider_id")).agg(F.sum(F.col("moves") * F.col("share")).alias("handed"))
        rank = F.lit((1 - FOLLOWED + FOLLOWED * (unmoved or 0)) / n) + FOLLOWED * F.coalesce("handed", F.lit(0.0))
        ranks = stored(ranks.join(handed, "provider_id", "left")
                       .select("provider_id", "moves_in", "moves_out", rank.alias("rank"), (rank - F.col("rank")).alias("change")), "provider_ranks")
