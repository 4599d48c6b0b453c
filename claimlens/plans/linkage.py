"""Find people who are registered under several patient ids.

No known matches are needed.  Two records are compared if two of first name,
last name and birth date are equal and the third is the same but for one typing
error.  Different people can look like that too, so the other columns decide:
each one that agrees or differs adds evidence.  How often unrelated people agree
follows from the column's values, and how often one person's records do is
learnt from the compared pairs (expectation-maximisation).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.text import blank_to_null, trimmed
from claimlens.session import ensure_checkpoint_dir

NAMED_BY = ("FIRST", "LAST", "BIRTHDATE")
EVIDENCE = ("GENDER", "RACE", "ETHNICITY", "CITY", "STATE", "ZIP", "INCOME")
LEAST_PROBABILITY = 0.5
ROUNDS = 100


def _typo_keys(name: str) -> Column:
    """Hashes that two records share if ``name`` differs by one typing error and the other two fields are equal.

    The field enters whole and with each of its characters left out.
    """
    others = [F.col(f) for f in NAMED_BY if f != name]
    text = F.col(name)
    known = F.when(text.isNotNull() & others[0].isNotNull() & others[1].isNotNull(), F.sequence(F.lit(0), F.length(text)))
    return F.transform(known, lambda i: F.xxhash64(F.lit(name), *others, F.concat(F.substring(text, F.lit(1), i), F.substring(text, i + 2, F.length(text)))))


def _near(a: Column, b: Column) -> Column:
    """Equal, or one character replaced, dropped, doubled or swapped with its neighbour."""
    letters = [F.array_sort(F.split(x, "")) for x in (a, b)]
    apart = F.levenshtein(a, b)
    return (apart <= 1) | ((apart == 2) & (F.length(a) == F.length(b)) & (letters[0] == letters[1]))


def _agreement(column: str) -> Column:
    """1 if both records have the same value, 0 if they differ, -1 if one has none."""
    return F.coalesce((F.col(f"a.{column}") == F.col(f"b.{column}")).cast("int"), F.lit(-1)).alias(column)


def match_weights(patterns: np.ndarray, counts: np.ndarray, by_chance: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Evidence (log-odds) of each column when it agrees and when it differs, and of a pair before any.

    ``patterns`` holds 1, 0 or -1 (unknown) for each column, ``by_chance`` how
    often two unrelated people agree.
    """
    same, share = np.full(patterns.shape[1], 0.9), 0.5
    for _ in range(ROUNDS):
        agrees, differs, start = np.log(same / by_chance), np.log((1 - same) / (1 - by_chance)), np.log(share / (1 - share))
        p = 1 / (1 + np.exp(-(start + (patterns == 1) @ agrees + (patterns == 0) @ differs)))
        weight = p * counts
        # One pair of either kind is taken as seen, so that no share becomes 0 or 1.
        share = (weight.sum() + 1) / (counts.sum() + 2)
        same = np.clip((weight @ (patterns == 1) + 9) / (weight @ (patterns >= 0) + 10), 0.5, 0.999)
    return agrees, differs, float(start)


def _smallest_reachable(links: DataFrame) -> DataFrame:
    """node and the smallest node that links lead to; few rounds, as people have few records."""
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    found = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    found = found.select("node", F.least("node", "least").alias("least")).checkpoint()
    while True:
        near = both.join(found.select(F.col("node").alias("b"), F.col("least").alias("next")), "b").groupBy(F.col("a").alias("node")).agg(F.min("next").alias("next"))
        new = found.join(near, "node").select("node", F.least("least", "next").alias("least"), (F.col("next") < F.col("least")).alias("moved")).checkpoint()
        found = new.drop("moved")
        if not new.where("moved").take(1):
            return found


def duplicate_patient_records(patients: DataFrame, evidence: tuple[str, ...] = EVIDENCE) -> DataFrame:
    """Each patient id with the smallest id of the same person.

    Letter case and outer white space don't matter, and a missing value is no
    evidence either way.  Any rows of two ids may match.  Records that share a key
    are compared with the first and the previous one of that key, not all with all.
    """
    ensure_checkpoint_dir(patients.sparkSession)
    evidence = tuple(c for c in evidence if c in patients.columns)
    rows = patients.select("Id", *[F.lower(trimmed(blank_to_null(F.col(c)))).alias(c) for c in (*NAMED_BY, *evidence)]).distinct().checkpoint()
    keyed = rows.select("Id", F.explode(F.flatten(F.array(*[F.coalesce(_typo_keys(f), F.array().cast("array<bigint>")) for f in NAMED_BY]))).alias("key")).distinct()
    order = Window.partitionBy("key").orderBy("Id")
    placed = keyed.select("Id", F.array(F.first("Id").over(order), F.lag("Id").over(order)).alias("others"))
    pairs = placed.select(F.col("Id").alias("y"), F.explode("others").alias("x")).where("x < y").distinct()

    compared = pairs.join(rows.alias("a"), F.col("x") == F.col("a.Id")).join(rows.alias("b"), F.col("y") == F.col("b.Id"))
    equal = {f: F.col(f"a.{f}") == F.col(f"b.{f}") for f in NAMED_BY}
    alike = F.lit(False)
    for f in NAMED_BY:
        rest = [equal[g] for g in NAMED_BY if g != f]
        alike = alike | (rest[0] & rest[1] & _near(F.col(f"a.{f}"), F.col(f"b.{f}")))
    compared = compared.where(alike).select(F.col("x").alias("a"), F.col("y").alias("b"), *map(_agreement, evidence)).checkpoint()

    seen = compared.groupBy(*evidence).count().collect() if evidence else []   # at most 3 ^ columns rows
    links = compared
    if seen:
        values = rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in evidence])).alias("one")).select("one.*").where("value is not null")
        shares = values.groupBy("column", "value").count().groupBy("column").agg((F.sum(F.col("count").cast("double") ** 2) / F.sum("count") ** 2).alias("share")).collect()
        share = {r["column"]: r["share"] for r in shares}
        by_chance = np.clip([share.get(c, 0.5) for c in evidence], 1e-6, 0.99)
        table = np.array([[r[c] for c in evidence] for r in seen])
        agrees, differs, score = match_weights(table, np.array([r["count"] for r in seen], float), by_chance)
        total = F.lit(score)
        for c, yes, no in zip(evidence, agrees.tolist(), differs.tolist(), strict=True):
            total = total + F.when(F.col(c) == 1, F.lit(yes)).when(F.col(c) == 0, F.lit(no)).otherwise(F.lit(0.0))
        links = compared.where(total >= float(np.log(LEAST_PROBABILITY / (1 - LEAST_PROBABILITY))))
    person = _smallest_reachable(links.select("a", "b"))
    return rows.select("Id").distinct().join(person, F.col("Id") == F.col("node"), "left").select(F.col("Id").alias("patient_id"), F.coalesce("least", "Id").alias("person_id"))
