"""A ledger of quality rules: evaluated once, judged by any policy afterwards.

``rule_ledger`` measures every document and stores one bit for each rule that
it breaks.  A policy is a named, versioned set of rules, so changing it needs
no second look at the texts: ``apply_policy`` compares the bits with the
policy's mask, and ``ablation`` tells from bit counts what each rule removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.text_measures import MEASURES, measured

# Each rule's name and when a document breaks it; the place in the list is the bit.
# New rules go to the end, so that stored ledgers stay valid.
RULES: tuple[tuple[str, str], ...] = (
    ("few_words", "n_words < 10"),
    ("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    ("many_symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "n_dup_lines >= 3 and 10 * n_dup_lines > 3 * n_lines"),
    ("stuttering", "n_same_as_last >= 5 and 20 * n_same_as_last > n_words"),
    ("shouting", "n_letters >= 20 and 2 * n_capitals > n_letters"),
    ("long_words", "word_chars > 25 * n_words"),
    ("mostly_digits", "n_digits > n_letters + 20"),
)
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("few_words", "repeated_passages"),
    "web-1": tuple(name for name, _ in RULES),
}


def policy_mask(policy: str) -> int:
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def rule_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, all measurements, and ``failures`` with a bit for each broken rule.

    Null and empty texts measure 0 everywhere and so break only ``few_words``.
    Repeated rows are judged one by one; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(measured, f"doc_id {kind}, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = sum((F.when(F.expr(broken), F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, broken) in enumerate(RULES)), F.lit(0))
    return rows.withColumn("failures", bits.cast("long"))


def breaks(policy: str) -> Column:
    """True where a ledger row breaks a rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) != 0


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """Add ``kept``: true where no rule of the policy is broken."""
    return ledger.withColumn("kept", ~breaks(policy))


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that break it, and those it alone removes.

    The ledger is first counted by its bits, which leaves at most one row for
    each combination of rules.
    """
    combos = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy_mask(policy))).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    named = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit")) for i, (name, _) in enumerate(RULES) if name in POLICIES[policy]])
    each = combos.select("bits", "n", F.inline(named))
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("broken"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))), F.lit(0)).alias("removed_by_it_alone"))
