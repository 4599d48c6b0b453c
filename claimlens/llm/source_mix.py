"""Mix sources of documents to target weights by repeating or thinning them.

A source's target is its share of the words to take, but never more than a
fixed multiple of the words it has.  Its repetition rate is target / size.
Each document is taken floor(rate) times, and once more with a probability of
the rate's fraction.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.ordering import running_totals
from claimlens.llm.tables import stored
from claimlens.llm.words import chunks, find_words
from claimlens.operators.joins import broadcast_if_small

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2.0
# Rows of (id, source, copies) that may be broadcast.
BROADCAST_ROWS = 500_000


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunks(batch):
            counts = pa.array(find_words(rows.column("text")).counts, pa.int64())
            yield pa.record_batch([*[rows.column(c) for c in rows.schema.names if c != "text"], counts],
                                  names=[*[c for c in rows.schema.names if c != "text"], "size"])


def word_counts(docs: DataFrame) -> DataFrame:
    """doc_id, source, row (equal only for rows equal in all columns) and size: the text's words (parted by ASCII white space; null: 0)."""
    rows = docs.select("doc_id", "source", F.xxhash64(*docs.columns).alias("row"), "text")
    kind = rows.schema
    return rows.mapInArrow(_count, f"doc_id {kind['doc_id'].dataType.simpleString()}, source string, row long, size long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """One row for each source: source, source_size, target.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words.  A target stops at ``most`` times its source's
    size, and the others share the excess by weight until none is above.
    """
    # The windows below see one row for each source, never documents.
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    everything = Window.partitionBy(F.lit(0))
    table = (sums.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
             .withColumn("_cap", F.col("source_size") * F.lit(float(most)))
             .withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(share))))
    # Words per unit of weight if all sources that reach their cap sooner are held at it.
    by_cap = Window.orderBy(F.col("_cap") / F.col("_weight"), F.asc_nulls_last("source"))
    held = F.coalesce(F.sum("_cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    free = F.sum("_weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    level = (F.col("_total") - held) / free
    table = table.withColumn("_level", F.when(level * F.col("_weight") <= F.col("_cap"), level))
    unit = F.coalesce(F.min_by("_level", F.when(F.col("_level").isNotNull(), F.col("_cap") / F.col("_weight"))).over(everything), F.lit(float("inf")))
    return table.select("source", "source_size", F.least(unit * F.col("_weight"), F.col("_cap")).alias("target"))


def planned_copies(docs: DataFrame, seed: int = 1, **rule) -> DataFrame:
    """How often the mix takes each document.

    The extra copy is a Bernoulli draw with the fraction's probability.  A hash
    of the source and ``seed`` sets where the draws of a source start; from there
    they step evenly through its documents by size.  So each document has the
    same chance, and the words taken differ from the target by about one
    document, where independent draws would add sampling error.  Reruns agree.

    Null texts have size 0, null sources are one source, repeated rows count
    as documents of their own, and other columns are ignored.

    Result: doc_id, source, row (see ``word_counts``), size, source_size, target, copies.
    """
    sized = word_counts(docs)
    order = [F.asc_nulls_last("source"), F.col("size"), F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id")]
    placed = running_totals(sized, order, "size", "place")
    targets = stored(source_targets(placed, **rule), "source-targets")
    same = placed["source"].eqNullSafe(targets["source"])
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    begin = (F.xxhash64("source", F.lit(seed)) % 1_000_003 + 1_000_003) % 1_000_003 / 1_000_003
    step = rate - F.floor(rate)
    drawn = F.floor(begin + (F.col("place") + 1) * step) - F.floor(begin + F.col("place") * step)
    return (placed.join(targets, same).drop(targets["source"])
            .select("doc_id", "source", "row", "size", "source_size", "target", (F.floor(rate) + drawn).cast("int").alias("copies")))


def mix_sources(docs: DataFrame, seed: int = 1, **rule) -> DataFrame:
    """The mixed corpus: each row of ``docs`` exactly as often as planned, with all its columns.

    Rows that are equal in all columns stand for each other: together they are
    taken as often as planned for all of them.  Null and reused ids make no difference.
    """
    counts = planned_copies(docs, seed, **rule).groupBy("row").agg(F.sum("copies").cast("int").alias("copies"), F.count(F.lit(1)).alias("rows"))
    plan = stored(counts.where("copies > 0 or rows > 1"), "planned-copies")
    keyed = docs.select(F.struct(*docs.columns).alias("document"), F.xxhash64(*docs.columns).alias("row"))   # no column name can clash
    single = keyed.join(broadcast_if_small(plan.where("rows = 1"), BROADCAST_ROWS), "row").select("document", "copies")
    equal = keyed.join(broadcast_if_small(plan.where("rows > 1"), BROADCAST_ROWS), "row").dropDuplicates(["row"]).select("document", "copies")
    copies = single.union(equal).select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy"))
    return copies.select("document.*")
