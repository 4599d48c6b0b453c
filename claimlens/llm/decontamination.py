"""Find documents that contain items of a benchmark, with DataFrame operations only.

A stretch of text that is similar to an item lacks only a few of its shingles.
So it holds at least one of any choice of a few more than those, and the choice
falls on the shingles that the fewest items share.  Documents are joined with
these, and around each hit every window that can be similar is compared
exactly.  No similar window is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.tables import row_key, stored
from claimlens.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
SIMILAR = 0.8
# Rows of a few numbers each that may be broadcast.
BROADCAST_ROWS = 1_000_000
# Items with all their shingles that may be broadcast.
ITEM_ROWS = 50_000


def _words(text: Column) -> Column:
    """Lower-case words without signs or spaces of any kind; none for a null text."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\p{Z}\p{P}\p{S}\p{C}]+"), lambda w: w != "")


def _shingles(words: Column, k: int) -> Column:
    """Hashes of all runs of ``k`` words, given at least ``k``."""
    return F.transform(F.sequence(F.lit(1), F.size(words) - (k - 1)), lambda i: F.xxhash64(F.slice(words, i, k)))


def _times(all_of: Column, one: Column) -> Column:
    return F.size(F.filter(all_of, lambda x: x == one))


def _least_common(shingles: Column, similar: float) -> Column:
    """How many of an item's shingles a similar window has at least, also if the document ends within it."""
    return F.greatest(F.ceil(F.size(shingles) * F.lit(float(similar)) - F.lit(1e-9)).cast("int"), F.lit(1))


def _rare_shingles(items: DataFrame) -> DataFrame:
    """(item, length, place, shingle) of the shingles of which every similar window has one."""
    places = items.select("item", "length", "least", F.posexplode("item_shingles").alias("place", "shingle"))
    shared = places.groupBy("shingle").agg(F.count_distinct("item").alias("items"))
    ranked = places.join(shared, "shingle").groupBy("item", "length", "least").agg(F.sort_array(F.collect_list(F.struct("items", "shingle", "place"))).alias("all"))
    return (ranked.select("item", "length", F.explode(F.slice("all", F.lit(1), F.col("length") - F.col("least") + 1)).alias("one"))
            .select("item", "length", "one.place", "one.shingle"))


def _starts() -> Column:
    """Where similar windows can start in a stretch: in line with a rare shingle, or at a common shingle that enough others follow."""
    common = F.filter(F.sequence(F.lit(0), F.size("shingles") - 1), lambda i: F.array_contains(F.col("item_shingles"), F.get(F.col("shingles"), i)))

    def dense(at: Column) -> Column:
        full = F.filter(F.sequence(F.lit(0), F.size(at) - 1), lambda i: F.get(at, i + F.col("least") - 1) < F.get(at, i) + F.col("length"))
        return F.transform(full, lambda i: F.get(at, i) + F.col("first"))

    found = F.get(F.transform(F.array(common), dense), F.lit(0))
    return F.array_union("in_line", F.filter(found, lambda start: start < (F.col("stretch") + 1) * F.col("length")))


def _similarity(window: Column) -> Column:
    """Weighted Jaccard similarity of a window and its item: each shingle weighs as often as it occurs."""
    item = F.col("item_shingles")
    again = F.aggregate(F.array_intersect(F.col("repeated"), window), F.lit(0), lambda total, one: total + F.least(_times(window, one), _times(item, one)) - 1)
    common = F.size(F.array_intersect(window, item)) + again
    return common / (F.size(window) + F.size(item) - common)


def find_contamination(docs: DataFrame, benchmark: DataFrame, k: int = SHINGLE_WORDS, similar: float = SIMILAR) -> DataFrame:
    """Benchmark items that occur in documents, word for word or nearly so.

    Letter case, signs and kinds of space don't matter.  ``similar`` is the least
    similarity of the ``k``-word shingles of an item and a window of as many
    words, or fewer where the document ends.  Items of fewer than ``k`` words
    are too short to tell and never match, and neither do null and empty texts.
    Repeated rows give one result, different texts under one id (or none) one each.
    Other columns are ignored.

    Result: doc_id, item_id, first_word (where the best window starts, from 0),
    similarity, row (the document's ``row_key``).  Clean documents have no row.
    """
    shingled = (benchmark.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") >= k).distinct()
                .select("item_id", F.xxhash64("item_id", "words").alias("item"), _shingles(F.col("words"), k).alias("item_shingles")))
    items = stored(shingled.withColumn("length", F.size("item_shingles")).withColumn("least", _least_common(F.col("item_shingles"), similar))
                   .withColumn("repeated", F.filter(F.array_distinct("item_shingles"), lambda x: _times(F.col("item_shingles"), x) > 1)), "benchmark-items")
    seeds = stored(_rare_shingles(items), "benchmark-seeds")

    texts = docs.select("doc_id", "text", row_key().alias("row"))
    worded = texts.select("row", _words(F.col("text")).alias("words")).where(F.size("words") >= k)
    seen = worded.select("row", F.posexplode(_shingles(F.col("words"), k)).alias("at", "shingle"))
    # Hits are gathered by stretches as long as the item, so a copy is looked at once or twice.
    hits = (seen.join(broadcast_if_small(seeds, BROADCAST_ROWS), "shingle")
            .groupBy("row", "item", "length", F.floor(F.col("at") / F.col("length")).cast("int").alias("stretch"))
            .agg(F.collect_set(F.greatest(F.col("at") - F.col("place"), F.lit(0))).alias("in_line")))
    hits = stored(hits, "benchmark-hits")

    laid = hits.groupBy("row").agg(F.collect_list(F.struct("item", "length", "stretch", "in_line")).alias("hits"))
    laid = F.broadcast(laid) if hits.count() <= BROADCAST_ROWS else laid
    # All windows with a hit in the stretch begin up to one length before its end and end up to one length after it.
    first = F.greatest((F.col("stretch") - 1) * F.col("length") + 1, F.lit(0))
    part = F.slice("words", F.col("first") + 1, (F.col("stretch") + 2) * F.col("length") - 1 - F.col("first") + (k - 1))
    around = (texts.join(laid, "row").select("doc_id", "row", _words(F.col("text")).alias("words"), F.explode("hits").alias("hit"))
              .select("doc_id", "row", "words", "hit.item", "hit.stretch", "hit.in_line", "hit.length").withColumn("first", first)
              .select("doc_id", "row", "item", "stretch", "in_line", "first", F.get(F.transform(F.array(part), lambda words: _shingles(words, k)), F.lit(0)).alias("shingles")))
    around = stored(around, "benchmark-stretches")

    windows = around.join(broadcast_if_small(items, ITEM_ROWS), "item").select("*", F.explode(_starts()).alias("start"))
    pairs = windows.select("doc_id", "row", "item_id", "start", _similarity(F.slice("shingles", F.col("start") - F.col("first") + 1, F.col("length"))).alias("similarity"))
    best = F.struct("similarity", -F.col("start"))
    return (pairs.where(F.col("similarity") >= similar).groupBy("row", "doc_id", "item_id").agg(F.max(best).alias("best"))
            .select("doc_id", "item_id", (-F.col("best")["col2"]).alias("first_word"), F.col("best.similarity").alias("similarity"), "row"))
