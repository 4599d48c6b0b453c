"""Shards of equal size whose files can be skipped by several columns at once.

Documents are placed on a Hilbert curve through the space of their metadata.
Neighbours on the curve are alike in every dimension, so a run of the curve
covers a narrow range of each column.  A filter on any of them then needs only
the few shards whose ranges it meets (``shard_ranges``).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.llm.ordering import running_totals
from claimlens.llm.tables import stored
from claimlens.operators.joins import broadcast_if_small

DIMENSIONS = ("source", "lang", "size")
BITS = 5   # each dimension has 2^BITS cells


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of points with one column for each dimension.

    Follows the transposed form of the curve: undo the rotation of each
    smaller cube from the top bit down, then Gray-encode and interleave.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for d in range(len(x)):
            flip = (x[d] & bit) != 0
            swap = np.where(flip, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[d] ^= swap
    for d in range(1, len(x)):
        x[d] ^= x[d - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1, (1 << level) - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            index = (index << 1) | ((row >> level) & 1)
    return index


def _in_order(df: DataFrame, name: str) -> tuple[DataFrame, Column]:
    """``df`` and a column of numbers in the same order as ``name``; nulls come first.

    A text counts by how many rows have a smaller one, so texts that begin alike
    are told apart.
    """
    if not isinstance(df.schema[name].dataType, T.StringType):
        return df, F.coalesce(F.col(name).cast("double"), F.lit(-1.0))
    counts = df.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("_text")).agg(F.count(F.lit(1)).alias("_n"))
    ranks = stored(running_totals(counts, [F.col("_text")], "_n").select("_text", F.col("before").cast("double").alias(f"_rank_{name}")), "text-ranks")
    return df.join(broadcast_if_small(ranks), F.col(name) == F.col("_text"), "left").drop("_text"), F.coalesce(f"_rank_{name}", F.lit(-1.0))


def along_curve(df: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS, bits: int = BITS) -> DataFrame:
    """Add ``curve``, the Hilbert index of each row's cell.

    The cells of a dimension hold about equally many rows; values that fill
    several cells stay in one.  Nulls share the lowest cell.
    """
    marks = [i / (1 << bits) for i in range(1, 1 << bits)]
    numbers, columns = {}, df.columns
    for d in dimensions:
        df, numbers[f"_at_{d}"] = _in_order(df, d)
    bounds = df.select([F.percentile_approx(c, marks, 10_000).alias(n) for n, c in numbers.items()]).first()
    edges = [np.unique(bounds[n] or [0.0]) for n in numbers]

    @F.pandas_udf("long")
    def curve(*columns: pd.Series) -> pd.Series:
        cells = np.stack([np.searchsorted(e, c.to_numpy(), "left") for e, c in zip(edges, columns, strict=True)], 1)
        return pd.Series(hilbert_index(cells, bits))

    return df.select(*columns, curve(*numbers.values()).alias("curve"))


def shard_by_curve(docs: DataFrame, shards: int, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Give every document a shard 0 .. ``shards`` - 1 of nearly equal bytes.

    ``docs`` needs doc_id, text and the dimensions (``size`` is made here: the
    UTF-8 bytes of the text plus one; a null text has none).  The curve is cut
    where the running size passes each equal part, so shards differ by about
    one document.  Equal rows follow each other.  Other columns are dropped;
    an empty table gives an empty result.

    Result: doc_id, dimensions, size, text_crc32, curve, shard, slot (position
    in the shard, from 0).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    named = [F.col(d) for d in dimensions if d != "size"]
    sized = docs.select("doc_id", *named, (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    placed = running_totals(along_curve(sized, dimensions), [F.col(c) for c in ("curve", "text_crc32", "doc_id")], "size")
    total = placed.agg(F.sum("size")).first()[0] or 1
    middle = F.col("before") + F.col("size") / 2
    cut = placed.withColumn("shard", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int"))
    first = cut.groupBy("shard").agg(F.min("row").alias("_first"))
    return (cut.join(F.broadcast(first), "shard").withColumn("slot", F.col("row") - F.col("_first"))
            .select("doc_id", *named, "size", "text_crc32", "curve", "shard", "slot"))


def shard_ranges(sharded: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Each shard's rows, bytes and smallest and largest value of every dimension, to choose files by."""
    ends = [f(d).alias(f"{n}_{d}") for d in dimensions for n, f in (("min", F.min), ("max", F.max))]
    return sharded.groupBy("shard").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"), *ends)
