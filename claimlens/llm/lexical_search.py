"""Rank documents for each of many short texts (items) by the terms they share.

The search runs in reverse: the items form a small inverted index that is
broadcast, and the documents stream through it.  Each task keeps only the best
documents of every item in a bounded heap, and the heaps of all tasks are merged
at the end.  So the corpus is never indexed, sorted or shuffled.

A first pass counts documents, terms and the documents that hold each term of
the items, since rare terms weigh more.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.tables import stored
from claimlens.llm.words import chunks, find_words, word_hashes

BEST = 10
LENGTH_PERCENT = 75    # how far a document's length, against the mean, lowers its score
# Text of the items in one broadcast index; more items take further passes.
BLOCK_BYTES = 8 << 20
# Cells (documents times items, or index entries met) worked on at once.
MOST_CELLS = 2_000_000
_NO_ID = np.iinfo(np.int64).max


class ItemIndex(NamedTuple):
    """Inverted index: term t occurs in the items item[first[t]:first[t + 1]], as often as ``times`` says."""

    ids: pa.Array
    terms: np.ndarray    # sorted hashes
    first: np.ndarray
    item: np.ndarray
    times: np.ndarray


def build_index(ids: pa.Array, texts: pa.Array) -> ItemIndex:
    words = find_words(texts, "not_alnum", lower=True)
    terms, which = np.unique(word_hashes(words), return_inverse=True)
    places, times = np.unique(which * len(texts) + np.repeat(np.arange(len(texts)), words.counts), return_counts=True)
    return ItemIndex(ids, terms, np.searchsorted(places, np.arange(len(terms) + 1) * len(texts)), places % max(len(texts), 1), times)


def _found_terms(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, its occurrences in the text) of the terms that are in the index, and each text's terms in all."""
    words = find_words(texts, "not_alnum", lower=True)
    if not len(terms):
        return *(np.zeros(0, np.int64),) * 3, words.counts
    hashes = word_hashes(words)
    maybe = np.zeros(1 << 16, bool)   # most words are ruled out by 16 bits of their hash
    maybe[(terms & np.uint64(0xFFFF)).astype(int)] = True
    few = np.flatnonzero(maybe[(hashes & np.uint64(0xFFFF)).astype(int)])
    place = np.minimum(np.searchsorted(terms, hashes[few]), len(terms) - 1)
    real = terms[place] == hashes[few]
    owner = np.searchsorted(words.first, few[real], "right") - 1
    pairs, often = np.unique(owner * len(terms) + place[real], return_counts=True)
    return pairs // len(terms), pairs % len(terms), often, words.counts


def _count(terms: np.ndarray) -> Callable:
    """Documents with each term; place -1 holds the documents with any term at all, -2 all terms with repeats."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, docs, total = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for rows in chunks(batch):
                _, term, _, counts = _found_terms(rows.column("text"), terms)
                holding += np.bincount(term, minlength=len(terms))
                docs, total = docs + int((counts > 0).sum()), total + int(counts.sum())
        some = np.flatnonzero(holding)
        yield pa.record_batch([pa.array([-1, -2, *some], pa.int64()), pa.array([docs, total, *holding[some]], pa.int64())], names=["place", "n"])

    return run


class _Heaps:
    """The best documents of each item: highest score first, then lowest id."""

    def __init__(self, items: int, best: int):
        self.best = best
        self.rows = np.zeros((3, 0), np.int64)    # item, score, document
        self.least = np.ones(items, np.int64)     # score a document needs to enter

    def add(self, item: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.stack([item, score, doc])], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, rank < self.best]
        full = rows[:, rank == self.best - 1]
        self.least[full[0]] = full[1]


def _scores(index: ItemIndex, owner: np.ndarray, term: np.ndarray, value: np.ndarray, texts: int) -> np.ndarray:
    """Each text's score for each item, text by text; sums of whole numbers below 2^53, so exact."""
    sizes = np.diff(index.first)[term]
    entry = np.arange(sizes.sum()) + np.repeat(index.first[term] - (np.cumsum(sizes) - sizes), sizes)
    cell = np.repeat(owner * len(index.ids), sizes) + index.item[entry]
    return np.bincount(cell, np.repeat(value, sizes).astype(float) * index.times[entry], texts * len(index.ids)).astype(np.int64)


def _rank(shared: Broadcast, docs: int, total: int, best: int) -> Callable:
    """The best documents of each item within a task; ``shared`` holds the index and each term's weight."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weights = shared.value
        listed, heaps = np.diff(index.first), _Heaps(len(index.ids), best)
        for batch in batches:
            for rows in chunks(batch):
                ids = rows.column("doc_id").fill_null(_NO_ID).to_numpy()
                owner, term, often, counts = _found_terms(rows.column("text"), index.terms)
                length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * counts * docs // max(total, 1)
                value = weights[term] * (1_000_000_000 * often // (1000 * often + 8 * length[owner]))
                cells = np.cumsum(np.bincount(owner, listed[term], len(ids)) + len(index.ids))
                at = 0
                while at < len(ids):   # some documents at a time, to bound the memory
                    stop = max(at + 1, int(np.searchsorted(cells, (cells[at - 1] if at else 0) + MOST_CELLS, "right")))
                    part = slice(*np.searchsorted(owner, [at, stop]))
                    score = _scores(index, owner[part] - at, term[part], value[part], stop - at)
                    better = np.flatnonzero(score >= np.tile(heaps.least, stop - at))
                    heaps.add(better % len(index.ids), score[better], ids[at + better // len(index.ids)])
                    at = stop
        item, score, doc = heaps.rows
        yield pa.record_batch([pa.array(item), index.ids.take(pa.array(item)), pa.array(doc, mask=doc == _NO_ID), pa.array(score)], names=["item", "item_id", "doc_id", "score"])

    return run


def _search(docs: DataFrame, index: ItemIndex, kind: str, best: int) -> DataFrame:
    counted = docs.select("text").mapInArrow(_count(index.terms), "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    found = {r["place"]: r["n"] for r in counted.collect()}   # no more rows than terms in the index
    n, total = found.get(-1, 0), found.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * found.get(t, 0) + 1))) for t in range(len(index.terms))], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((index, weights))   # no larger than a block of items
    heaps = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_rank(shared, n, total, best), f"item long, item_id {kind}, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))   # a few rows for each task
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``best`` documents for each item, among all documents.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII; A-Z count as a-z.  A term weighs floor(1000 ln((2 N + 2) / (2 df + 1)))
    for N documents with a term and df documents with this one.  It adds that
    times (10^9 tf) div (1000 tf + 8 m) for each occurrence in the item, where
    tf is how often the document has it and m grows from 25 with the document's
    length, to 100 at the mean length.

    Equal scores rank by ``doc_id`` (a whole number; null last).  Documents that
    share no term with an item, such as null and empty ones, are never ranked;
    repeated rows are ranked one by one.  Items that are null or have no terms
    have no result.  Repeated items count once; different texts under one
    ``item_id`` are ranked apart.  Other columns are ignored.

    Result: item_id, rank (from 1), doc_id, score.
    """
    wanted = stored(items.select("item_id", "text").where("text is not null").distinct(), "search-items")
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    kind = items.schema["item_id"].dataType.simpleString()
    result = None
    for b in range(blocks):
        rows = wanted.where(block == b).orderBy("item_id", "text").toArrow().combine_chunks()
        ids, texts = (pa.concat_arrays(rows.column(c).chunks) if rows.num_rows else pa.array([], rows.schema.field(c).type) for c in ("item_id", "text"))
        part = _search(docs, build_index(ids, texts), kind, best)
        result = part if result is None else result.union(part)
    return result
