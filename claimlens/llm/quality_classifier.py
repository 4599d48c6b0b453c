"""Score document quality by co-training two views of each document.

One classifier sees the text, the other only the page's metadata.  Both start
from labelled documents.  In each round, either scores all other documents and
names those it is sure of, and the other learns from a sample of these.
Held-out labels then calibrate both views, and their calibrated log-odds add up
to the score.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.linear import Logistic, fit, sigmoid
from claimlens.llm.tables import row_key, stored
from claimlens.llm.text_measures import measure
from claimlens.llm.words import chunks, text_bytes

# Rows that a model is fitted on, at most: they fit in the driver's memory.
MOST_LABELLED = 12_000   # with a given label
MOST_NAMED = 6_000       # with a label that the other view has named
ROUNDS = 4
SURE = 0.97              # probability from which a view names a label
VIEWS = {"text": "page", "page": "text"}   # each with the one that it learns from
PAIR_CELLS = 128      # hashed frequencies of neighbouring bytes
META_CELLS = 32       # hashed values of each text column of the metadata


class Model(NamedTuple):
    """Both views and the weights of their log-odds."""

    text: Logistic
    page: Logistic
    joint: Logistic

    def score(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        return sigmoid(self.joint.logit(_views(self.text, self.page, text, page)))


def _views(by_text: Logistic, by_page: Logistic, text: np.ndarray, page: np.ndarray) -> np.ndarray:
    return np.clip(np.column_stack([by_text.logit(text), by_page.logit(page)]), -12, 12)


def text_features(texts: pa.Array) -> np.ndarray:
    """Shape of the text: length, repetition, signs, letter case, and frequent byte pairs."""
    m = {k: v.astype(float) for k, v in measure(texts).items()}
    words, letters, lines = np.maximum(m["n_words"], 1), np.maximum(m["n_letters"], 1), np.maximum(m["n_lines"], 1)
    shape = [np.log1p(m["n_words"]), m["word_chars"] / words, np.minimum(m["n_symbols"] / words, 1), m["n_dup_lines"] / lines,
             m["n_repeat_words"] / words, m["n_same_as_last"] / words, m["n_capitals"] / letters, np.minimum(m["n_digits"] / letters, 1)]
    data, at = text_bytes(texts)
    pairs = np.zeros((len(texts), PAIR_CELLS))
    if len(data) > 1:
        owner = np.repeat(np.arange(len(texts)), np.diff(at))[1:]
        cell = (data[:-1].astype(np.int64) * 31 + data[1:] * 17) % PAIR_CELLS
        pairs = np.bincount(owner * PAIR_CELLS + cell, minlength=len(texts) * PAIR_CELLS).reshape(-1, PAIR_CELLS)
    return np.column_stack([*shape, np.sqrt(pairs / np.maximum(np.diff(at), 1)[:, None])])


def page_features(rows: pa.RecordBatch) -> np.ndarray:
    """Language, source and stated length of the page; nulls are a value of their own."""
    n = rows.num_rows
    chars = np.nan_to_num(rows.column("n_chars").cast(pa.float64()).to_numpy(zero_copy_only=False))
    out = np.zeros((n, 1 + 2 * META_CELLS))
    out[:, 0] = np.log1p(np.maximum(chars, 0))
    for k, name in enumerate(("lang", "source")):
        cells = [zlib.crc32(str(v).encode()) % META_CELLS for v in rows.column(name).to_pylist()]
        out[np.arange(n), 1 + k * META_CELLS + np.array(cells, int)] = 1
    return out


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunks(batch):
            both = [pa.array(list(x.astype(np.float32)), pa.list_(pa.float32())) for x in (text_features(rows.column("text")), page_features(rows))]
            yield pa.record_batch([rows.column("key"), rows.column("doc_id"), *both], names=["key", "doc_id", "text", "page"])


def _wide(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return np.asarray(pa.compute.list_flatten(column), float).reshape(len(column), -1 if len(column) else 0)


def _namer(views: dict[str, Logistic]) -> Callable:
    """For each document, the label that either view is sure of."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if rows.num_rows:
                p = [sigmoid(model.logit(_wide(rows.column(view)))) for view, model in views.items()]
                named = [pa.array(np.round(x), mask=np.abs(x - 0.5) < SURE - 0.5) for x in p]
                yield pa.record_batch([rows.column("key"), rows.column("doc_id"), *named], names=["key", "doc_id", *views])

    return name


def _examples(features: DataFrame, chosen: DataFrame) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Both views' features and the labels of the ``chosen`` rows (key, label), a bounded number of them."""
    rows = features.join(F.broadcast(chosen), "key").dropDuplicates(["key"]).select("key", "label", *VIEWS).toArrow().sort_by("key")
    return {view: _wide(rows.column(view)) for view in VIEWS}, rows.column("label").to_numpy()


def fit_quality(docs: DataFrame, labels: DataFrame) -> Model | None:
    """Train on documents with a ``quality`` of 0 or 1 and on what the views name among all others.

    Every document is scored in every round.  A model is fitted on at most
    ``MOST_LABELLED`` documents with a given label, of which every fifth only
    calibrates, and ``MOST_NAMED`` with a named one, chosen by a hash of the
    row; equal rows count once.  Without ten labels of either kind there is no
    model.
    """
    id_text = F.col("doc_id").cast("string").alias("doc_id")
    features = stored(docs.select(row_key().alias("key"), id_text, "text", "lang", "source", "n_chars")
                      .mapInArrow(_features, "key long, doc_id string, text array<float>, page array<float>"), "quality_features")
    known = labels.where("quality is not null and doc_id is not null").groupBy(id_text).agg(F.max("quality").cast("double").alias("label"))
    given = features.select("key", "doc_id").join(known, "doc_id").groupBy("key").agg(F.max("label").alias("label"))
    data, label = _examples(features, given.orderBy("key").limit(MOST_LABELLED))
    if min((label == 0).sum(), (label == 1).sum()) < 10:
        return None
    check = np.arange(len(label)) % 5 == 0
    views = {view: fit(data[view][~check], label[~check]) for view in VIEWS}
    for _ in range(ROUNDS):
        named = stored(features.mapInArrow(_namer(views), "key long, doc_id string, text double, page double"), "named_quality")
        better = {}
        for view, teacher in VIEWS.items():
            sure = named.where(F.col(teacher).isNotNull()).groupBy("key").agg(F.max("doc_id").alias("doc_id"), F.max(teacher).alias("label"))
            more, new = _examples(features, sure.orderBy("key").limit(MOST_NAMED).join(known.select("doc_id"), "doc_id", "left_anti").drop("doc_id"))
            x, y = ([data[view][~check], more[view]], [label[~check], new]) if len(new) else ([data[view][~check]], [label[~check]])
            better[view] = fit(np.vstack(x), np.concatenate(y))
        views = better
    both = _views(views["text"], views["page"], data["text"][check], data["page"][check])
    return Model(views["text"], views["page"], fit(both, label[check]))


def _scorer(model: Model | None) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch):
                found = model.score(text_features(rows.column("text")), page_features(rows)) if model else np.ones(rows.num_rows)
                yield pa.record_batch([*rows.columns, pa.array(found)], names=[*rows.schema.names, "quality_score"])

    return score


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``quality_score``, the probability that a document is good.

    Null and empty texts are scored like any other.  Repeated rows get equal
    scores.  A column named quality_score is replaced, other columns are kept.
    Without labels to learn from, every score is 1.
    """
    docs = docs.drop("quality_score")
    model = fit_quality(docs, labels)
    schema = docs.withColumn("quality_score", F.lit(0.0)).schema
    return docs.mapInArrow(_scorer(model), schema)
