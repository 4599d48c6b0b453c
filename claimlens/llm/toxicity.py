"""Score toxicity by weak supervision: many voters, a label model, a linear classifier.

Voters are parts of a mined lexicon (words and word beginnings that labelled
toxic documents use far more than others) and patterns of style.  A generative
model of the votes estimates how accurate each voter is and which of them err
together, and gives every sampled document a probability.  A linear classifier
learns these probabilities from how often each voter found something.  Labelled
documents that the lexicon has not seen set where its scores cross one half, and
it scores all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.linear import Logistic, fit, sigmoid
from claimlens.llm.words import byte_sums, chunks, find_words, mix, per_text, span_hashes

# Documents the vocabulary and the models are learnt from, at most.
MOST_LABELLED = 20_000
MOST_SAMPLED = 20_000
MOST_TERMS = 8_192
CHECK_EVERY = 4             # of the labelled documents, one in so many only sets the threshold
STEM_BYTES = (4, 5, 6)      # beginnings of longer words
VOTERS_PER_KIND = 6
LEAST_EVIDENCE = 20.0       # log-likelihood ratio from which a term is no accident
LEAST_SHARE = 0.8           # of the documents with a term that must be toxic
LEAST_COUNT = 3


class Lexicon(NamedTuple):
    terms: np.ndarray    # sorted hashes
    voters: np.ndarray   # the voter that each belongs to
    n_voters: int


class Model(NamedTuple):
    lexicon: Lexicon
    classifier: Logistic
    calibration: Logistic   # of the classifier's log-odds

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.calibration.logit(self.classifier.logit(findings(texts, self.lexicon))[:, None]))


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, kind (0: word, else the stem's place), text and word before of all words and word beginnings."""
    words = find_words(texts, "not_alnum", lower=True)
    sums = byte_sums(words.data)
    owner = np.repeat(np.arange(len(texts)), words.counts)
    hashes, kinds, texts_of = [span_hashes(words.data, words.start, words.end, sums)], [np.zeros(len(owner), np.int8)], [owner]
    before = np.append(np.zeros(1, np.uint64), hashes[0])[:len(owner)]
    befores = [before]
    for kind, size in enumerate(STEM_BYTES, 1):
        long = words.end - words.start > size
        start = words.start[long]
        hashes.append(mix(span_hashes(words.data, start, start + size, sums) + np.uint64(kind)))
        kinds.append(np.full(len(start), kind, np.int8))
        texts_of.append(owner[long])
        befores.append(before[long])
    return np.concatenate(hashes), np.concatenate(kinds), np.concatenate(texts_of), np.concatenate(befores)


def _labelled_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct terms with its label and the word before the first of them."""
    for batch in batches:
        for rows in chunks(batch):
            hashes, kinds, owner, before = _terms(rows.column("text"))
            _, one = np.unique(mix(hashes ^ mix(owner.astype(np.uint64))), return_index=True)
            yield pa.record_batch([pa.array(hashes[one].view(np.int64)), pa.array(kinds[one].astype(np.int32)), pa.array(before[one].view(np.int64)),
                                   rows.column("toxic").take(pa.array(owner[one]))], names=["term", "kind", "before", "toxic"])


def mine_lexicon(labelled: DataFrame) -> Lexicon:
    """Terms that mark toxic documents, dealt to voters by kind and hash.

    Occurrences after the same word count once, so that copies of a document
    don't lend weight to all its rare words.
    """
    sizes = labelled.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    total, toxic = int(sizes[0]), int(sizes[1] or 0)
    if not 0 < toxic < total:
        return Lexicon(np.zeros(0, np.uint64), np.zeros(0, np.int64), 0)
    rate = toxic / total
    seen = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(_labelled_terms, "term long, kind int, before long, toxic int")
    counts = seen.groupBy("term", "kind", "before").agg(F.max("toxic").alias("toxic")).groupBy("term", "kind").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("t")).where(F.col("t") >= LEAST_COUNT)
    share = F.col("t") / F.col("n")
    other = F.when(F.col("t") < F.col("n"), (F.col("n") - F.col("t")) * F.log((1 - share) / (1 - rate))).otherwise(0.0)
    evidence = 2 * (F.col("t") * F.log(share / rate) + other)
    best = (counts.withColumn("evidence", evidence).where((share >= LEAST_SHARE) & (F.col("evidence") >= LEAST_EVIDENCE))
            .orderBy(F.desc("evidence"), "term").limit(MOST_TERMS).toPandas())
    terms = best["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(terms)
    voter = best["kind"].to_numpy(np.int64) * VOTERS_PER_KIND + (terms >> np.uint64(40)).astype(np.int64) % VOTERS_PER_KIND
    return Lexicon(terms[order], voter[order], VOTERS_PER_KIND * (1 + len(STEM_BYTES)))


_EXCLAIM = np.isin(np.arange(256), list(b"!"))
_CAPITAL = np.isin(np.arange(256), list(range(0x41, 0x5B)))


def findings(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """For each text: log of one plus each voter's lexicon hits and of all hits, and how far each pattern of style goes."""
    n = len(texts)
    hashes, _, owner, _ = _terms(texts)
    hits = np.zeros((n, lexicon.n_voters))
    if len(lexicon.terms):
        maybe = np.zeros(1 << 16, bool)   # most words are ruled out by 16 bits of their hash
        maybe[(lexicon.terms & np.uint64(0xFFFF)).astype(int)] = True
        few = np.flatnonzero(maybe[(hashes & np.uint64(0xFFFF)).astype(int)])
        place = np.minimum(np.searchsorted(lexicon.terms, hashes[few]), len(lexicon.terms) - 1)
        real = lexicon.terms[place] == hashes[few]
        np.add.at(hits, (owner[few][real], lexicon.voters[place[real]]), 1)
    words = find_words(texts)
    size = np.maximum(np.diff(words.text_at), 1)
    style = [per_text(table[words.data], words.text_at) / size for table in (_EXCLAIM, _CAPITAL)]
    return np.column_stack([np.log1p(hits), np.log1p(hits[:, :VOTERS_PER_KIND].sum(1)), *style])


def votes(found: np.ndarray) -> np.ndarray:
    """1 where a voter calls a document toxic: any lexicon hit, or an unusual style."""
    return np.column_stack([found[:, :-3] > 0, found[:, -2] > 0.02, found[:, -1] > 0.3]).astype(float)


def label_model(ballot: np.ndarray, rate: float, rounds: int = 50) -> np.ndarray:
    """Probability of each document's hidden label, from votes alone.

    Expectation-maximisation of how often each voter says toxic for either
    label, starting from the share of voters that agree and the known toxic
    rate.  Voters whose errors go together share their weight: each one's
    evidence is divided by the sum of its correlations within the labels.
    """
    lexicon = ballot[:, :-2]
    p = np.where(lexicon.sum(1) > 0, 0.9, 0.02)
    weight = np.ones(ballot.shape[1])
    for _ in range(rounds):
        one = (p @ ballot + 0.5 * rate) / (p.sum() + 1)
        zero = ((1 - p) @ ballot + 0.01) / ((1 - p).sum() + 1)
        errors = ballot - p[:, None] * one - (1 - p)[:, None] * zero
        spread = np.sqrt((errors ** 2).mean(0)) + 1e-6
        together = np.abs(errors.T @ errors / len(ballot)) / np.outer(spread, spread)
        weight = 1 / np.maximum(np.where(together > 0.1, together, 0).sum(1), 1)
        yes, no = np.log(one / zero), np.log((1 - one) / (1 - zero))
        new = sigmoid(np.log(rate / (1 - rate)) + ballot @ (weight * yes) + (1 - ballot) @ (weight * no))
        if np.abs(new - p).max() < 1e-6:
            break
        p = new
    return p


def _finder(lexicon: Lexicon) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch):
                yield pa.record_batch([rows.column("toxic"), pa.array(list(findings(rows.column("text"), lexicon)), pa.list_(pa.float64()))], names=["toxic", "found"])

    return find


def fit_toxicity(docs: DataFrame, labels: DataFrame, sampled: Column) -> Model | None:
    """Learn from labelled documents and, for the votes, from any for which ``sampled`` holds.

    ``labels`` (doc_id, toxic) may only hold what may be learnt from.  At most
    ``MOST_LABELLED`` and ``MOST_SAMPLED`` documents are used, chosen by a hash
    of their id.  Without labels of both kinds there is no model.
    """
    order = F.xxhash64(F.col("doc_id").cast("string"))
    known = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(order, "doc_id").limit(MOST_LABELLED))
    mined = F.pmod(order, F.lit(CHECK_EVERY)) != 0
    lexicon = mine_lexicon(docs.select("doc_id", "text").join(F.broadcast(known.where(mined)), "doc_id"))
    if not lexicon.n_voters:
        return None
    rate = float(known.agg(F.avg("toxic")).first()[0])
    chosen = docs.where(sampled).select("doc_id").distinct().orderBy(order, "doc_id").limit(MOST_SAMPLED).join(known, "doc_id", "full")
    # Labels that the lexicon has seen would set the threshold too high for other documents.
    chosen = chosen.select("doc_id", F.when(~mined, F.col("toxic")).cast("double").alias("toxic"))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
            .mapInArrow(_finder(lexicon), "toxic double, found array<double>").toArrow())
    found, toxic = np.stack(rows.column("found").to_numpy()), rows.column("toxic").to_numpy()
    if np.isnan(toxic).all():   # too few labels to set some aside
        return None
    order_in = np.lexsort([*found.T, toxic])   # the same model whatever order the rows came in
    found, toxic = found[order_in], toxic[order_in]
    classifier = fit(found, label_model(votes(found), rate))
    given = ~np.isnan(toxic)
    logits = classifier.logit(found[given])
    calibration = fit(logits[:, None], toxic[given])
    return Model(lexicon, classifier, calibration._replace(mean=np.array([best_cut(logits, toxic[given])]), bias=0.0))


def best_cut(scores: np.ndarray, truth: np.ndarray) -> float:
    """The score that parts the classes best, by the harmonic mean of precision and recall.

    Among equally good cuts the one in the widest gap between scores is taken.
    """
    order = np.argsort(scores)
    low, hits = scores[order], np.cumsum(truth[order][::-1])[::-1]   # true ones from each score up
    quality = np.round(2 * hits / (np.arange(len(low), 0, -1) + max(truth.sum(), 1)), 9)
    before = np.append(low[0] - 1, low[:-1])
    best = np.lexsort((low - before, quality * (low > before)))[-1]
    return float((low[best] + before[best]) / 2)


def _scorer(model: Model | None) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch):
                p = model.score(rows.column("text")) if model else np.zeros(rows.num_rows)
                yield pa.record_batch([rows.column("doc_id"), pa.array(p)], names=["doc_id", "score"])

    return score


def score_toxicity(docs: DataFrame, model: Model | None) -> DataFrame:
    """doc_id and score (0 to 1, higher: more likely toxic) of each row, from its text alone.

    Null and empty texts are scored like texts in which no voter finds
    anything.  Repeated rows get equal scores.  Without a model all scores are 0.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_scorer(model), f"doc_id {kind}, score double")
