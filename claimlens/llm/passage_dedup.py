"""Remove passages that occur more than once, exactly and over whole texts.

A window is a fixed number of consecutive words.  Its minimiser is the smallest
hash among its short word runs, so equal windows have equal minimisers.
Consecutive windows that share one form a super-window, which travels as one
packed string of words to the minimiser's bucket.  There the windows of all
strings are compared word for word.  A first pass counts minimisers, so that
only strings whose minimiser occurs again travel at all.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.tables import stored
from claimlens.llm.words import chunks, find_words, mix, shingles, word_hashes

WINDOW_WORDS = 35
RUN_WORDS = 8
# Minimisers with more super-windows than this are split into single windows.
MOST_IN_BUCKET = 20_000


def super_windows(texts: pa.Array, window: int, run: int) -> dict[str, np.ndarray]:
    """Runs of windows with one minimiser: text, key, first and last window, again.

    ``again`` marks runs in which a window could occur twice.
    """
    words = find_words(texts)
    hashes, at, offsets = shingles(word_hashes(words), words.first, run)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    span = window - run + 1
    least, width = hashes, 1
    while width * 2 <= span:   # least hash of 2, 4, 8 .. neighbours
        least = np.minimum(least[:len(least) - width], least[width:]) if len(least) > width else least[:0]
        width *= 2
    if span > width:
        least = np.minimum(least[:len(least) - (span - width)], least[span - width:]) if len(least) > span - width else least[:0]
    inside = owner[:len(least)] == owner[span - 1:span - 1 + len(least)]
    place = np.flatnonzero(inside)
    key, text, start = least[place], owner[place], at[place] - words.first[owner[place]]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(key)) - 1 if len(first) else first

    own = np.sort(mix(hashes ^ mix(owner.astype(np.uint64))))
    twice = np.unique(own[1:][own[1:] == own[:-1]])
    again = np.isin(mix(key[first] ^ mix(text[first].astype(np.uint64))), twice) & (last > first)
    return {"text": text[first], "key": key[first].view(np.int64), "first": start[first], "last": start[last], "again": again}


def _minimisers(window: int, run: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch):
                found = super_windows(rows.column("text"), window, run)
                yield pa.record_batch([rows.column("row").take(pa.array(found["text"])), pa.array(found["key"]), pa.array(found["first"], pa.int64()),
                                       pa.array(found["last"], pa.int64()), pa.array(1 + found["again"].astype(np.int64))], names=["row", "key", "first", "last", "weight"])

    return find


def _pack(window: int) -> Callable:
    """The words of each listed super-window, or a digest of each of its windows if its bucket is split."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch):
                out = []
                for row, text, parts in zip(*(rows.column(c).to_pylist() for c in ("row", "text", "parts")), strict=True):
                    words = text.encode().split()
                    for part in parts:
                        key, first, last = part["key"], part["first"], part["last"]
                        if part["split"]:
                            out += [(row, key, i, hashlib.md5(b" ".join(words[i:i + window])).digest(), True) for i in range(first, last + 1)]
                        else:
                            out.append((row, key, first, b" ".join(words[first:last + window]), False))
                for i in range(0, len(out), 20_000):
                    row, key, first, packed, split = zip(*out[i:i + 20_000], strict=True)
                    yield pa.record_batch([pa.array(row, pa.int64()), pa.array(key, pa.int64()), pa.array(first, pa.int64()), pa.array(packed, pa.binary()), pa.array(split)],
                                          names=["row", "key", "first", "packed", "split"])

    return pack


def _repeats(window: int) -> Callable:
    """From strings sorted by minimiser: ranges of windows that occur twice or more."""
    def windows(packed: bytes) -> Iterator[bytes]:
        ends = np.flatnonzero(np.frombuffer(packed, np.uint8) == 0x20).tolist()
        for begin, end in zip([0, *(e + 1 for e in ends)], [*ends, len(packed)][window - 1:], strict=False):
            yield packed[begin:end]

    def bucket(places: dict[bytes, list[tuple]]) -> Iterator[tuple]:
        """Equal strings are looked at once, so thousands of copies of a passage cost no more than one."""
        often: Counter = Counter()
        for packed, here in places.items():
            for w in windows(packed) if len(places) > 1 or len(here) == 1 else ():
                often[w] += len(here)
        for packed, here in places.items():
            if len(here) > 1:
                repeated = [(0, packed.count(b" ") + 1 - window)]
            else:
                repeated = _runs_of_true([often[w] > 1 for w in windows(packed)])
            for row, first in here:
                for begin, end in repeated:
                    yield row, first + begin, first + end

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, defaultdict(list)
        for batch in batches:
            out = []
            for k, row, first, packed in zip(*(batch.column(c).to_pylist() for c in ("key", "row", "first", "packed")), strict=True):
                if k != key:
                    out += bucket(held)
                    key, held = k, defaultdict(list)
                held[packed].append((row, first))
            yield _ranges(out)
        yield _ranges(list(bucket(held)))

    return find


def _runs_of_true(flags: list[bool]) -> list[tuple[int, int]]:
    """First and last place of each run of true values."""
    edges = np.flatnonzero(np.diff(np.array([False, *flags, False], np.int8))).tolist()
    return [(begin, end - 1) for begin, end in zip(edges[::2], edges[1::2], strict=True)]


def _ranges(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], names=["row", "first", "last"])


def _remove(window: int) -> Callable:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch):
                total, gone, kept = [], [], []
                for text, ranges in zip(rows.column("text").to_pylist(), rows.column("ranges").to_pylist(), strict=True):
                    words = (text or "").encode().split()
                    left, at = [], 0
                    for first, last in sorted((r["first"], r["last"] + window) for r in ranges or ()):
                        left += words[at:first]
                        at = max(at, last)
                    left += words[at:]
                    total.append(len(words))
                    gone.append(len(words) - len(left))
                    kept.append(b" ".join(left))
                yield pa.record_batch([rows.column("doc_id"), pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                      names=["doc_id", "n_words", "n_removed", "text"])

    return remove


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS, run: int = RUN_WORDS, most: int = MOST_IN_BUCKET) -> DataFrame:
    """row, first, last: ranges of window starts whose words also start elsewhere.

    ``docs`` has ``row`` (equal only for equal rows) and ``text``.  A minimiser
    with more than ``most`` super-windows, such as that of a very common
    passage, has its windows counted one by one through digests of 128 bits:
    equal ones are added up before they are shuffled.
    """
    found = docs.where("text is not null").mapInArrow(_minimisers(window, run), "row long, key long, first long, last long, weight long")
    often = found.groupBy("key").agg(F.sum("weight").alias("_n")).where("_n > 1").select("key", (F.col("_n") > most).alias("split"))
    parts = found.join(often, "key").groupBy("row").agg(F.collect_set(F.struct("key", "first", "last", "split")).alias("parts"))   # no more than its words
    packed = stored(docs.join(parts, "row").select("row", "text", "parts").mapInArrow(
        _pack(window), "row long, key long, first long, packed binary, split boolean"), "super-windows")

    whole = packed.where("not split").repartition("key").sortWithinPartitions("key").mapInArrow(_repeats(window), "row long, first long, last long")
    single = packed.where("split")
    twice = single.groupBy("packed").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("packed")
    return whole.union(single.join(twice, "packed").select("row", "first", F.col("first").alias("last")))


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, run: int = RUN_WORDS, most: int = MOST_IN_BUCKET) -> DataFrame:
    """Remove every word covered by a window of words that also starts anywhere else.

    All copies go, the first too, and windows are judged on the texts as given.
    Words are parted by ASCII white space.  Null and blank texts have none;
    texts shorter than a window keep all words.  Repeated rows count as
    occurrences of their own.  Other columns are ignored.

    Result: doc_id, n_words, n_removed, text (kept words, joined by one space).
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    ranges = stored(repeated_windows(rows.select("row", "text"), window, run, most).distinct(), "repeated-windows")
    spans = ranges.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (rows.join(spans, "row", "left").select("doc_id", "text", "ranges")
            .mapInArrow(_remove(window), f"doc_id {kind}, n_words long, n_removed long, text string"))
