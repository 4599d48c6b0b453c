"""Counts that describe whole texts: length, signs, repetition, letter case."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from claimlens.llm.words import Words, byte_sums, chunks, find_words, mix, per_text, shingles, span_hashes

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_same_as_last",
            "n_letters", "n_capitals", "n_digits")

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_CAPITAL = np.isin(np.arange(256), list(range(0x41, 0x5B)))
_LETTER = _CAPITAL | np.isin(np.arange(256), list(range(0x61, 0x7B)))
_DIGIT = np.isin(np.arange(256), list(range(0x30, 0x3A)))


def _distinct(keys: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """How many different keys each text has."""
    order = np.argsort(mix(keys + owner.astype(np.uint64)), kind="stable")
    k, o = keys[order], owner[order]
    new = np.ones(len(k), bool)
    new[1:] = (k[1:] != k[:-1]) | (o[1:] != o[:-1])
    return np.bincount(o[new], minlength=texts)


def _repeated_words(words: Words, hashes: np.ndarray, window: int) -> np.ndarray:
    """Marks words in a run of ``window`` words that occurs twice or more in its text."""
    runs, at, offsets = shingles(hashes, words.first, window)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keys = mix(runs + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    steps = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(steps, at[again], 1)
    np.add.at(steps, at[again] + window, -1)
    return np.cumsum(steps[:-1]) > 0


def measure(texts: pa.Array, window: int = 5) -> dict[str, np.ndarray]:
    """The ``MEASURES`` of each text; all are 0 for a null or empty one.

    n_words, word_chars: words parted by white space and their characters;
    n_symbols: characters of ``SYMBOLS``; n_lines, n_dup_lines: lines with a
    word, and those equal to an earlier line; n_repeat_words: words in runs of
    ``window`` words that the text repeats; n_same_as_last: words equal to the
    one before; n_letters, n_capitals, n_digits: ASCII letters, capitals, digits.
    """
    words = find_words(texts)
    data, at, n = words.data, words.text_at, len(texts)
    sums = byte_sums(data)
    hashes = span_hashes(data, words.start, words.end, sums)
    word_bytes = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=word_bytes[1:])   # first bytes of characters
    chars = word_bytes[words.end] - word_bytes[words.start]

    breaks = data == 0x0A
    line_start = np.union1d(at[:-1][np.diff(at) > 0], np.flatnonzero(breaks) + 1)
    line_start = line_start[line_start < len(data)]
    line_end = np.append(line_start[1:], len(data))
    line_end = line_end - breaks[line_end - 1] if len(line_start) else line_end[:0]
    full = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    line_start, line_end = line_start[full], line_end[full]
    owner = np.searchsorted(at, line_start, "right") - 1
    lines = np.bincount(owner, minlength=n)

    last = np.zeros(len(hashes), bool)
    last[1:] = hashes[1:] == hashes[:-1]
    last[words.first[:-1][words.counts > 0]] = False
    return {
        "n_words": words.counts, "word_chars": per_text(chars, words.first), "n_symbols": per_text(_IS_SYMBOL[data], at),
        "n_lines": lines, "n_dup_lines": lines - _distinct(span_hashes(data, line_start, line_end, sums), owner, n),
        "n_repeat_words": per_text(_repeated_words(words, hashes, window), words.first), "n_same_as_last": per_text(last, words.first),
        "n_letters": per_text(_LETTER[data], at), "n_capitals": per_text(_CAPITAL[data], at), "n_digits": per_text(_DIGIT[data], at),
    }


def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: each row's columns but ``text``, then its measures."""
    for batch in batches:
        for rows in chunks(batch):
            kept = [c for c in rows.schema.names if c != "text"]
            found = measure(rows.column("text"))
            yield pa.record_batch([*map(rows.column, kept), *(pa.array(found[m], pa.int64()) for m in MEASURES)], names=[*kept, *MEASURES])
