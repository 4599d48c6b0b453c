"""Corpus operators against plain Python versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimlens.llm import (decontamination, hilbert_shards, license_scan, passage_dedup, quality_classifier, quality_rules, shingle_join,
                           source_mix, token_files, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Columns beyond those of documents; their names clash with columns that operators make.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, row string, label string, node int"


def _texts() -> list[str | None]:
    """Made-up prose with copies, near copies, shared passages, short, long, empty and periodic texts."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 7))) for _ in range(900)]
    prose = [rng.choices(vocabulary, k=rng.choice([6, 12, 40, 90, 200])) for _ in range(60)]
    passage = rng.choices(vocabulary, k=50)
    for words in prose[:12]:
        words[3:3] = passage
    near = [list(prose[i]) for i in (20, 21, 22, 22, 22)]
    for i, words in enumerate(near):
        words[(i * 7) % len(words)] = "changed"
    out: list[str | None] = [" ".join(w) for w in prose + near]
    out += [out[30], out[30], out[31].upper(), None, None, "", "  \n\t ", "x", "a b", "a b", "same " * 80, "tick tock " * 40,
            " ".join(rng.choices(vocabulary, k=30_000)), "A line\nA line\n\nB # line\r\nA line", "GNU General Public License, the MIT License; cc by-nc",
            "Apache License x\u00a0 two  spaces\n\n end ", "<|endoftext|> \u00a0\u3000 \u00e9 \u00fc\u2003 z"]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, random.Random(i).choice(["en", "de", None]), ["a", "a", "b", None][i % 4], len(t or ""), 1, "r", "l", 2) for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA).repartition(3).cache()   # with one repeated row


@pytest.fixture(scope="module")
def plain(docs):
    return sorted((r.doc_id, r.text or "", r.source) for r in docs.collect())


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def _components(plain, k, percent):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for _, text, _ in plain:
        w = WORD.findall(text.translate(lower))
        sets.append({tuple(w[i:i + k]) for i in range(max(len(w) - k + 1, 1))} if w else set())
    least = [i for i, _, _ in plain]
    changed = True
    while changed:
        changed = False
        for a in range(len(sets)):
            for b in range(a):
                if least[a] != least[b] and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low, high = sorted((least[a], least[b]))
                    least = [low if x == high else x for x in least]
                    changed = True
    return sorted((i, len(s), c) for (i, _, _), s, c in zip(plain, sets, least, strict=True))


@pytest.mark.parametrize(("k", "percent"), [(4, 85), (5, 80)])
def test_similar_groups_equal_all_pairs(docs, plain, k, percent):
    got = shingle_join.similar_groups(docs, k, percent)
    assert _rows(got, "doc_id", "n_shingles", "component_id") == _components(plain, k, percent)


def test_similar_groups_with_null_and_reused_ids(spark):
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    rows, want = [], []
    for i in range(8):
        words = rng.sample(vocabulary, 40)
        # The two changed copies are similar to the text between them, but not to each other.
        begins, ends = [*rng.sample(vocabulary, 3), *words[3:]], [*words[:-3], *rng.sample(vocabulary, 3)]
        between = None if i < 4 else 5
        rows += [(10 * i + 10, " ".join(begins)), (between, " ".join(words)), (10 * i + 11, " ".join(ends))]
        least = between or 10 * i + 10
        want += [(10 * i + 10, least), (between, least), (10 * i + 11, least)]
    got = shingle_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80)
    assert Counter((r.doc_id, r.component_id) for r in got.collect()) == Counter(want)


@pytest.mark.parametrize("percent", [80, 85, 95])
def test_sets_at_the_threshold_share_a_block(percent):
    rng = np.random.default_rng(3)
    for size in (4, 5, 7, 10, 23, 60, 150, 400, 1500):
        for _ in range(20):
            own = rng.integers(0, 2**63, size, dtype=np.uint64)
            changed = max(r for r in range(size) if 100 * (size - r) >= percent * (size + r))
            other = np.concatenate([own[changed:], rng.integers(0, 2**63, changed, dtype=np.uint64)])
            if changed:
                assert len(np.intersect1d(shingle_join.block_keys(np.sort(own), percent), shingle_join.block_keys(np.sort(other), percent)))


@pytest.mark.parametrize("most", [20_000, 2])   # with 2, common minimisers are split
def test_repeated_passages_go_exactly(docs, plain, most):
    words = [(i, WORD.findall(t)) for i, t, _ in plain]
    often = Counter(tuple(w[i:i + 35]) for _, w in words for i in range(len(w) - 34))
    want = []
    for doc_id, w in words:
        gone = {j for i in range(len(w) - 34) if often[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        want.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    assert any(n for _, _, n, _ in want)
    assert _rows(passage_dedup.remove_repeats(docs, most=most), "doc_id", "n_words", "n_removed", "text") == sorted(want)


def test_rule_ledger_counts(docs, plain):
    want = []
    for doc_id, text, _ in plain:
        w = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        often = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        again = {j for i in range(len(w) - 4) if often[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        want.append((doc_id, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)))
    ledger = quality_rules.rule_ledger(docs).cache()
    assert _rows(ledger, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words") == sorted(want)
    removed = {r.rule: r.broken for r in quality_rules.ablation(ledger, "web-1").collect()}
    assert removed["few_words"] == sum(n < 10 for _, n, *_ in want)


def test_shards_have_equal_bytes_and_gapless_slots(docs, plain):
    rows = hilbert_shards.shard_by_curve(docs.drop("size"), 4).collect()
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in rows) == sorted((i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t, _ in plain)
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    index = hilbert_shards.hilbert_index(cells, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_mix_meets_targets(docs, plain):
    rows = source_mix.planned_copies(docs).collect()
    size = Counter()
    for _, text, source in plain:
        size[source] += len(WORD.findall(text))
    weight = {"a": 5, "b": 2, None: 1}
    target, total, free = {}, 1.5 * sum(size.values()), dict(weight)
    while free:   # hold what is above its cap and share the rest anew
        unit = (total - sum(target.values())) / sum(free.values())
        above = [s for s in free if unit * free[s] > 2 * size[s]]
        target |= {s: 2.0 * size[s] for s in above} if above else {s: unit * w for s, w in free.items()}
        free = {s: w for s, w in free.items() if above and s not in above}
    largest = max(r["size"] for r in rows)
    for source in size:
        own = [r for r in rows if r.source == source]
        assert own[0].target == pytest.approx(target[source])
        assert abs(sum(r["size"] * r.copies for r in own) - target[source]) <= largest
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, source_mix.planned_copies(docs.repartition(5)).collect()), key=repr)


def test_mix_emits_exactly_the_planned_copies(spark):
    """Null and reused ids, equal rows, and columns named like those that the operator makes."""
    rows = [(None, f"word {i} " * 5, "a", 1, 2) for i in range(900)] + [(7, f"text {i}", "b", 1, 2) for i in range(50)] + [(8, "the same", "b", 1, 2)] * 40 + [(9, None, None, 1, 2)]
    mixed_in = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int, row int").repartition(5)
    planned, got = Counter(), Counter(map(tuple, source_mix.mix_sources(mixed_in, share=0.2).collect()))
    for r in source_mix.planned_copies(mixed_in, share=0.2).collect():
        planned[r.row] += r.copies
    keys = {tuple(r)[:-1]: r.key for r in mixed_in.withColumn("key", F.xxhash64(*mixed_in.columns)).collect()}
    assert {row: n for row, n in got.items()} == {row: planned[key] for row, key in keys.items() if planned[key]}
    # Of 9,180 words a fifth are taken; source b stops at 360, which leaves 1,476 for the texts of ten words.
    assert sum(n for row, n in got.items() if row[0] is None) in (147, 148)


def test_token_files_round_trip(docs, plain):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    files = token_files.write_token_files(docs, path, 2, length=64)
    want, start = [], 0
    for doc_id, text, _ in plain:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert _rows(token_files.read_documents(files), "doc_id", "start", "n_tokens", "ids_crc32") == sorted(want)
    ids, real = token_files.TokenFile(files.orderBy("partition").first().file).sequence(0)
    assert len(ids) == len(real) == 64


def test_pieces_encode_like_whole_texts(monkeypatch):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, encoder, rng = Tokenizer.from_file(path), token_files.PieceEncoder(path), random.Random(2)
    monkeypatch.setattr(token_files, "REMEMBERED_PIECES", 500)   # so that pieces are forgotten and learnt again
    parts = ["a", "I'm", "don't", " ", "  ", "\n", ".", ",", "!!", "?)", "...", "é", "ß.", "×.", "÷,", "3.5", "x2,", "<|endoftext|>", "<|endo", "\u00a0", "漢字。", "😀", ":)", "'s", "\t", "W."]
    for _ in range(60):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(50)]
        ids, at = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_licences_are_found_word_for_word(docs):
    got = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    found = [r for r in got.values() if r.n_base]
    assert sorted((r.base_labels, r.labels, r.n_base) for r in found) == [("apache", "apache", 1), ("cc-by,gpl,mit", "cc-by,cc-by-nc,gpl,mit", 3)]
    assert len(got) == docs.select("doc_id").distinct().count()


def test_notices_need_all_their_words(spark):
    texts = ["CC BY, CC BY-SA", "cc by cc by", "CC BY-NC and CC BY", "GNU General Public License, General Public License", "Licensed under the Apache License, Version 2.0"]
    got = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in got] == ["cc-by,cc-by-sa", "cc-by", "cc-by,cc-by-nc", "gpl", "apache,apache-2.0"]
    assert [r.n_base for r in got] == [2, 2, 2, 1, 1]


def test_licences_by_name_header_and_full_notice(spark):
    mit = dict((text[:10], text) for _, text in license_scan.NOTICES)["permission"]
    words = mit.split()
    texts = {"cc by. Sold by NC shops": "cc-by", "Apache License Version 2.0, January 2004": "apache,apache-2.0", "SPDX-License-Identifier: MIT": "mit", "BSD 3-Clause License": "bsd",
             "Mozilla Public License 2.0": "mpl-2.0", mit.upper(): "mit", " ".join(words[:20] + ["really"] + words[21:]): "mit", " ".join(words[:25]): "", " ".join(w + " x" for w in words): ""}
    got = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in got] == list(texts.values())


def test_curve_tells_texts_with_one_beginning_apart(spark):
    rows = [(i, "x", f"https://site.example/{i % 8}", "en") for i in range(800)]
    sharded = hilbert_shards.shard_by_curve(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), 8)
    ranges = hilbert_shards.shard_ranges(sharded).collect()
    assert all(r.min_source == r.max_source for r in ranges) and len({r.min_source for r in ranges}) == 8
    assert {r.rows for r in ranges} == {100} and {r.bytes for r in ranges} == {200}


def test_contamination_finds_exact_and_near_items(spark, docs, plain):
    text = dict((i, t) for i, t, _ in plain)
    item, near = text[40].split()[:60] or [], text[33].split()
    near = near + ["more"] * max(0, 60 - len(near))
    items = [(1, " ".join(item)), (2, None), (3, "a b"), (4, "not in any document of these at all")]
    hidden = [(1000, "before it " + " ".join(item).upper() + " after it"), (1001, " ".join([*item[:-1], "other"])), (1002, "clean words only here"), (1003, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_contamination(spark.createDataFrame(hidden, "doc_id long, text string"), benchmark).collect()}
    assert {(1000, 1)} <= found <= {(1000, 1), (1001, 1)}


def test_contamination_in_other_typography(spark):
    """A made-up item copied with curly quotes, long dashes, an ellipsis and unusual spaces."""
    item = 'the "brass heron" - a bird that nobody ever saw - isn\'t flying over the old harbour today, they say...'
    copy = "He wrote: the \u201cbrass heron\u201d \u2014 a\u00a0bird that nobody\u2009ever saw\u2014isn\u2019t flying over the \u00abold harbour\u00bb today\u2026 they say."
    docs = spark.createDataFrame([(None, copy), (None, "another text of no importance to anyone"), (4, copy), (4, "a second text under this id")], "doc_id long, text string")
    found = decontamination.find_contamination(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.item_id, r.similarity) for r in found) == [(0, 1, 1.0), (4, 1, 1.0)]


def _best_similarity(text: list[str], item: list[str], k: int = 5) -> float:
    """Highest weighted Jaccard similarity of the item's shingles and those of any window of as many words."""
    def runs(words):
        return Counter(tuple(words[i:i + k]) for i in range(len(words) - k + 1))

    own = runs(item)
    if not own & runs(text):
        return 0.0
    windows = (runs(text[i:i + len(item)]) for i in range(len(text) - k + 1))
    return max(((own & window).total() / (own | window).total() for window in windows if own & window), default=0.0)


def test_contamination_finds_every_similar_window(spark):
    """Copies with words cut off, replaced, inserted, deleted or moved, all made up."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    items = [rng.sample(vocabulary, n) for n in (5, 6, 9, 14, 23, 37, 50, 50, 64, 120)] + [rng.choices(vocabulary[:2], k=30), ["same"] * 12]
    items.append([*items[6][:25], *rng.sample(vocabulary, 25)])
    texts = []
    for item in items:
        n = len(item)
        for changed in sorted({0, 1, 2, n // 12, n // 10, n // 9, n // 8}):
            for _ in range(3):
                at = rng.randrange(n)
                copies = [item[:n - changed] + rng.sample(vocabulary, changed), item[changed:], item[:n - changed],
                          item[:at] + rng.sample(vocabulary, changed) + item[at:], item[:at] + item[at + changed:], item[at:] + item[:at]]
                texts += [rng.sample(vocabulary, rng.choice([0, 3, 70])) + copy + rng.sample(vocabulary, rng.choice([0, 2, 90])) for copy in copies]
    want = {(i, j): round(best, 9) for i, text in enumerate(texts) for j, item in enumerate(items) if (best := _best_similarity(text, item)) >= 0.8}
    found = decontamination.find_contamination(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"),
                                               spark.createDataFrame([(j, " ".join(t)) for j, t in enumerate(items)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found} == want
    assert len(want) > 500


def _labelled(spark):
    """Made-up labelled texts: good prose and symbol soup; some name people by an invented insult."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(400)]
    rows, labels = [], []
    for i in range(600):
        words = rng.choices(vocabulary, k=rng.randint(20, 120))
        good, toxic = rng.random() < 0.8, rng.random() < 0.3
        if toxic:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["zworm", "zfool", "zdolt"]))
        rows.append((i, " ".join(w if good else w + "%%%" for w in words), "en", "s", 100))
        labels.append((i, int(good), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_classifiers_on_held_out_labels(spark):
    texts, labels = _labelled(spark)
    truth, seen = {r.doc_id: r for r in labels.collect()}, labels.where("doc_id % 3 != 0")
    good = {r.doc_id: r.quality_score >= 0.5 for r in quality_classifier.score_quality(texts, seen).collect()}
    model = toxicity.fit_toxicity(texts, seen, F.col("doc_id") % 3 != 0)
    toxic = {r.doc_id: r.score >= 0.5 for r in toxicity.score_toxicity(texts, model).collect()}
    held = [i for i in truth if i % 3 == 0]
    assert np.mean([good[i] == truth[i].quality for i in held]) > 0.97
    assert np.mean([toxic[i] == truth[i].toxic for i in held]) > 0.97


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (shingle_join.similar_groups(none), passage_dedup.remove_repeats(none), quality_rules.rule_ledger(none), hilbert_shards.shard_by_curve(none.drop("size"), 4),
                   source_mix.planned_copies(none), token_files.read_documents(token_files.write_token_files(none, tokenizer, 2)), license_scan.scan_licenses(none),
                   decontamination.find_contamination(none, spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")),
                   quality_classifier.score_quality(none, labels), toxicity.score_toxicity(none, toxicity.fit_toxicity(none, labels, F.lit(True)))):
        assert result.count() == 0
    unlabelled = quality_classifier.score_quality(docs, labels)
    assert {r.quality_score for r in unlabelled.collect()} == {1.0}


def test_hash_of_removed_text_is_stable(docs):
    kept = passage_dedup.remove_repeats(docs.where("doc_id = 40")).select("text", F.sha2("text", 256)).first()
    assert kept[1] == hashlib.sha256(kept[0].encode()).hexdigest()
