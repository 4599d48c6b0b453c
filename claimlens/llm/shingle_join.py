"""Exact similarity join of documents by their word shingles, through parity sketches.

A document's set of shingles is hashed into a sketch: each shingle flips one
bit, so bits where two sketches differ are at most as many as shingles that
only one document has.  A sketch is cut into more blocks than similar documents
of a size band may differ in.  Two similar documents then agree in at least one
block, and only documents that share a block are compared (pigeonhole
principle).  As the sketch is long and sparse, a block is carried as the XOR of
the 64-bit addresses of its set bits.

A second, short sketch of the whole set rules out most pairs that share a block
by chance: if it differs in more bits than similar sets may differ in shingles,
the sets themselves are never fetched.

Comparing every two documents of a block would take too long for large groups
of near copies.  So each group is first compared with one of its members, which
mostly links all of it.  Where different components meet in a group, its sets
are compared with each other in tiles, as products of matrices.  No link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.components import connected_components
from claimlens.llm.tables import row_key, stored
from claimlens.llm.words import chunks, find_words, mix, shingles, word_hashes
from claimlens.operators.joins import broadcast_if_small

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 85
BAND_RATIO = 1.4
# Sketches a set makes, at most, before it also names its weak blocks.
MOST_SKETCHES = 6
# Sets, and shingles of all sets, in one part of a group; a task holds two parts.
TILE_SETS = 1000
TILE_SHINGLES = 250_000
# Rows of (key, key) that may be broadcast: some 60 MB.
BROADCAST_ROWS = 2_000_000


def shingle_sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; A-Z count as a-z."""
    words = find_words(texts, lower=True)
    runs, _, offsets = shingles(word_hashes(words), words.first, k, short=True)
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        own = np.sort(runs[begin:end])
        yield own[np.append(True, own[1:] != own[:-1])] if len(own) else own


def set_key(own: np.ndarray) -> int | None:
    """One 63-bit number for equal sets; None for the empty one."""
    return int(mix(np.array([np.bitwise_xor.reduce(mix(own)) + np.uint64(len(own))]))[0] >> np.uint64(1)) if len(own) else None


@cache
def _layout(smallest: int, differ: int) -> tuple[int, int]:
    """(blocks, set bits that a block needs to count) for sets of a band.

    Blocks with one set bit are also shared by unlike documents, so two are asked
    for if enough blocks have them: most sets must have no more weak blocks than
    there are spare ones.
    """
    for bits in (2, 1):
        for spare in range(differ // 3 + 2):
            blocks = differ + 1 + spare
            mean = smallest / blocks
            weak = blocks * math.exp(-mean) * (1 + mean * (bits - 1))
            if weak + 2 * math.sqrt(weak) <= spare:
                return blocks, bits
    return differ + 1, 1


@cache
def bands(size: int, percent: int) -> tuple[tuple[int, int, int, int], ...]:
    """(band, blocks, bits, most differing shingles) of each size band that a set of ``size`` takes part in.

    Pairs belong to the band of their smaller set.
    """
    found, low, band = [], 1, 0
    while low <= size:
        high = max(low + 1, int(low * BAND_RATIO))   # sizes low .. high - 1
        largest = (high - 1) * 100 // percent        # that a similar set can have
        if size <= largest:
            differ = (high - 1 + largest) * (100 - percent) // (100 + percent)
            if differ:   # else similar sets are equal
                found.append((band, *_layout(low, differ), differ))
        low, band = high, band + 1
    return tuple(found)


def block_keys(own: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the blocks of a set's sketches, one sketch for each of its size bands.

    Similar sets agree in more blocks than ``blocks - differ - 1``.  If a set has
    at most that many weak blocks, one that counts is shared.  Else both sets
    make a further sketch with another hash, and with the last one name all blocks.
    """
    keys = []
    for band, blocks, bits, differ in bands(len(own), percent):
        for salt in range(MOST_SKETCHES):
            address = mix(own + np.uint64(0x9E3779B97F4A7C15 * (salt + 1) % (1 << 64)))
            block = (address >> np.uint64(32)) % np.uint64(blocks)
            order = np.argsort(block, kind="stable")
            sizes = np.bincount(block.astype(np.int64), minlength=blocks)
            taken = np.flatnonzero(sizes)
            parity = np.zeros(blocks, np.uint64)
            parity[taken] = np.bitwise_xor.reduceat(address[order], (np.cumsum(sizes) - sizes)[taken])
            full = sizes >= bits
            done = blocks - full.sum() <= blocks - differ - 1
            named = np.flatnonzero(full | (not done and salt == MOST_SKETCHES - 1))
            keys.append(mix(parity[named] ^ mix(named.astype(np.uint64) + np.uint64((band << 40) + (salt << 32)))))
            if done:
                break
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def short_sketch(own: np.ndarray) -> bytes:
    """Parity of the shingles at each of some bits: a power of two, at least as many as shingles."""
    width = max(64, 1 << max(len(own) - 1, 1).bit_length())
    return np.packbits(np.bincount((own & np.uint64(width - 1)).astype(np.int64), minlength=width) % 2 == 1).tobytes()


def _folded(sketch: np.ndarray, size: int) -> np.ndarray:
    """The sketch of the same set with fewer bits."""
    while len(sketch) > size:
        sketch = sketch[:len(sketch) // 2] ^ sketch[len(sketch) // 2:]
    return sketch


def _may_differ(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles two similar sets may differ in, given the sum of their sizes."""
    return sizes * (100 - percent) // (100 + percent)


def _members(k: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch):
                size, node, sketch = zip(*((len(own), set_key(own), short_sketch(own)) for own in shingle_sets(rows.column("text"), k)), strict=True)
                yield pa.record_batch([rows.column("doc_id"), rows.column("row"), pa.array(size, pa.int64()), pa.array(node, pa.int64()), pa.array(sketch, pa.binary())],
                                      names=["doc_id", "row", "n_shingles", "node", "sketch"])

    return run


def _blocks(k: int, percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch):
                found = [(set_key(own), block_keys(own, percent)) for own in shingle_sets(rows.column("text"), k) if len(own)]
                if found:
                    nodes = np.repeat(np.array([n for n, _ in found], np.int64), [len(b) for _, b in found])
                    yield pa.record_batch([np.concatenate([b for _, b in found]).view(np.int64), nodes], names=["block", "node"])

    return run


def _leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by block and node: each further node of a block with the block's first node."""
    block, lead, node = None, None, None   # of the last row before
    for batch in batches:
        if not batch.num_rows:
            continue
        b, n = batch.column("block").to_numpy(), batch.column("node").to_numpy()
        new = np.append(b[0] != block, b[1:] != b[:-1])
        first = np.maximum.accumulate(np.where(new, np.arange(len(b)), -1))
        leads = np.where(first >= 0, n[first], lead if lead is not None else 0)
        again = np.append(not new[0] and n[0] == node, ~new[1:] & (n[1:] == n[:-1]))
        keep = (n != leads) & ~again
        block, lead, node = b[-1], leads[-1], n[-1]
        yield pa.record_batch([leads[keep], n[keep]], names=["u", "v"])


def _sets(k: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch):
                own = [x.tobytes() for x in shingle_sets(rows.column("text"), k)]
                yield pa.record_batch([rows.column("node"), pa.array(own, pa.binary())], names=["node", "shingles"])

    return run


def _compare(percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("a"), batch.column("b"), strict=True):
                both = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)]))
                same = int((both[1:] == both[:-1]).sum())
                linked.append(100 * same >= percent * (len(both) - same))
            yield batch.select(["u", "v"]).filter(pa.array(linked, pa.bool_()))

    return run


def _near(percent: int) -> Callable:
    """Pairs that their short sketches don't rule out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ = []
            for x, y in zip(batch.column("a"), batch.column("b"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8)
                size = min(len(x), len(y))
                differ.append(int(np.bitwise_count(_folded(x, size) ^ _folded(y, size)).sum()))
            keep = pa.array(np.array(differ, np.int64) <= _may_differ(batch.column("size").to_numpy(), percent))
            yield batch.select(["u", "v"]).filter(keep)

    return run


def _near_pairs(pairs: DataFrame, heads: DataFrame, percent: int) -> DataFrame:
    """The pairs ``u``, ``v`` whose sizes and short sketches allow a link."""
    u, v = (heads.select(F.col("node").alias(n), F.col("n_shingles").alias(f"n_{n}"), F.col("sketch").alias(s)) for n, s in (("u", "a"), ("v", "b")))
    both = pairs.join(v, "v").join(u, "u").where(F.least("n_u", "n_v") * 100 >= F.greatest("n_u", "n_v") * percent)
    return stored(both.select("u", "v", (F.col("n_u") + F.col("n_v")).alias("size"), "a", "b").mapInArrow(_near(percent), "u long, v long"), "near-pairs")


def _fetched(docs: DataFrame, heads: DataFrame, nodes: DataFrame, k: int) -> DataFrame:
    """node and all shingles of the named nodes, each from one of its documents."""
    chosen = stored(heads.join(nodes.distinct(), "node").select("node", "row"), "compared-documents")
    texts = docs.join(broadcast_if_small(chosen, BROADCAST_ROWS), "row").select("node", "text")
    return stored(texts.mapInArrow(_sets(k), "node long, shingles binary").dropDuplicates(["node"]), "compared-sets")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``u``, ``v`` that link."""
    both = (pairs.join(sets.select(F.col("node").alias("v"), F.col("shingles").alias("b")), "v")
            .join(sets.select(F.col("node").alias("u"), F.col("shingles").alias("a")), "u").select("u", "v", "a", "b"))
    return stored(both.mapInArrow(_compare(percent), "u long, v long"), "links-to-first")


def _near_others(percent: int) -> Callable:
    """Sets of a tile that may link with one of another component, by their short sketches."""
    def run(tile: pa.Table) -> pa.Table:
        sketches = [np.frombuffer(x.as_buffer(), np.uint8) for x in tile.column("sketch")]
        least = min(map(len, sketches))
        bits = np.unpackbits(np.stack([_folded(x, least) for x in sketches]), axis=1).astype(np.float32)
        ones, sizes, component = bits.sum(1), tile.column("n_shingles").to_numpy(), tile.column("component").to_numpy()
        differ = ones[:, None] + ones - 2 * (bits @ bits.T)
        near = (differ <= _may_differ(sizes[:, None] + sizes, percent)) & (component[:, None] != component)
        return tile.select(["u", "i", "j", "v"]).filter(pa.array(near.any(1)))

    return run


def _forest(percent: int) -> Callable:
    """Links that join the similar sets of a tile, without naming every similar pair."""
    def run(tile: pa.Table) -> pa.Table:
        nodes = tile.column("v").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in tile.column("shingles")]
        sizes = np.array([len(x) for x in sets])
        shingle, which = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        often = np.bincount(which, minlength=len(shingle)) > 1
        column = np.cumsum(often) - 1
        owner, column = owner[often[which]], column[which[often[which]]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float32)   # exact up to 2^24 shingles
        for begin in range(0, int(often.sum()), 2048):
            part = slice(*np.searchsorted(column, [begin, begin + 2048]))
            has = np.zeros((len(sets), 2048), np.float32)
            has[owner[part], column[part] - begin] = 1
            common += has @ has.T
        linked = 100.0 * common >= percent * (sizes[:, None] + sizes[None, :] - common.astype(np.float64))
        u, v, left = [], [], np.ones(len(sets), bool)
        for root in range(len(sets)):
            edge = [root] if left[root] else []
            left[root] = False
            while edge:
                found = np.flatnonzero(linked[edge].any(0) & left)
                left[found] = False
                u += [nodes[root]] * len(found)
                v += nodes[found].tolist()
                edge = found.tolist()
        return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})

    return run


def _mixed_tiles(pairs: DataFrame, component: DataFrame, heads: DataFrame, percent: int) -> DataFrame:
    """``u``, ``i``, ``j``, ``v``: sets to compare because their groups hold different components.

    A group is all sets that share a block with its first set ``u``.  It is dealt
    into tiles of bounded size, so that every two of its sets meet in one; a large
    group takes many tasks.
    """
    named = component.withColumnRenamed("node", "v")
    placed = stored(pairs.join(named, "v", "left").join(heads.select(F.col("node").alias("v"), "n_shingles"), "v").select("u", "v", "n_shingles", F.coalesce("component", "v").alias("component")), "grouped-sets")
    groups = (placed.groupBy("u").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.sum("n_shingles").alias("size"), F.count(F.lit(1)).alias("sets"))
              .where("low != high").select("u", F.ceil(F.greatest(F.col("size") / TILE_SHINGLES, F.col("sets") / TILE_SETS)).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("v"), F.col("parts")).cast("int")
    dealt = (placed.join(broadcast_if_small(stored(groups, "mixed-groups"), BROADCAST_ROWS), "u").select("u", "v", "component", "parts", part.alias("own"))
             .select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
             .where("parts = 1 or own != other").select("u", "v", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    tiles = dealt.join(heads.select(F.col("node").alias("v"), "n_shingles", "sketch"), "v").groupBy("u", "i", "j")
    return stored(tiles.applyInArrow(_near_others(percent), "u long, i int, j int, v long"), "mixed-tiles")


def similar_groups(docs: DataFrame, k: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Each document's component of the graph that links similar documents.

    Words are parted by ASCII white space and A-Z count as a-z.  A document's
    set is its distinct runs of ``k`` words, or all its words if it has fewer.
    Two documents link if the sets share at least ``percent`` % of their union.
    Null, empty and blank texts have an empty set and link with nothing.  Equal
    sets are compared once, so exact copies cost little.  Repeated rows each get
    a row; other columns are ignored.

    Result: doc_id, n_shingles, component_id (smallest doc_id of the component).
    """
    return grouped_rows(docs, k, percent).drop("row", "first_row")


def grouped_rows(docs: DataFrame, k: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Like ``similar_groups``, also with ``row`` (``row_key`` of the document) and ``first_row``.

    ``first_row`` is the row key of one document of the component: that with the
    smallest id, and null ids last.  A document without words is its own first row.
    """
    docs = docs.select("doc_id", "text", row_key().alias("row"))   # ids may be null or stand for several texts
    kind = docs.schema["doc_id"].dataType.simpleString()
    members = stored(docs.mapInArrow(_members(k), f"doc_id {kind}, row long, n_shingles long, node long, sketch binary"), "shingle-sets")
    heads = stored(members.where("node is not null").select("node", "row", "n_shingles", "sketch").dropDuplicates(["node"]), "different-sets")
    blocks = docs.select("text").mapInArrow(_blocks(k, percent), "block long, node long")
    shared = blocks.repartition("block").sortWithinPartitions("block", "node").mapInArrow(_leads, "u long, v long")

    pairs = stored(shared.distinct(), "pairs")
    near = _near_pairs(pairs, heads, percent)
    links = _linked(near, _fetched(docs, heads, near.select(F.col("u").alias("node")).union(near.select("v")), k), percent)
    component = stored(connected_components(links), "first-components")
    tiles = _mixed_tiles(pairs, component, heads, percent)
    sets = _fetched(docs, heads, tiles.select(F.col("v").alias("node")), k)
    between = tiles.join(sets.withColumnRenamed("node", "v"), "v").groupBy("u", "i", "j").applyInArrow(_forest(percent), "u long, v long")
    component = connected_components(component.select(F.col("node").alias("u"), F.col("component").alias("v")).union(between))

    # A text without words is a component of its own, with a number that no set has.
    alone = F.bitwise_not(F.shiftrightunsigned("row", 1))
    named = members.drop("sketch").join(broadcast_if_small(stored(component, "components"), BROADCAST_ROWS), "node", "left").withColumn("component", F.coalesce("component", "node", alone))
    named = stored(named, "named-documents")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    least = stored(named.groupBy("component").agg(first.alias("_first")).select("component", "_first.doc_id", "_first.row").toDF("component", "component_id", "first_row"), "first-documents")
    return named.join(least, "component").select("doc_id", "row", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "first_row")
