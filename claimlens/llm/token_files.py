"""Token ids of documents in Arrow files of equal-length sequences.

``write_token_files`` encodes whole texts, puts the documents in ascending
``doc_id`` order and packs their ids end to end into sequences of one length.
Each Spark partition becomes one Arrow IPC file: record batches whose columns
are fixed-size lists, so a memory-mapped reader gets any sequence and its masks
without copying or parsing (``TokenFile``).

Columns of a file: ``input_ids`` (ids; 16 bits wide if the vocabulary allows),
``real`` (false where the last sequence of a file is padded), ``last`` (true at
the last id of a document) and ``doc_ids`` (the documents that end in the
sequence).
"""

from __future__ import annotations

import itertools
import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.tables import stored
from claimlens.llm.words import byte_sums, chunks, span_hashes, text_bytes
from claimlens.session import run_folder

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 64
# Pieces of text whose ids a worker remembers, in some 100 MB; beyond that it forgets half of them.
REMEMBERED_PIECES = 2_000_000

_LETTER = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B)])

_FILES = "file string, partition int, n_docs long, n_ids long"
_DOCUMENTS = "file string, doc_id long, at long, n_tokens long, ids_crc32 long"


class PieceEncoder:
    """Encodes texts piece by piece with a tokenizer of the ``tokenizers`` library.

    A byte-level tokenizer never joins a letter, digit or sign with the space
    after it, nor a letter with a sign after it.  So texts are cut there, each
    distinct piece is encoded once, and the ids are put together again.  The ids
    of pieces are remembered; when there are too many, those not seen for longest go.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"   # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.signs = np.zeros(256, bool)
        self.signs[list(b",.;:!?)")] = True
        special = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        self.signs[list(special.encode())] = False   # a special token is never cut
        self.cuts_spaces = " " not in special
        # Known pieces by hash: where their ids start in ``ids``, how many, and the chunk of text that had them last.
        self.keys, self.first, self.sizes, self.seen = np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
        self.ids, self.turn = np.zeros(0, np.uint32), 0

    def _cut(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where pieces start."""
        before = np.concatenate([[0x20], data[:-1]])
        two_before = np.concatenate([[0x20, 0x20], data[:-2]])[:len(data)]
        latin = (before >= 0x80) & (two_before == 0xC3)   # second byte of a Latin letter, or of one of two signs
        letter = _LETTER[before] | (latin & (before != 0x97) & (before != 0xB7))
        cut = self.signs[data] & letter
        if self.cuts_spaces:
            cut |= (data == 0x20) & (((before > 0x20) & (before < 0x7F)) | latin)
        cut[at[:-1][np.diff(at) > 0]] = True
        return np.flatnonzero(cut)

    def _learn(self, hashes: np.ndarray, pieces: list[str], place: np.ndarray) -> None:
        """Encode new pieces; ``place`` is where their hashes belong among the keys."""
        codes = [code.ids for code in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, codes), np.int64, len(codes))
        first = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter(itertools.chain.from_iterable(codes), np.uint32, sizes.sum())])
        self.keys, self.first, self.sizes, self.seen = (np.insert(old, place, new) for old, new in (
            (self.keys, hashes), (self.first, first), (self.sizes, sizes), (self.seen, np.full(len(codes), self.turn))))

    def _forget(self) -> None:
        kept = self.seen > np.median(self.seen)
        first, sizes = self.first[kept], self.sizes[kept]
        ends = np.cumsum(sizes)
        self.ids = self.ids[np.arange(sizes.sum()) + np.repeat(first - (ends - sizes), sizes)]
        self.keys, self.first, self.sizes, self.seen = self.keys[kept], ends - sizes, sizes, self.seen[kept]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after another, where each text starts and the end)."""
        data, at = text_bytes(texts)
        if len(data) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        if len(self.keys) > REMEMBERED_PIECES:
            self._forget()
        self.turn += 1
        start = self._cut(data, at)
        end = np.append(start[1:], len(data))
        hashes, sample, which = np.unique(span_hashes(data, start, end, byte_sums(data)), return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, hashes)
        new = np.append(self.keys, np.uint64(0))[place] != hashes
        new |= place == len(self.keys)
        if new.any():
            raw = data.tobytes()
            pieces = [raw[s:e].decode() for s, e in zip(start[sample[new]].tolist(), end[sample[new]].tolist(), strict=True)]
            self._learn(hashes[new], pieces, place[new])
            place = np.searchsorted(self.keys, hashes)
        self.seen[place] = self.turn
        counts = self.sizes[place][which]
        ends = np.cumsum(counts)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.first[place][which] - (ends - counts), counts)]
        return ids, np.concatenate([[0], ends])[np.searchsorted(start, at)]


@cache
def shared_encoder(tokenizer_file: str) -> PieceEncoder:
    """One encoder for all tasks that a Python worker runs, so that later ones find most pieces known."""
    return PieceEncoder(tokenizer_file)


def _schema(width: pa.DataType, length: int) -> pa.Schema:
    return pa.schema([("input_ids", pa.list_(width, length)), ("real", pa.list_(pa.bool_(), length)),
                      ("last", pa.list_(pa.bool_(), length)), ("doc_ids", pa.list_(pa.int64()))])


class _Packer:
    """Collects ids of documents and writes full batches of sequences."""

    def __init__(self, sink, width: pa.DataType, length: int):
        self.schema, self.length = _schema(width, length), length
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.ids: list[np.ndarray] = []
        self.last: list[np.ndarray] = []
        self.docs: list[pa.Array] = []
        self.held = 0

    def add(self, ids: np.ndarray, last: np.ndarray, docs: pa.Array) -> None:
        self.ids.append(ids)
        self.last.append(last)
        self.docs.append(docs)
        self.held += len(ids)
        if self.held >= SEQUENCES_PER_BATCH * self.length:
            self.flush(self.held // self.length)

    def flush(self, sequences: int) -> None:
        """Write the first ``sequences`` sequences; missing ids are padding."""
        ids, last, docs = np.concatenate(self.ids), np.concatenate(self.last), pa.concat_arrays(self.docs)
        for at in range(0, sequences, SEQUENCES_PER_BATCH):
            rows = min(SEQUENCES_PER_BATCH, sequences - at)
            size = rows * self.length
            a, b = ids[:size], last[:size]
            ends = np.concatenate([[0], np.cumsum(np.append(b, np.zeros(size - len(b), bool)).reshape(rows, -1).sum(1))])
            pad = size - len(a)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(np.append(x, np.zeros(pad, x.dtype)), kind), self.length)
                     for x, kind in ((a, self.schema.field(0).type.value_type), (np.ones(len(a), bool), pa.bool_()), (b, pa.bool_()))]
            named = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), docs.slice(0, int(ends[-1])))
            self.writer.write_batch(pa.record_batch([*lists, named], schema=self.schema))
            ids, last, docs = ids[size:], last[size:], docs.slice(int(ends[-1]))
        self.ids, self.last, self.docs, self.held = [ids], [last], [docs], len(ids)

    def close(self) -> None:
        if self.held:
            self.flush(-(-self.held // self.length))
        self.writer.close()


def _writer(folder: str, tokenizer_file: str, end_id: int, length: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, docs, ids_written = None, None, 0, 0
        # Another attempt of the same task writes another file; only files named in the result count.
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.arrow"
        store, place = pa.fs.FileSystem.from_uri(path)
        for batch in batches:
            for rows in chunks(batch):
                if packer is None:
                    encoder = shared_encoder(tokenizer_file)
                    width = pa.uint16() if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else pa.uint32()
                    store.create_dir(os.path.dirname(place), recursive=True)
                    sink = store.open_output_stream(place)
                    packer = _Packer(sink, width, length)
                ids, at = encoder.encode(rows.column("text"))
                full = np.insert(ids, at[1:], end_id)
                last = np.zeros(len(full), bool)
                last[at[1:] + np.arange(len(at) - 1)] = True
                packer.add(full.astype(packer.schema.field(0).type.value_type.to_pandas_dtype()), last, rows.column("doc_id").cast(pa.int64()))
                docs, ids_written = docs + rows.num_rows, ids_written + len(full)
        if packer:
            packer.close()
            sink.close()
            yield pa.record_batch([pa.array([x]) for x in (path, part, docs, ids_written)], names=["file", "partition", "n_docs", "n_ids"]).cast(
                pa.schema([("file", pa.string()), ("partition", pa.int32()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    return write


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None,
                      length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Write the documents' token ids and return one row for each file, in order.

    Ids are those of a plain ``encode`` call without added special tokens; a special
    token written in a text keeps its own id.  A null or empty text gives only ``end_id``.  Repeated rows are written as
    often as they occur; rows of one ``doc_id`` follow each other, those with
    a null ``doc_id`` first.  Other columns are ignored.  An empty table gives
    no files.  ``folder`` must be reachable from every executor and defaults to
    a new one below the session's checkpoint folder.

    Result: file, partition, n_docs, n_ids, ids_before (ids in earlier files).
    """
    folder = folder or run_folder(docs.sparkSession, "token-files")
    order = ["doc_id", F.xxhash64("text")]   # rows that share an id may lie in several files
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    files = stored(ordered.mapInArrow(_writer(folder, tokenizer_file, end_id, length), _FILES), "token-file-list")
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)   # one row for each file
    return files.withColumn("ids_before", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


class TokenFile:
    """Random access to the sequences of one file, without copying them."""

    def __init__(self, path: str):
        store, place = pa.fs.FileSystem.from_uri(path)
        source = pa.memory_map(place) if isinstance(store, pa.fs.LocalFileSystem) else store.open_input_file(place)
        self.reader = pa.ipc.open_file(source)

    def batches(self) -> Iterator[pa.RecordBatch]:
        return map(self.reader.get_batch, range(self.reader.num_record_batches))

    def sequence(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """Ids of sequence ``i`` and its mask of real ids."""
        per_batch = self.reader.get_batch(0).num_rows
        batch, row = self.reader.get_batch(i // per_batch), i % per_batch
        ids = batch.column("input_ids")
        n = ids.type.list_size
        return ids.flatten().slice(row * n, n).to_numpy(), batch.column("real").flatten().slice(row * n, n)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("file").to_pylist():
            count, crc, before = 0, 0, 0   # of the document that the last batch left open, and of all before it
            for part in TokenFile(path).batches():
                real = part.column("real").flatten().to_numpy(zero_copy_only=False)
                ids = part.column("input_ids").flatten().to_numpy()[real].astype("<u4")
                ends = np.flatnonzero(part.column("last").flatten().to_numpy(zero_copy_only=False)[real]) + 1
                out, begin = [], 0
                for end in ends.tolist():
                    n = count + end - begin
                    out.append((before, n, zlib.crc32(ids[begin:end], crc)))
                    before, count, crc, begin = before + n, 0, 0, end
                count, crc = count + len(ids) - begin, zlib.crc32(ids[begin:], crc)
                at, n, sums = (pa.array([x[k] for x in out], pa.int64()) for k in range(3))
                yield pa.record_batch([pa.array([path] * len(out), pa.string()), part.column("doc_ids").flatten(), at, n, sums],
                                      names=["file", "doc_id", "at", "n_tokens", "ids_crc32"])


def read_documents(files: DataFrame) -> DataFrame:
    """Read token files back: one row for each document.

    Result: doc_id, start (ids of all documents before it), n_tokens,
    ids_crc32 (unsigned checksum of its ids as little-endian 32-bit integers)
    and file.
    """
    files = stored(files, "token-files-in-order")
    tasks = max(files.count(), 1)
    found = files.select("file").repartition(tasks, "file").mapInArrow(_read, _DOCUMENTS)
    return (found.join(files.select("file", "ids_before"), "file")
            .select("doc_id", (F.col("ids_before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32", "file"))
