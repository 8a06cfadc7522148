"""Token ids in Arrow files of equal-length sequences.

The documents of a corpus, in ascending ``doc_id`` order, are one long run of
token ids, each document closed by an end id. Every task writes its range of
documents to one Arrow IPC file whose columns are

* ``tokens``: fixed-size list of ``sequence_length`` ids (two bytes each when the vocabulary allows it);
* ``mask``: fixed-size list of booleans, false only on the padding of a file's last sequence;
* ``doc_ids``, ``doc_starts``: the documents that begin in the sequence, and where.

All record batches of a file but its last hold the same number of sequences,
and the lists have a fixed size. So sequence ``i`` of a memory-mapped file is
found by division and read without copying: see ``SequenceFile``.

A task names its file after its attempt. Only files of successful attempts get
into the manifest, which Spark commits, so retries after a lost executor leave
no half-written file in the result.

Null text is encoded like empty text: the end id alone. Rows without a
``doc_id`` come first, and rows that repeat a ``doc_id`` are each written.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracksmith.llm.tables import read_table, ship_package, stored
from tracksmith.session import shared_dir

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 64
END_ID = 2
# Words whose ids a worker remembers; beyond it the memory starts afresh.
REMEMBERED_WORDS = 1_000_000
MANIFEST = "file string, part long, n_tokens long"


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words already seen.

    It needs a tokenizer that drops white space and never joins two words, so
    that the ids of a text are those of its words one after the other.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[bytes, bytes] = {}

    def learn(self, new: list[bytes]) -> None:
        found = self.tokenizer.encode([word.decode() for word in new], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, self.dtype).tobytes()
        ends = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(new) + 1)) * self.dtype.itemsize
        ends = ends.tolist()
        self.known.update((word, ids[ends[i] : ends[i + 1]]) for i, word in enumerate(new))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian integers of the file's width."""
        split = text.encode().split()  # bytes split at ASCII white space only
        if new := [word for word in set(split) if word not in self.known]:
            if len(self.known) + len(new) > REMEMBERED_WORDS:
                self.known.clear()
                new = list(set(split))
            for i in range(0, len(new), 10_000):
                self.learn(new[i : i + 10_000])
        return b"".join(map(self.known.__getitem__, split))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path else "file://" + os.path.abspath(path))


def _list_of(values: np.ndarray, length: int, kind: pa.DataType) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values, kind), length)


class SequenceWriter:
    """Appends documents to one Arrow file, a record batch at a time."""

    def __init__(self, path: str, dtype: np.dtype, length: int):
        self.length, self.dtype, self.kind = length, dtype, pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([
            ("tokens", pa.list_(self.kind, length)), ("mask", pa.list_(pa.bool_(), length)),
            ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int32())),
        ])
        system, name = _open(path)
        system.create_dir(os.path.dirname(name), recursive=True)
        self.file = system.open_output_stream(name)
        self.writer = pa.ipc.new_file(self.file, self.schema)
        self.waiting, self.starts, self.n_tokens = bytearray(), [], 0
        self.batch_bytes = length * SEQUENCES_PER_BATCH * dtype.itemsize

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.starts.append((len(self.waiting) // self.dtype.itemsize, doc_id))
        self.waiting += ids
        self.n_tokens += len(ids) // self.dtype.itemsize
        while len(self.waiting) >= self.batch_bytes:
            self._flush(self.batch_bytes)

    def _flush(self, n_bytes: int) -> None:
        tokens = np.frombuffer(bytes(self.waiting[:n_bytes]), self.dtype)
        del self.waiting[:n_bytes]
        rows = -(-len(tokens) // self.length)
        padded = np.zeros(rows * self.length, self.dtype)
        padded[: len(tokens)] = tokens
        inside = [(at, doc) for at, doc in self.starts if at < len(tokens)]
        self.starts = [(at - len(tokens), doc) for at, doc in self.starts[len(inside) :]]
        at = np.array([x[0] for x in inside], np.int64)
        bounds = pa.array(np.searchsorted(at, np.arange(rows + 1) * self.length), pa.int32())
        self.writer.write_batch(pa.record_batch([
            _list_of(padded, self.length, self.kind), _list_of(np.arange(len(padded)) < len(tokens), self.length, pa.bool_()),
            pa.ListArray.from_arrays(bounds, pa.array([x[1] for x in inside], pa.int64())),
            pa.ListArray.from_arrays(bounds, pa.array(at % self.length, pa.int32())),
        ], schema=self.schema))

    def close(self) -> None:
        if self.waiting:
            self._flush(len(self.waiting))
        self.writer.close()
        self.file.close()


class SequenceFile:
    """Random access to the sequences of one file; local files are memory-mapped and not copied."""

    def __init__(self, path: str):
        system, name = _open(path)
        local = isinstance(system, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(name) if local else system.open_input_file(name))
        self.per_batch = self.reader.get_batch(0).num_rows if self.reader.num_record_batches else 1

    def __len__(self) -> int:
        full = self.reader.num_record_batches - 1
        return full * self.per_batch + self.reader.get_batch(full).num_rows if full >= 0 else 0

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """(tokens, mask) of sequence ``i``."""
        batch, row = self.reader.get_batch(i // self.per_batch), i % self.per_batch
        return batch["tokens"][row].values.to_numpy(), batch["mask"][row].values

    def documents(self) -> Iterator[tuple[int | None, int, int]]:
        """(doc_id, number of ids, crc32 of the ids as 32-bit integers) of every document, in file order."""
        doc, count, crc, begun = None, 0, 0, False
        for b in range(self.reader.num_record_batches):
            batch = self.reader.get_batch(b)
            n_valid = batch["mask"].flatten().true_count
            ids = batch["tokens"].flatten().to_numpy()[:n_valid].astype("<u4")
            rows = np.repeat(np.arange(batch.num_rows), batch["doc_starts"].value_lengths().to_numpy())
            starts = rows * batch["tokens"].type.list_size + batch["doc_starts"].flatten().to_numpy()
            at = 0
            for next_doc, start in zip(batch["doc_ids"].flatten().to_pylist(), starts.tolist(), strict=True):
                if begun:
                    yield doc, count + start - at, zlib.crc32(ids[at:start], crc)
                doc, count, crc, begun, at = next_doc, 0, 0, True, start
            count, crc = count + n_valid - at, zlib.crc32(ids[at:], crc)
        if begun:
            yield doc, count, crc


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Write ``docs`` (doc_id, text) to token files in ``folder``; one row per file: file, part (its order), n_tokens."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encoder, writer = TaskContext.get(), _encoder(tokenizer_file), None
        path = f"{folder}/tokens-{task.partitionId():06d}-{task.taskAttemptId()}.arrow"
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            if batch.num_rows and writer is None:
                writer = SequenceWriter(path, encoder.dtype, sequence_length)
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                writer.add(doc_id.as_py(), encoder.encode(text.as_py() or "") + end)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"file": path, "part": task.partitionId(), "n_tokens": writer.n_tokens}])

    ship_package(docs.sparkSession)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Per document, from the files alone: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start, found = row["start"], []
                for doc_id, n_tokens, crc in SequenceFile(row["file"]).documents():
                    found.append({"doc_id": doc_id, "start": start, "n_tokens": n_tokens, "ids_crc32": crc})
                    start += n_tokens
                    if len(found) == 10_000:
                        yield pa.RecordBatch.from_pylist(found, schema=shape)
                        found = []
                yield pa.RecordBatch.from_pylist(found, schema=shape)

    shape = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    n_files = max(1, manifest.count())
    return placed.repartition(n_files, "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the ``documents`` table as token files; per document its place, length and checksum as read back."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_table(read_table(spark, folder, "documents"), tokenizer_file)


def encode_table(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write ``docs`` to fresh token files in the shared checkpoint folder and read their documents back."""
    return read_token_files(write_token_files(docs, shared_dir(docs.sparkSession, "tokens"), tokenizer_file))
