"""Stupid-backoff scores of a corpus against itself, from count tables of words and word pairs.

A word counts as likely after another if the two follow each other in *other* documents:
a document's own counts are taken from the corpus's before it is scored. The score of a word is

* pairs / previous, if the pair occurs elsewhere;
* ``BACKOFF`` * word / all words, if only the word does;
* ``BACKOFF`` / all words otherwise.

1. Neighbouring documents make chunks of about ``CHUNK`` words. In a chunk, each word is a
   number that stands for its 64-bit hash.
2. A chunk sends each of its n-grams once, as a 64-bit hash and a count, in ``BUCKETS`` parts.
   The parts of all chunks for the same range of hashes meet and make one part of the count table.
3. Each chunk gets the corpus's counts back, in the order in which it sent its n-grams, and
   scores its documents.

So what is sent grows with the different n-grams of a chunk, not with those of each document,
and an n-gram that is in every document costs a task one count for each chunk.

Words are compared in lower case. Documents with fewer than two words have no
pair and a null score. Rows that repeat a doc_id count as one document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.llm.tables import read_table, ship_package, stored, words

BACKOFF = 0.4
CHUNK = 1 << 20
# The first 10 bits of a hash name its bucket. The next 6 are sent as the number of hashes that have them, the others as they are.
BUCKETS, SHELVES, SENT_BYTES = 1 << 10, 1 << 6, 6


class _Ngrams(NamedTuple):
    """The word pairs of a chunk, and the hashes of its different n-grams: pairs, then words."""

    row: np.ndarray  # of each pair, as are the next three
    previous: np.ndarray
    word: np.ndarray
    pair: np.ndarray  # its place among the different pairs
    hashes: np.ndarray
    counts: np.ndarray  # two rows: how often each n-gram occurs (a word: after another), and how often a word comes before another
    order: np.ndarray  # n-grams by hash


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers in few bytes: their low bytes first, then the higher ones, which are mostly zeros."""
    return zlib.compress(np.ascontiguousarray(numbers).astype(np.int64).ravel().view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _side_by_side(parts: list[bytes]) -> np.ndarray:
    """Packed pairs of rows as two long rows."""
    return np.concatenate([np.empty((2, 0), np.int64), *(_unpacked(part).reshape(2, -1) for part in parts)], axis=1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _ngrams(sizes: bytes, numbers: bytes, vocabulary: bytes) -> _Ngrams:
    sizes, numbers, known = _unpacked(sizes), _unpacked(numbers), _unpacked(vocabulary).view(np.uint64)
    row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    at = np.flatnonzero(row[1:] == row[:-1])
    previous, word = numbers[at], numbers[at + 1]
    pairs, pair, n_pair = np.unique(previous * len(known) + word, return_inverse=True, return_counts=True)
    first, second = np.divmod(pairs, max(len(known), 1))
    hashes = np.concatenate([_mixed(_mixed(known[first] + np.uint64(1)) * np.uint64(3) + known[second]), _mixed(known)])
    counts = np.zeros((2, len(hashes)), np.int64)
    counts[0, : len(pairs)] = n_pair
    counts[:, len(pairs) :] = np.bincount(word, minlength=len(known)), np.bincount(previous, minlength=len(known))
    return _Ngrams(row[at], previous.astype(np.int32), word.astype(np.int32), pair.astype(np.int32), hashes, counts, np.argsort(hashes))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Neighbouring rows with about ``CHUNK`` words together; neighbours with the same doc_id are not parted."""
    rows = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if rows is None else [*rows.to_batches(), batch])
        while rows.num_rows:
            ids = rows["doc_id"]
            begins = np.flatnonzero(pc.fill_null(pc.not_equal(ids[1:], ids[:-1]), True).to_numpy()) + 1
            full = np.searchsorted(np.cumsum(pc.list_value_length(rows["words"]).to_numpy()), CHUNK)
            place = np.searchsorted(begins, max(full, 1))
            if full == rows.num_rows or place == len(begins):
                break
            yield rows.slice(0, begins[place])
            rows = rows.slice(begins[place])
    if rows is not None and rows.num_rows:
        yield rows


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the documents of a chunk: their ids and sizes, and their words as numbers."""
    for i, rows in enumerate(_chunks(batches)):
        texts, ids = rows["words"].combine_chunks(), rows["doc_id"].combine_chunks()
        vocabulary, numbers, n = np.unique(texts.flatten().to_numpy(zero_copy_only=False), return_inverse=True, return_counts=True)
        common_first = np.argsort(-n)  # small numbers for common words pack best
        vocabulary, numbers = vocabulary[common_first], np.argsort(common_first)[numbers]
        sizes = texts.value_lengths().to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays(
            [pa.array([(TaskContext.get().partitionId() << 32) + i], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
             pa.array([int(np.maximum(sizes - 1, 0).sum())], pa.int64()), pa.array([_packed(sizes)], pa.binary()),
             pa.array([_packed(numbers)], pa.binary()), pa.array([_packed(vocabulary)], pa.binary())],
            ["chunk", "doc_ids", "n_pairs", "sizes", "numbers", "vocabulary"])


def _send_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shelf_bits = np.uint64(8 * SENT_BYTES)
    for batch in batches:
        for chunk, *texts in zip(*(batch[name] for name in ("chunk", "sizes", "numbers", "vocabulary"))):
            found = _ngrams(*(value.as_py() for value in texts))
            hashes, counts = found.hashes[found.order], found.counts[:, found.order]
            shelves = np.bincount((hashes >> shelf_bits).astype(np.int64), minlength=BUCKETS * SHELVES).astype(np.uint32).reshape(BUCKETS, SHELVES)
            limits = np.append(0, np.cumsum(shelves.sum(axis=1), dtype=np.int64))
            filled, low = np.flatnonzero(np.diff(limits)), hashes.view(np.uint8).reshape(-1, 8)[:, :SENT_BYTES]
            yield pa.RecordBatch.from_arrays(
                [pa.array(filled, pa.int32()), pa.array([chunk.as_py()] * len(filled), pa.int64()),
                 pa.array([shelves[i].tobytes() for i in filled], pa.binary()),
                 pa.array([low[limits[i] : limits[i + 1]].tobytes() for i in filled], pa.binary()),
                 pa.array([_packed(counts[:, limits[i] : limits[i + 1]]) for i in filled], pa.binary())],
                ["bucket", "chunk", "shelves", "hashes", "counts"])


def _add_counts(group: pa.Table) -> pa.Table:
    """The counts of a bucket's n-grams over all chunks, for each chunk in the order of its own."""
    shelves, low = (b"".join(group[name].to_pylist()) for name in ("shelves", "hashes"))
    shelves = np.frombuffer(shelves, np.uint32).reshape(-1, SHELVES)
    hashes = np.zeros((len(low) // SENT_BYTES, 8), np.uint8)
    hashes[:, :SENT_BYTES] = np.frombuffer(low, np.uint8).reshape(-1, SENT_BYTES)
    hashes[:, SENT_BYTES] = np.repeat(np.tile(np.arange(SHELVES), len(shelves)), shelves.ravel())
    _, place = np.unique(hashes.view(np.uint64).ravel(), return_inverse=True)
    totals = np.stack([np.bincount(place, row).astype(np.int64)[place] for row in _side_by_side(group["counts"].to_pylist())])
    parts = np.split(totals, np.cumsum(shelves.sum(axis=1), dtype=np.int64)[:-1], axis=1)
    return pa.table({"bucket": group["bucket"], "chunk": group["chunk"], "totals": pa.array([_packed(part) for part in parts], pa.binary())})


def _own(doc: np.ndarray, ngram: np.ndarray) -> np.ndarray:
    """For each n-gram of a document, how often the document has it."""
    _, place, n = np.unique(doc * (int(ngram.max(initial=0)) + 1) + ngram, return_inverse=True, return_counts=True)
    return n[place]


def _score(chunks: pa.Table, answers: pa.Table, n_all: int) -> pa.Table:
    """Scores of the documents of a chunk, given the corpus's counts of its n-grams."""
    chunk = chunks.select(["sizes", "numbers", "vocabulary"]).to_pylist()[0]
    found = _ngrams(**chunk)
    totals = np.empty((2, len(found.hashes)), np.int64)
    by_bucket = sorted(zip(answers["bucket"].to_pylist(), answers["totals"].to_pylist()))
    totals[:, found.order] = _side_by_side([part for _, part in by_bucket])
    n_pairs = int(found.pair.max(initial=-1)) + 1
    of_pair, of_word, of_previous = totals[0, :n_pairs], totals[0, n_pairs:], totals[1, n_pairs:]

    ids = chunks["doc_ids"].combine_chunks().flatten().dictionary_encode(null_encoding="encode")
    doc = ids.indices.to_numpy()[found.row].astype(np.int64)
    pair_rest = of_pair[found.pair] - _own(doc, found.pair)
    word_rest = of_word[found.word] - _own(doc, found.word)
    previous_rest = of_previous[found.previous] - _own(doc, found.previous)
    score = np.where(pair_rest > 0, pair_rest / np.maximum(previous_rest, 1), BACKOFF * np.maximum(word_rest, 1) / max(n_all, 1))
    n = np.bincount(doc, minlength=len(ids.dictionary))
    mean = np.bincount(doc, np.log(score), len(n)) / np.maximum(n, 1)
    return pa.table({"doc_id": ids.dictionary, "n_pairs": pa.array(n, pa.int64()), "mean_log_score": pa.array(mean, pa.float64(), mask=n == 0)})


def _repeats_together(docs: DataFrame) -> DataFrame:
    """``docs`` with rows of the same doc_id next to each other. Only these rows are moved."""
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return docs
    moved = docs.join(repeated, "doc_id", "left_semi").repartition("doc_id").sortWithinPartitions("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").union(moved)


def backoff_scores(docs: DataFrame) -> DataFrame:
    """Per doc_id: n_pairs and mean_log_score, the mean natural logarithm of its words' scores."""
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    hashed = _repeats_together(docs).select("doc_id", F.transform(words(F.lower("text")), lambda w: F.xxhash64(w)).alias("words"))
    chunks = stored(hashed.mapInArrow(
        _number_words, f"chunk long, doc_ids array<{id_type}>, n_pairs long, sizes binary, numbers binary, vocabulary binary"), "numbered-words")
    n_all = chunks.agg(F.sum("n_pairs")).first()[0] or 0

    sent = chunks.select("chunk", "sizes", "numbers", "vocabulary").mapInArrow(
        _send_counts, "bucket int, chunk long, shelves binary, hashes binary, counts binary")
    answers = sent.groupBy("bucket").applyInArrow(_add_counts, "bucket int, chunk long, totals binary")
    scores = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        lambda chunk, counts: _score(chunk, counts, n_all), f"doc_id {id_type}, n_pairs long, mean_log_score double")
    # Rows without a doc_id count for the others but have no score of their own.
    unnamed = docs.where("doc_id is null").select("doc_id").distinct()
    return scores.where("doc_id is not null").union(unnamed.select("doc_id", F.lit(0).cast("long"), F.lit(None).cast("double")))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the ``documents`` table."""
    return backoff_scores(read_table(spark, folder, "documents"))
