"""Removing passages that repeat across documents, by comparing only what can repeat.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts in a document
with a smaller doc_id. All comparisons are between the texts as they came in.

1. Every window of LENGTH bytes has an anchor: the smallest hash among its runs of ``GRAM``
   bytes. Equal windows have equal anchors. Neighbouring windows with the same anchor
   make one piece. Four bytes of each anchor are sent to find those that occur twice.
   They set bits of a filter of fixed size; a bit set by chance only costs work.
2. Pieces whose anchor passes the filter meet by anchor. What travels is not their bytes
   but a hash of them. A piece seen whole in an earlier document goes as a whole.
3. Where different pieces have one anchor, parts of them may still be equal. The windows
   of these pieces, each taken from the first document that has it, meet by their hashes.
4. The spans found are merged for each document, joined to it and cut out.

Strings count as equal if two hashes of together 106 bits are equal, for pieces the one
of their anchor and the one of all their bytes.

A passage in many documents is no burden for a single task: of the documents read together,
only the first that has a string sends it, as the string can go from the others at once.

Null text counts as empty. A doc_id names one text: rows that repeat it must agree, and
each gets a result. Rows without a doc_id are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.llm.tables import read_table, ship_package, stored

LENGTH, GRAM = 50, 24
_BASE, _OTHER_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
# A filter has BUCKETS parts of BITS bits each, 64 MB together.
BUCKETS, BITS = 1 << 10, 1 << 19
PARTS = 128  # in which spans are brought together by document
_AT_ONCE = 1 << 20  # bytes of text hashed together
_STRINGS_AT_ONCE = 1 << 19  # strings sent together

_SPANS = {"docs": np.int64, "begins": np.uint32, "lengths": np.uint32}
_STRINGS = _SPANS | {"slots": np.uint32, "keys": np.uint64}

# Strings to compare in some joined texts, given where these begin and end and their doc_ids: two hashes, begins and ends.
Finder = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _run_hashes(data: np.ndarray, begins: np.ndarray | slice, ends: np.ndarray | slice, base: int = _BASE) -> np.ndarray:
    """Polynomial hashes of runs of bytes, from sums over all bytes before their ends."""
    sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * _powers(base, len(data))))
    return (sums[ends] - sums[begins]) * _powers(pow(base, -1, 1 << 64), len(data))[begins]


def _mixed(hashed: np.ndarray) -> np.ndarray:
    return (hashed ^ (hashed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


def _inside(bounds: np.ndarray) -> np.ndarray:
    """For each place where a window of the joined texts can begin, whether it ends in the same text."""
    ends = np.repeat(bounds[1:], np.diff(bounds))[: bounds[-1] - LENGTH + 1]
    return np.arange(len(ends)) + LENGTH <= ends


def pieces_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, begin and end of each piece."""
    grams = len(data) - GRAM + 1
    lowest, size, width = _mixed(_run_hashes(data, slice(0, grams), slice(GRAM, GRAM + grams))), 1, LENGTH - GRAM + 1
    while size * 2 <= width:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    windows = len(data) - LENGTH + 1
    lowest, inside = np.minimum(lowest[:windows], lowest[width - size :][:windows]), _inside(bounds)
    goes_on = inside[1:] & inside[:-1] & (lowest[1:] == lowest[:-1])
    starts = np.flatnonzero(inside & ~np.append(False, goes_on))
    return lowest[starts], starts, np.flatnonzero(inside & ~np.append(goes_on, False)) + LENGTH


def _joined(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Neighbouring texts joined up to a bounded size: index of the first, their bytes, and where each begins and ends."""
    texts = texts.cast(pa.binary()).cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = texts.buffers()
    if not len(texts) or data is None:
        return
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data, first = np.frombuffer(data, np.uint8), 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + _AT_ONCE, "right")) - 1)
        if bounds[last] - bounds[first] >= LENGTH:
            yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def _slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the filter, and 32 more bits that tell hashes apart there."""
    hashes = _mixed(_mixed(hashes))
    return (hashes >> np.uint64(54)).astype(np.int64), (hashes >> np.uint64(22)).astype(np.uint32)


def _marks(keys: np.ndarray, docs: np.ndarray) -> Iterator[np.ndarray]:
    """Three bits that stand for a piece of a document in its bucket."""
    hashes = _mixed(_mixed(keys ^ (docs.astype(np.uint64) * np.uint64(_OTHER_BASE))))
    return (((hashes >> np.uint64(shift)) % np.uint64(BITS)).astype(np.int64) for shift in (4, 24, 44))


def _has(bits: np.ndarray, bucket: np.ndarray, bit: np.ndarray) -> np.ndarray:
    return (bits[bucket, bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1


def _as_filter(parts: DataFrame) -> Broadcast:
    """The filter whose buckets are rows of ``parts`` (bucket, bits)."""
    found = np.zeros((BUCKETS, BITS // 8), np.uint8)
    for row in parts.select("bucket", "bits").toLocalIterator():
        found[row.bucket] = np.frombuffer(row.bits, np.uint8)
    return parts.sparkSession.sparkContext.broadcast(found)


def _repeated_anchors(docs: DataFrame) -> Broadcast:
    """A filter that has the anchors of at least two pieces."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = [pieces_of(data, bounds)[0] for _, data, bounds in _joined(batch["text"])]
            if not anchors:
                continue
            bucket, slot = _slots(np.concatenate(anchors))
            keys = np.sort((bucket.astype(np.uint64) << np.uint64(32)) | slot)
            keys = keys[np.append([True, True], keys[2:] != keys[:-2])[: len(keys)]]  # two of a kind say enough
            yield _packed((keys >> np.uint64(32)).astype(np.int32), {"slots": keys.astype(np.uint32)})

    def meet(group: pa.Table) -> pa.Table:
        slots = np.sort(_unpacked(group, "slots"))
        bits = np.zeros(BITS, bool)
        bits[slots[1:][slots[1:] == slots[:-1]] % BITS] = True
        return pa.table({"bucket": group["group"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    sent = docs.select("text").mapInArrow(send, "group int, slots binary")
    return _as_filter(stored(sent.groupBy("group").applyInArrow(meet, "bucket int, bits binary"), "repeated-anchors"))


def _packed(groups: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """A row for each group with its values: first the lowest byte of each value, then the next, which compresses well."""
    order = np.argsort(groups, kind="stable")
    filled, starts = np.unique(groups[order], return_index=True)
    limits = [*starts.tolist(), len(order)]
    arrays = [pa.array(filled, pa.int32())]
    for values in columns.values():
        planes = values[order].view(np.uint8).reshape(-1, values.itemsize)
        arrays.append(pa.array([planes[a:b].T.tobytes() for a, b in zip(limits, limits[1:])], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, ["group", *columns])


def _unpacked(rows: pa.Table, name: str) -> np.ndarray:
    """The values of all rows of a packed column."""
    kind = np.dtype(_STRINGS[name])
    parts = [np.frombuffer(x, np.uint8).reshape(kind.itemsize, -1).T for x in rows[name].to_pylist()]
    return np.ascontiguousarray(np.concatenate(parts)).view(kind).ravel()


def _compared(docs: np.ndarray, slots: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each string whether a smaller doc_id has it too, and whether others with its slot have another key."""
    order = np.lexsort((docs, keys, slots))
    sorted_docs, sorted_slots, sorted_keys = docs[order], slots[order], keys[order]
    other_slot = np.append(True, sorted_slots[1:] != sorted_slots[:-1])[: len(order)]
    other = other_slot | np.append(True, sorted_keys[1:] != sorted_keys[:-1])[: len(order)]
    earlier, several = np.zeros((2, len(order)), bool)
    if len(order):
        earlier[order] = sorted_docs[other][np.cumsum(other) - 1] < sorted_docs
        several[order] = (np.add.reduceat(other.astype(np.int64), np.flatnonzero(other_slot)) > 1)[np.cumsum(other_slot) - 1]
    return earlier, several


def _parts(docs: np.ndarray) -> np.ndarray:
    return (_mixed(_mixed(docs.astype(np.uint64))) >> np.uint64(32)).astype(np.int64) % PARTS


def _repeated(docs: DataFrame, find: Finder) -> DataFrame:
    """Packed spans, by part, of the strings that ``find`` gives and a document with a smaller doc_id has too.

    Rows with a bucket hold bits for strings that are the first of their kind but share their first hash with others.
    """
    def rows(found: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        owners, begins, lengths, buckets, slots, keys = map(np.concatenate, zip(*found))
        earlier, _ = _compared(owners, (buckets << 32) | slots, keys)
        columns = dict(zip(_STRINGS, (owners, begins, lengths, slots, keys)))
        yield _packed(buckets[~earlier], {name: x[~earlier] for name, x in columns.items()})
        known = {name: columns[name][earlier] for name in _SPANS}
        removed = _packed(BUCKETS + _parts(known["docs"]), known)
        for name in ("slots", "keys"):
            removed = removed.append_column(name, pa.array([b""] * len(removed), pa.binary()))
        yield removed

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found, size = batch["doc_id"].to_numpy(zero_copy_only=False), [], 0
            for first, data, bounds in _joined(batch["text"]):
                hashes, keys, begins, ends = find(data, bounds, ids[first : first + len(bounds) - 1])
                row = np.searchsorted(bounds, begins, "right") - 1
                found.append((ids[first + row], (begins - bounds[row]).astype(np.uint32), (ends - begins).astype(np.uint32), *_slots(hashes), keys))
                size += len(keys)
                if size > _STRINGS_AT_ONCE:
                    yield from rows(found)
                    found, size = [], 0
            if found:
                yield from rows(found)

    def meet(group: pa.Table) -> pa.Table:
        bucket = group["group"][0].as_py()
        if bucket >= BUCKETS:  # known to repeat
            return _spans(group.select(["group", *_SPANS]), bucket - BUCKETS)
        columns = {name: _unpacked(group, name) for name in _STRINGS}
        owners, keys = columns["docs"], columns["keys"]
        earlier, several = _compared(owners, columns["slots"], keys)
        bits, marked = np.zeros(BITS, bool), several & ~earlier
        for bit in _marks(keys[marked], owners[marked]):
            bits[bit] = True
        at = np.flatnonzero(earlier)
        at = at[np.lexsort((columns["begins"][at], owners[at]))]
        spans = _spans(pa.Table.from_batches([_packed(_parts(owners[at]), {name: columns[name][at] for name in _SPANS})]))
        row = {"part": None, **dict.fromkeys(_SPANS), "bucket": bucket, "bits": np.packbits(bits).tobytes()}
        return pa.concat_tables([spans, pa.Table.from_pylist([row], schema=spans.schema)]) if marked.any() else spans

    def _spans(rows: pa.Table, part: int | None = None) -> pa.Table:
        parts = rows["group"] if part is None else pa.array([part] * len(rows), pa.int32())
        none = {"bucket": pa.nulls(len(rows), pa.int32()), "bits": pa.nulls(len(rows), pa.binary())}
        return pa.table({"part": parts, **{name: rows[name] for name in _SPANS}, **none})

    sent = docs.select("doc_id", "text").mapInArrow(send, "group int, docs binary, begins binary, lengths binary, slots binary, keys binary")
    return sent.groupBy("group").applyInArrow(meet, "part int, docs binary, begins binary, lengths binary, bucket int, bits binary")


def _merged(group: pa.Table) -> pa.Table:
    """The spans of each document as runs that neither touch nor overlap."""
    docs, begins, lengths = (_unpacked(group, name).astype(np.int64) for name in _SPANS)
    order = np.lexsort((begins, docs))
    docs, begins, ends = docs[order], begins[order], (begins + lengths)[order]
    other = np.append(True, docs[1:] != docs[:-1])
    shift = (np.cumsum(other) - 1) * (ends.max() + 1)  # lays the documents one after the other
    reached = np.maximum.accumulate(ends + shift)
    starts = np.flatnonzero(other | np.append(True, (begins + shift)[1:] > reached[:-1]))
    last = np.append(starts[1:], len(docs)) - 1
    of_doc = np.flatnonzero(other[starts])
    limits = pa.array(np.append(of_doc, len(starts)), pa.int32())
    runs = {"begins": begins[starts], "ends": (reached - shift)[last]}
    return pa.table({"doc_id": docs[starts][of_doc]} | {name: pa.ListArray.from_arrays(limits, pa.array(x)) for name, x in runs.items()})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text) that has any: begins and ends of the runs that earlier documents have too."""
    anchors = _repeated_anchors(docs)

    def pieces(data: np.ndarray, bounds: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, ...]:
        hashes, begins, ends = pieces_of(data, bounds)
        bucket, slot = _slots(hashes)
        passed = _has(anchors.value, bucket, slot.astype(np.int64) % BITS)
        begins, ends = begins[passed], ends[passed]
        return hashes[passed], _run_hashes(data, begins, ends), begins, ends

    found = stored(_repeated(docs, pieces), "repeated-pieces")
    anchors.unpersist()
    marked = _as_filter(found.where("bucket is not null"))

    def windows(data: np.ndarray, bounds: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        hashes, begins, ends = pieces_of(data, bounds)
        bucket, passed = _slots(hashes)[0], np.ones(len(begins), bool)
        for bit in _marks(_run_hashes(data, begins, ends), ids[np.searchsorted(bounds, begins, "right") - 1]):
            passed &= _has(marked.value, bucket, bit)
        begins, counts = begins[passed], (ends - begins)[passed] - LENGTH + 1
        begins = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        ends = begins + LENGTH
        return _run_hashes(data, begins, ends, _OTHER_BASE), _run_hashes(data, begins, ends), begins, ends

    spans = found.where("part is not null").union(_repeated(docs, windows).where("part is not null"))
    return spans.select("part", *_SPANS).groupBy("part").applyInArrow(_merged, "doc_id long, begins array<long>, ends array<long>")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            data = (row["text"] or "").encode()
            begins, ends = row["begins"] or [], row["ends"] or []
            left = b"".join(data[a:b] for a, b in zip([0, *ends], [*begins, len(data)], strict=True))
            rows.append({"doc_id": row["doc_id"], "n_bytes": len(data), "n_removed": len(data) - len(left), "n_spans": len(begins),
                         "kept_sha256": sha256(left).hexdigest(), "kept_text": left.decode(errors="ignore")})
        yield pa.RecordBatch.from_pylist(rows, schema=_CUT)


_CUT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                  ("kept_sha256", pa.string()), ("kept_text", pa.string())])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_bytes, n_removed, n_spans, kept_sha256 and kept_text."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    spans = stored(repeated_spans(docs), "repeats")
    return docs.join(spans, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document of the ``documents`` table."""
    return remove_repeats(read_table(spark, folder, "documents")).drop("kept_text")
