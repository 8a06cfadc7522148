"""Near duplicates by b-bit MinHash, with links confirmed on full shingle sets.

A document's set holds its distinct shingles of ``SHINGLE`` (or a given number of) words. Two documents
are linked if the sets' intersection is at least 80% of their union; linked
documents form groups.

1. Documents with the same words are one text, named by its smallest doc_id.
   Copies are never compared or paired.
2. Each text gets ``BANDS * ROWS`` minima. ``ROWS`` minima together are the key
   of a band, and texts that share a key are candidates. At 80% similarity a pair
   shares none of the keys with a chance of (1 - 0.8**ROWS)**BANDS, 3 in 100,000.
   The low 4 bits of all minima are packed into a signature.
3. Texts with a common key are not paired with each other but with one of them,
   the key's leader. Counting equal cells of the two signatures, less the 1/16 that
   agree by chance, estimates the similarity; pairs far below the threshold go.
   The others are compared on their full sets.
4. Later passes choose other leaders and leave out texts that already belong to
   the leader's group. When leaders bring little new, the last pass compares all
   pairs that share a key and are still in different groups. So a group of n near
   copies costs about n comparisons, yet no candidate pair goes unexamined.

Documents without words have no set and are linked with nothing. Rows that
repeat a doc_id count as one document; rows without doc_id are ignored.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.llm.tables import read_table, ship_package, stored
from tracksmith.plans.graphs import connected_components

SHINGLE = 4
SHINGLE_OF_STAGES = 5  # where near duplicates are dropped from a corpus
BANDS, ROWS = 20, 4
LEAST_PERCENT = 80
# An estimate of 80 cells has a standard error of 0.047 at the threshold. Five of them are allowed for: 1 link in
# 1,000,000 lies below, far fewer than share no band.
LEAST_ESTIMATE = 0.55
CELLS_PER_LONG = 16
REMEMBERED_WORDS = 400_000  # about 60 MB a task
REMEMBERED_SHINGLES = 3_000_000  # 24 MB a task
# Leaders are tried again while a pass links at least one in so many texts; the last pass finds what is left.
WORTH_A_PASS = 4
SKETCH = "doc_id long, n_shingles long, words_key binary, bands array<long>, signature array<long>"

_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
_FACTORS = np.random.default_rng(1).integers(1, 1 << 63, BANDS * ROWS, np.uint64) | np.uint64(1)


class _WordHashes(dict):
    """64-bit hashes of words, computed once for as many as a worker remembers."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def word_list(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, split at ASCII white space."""
    return (text or "").encode().lower().split()


def shingle_hashes(tokens: list[bytes], length: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a shorter text is one shingle as a whole."""
    if not tokens:
        return np.zeros(0, np.uint64)
    if len(tokens) < length:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(tokens), seed=len(tokens))], np.uint64)
    hashed = np.fromiter(map(_hashes.__getitem__, tokens), np.uint64, len(tokens))
    n = len(tokens) - length + 1
    mixed = hashed[:n].copy()
    for i in range(1, length):
        mixed ^= mixed >> np.uint64(29)
        mixed *= _MIX[i % 4]
        mixed += hashed[i : i + n]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX[0]
    mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _minima(sets: list[np.ndarray]) -> np.ndarray:
    """One row of minima for each (non-empty) set."""
    joined, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(joined * factor, starts) for factor in _FACTORS], axis=1)


def _sketch(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    shape = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("words_key", pa.binary()),
                       ("bands", pa.list_(pa.int64())), ("signature", pa.list_(pa.int64()))])
    shifts = np.arange(CELLS_PER_LONG, dtype=np.uint64) * np.uint64(4)

    def rows(ids: list, sets: list[np.ndarray], keys: list[bytes]) -> pa.RecordBatch:
        bands, signature = np.zeros((len(ids), BANDS), np.uint64), np.zeros((len(ids), BANDS * ROWS // CELLS_PER_LONG), np.uint64)
        filled = [i for i, x in enumerate(sets) if len(x)]
        if filled:
            minima = _minima([sets[i] for i in filled])
            key = np.zeros((len(filled), BANDS), np.uint64)
            for r in range(ROWS):
                key = (key ^ (key >> np.uint64(31))) * _MIX[1] + minima[:, r::ROWS]
            bands[filled] = key
            cells = ((minima >> np.uint64(20)) & np.uint64(15)).reshape(len(filled), -1, CELLS_PER_LONG)
            signature[filled] = (cells << shifts).sum(axis=2, dtype=np.uint64)
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.view(np.int64).ravel()), x.shape[1]).cast(pa.list_(pa.int64())) for x in (bands, signature)]
        return pa.record_batch([pa.array(ids, pa.int64()), pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.binary()), *lists], schema=shape)

    for batch in batches:
        ids, sets, keys, size = [], [], [], 0
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            tokens = word_list(text.as_py())
            ids.append(doc_id)
            sets.append(shingle_hashes(tokens, length))
            keys.append(blake2b(b" ".join(tokens), digest_size=16).digest())
            size += len(sets[-1])
            if size > 50_000:  # as many as fit a processor's cache
                yield rows(ids, sets, keys)
                ids, sets, keys, size = [], [], [], 0
        if ids:
            yield rows(ids, sets, keys)


def estimated_similarity(a: Column, b: Column) -> Column:
    """Share of equal minima, from two signatures of 4-bit cells, corrected for cells that agree by chance."""
    low = int("1" * CELLS_PER_LONG, 16)

    def differing(i: int) -> Column:
        x = a[i].bitwiseXOR(b[i])
        folded = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        return F.bit_count(folded.bitwiseOR(F.shiftrightunsigned(folded, 2)).bitwiseAND(F.lit(low)))

    n = BANDS * ROWS
    equal = 1 - sum(differing(i) for i in range(n // CELLS_PER_LONG)) / n
    return (equal - 1 / 16) / (1 - 1 / 16)


def _confirm(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets are similar enough. Sets of recent texts are remembered for the next pairs."""
    recent: OrderedDict[int, np.ndarray] = OrderedDict()
    held = 0

    def full_set(doc: int, text: pa.StringScalar) -> np.ndarray:
        nonlocal held
        if doc not in recent:
            recent[doc] = shingle_hashes(word_list(text.as_py()), length)
            held += len(recent[doc])
            while held > REMEMBERED_SHINGLES and len(recent) > 2:
                held -= len(recent.popitem(last=False)[1])
        return recent[doc]

    for batch in batches:
        kept = []
        for i, (a, b) in enumerate(zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True)):
            x, y = full_set(a, batch["text_a"][i]), full_set(b, batch["text_b"][i])
            common = len(np.intersect1d(x, y, assume_unique=True))
            kept.append(100 * common >= LEAST_PERCENT * (len(x) + len(y) - common))
        yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _alike(a: str, b: str) -> Column:
    """Whether two sketched texts can be similar enough, by the sizes of their sets and their signatures."""
    small, large = F.least(f"{a}.n_shingles", f"{b}.n_shingles"), F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
    return (100 * small >= LEAST_PERCENT * large) & (estimated_similarity(F.col(f"{a}.signature"), F.col(f"{b}.signature")) >= LEAST_ESTIMATE)


class _Linker:
    """Finds the links between texts in passes; ``groups`` has the group of every text that shares a band key."""

    def __init__(self, texts: DataFrame, sketches: DataFrame, length: int):
        """texts: doc_id and text of one document per distinct text; sketches: their sizes, bands and signature."""
        self.texts, self.length = texts, length
        keyed = sketches.select(F.struct("doc_id", "n_shingles", "signature").alias("own"), F.posexplode("bands").alias("band", "key"))
        shared = keyed.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
        self.members = stored(keyed.join(shared, ["band", "key"]).withColumn("doc_id", F.col("own.doc_id")), "near-members")
        self.groups = stored(self.members.select("doc_id", F.col("doc_id").alias("group")).distinct(), "near-groups")

    def _grouped(self) -> DataFrame:
        return self.members.join(self.groups, "doc_id")

    def by_leader(self, turn: int) -> DataFrame:
        """Candidate pairs of each text with the leaders of its keys, where they are in different groups.

        Bands choose among their members by one of four orders, so a text meets up to four leaders of a large group.
        """
        order = F.xxhash64(F.lit(turn), F.col("band") % 4, "doc_id")
        members = self._grouped()
        leaders = members.groupBy("band", "key").agg(F.min_by(F.struct("own", "group"), F.struct(order, "doc_id")).alias("leader"))
        leaders = leaders.select("band", "key", F.col("leader.own").alias("other"), F.col("leader.group").alias("other_group"))
        return self._pairs(members.join(leaders, ["band", "key"]).where("group != other_group"))

    def across_groups(self) -> DataFrame:
        """All candidate pairs that are still in different groups."""
        members = self._grouped()
        mixed = members.groupBy("band", "key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
        left = members.join(mixed.drop("low", "high"), ["band", "key"])
        right = left.select("band", "key", F.col("own").alias("other"), F.col("group").alias("other_group"))
        return self._pairs(left.join(right, ["band", "key"]).where("group < other_group"))

    def _pairs(self, met: DataFrame) -> DataFrame:
        a, b = F.col("own.doc_id"), F.col("other.doc_id")
        return met.where(_alike("own", "other")).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()

    def add(self, pairs: DataFrame) -> int:
        """Confirm candidate pairs on full sets, merge the groups they link, and say how many links there were."""
        length = self.length
        text = {x: self.texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab"}
        both = stored(pairs, "near-candidates").join(text["b"], "b").join(text["a"], "a").select("a", "b", "text_a", "text_b")
        new = stored(both.mapInArrow(lambda x: _confirm(x, length), "a long, b long"), "near-links")
        found = new.count()
        if found:
            named = {x: self.groups.select(F.col("doc_id").alias(x), F.col("group").alias(f"group_{x}")) for x in "ab"}
            edges = new.join(named["a"], "a").join(named["b"], "b").select("group_a", "group_b").distinct()
            ends = edges.select(F.col("group_a").alias("node"), F.col("group_a").alias("grp")).union(edges.select("group_b", "group_a"))
            merged = connected_components(ends, "node", "grp").select(F.col("node").alias("group"), F.col("component_id").alias("merged"))
            self.groups = stored(
                self.groups.join(merged, "group", "left").select("doc_id", F.coalesce("merged", "group").alias("group")), "near-groups")
        return found


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Per doc_id of ``docs`` (doc_id, text): n_shingles, component_id (smallest doc_id of its group), kept."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    sketches = stored(docs.mapInArrow(lambda x: _sketch(x, shingle), SKETCH), "near-sketches")
    same = stored(sketches.where("n_shingles > 0").groupBy("words_key").agg(F.min("doc_id").alias("first_id")), "near-texts")
    distinct = sketches.join(same, (sketches.words_key == same.words_key) & (sketches.doc_id == same.first_id), "left_semi")
    linker = _Linker(docs, distinct.dropDuplicates(["doc_id"]), shingle)
    turn, n_candidates = 0, linker.groups.count()
    while linker.add(linker.by_leader(turn)) * WORTH_A_PASS > n_candidates:
        turn += 1
    linker.add(linker.across_groups())
    placed = sketches.join(same, "words_key", "left").join(linker.groups.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
    component = F.coalesce("group", "first_id", "doc_id")
    rows = placed.select("doc_id", "n_shingles", component.alias("component_id"))
    return rows.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def distinct_table(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest doc_id. Rows without doc_id stay.

    Of rows that repeat a doc_id one stays.
    """
    dropped = near_duplicate_groups(docs, SHINGLE_OF_STAGES)
    dropped = stored(dropped.groupBy("doc_id").agg(F.min("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1"), "near-dropped")
    rest = docs.join(dropped, "doc_id", "left_anti")
    repeated = docs.join(dropped.where("kept").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return rest.unionByName(repeated)
