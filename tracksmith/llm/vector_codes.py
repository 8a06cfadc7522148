"""Short codes for vectors: each part of a vector is replaced by the nearest entry of its codebook.

Vectors become integers and are cut into equal parts. Each part has a codebook of typical values,
improved by a few rounds of assigning all parts to their nearest entries and averaging. A code
holds one byte per part.

The nearest entry is found through a geometric tree (GNAT). A node holds a few split points far
from each other; every other entry goes below its nearest one. For each split point and each
subtree the node knows the smallest and largest distance between them. By the triangle inequality a
subtree can't hold anything nearer than what is known when a part's distance to a split point lies
too far outside that range. Ranges are widened by more than any rounding error, and
distances are compared as integers, so the result is that of comparing all entries.

Scale notes: a round is one pass over the vectors, in which each task adds up its parts per
entry. Only codebooks reach the driver.

Odd input: vectors that are null, or hold null or non-finite components, have no code. Repeated rows
count as often as they occur. With fewer vectors than entries, codebooks are shorter. An empty
table gives an empty result. Vectors whose length isn't a multiple of the parts, or differs, raise an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.llm.tables import read_table, ship_package

SCALE, PARTS, ENTRIES, ROUNDS = 256, 16, 64, 2
# Split points of a tree's node; so few entries are compared one by one.
SPLITS = 8
# Relative error of a rounded distance, with a wide margin.
ROUNDING = 1e-12
# Tasks that one label's rows are dealt over.
SHARES = 64


def integer_vectors(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is complete and finite, with it as integers in ``x``."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return embeddings.where(usable).withColumn("x", F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("long")))


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of ``a`` and of ``b``, exact."""
    return sum((a[:, i, None] - b[None, :, i]) ** 2 for i in range(a.shape[1]))


class SearchTree:
    """Finds the nearest of some points, on ties the first."""

    def __init__(self, points: np.ndarray, members: np.ndarray | None = None):
        self.points = points
        members = np.arange(len(points)) if members is None else members
        chosen = [0]
        squares = _squares(points[members], points[members])
        while len(chosen) < min(SPLITS, len(members)):
            far = squares[chosen].min(axis=0)
            far[chosen] = -1
            chosen.append(int(far.argmax()))
        self.splits = np.sort(members[chosen])
        rest = np.setdiff1d(members, self.splits)
        home = _squares(points[rest], points[self.splits]).argmin(axis=1)
        self.subtrees = []
        for i in np.unique(home):
            below = rest[home == i]
            distances = np.sqrt(_squares(points[self.splits], points[below]))
            ranges = distances.min(axis=1) * (1 - ROUNDING), distances.max(axis=1) * (1 + ROUNDING)
            self.subtrees.append((*ranges, SearchTree(points, below)))

    def nearest(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest point of each row."""
        index, square = np.full(len(asked), len(self.points)), np.full(len(asked), np.iinfo(np.int64).max)
        self._search(asked, np.arange(len(asked)), index, square)
        return index, square

    def _search(self, asked: np.ndarray, rows: np.ndarray, index: np.ndarray, square: np.ndarray) -> None:
        squares = _squares(asked[rows], self.points[self.splits])
        place = squares.argmin(axis=1)  # the first of equal ones, and splits are in order
        found, nearest = self.splits[place], squares[np.arange(len(rows)), place]
        better = (nearest < square[rows]) | (nearest == square[rows]) & (found < index[rows])
        index[rows[better]], square[rows[better]] = found[better], nearest[better]
        distances = np.sqrt(squares)
        for low, high, subtree in self.subtrees:
            # No point below is nearer than this; equally near ones may still come first.
            bound = np.maximum(low - distances * (1 + ROUNDING), distances * (1 - ROUNDING) - high).max(axis=1)
            reached = rows[bound <= np.sqrt(square[rows]) * (1 + ROUNDING)]
            if len(reached):
                subtree._search(asked, reached, index, square)


def _parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """The vectors of a batch, cut: vector, part, component."""
    lengths = np.unique(np.diff(vectors.offsets.to_numpy()))
    if len(lengths) > 1 or any(lengths % parts):
        raise ValueError(f"vectors can't be cut into {parts} equal parts: lengths {lengths.tolist()}")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), parts, -1)


def _improved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; unused entries stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [SearchTree(book) for book in codebooks]
        totals, counts = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            if len(batch):
                cut = _parts(batch["x"], parts)
                for part, tree in enumerate(trees):
                    index, _ = tree.nearest(cut[:, part])
                    np.add.at(totals[part], index, cut[:, part])
                    counts[part] += np.bincount(index, minlength=entries)
        part, entry = np.nonzero(counts)
        columns = [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(totals[part, entry]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "n", "totals"])

    sums = vectors.select("x").mapInArrow(add_up, "part long, entry long, n long, totals array<long>").groupBy("part", "entry").agg(
        F.sum("n").alias("n"), *[F.sum(F.get("totals", i)).alias(f"total{i}") for i in range(width)])
    better = codebooks.copy()
    for part, entry, n, *totals in sums.collect():
        better[part, entry] = [total // n for total in totals]
    return better


def fit_codebooks(vectors: DataFrame, order: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) that start as the first vectors by ``order`` and see all vectors in each round."""
    ship_package(vectors.sparkSession)
    first = [row.x for row in vectors.select(order, "x").orderBy(order, "x").limit(entries).collect()]
    codebooks = _parts(pa.array(first, pa.list_(pa.int64())), parts).transpose(1, 0, 2) if first else np.zeros((parts, 0, 0), np.int64)
    for _ in range(rounds if first else 0):
        codebooks = _improved(vectors, codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` with ``code``, two hexadecimal digits per part, and ``error``, the squared distance to what it stands for."""
    ship_package(vectors.sparkSession)
    kept = [name for name in vectors.columns if name not in ("x", "code", "error")]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [SearchTree(book) for book in codebooks if len(book)]  # without entries there are no rows either
        for batch in batches:
            if len(batch):
                cut = _parts(batch["x"], len(trees))
                found = [tree.nearest(cut[:, part]) for part, tree in enumerate(trees)]
                codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
                columns = [*(batch[name] for name in kept), pa.array([code.tobytes().hex() for code in codes]), pa.array(sum(square for _, square in found))]
                yield pa.RecordBatch.from_arrays(columns, [*kept, "code", "error"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.select(*kept).schema]
    return vectors.mapInArrow(assign, ", ".join([*fields, "code string", "error long"]))


def decode(code: str, codebooks: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[entry] for book, entry in zip(codebooks, bytes.fromhex(code), strict=True)]) / SCALE


def with_group_error(encoded: DataFrame, group: str) -> DataFrame:
    """``encoded`` with ``group_error``, the error summed over all rows of the same group; nulls are a group.

    A group's rows are dealt over many tasks, each of which gets the group's sum.
    """
    sums = encoded.groupBy(F.col(group).alias("_group")).agg(F.sum("error").alias("group_error"))
    sums = sums.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    dealt = encoded.withColumn("_dealt", F.pmod(F.xxhash64(*encoded.columns), F.lit(SHARES)).cast("int"))
    return dealt.join(sums, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_dealt") == F.col("_share"))).drop("_group", "_share", "_dealt")


def encode_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every complete vector of the ``embeddings`` table, with its error and that of its label."""
    vectors = integer_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label")).select("vec_id", "label", "x")
    codebooks = fit_codebooks(vectors, "vec_id")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return with_group_error(encode(vectors, codebooks), "label").select(
        "vec_id", "code", "error", F.col("group_error").alias("label_error"), F.lit(digest).alias("codebooks_sha256"))
