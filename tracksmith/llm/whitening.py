"""Whitened embeddings: principal components of unit variance, found by exact arithmetic.

Entries become integers, so the scatter matrix of all vectors, their number times their
covariance, is a matrix of exact integers. Its characteristic polynomial is computed modulo
many primes, by reduction to Hessenberg form, and put together by the Chinese remainder theorem.
All its roots are real, so the sign changes of its shifted coefficients count exactly how many lie
above a number. This separates the roots, however close, and bisection gives as many digits as
wanted. Inverse iteration with as many digits finds each root's null space, the component.

Scale notes: each task adds up its vectors and sends one matrix; the primes are dealt over
tasks too. Only matrices and polynomials reach the driver, whose size depends on the vectors'
length, not on their number.

Odd input: vectors that are null, or hold null or non-finite entries, have no result. Repeated
rows count as often as they occur. Components without variance have null values. An empty table gives an
empty result. Vectors of different lengths raise an error.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.llm.tables import read_table, ship_package

COMPONENTS = 8
# An entry c becomes floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 1024, 100_000
# Products of numbers of so many bits, added up over so many rows, are exact in double precision.
LIMB_BITS, BLOCK_ROWS = 20, 4096
# Remainders of products below this prime bound, added up over 2,048 dimensions, fit 64 bits.
PRIMES_BELOW = 1 << 26
# Precision of the roots, relative to their sum, and of the components.
ROOT_BITS, DIGITS = 160, 70


def integer_vectors(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is complete and finite, with it as integers in ``x``."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return embeddings.where(usable).withColumn("x", F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("long") + OFFSET))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """The vectors of a batch as rows."""
    lengths = np.unique(np.diff(vectors.offsets.to_numpy()))
    if len(lengths) > 1:
        raise ValueError(f"vectors differ in length: {lengths.tolist()}")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), *lengths)


# Scatter ----------------------------------------------------------------------------------------
def _products(x: np.ndarray) -> np.ndarray:
    """Exact sums of the products of all pairs of columns, as Python integers."""
    total = np.zeros((x.shape[1],) * 2, object)
    for start in range(0, len(x), BLOCK_ROWS):
        rest, limbs = np.abs(x[start : start + BLOCK_ROWS]), []
        sign = np.sign(x[start : start + BLOCK_ROWS])
        while not limbs or rest.any():
            limbs.append((sign * (rest & ((1 << LIMB_BITS) - 1))).astype(float))
            rest = rest >> LIMB_BITS
        for i, left in enumerate(limbs):
            for j, right in enumerate(limbs):
                total += (left.T @ right).astype(np.int64).astype(object) << (LIMB_BITS * (i + j))
    return total


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's sums. A leading column of ones adds the number of rows and the sums of the columns."""
    total = None
    for batch in batches:
        if len(batch):
            x = _matrix(batch["x"])
            found = _products(np.hstack([np.ones((len(x), 1), np.int64), x]))
            total = found if total is None else total + found
    if total is not None:
        i, j = np.triu_indices(len(total))
        sums = pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), sums], ["i", "j", "total"])


def scatter(vectors: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """The number of vectors, the sums of their dimensions, and n² times their covariance, all exact."""
    sums = vectors.select("x").mapInArrow(_sum_products, "i int, j int, total decimal(38,0)")
    found = {(r.i, r.j): int(r.total) for r in sums.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}
    size = max((j for _, j in found), default=0)
    n, s = found.get((0, 0), 0), [found[0, j + 1] for j in range(size)]
    matrix = np.zeros((size, size), object)
    for (i, j), total in found.items():
        if i:
            matrix[i - 1, j - 1] = matrix[j - 1, i - 1] = n * total - s[i - 1] * s[j - 1]
    return n, s, matrix


# Characteristic polynomial ------------------------------------------------------------------------
def primes_for(bits: int) -> list[int]:
    """The largest primes below the bound whose product has more than so many bits."""
    small = [p for p in range(2, math.isqrt(PRIMES_BELOW) + 1) if all(p % q for q in range(2, math.isqrt(p) + 1))]
    found, top = [], PRIMES_BELOW
    while sum(map(math.log2, found)) <= bits + 1:
        low = top - (1 << 14)
        prime = np.ones(top - low, bool)
        for p in small:
            prime[-low % p :: p] = False
        found.extend((np.flatnonzero(prime)[::-1] + low).tolist())
        top = low
    return found[: next(k for k in range(1, len(found) + 1) if sum(map(math.log2, found[:k])) > bits + 1)]


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(xI - matrix) modulo a prime, that of the highest power first."""
    h, size = np.asarray(matrix % p, np.int64), len(matrix)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + below[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - np.outer(factors, h[k])) % p
        h[:, k] = (h[:, k] + h[:, k + 1 :] @ factors) % p
    # Polynomials of the leading parts of h, the lowest power first.
    parts = np.zeros((size + 1, size + 1), np.int64)
    parts[0, 0] = 1
    for k in range(1, size + 1):
        weights, product = np.zeros(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            weights[i] = h[i, k - 1] * product % p
            product = product * int(h[i, i - 1]) % p if i else 0
        parts[k] = (np.roll(parts[k - 1], 1) - weights @ parts[:k]) % p
    return parts[size, ::-1]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(xI - matrix), that of the highest power first, for a scatter matrix."""
    size = len(matrix)
    # No root is negative, so no coefficient exceeds those of a matrix with equal roots of the same sum.
    primes = primes_for(size * (int(matrix.trace()) // size + 2).bit_length())

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [polynomial_modulo(matrix, p).tolist() for p in batch["prime"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["prime"], pa.array(rows, pa.list_(pa.int64()))], ["prime", "remainders"])

    rows = spark.createDataFrame([(p,) for p in primes], "prime long").mapInArrow(reduce, "prime long, remainders array<long>").collect()
    product, coefficients = math.prod(primes), [0] * (size + 1)
    for prime, remainders in rows:
        others = product // prime
        unit = others * pow(others, -1, prime)
        coefficients = [c + unit * r for c, r in zip(coefficients, remainders, strict=True)]
    return [(c + product // 2) % product - product // 2 for c in coefficients]


# Roots and components ---------------------------------------------------------------------------
def roots_above(polynomial: list[int], bound: int) -> int:
    """How many roots of a polynomial with real roots only exceed ``bound``: the sign changes after a shift by it."""
    shifted = list(polynomial)
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += bound * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value(polynomial: list[int], x: int) -> int:
    value = 0
    for c in polynomial:
        value = value * x + c
    return value


def largest_roots(polynomial: list[int], k: int) -> list[tuple[int, int]]:
    """The ``k`` largest positive roots, repeated ones repeatedly, each as (integer, bits to shift it right)."""
    total = -polynomial[1] if len(polynomial) > 1 else 0
    if total <= 0:
        return []
    bits = max(0, ROOT_BITS - total.bit_length())
    fine = [c << (bits * i) for i, c in enumerate(polynomial)]  # its roots are 2**bits times as large
    positive = max(i for i, c in enumerate(polynomial) if c)  # roots of 0 leave the last coefficients 0
    roots = []
    for number in range(1, min(k, positive) + 1):
        low, high = 0, total << bits
        above_low, above_high = positive, 0
        while high - low > 1 and above_low - above_high > 1:  # the root is above low, but not above high
            middle = (low + high) // 2
            above = roots_above(fine, middle)
            low, above_low, high, above_high = (middle, above, high, above_high) if above >= number else (low, above_low, middle, above)
        while high - low > 1:  # one root is left; a value's sign tells if an odd number of roots lies above
            middle = (low + high) // 2
            value = _value(fine, middle)
            low, high = (middle, high) if value and (value < 0) == (above_low % 2 == 1) else (low, middle)
        roots.append((high, bits))
    return roots


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gaussian elimination with pivots; a pivot of 0 counts as very small, as the matrix is nearly singular."""
    a, size = np.hstack([matrix, right[:, None]]), len(matrix)
    tiny = max(abs(v) for v in matrix.flat).scaleb(-DIGITS) or Decimal(1)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or tiny
        a[k + 1 :, k:] -= np.outer(a[k + 1 :, k] / a[k, k], a[k, k:])
    x = np.zeros(size, object)
    for k in range(size - 1, -1, -1):
        x[k] = (a[k, size] - a[k, k + 1 : size] @ x[k + 1 :]) / a[k, k]
    return x


def null_vectors(matrix: np.ndarray, roots: list[tuple[int, int]]) -> np.ndarray:
    """A unit vector per root that the matrix stretches by it; all are at right angles, also those of repeated roots."""
    size, found = len(matrix), []
    with localcontext(prec=DIGITS):
        exact = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
        for root, bits in roots:
            shifted = exact - np.diag([Decimal(root) / (1 << bits)] * size)
            vector = np.array([Decimal(i * 7919 % 101 + 1) for i in range(1, size + 1)], object)
            for _ in range(3):
                for other in found:
                    vector = vector - other * (vector @ other)
                vector = _solve(shifted, vector)
                vector = vector / (vector @ vector).sqrt()
            for other in found:
                vector = vector - other * (vector @ other)
            found.append(vector / (vector @ vector).sqrt())
    return np.array(found, float).reshape(len(roots), size)


# Model --------------------------------------------------------------------------------------------
@dataclass(frozen=True)
class Whitening:
    """Components by falling variance; ``variances`` are those of the integer vectors."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: list[float]
    explained: list[float]


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The first components of all vectors of :func:`integer_vectors`; fewer if the others have no variance."""
    ship_package(vectors.sparkSession)
    n, sums, matrix = scatter(vectors)
    if not len(matrix) or not matrix.trace():
        return Whitening(n, sums, np.zeros((0, len(sums))), [], [])
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, matrix), components)
    total = int(matrix.trace())
    return Whitening(
        n, sums, null_vectors(matrix, roots), [root / (n * n << bits) for root, bits in roots], [root / (total << bits) for root, bits in roots])


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``, their places along the components in standard deviations, and ``deviation``.

    ``deviation`` is n² times the squared distance to the mean, exact, or null if it exceeds 64 bits.
    """
    ship_package(vectors.sparkSession)
    stretch = model.components.T / np.sqrt(np.array(model.variances))
    kept = [name for name in vectors.columns if name not in ("x", "whitened", "deviation")]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch["x"])
            largest = model.n * max(1, int(np.abs(x).max(initial=0))) + max(map(abs, model.sums), default=0)
            centred = x * model.n - np.array(model.sums, np.int64) if largest < 1 << 62 else x.astype(object) * model.n - np.array(model.sums, object)
            reach = int(np.abs(centred).max(initial=0))
            exact = centred if reach * reach * max(1, x.shape[1]) < 1 << 63 else centred.astype(object)
            deviation = [int(v) if v < 1 << 63 else None for v in (exact * exact).sum(axis=1)]
            places = (centred / model.n).astype(float) @ stretch
            columns = [*(batch[name] for name in kept), pa.array(places.tolist(), pa.list_(pa.float64())), pa.array(deviation, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "whitened", "deviation"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.select(*kept).schema]
    return vectors.mapInArrow(project, ", ".join([*fields, "whitened array<double>", "deviation long"]))


def identity_error(whitened: DataFrame) -> float | None:
    """How far the covariance of the whitened vectors is from the identity matrix, at most."""
    size = whitened.select(F.size("whitened").alias("size")).first()
    if size is None or not size[0]:
        return None
    pairs = [(i, j) for i in range(size[0]) for j in range(i, size[0])]
    row = whitened.agg(*[F.covar_pop(F.get("whitened", i), F.get("whitened", j)) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(row, pairs, strict=True))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per complete vector of the ``embeddings`` table and component, by falling variance."""
    vectors = integer_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding")).select("vec_id", "x")
    model = fit(vectors)
    whitened = whiten(vectors, model)
    error, shares = identity_error(whitened), F.lit(model.explained).cast("array<double>")
    numbers = F.sequence(F.lit(1), F.lit(min(COMPONENTS, len(model.sums)))) if model.sums else F.array().cast("array<int>")
    return whitened.select("*", F.explode(numbers).alias("component")).select(
        "vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation",
        F.get("whitened", F.col("component") - 1).alias("whitened"),
        F.coalesce(F.get(shares, F.col("component") - 1), F.lit(0.0)).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
