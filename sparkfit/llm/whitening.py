"""Whitening of embeddings from the exact characteristic polynomial of their scatter.

Entries are put on an integer grid, so the scatter matrix of all vectors is a matrix of
integers that no order of summation can change.  Spark sums it and reduces it to
Hessenberg form modulo one prime per row of a table of primes; Chinese remaindering gives
the integer polynomial.  Its real roots are isolated by counting sign changes, and inverse
iteration near each root gives the component.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from fractions import Fraction
from math import comb, isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRID = 1024  # steps of the integer grid in one unit
MAX_ENTRY = float(1 << 40)  # larger entries count as damaged
LIMB = 20  # bits of one factor in exact float products
PRIME_BITS = 31
ROOT_BITS = 160  # roots closer than this share of the largest count as equal
WORK_BITS = 384


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project every vector on the leading components, each scaled to unit variance.

    Returns one row for each vector and component: ``id_col``, component (from 1, by
    falling variance), n (vectors in the fit), deviation (the vector's squared distance
    from the mean times n squared, in grid steps, exact; null from 10 ** 38), whitened, explained (share of
    the total variance) and identity_error (largest difference between the covariance of
    the whitened values and the identity).

    Left out: null vectors, vectors with a null, non-finite or huge entry (2 ** 40 or
    more), and those that lack the commonest length (of equally common ones the longest).
    Components without variance can't be scaled and have no rows, so copies of a single
    vector and an empty table give none.  Repeated rows and null ids each keep their rows;
    other columns are ignored.
    """
    item = F.col(vector_col)
    sound = F.forall(item, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < MAX_ENTRY))
    rows = vectors.where(sound).select(F.col(id_col).alias("id"), item.cast("array<double>").alias("vector"))
    lengths = rows.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).limit(1).collect()
    empty = vectors.sparkSession.createDataFrame([], _result_type(vectors.schema[id_col].dataType, id_col))
    if not lengths or not lengths[0].d:
        return empty
    d, n = lengths[0].d, lengths[0]["count"]
    rows = rows.where(F.size("vector") == d)

    sums, products = _grid_sums(rows, d)
    scatter = [[n * products[i][j] - sums[i] * sums[j] for j in range(d)] for i in range(d)]
    found = principal_components(vectors.sparkSession, scatter, components)
    if not found:
        return empty
    trace = sum(scatter[i][i] for i in range(d))
    variances = [float(root) / n**2 for root, _ in found]
    axes = np.array([axis for _, axis in found]) / np.sqrt(variances)[:, None]

    projected = rows.mapInArrow(
        _projector(sums, n, axes), T.StructType([T.StructField("id", vectors.schema[id_col].dataType), *_PROJECTED])
    )
    k = len(found)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    covariance = projected.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    error = max(abs(value - (i == j)) for value, (i, j) in zip(covariance, pairs))
    explained = F.array(*[F.lit(float(root / trace)) for root, _ in found])
    return projected.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("id").alias(id_col),
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


_PROJECTED = [T.StructField("deviation", T.DecimalType(38, 0)), T.StructField("whitened", T.ArrayType(T.DoubleType()))]


def _result_type(id_type: T.DataType, id_col: str) -> T.StructType:
    kinds = {"component": T.IntegerType(), "n": T.LongType(), "deviation": T.DecimalType(38, 0)}
    kinds |= dict.fromkeys(["whitened", "explained", "identity_error"], T.DoubleType())
    return T.StructType([T.StructField(id_col, id_type), *[T.StructField(name, kind) for name, kind in kinds.items()]])


def _grids(batches: Iterator[pa.RecordBatch], d: int, rows: int = 4096) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of at most ``rows`` vectors with their entries as grid steps."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            values = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
            yield part, np.floor(values * GRID).astype(np.int64)


def _limbs(grid: np.ndarray) -> list[np.ndarray]:
    """Floats below 2 ** LIMB whose sum, each shifted by LIMB bits more, is ``grid``."""
    parts = []
    while True:
        if np.abs(grid).max(initial=0) < 1 << LIMB:
            return [*parts, grid.astype(np.float64)]
        parts.append((grid & ((1 << LIMB) - 1)).astype(np.float64))
        grid = grid >> LIMB


def _grid_sums(rows: DataFrame, d: int) -> tuple[list[int], list[list[int]]]:
    """Exact sums of the grid vectors and of their products.

    Each task adds a column of ones and multiplies limbs in floats, which is exact for
    4,096 rows at a time.  Sums travel as 31-bit digits, so their totals fit in a long.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits: dict[int, np.ndarray] = {}
        for _, grid in _grids(batches, d):
            parts = _limbs(np.column_stack([np.ones(len(grid), np.int64), grid]))
            for (i, left), (j, right) in itertools.product(enumerate(parts), repeat=2):
                product = (left.T @ right).astype(np.int64)
                held = digits.setdefault(LIMB * (i + j), np.zeros((d + 1, d + 1), np.int64))
                held += product & 0x7FFFFFFF
                upper = digits.setdefault(LIMB * (i + j) + 31, np.zeros((d + 1, d + 1), np.int64))
                upper += product >> 31
        cells = np.arange((d + 1) ** 2)
        for shift, held in digits.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells), pa.array(np.full(len(cells), shift)), pa.array(held.ravel())], ["cell", "shift", "total"]
            )

    totals = [[0] * (d + 1) for _ in range(d + 1)]
    summed = rows.select("vector").mapInArrow(add, "cell long, shift long, total long")
    # At most ten digits for each cell of the matrix, however many vectors there are.
    for cell, shift, total in summed.groupBy("cell", "shift").agg(F.sum("total")).collect():
        totals[cell // (d + 1)][cell % (d + 1)] += total << shift
    return totals[0][1:], [row[1:] for row in totals[1:]]


def _projector(sums: list[int], n: int, axes: np.ndarray):
    """A function for mapInArrow giving each vector's exact deviation and its projections."""
    low_bits = 15
    high = np.array([s >> low_bits for s in sums], dtype=object)
    low = np.array([s & ((1 << low_bits) - 1) for s in sums], dtype=np.int64)
    square = sum(s * s for s in sums)
    mean = np.array([float(Fraction(s, n)) for s in sums])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = max(map(abs, high), default=0) < 1 << 40
        for part, grid in _grids(batches, len(sums)):
            fits = small and np.abs(grid).max(initial=0) < 1 << 15
            wide = grid if fits else grid.astype(object)
            upper = wide @ (high.astype(np.int64) if fits else high)
            dots = [(int(a) << low_bits) + int(b) for a, b in zip(upper, wide @ low)]
            own = map(int, (wide * wide).sum(axis=1))
            deviations = [n * n * a - 2 * n * b + square for a, b in zip(own, dots)]
            whitened = (grid - mean) @ axes.T
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array([v if v < 10**38 else None for v in deviations], pa.decimal128(38, 0)),
                    pa.ListArray.from_arrays(np.arange(len(grid) + 1, dtype=np.int32) * len(axes), pa.array(whitened.ravel())),
                ],
                ["id", "deviation", "whitened"],
            )

    return project


def principal_components(spark, matrix: list[list[int]], count: int) -> list[tuple[Fraction, np.ndarray]]:
    """The largest positive eigenvalues of a symmetric integer matrix with unit eigenvectors.

    The matrix must have no negative eigenvalue.  Each root is worked on by its own task.
    """
    groups = real_roots(characteristic_polynomial(spark, matrix), count)
    if not groups:
        return []
    jobs = spark.createDataFrame([(i, str(r.numerator), str(r.denominator), m) for i, (r, m) in enumerate(groups)], "at int, p string, q string, m int")

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            for axis in null_vectors(matrix, Fraction(int(row["p"]), int(row["q"])), row["m"]):
                yield pa.RecordBatch.from_pylist([{"at": row["at"], "axis": axis}], pa.schema({"at": pa.int32(), "axis": pa.list_(pa.float64())}))

    # One vector for each component that was asked for.
    solved = jobs.repartition(len(groups), "at").mapInArrow(solve, "at int, axis array<double>").collect()
    return [(groups[r.at][0], np.array(r.axis)) for r in sorted(solved, key=lambda r: r.at)][:count]


def _primes(count: int) -> list[int]:
    """The largest primes below 2 ** PRIME_BITS, by a sieve over their small factors."""
    root = isqrt(1 << PRIME_BITS) + 1
    small = np.ones(root, bool)
    small[:2] = False
    for p in range(2, isqrt(root) + 1):
        if small[p]:
            small[p * p :: p] = False
    found: list[int] = []
    stop = 1 << PRIME_BITS
    while len(found) < count:
        start = stop - (1 << 16)
        block = np.ones(1 << 16, bool)
        for p in np.flatnonzero(small).tolist():
            block[-start % p :: p] = False
        found += (start + np.flatnonzero(block)[::-1]).tolist()
        stop = start
    return found[:count]


def characteristic_polynomial(spark, matrix: list[list[int]]) -> list[int]:
    """Integer coefficients of det(xI - matrix), from the constant term up.

    Every prime is a row of a table, so the reductions spread over the cluster.  There are
    enough primes for any coefficient that a matrix with this trace and no negative
    eigenvalue can have.
    """
    d = len(matrix)
    trace = sum(matrix[i][i] for i in range(d))
    largest = max(comb(d, k) * (trace // max(k, 1) + 1) ** k for k in range(d + 1))
    primes = _primes(2 + largest.bit_length() // (PRIME_BITS - 1) + 1)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch.column("p").to_pylist():
                residues = polynomial_modulo(np.array([[c % p for c in row] for row in matrix], np.int64), p)
                yield pa.RecordBatch.from_pylist([{"p": p, "residues": residues}], pa.schema({"p": pa.int64(), "residues": pa.list_(pa.int64())}))

    table = spark.createDataFrame([(p,) for p in primes], "p long").repartition(min(len(primes), spark.sparkContext.defaultParallelism))
    # One residue for each coefficient and prime: their size depends on the matrix alone.
    residues = {r.p: r.residues for r in table.mapInArrow(reduce, "p long, residues array<long>").collect()}
    modulus = prod(primes)
    lifts = {p: (modulus // p) * pow(modulus // p, -1, p) for p in primes}
    coefficients = [sum(lifts[p] * residues[p][k] for p in primes) % modulus for k in range(d + 1)]
    return [c - modulus if c > modulus // 2 else c for c in coefficients]


def polynomial_modulo(a: np.ndarray, p: int) -> list[int]:
    """Characteristic polynomial modulo a prime below 2 ** 31, by reduction to Hessenberg form."""
    a, d = a % p, len(a)
    for k in range(1, d - 1):
        below = np.flatnonzero(a[k:, k - 1])
        if not len(below):
            continue
        pivot = k + below[0]
        if pivot != k:
            a[[k, pivot]] = a[[pivot, k]]
            a[:, [k, pivot]] = a[:, [pivot, k]]
        factors = a[k + 1 :, k - 1] * pow(int(a[k, k - 1]), -1, p) % p
        a[k + 1 :] = (a[k + 1 :] - factors[:, None] * a[k] % p) % p
        a[:, k] = (a[:, k] + (a[:, k + 1 :] * factors % p).sum(axis=1)) % p
    found = [np.array([1], np.int64)]  # polynomials of the leading blocks, constant term first
    for m in range(d):
        new = np.zeros(m + 2, np.int64)
        new[1:] = found[m]
        new[:-1] -= int(a[m, m]) * found[m] % p
        chain = 1
        for i in range(m - 1, -1, -1):
            chain = chain * int(a[i + 1, i]) % p
            new[: i + 1] -= int(a[i, m]) * chain % p * found[i] % p
        found.append(new % p)
    return found[d].tolist()


def _above(polynomial: list[int], numerator: int, bits: int) -> int:
    """How many roots exceed numerator / 2 ** bits, repeated ones included.

    If all roots are real, the sign changes of the shifted polynomial count them exactly.
    """
    d = len(polynomial) - 1
    shifted = [c << bits * (d - k) for k, c in enumerate(polynomial)]
    for i in range(d):
        for k in range(d - 1, i - 1, -1):
            shifted[k] += numerator * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def real_roots(polynomial: list[int], count: int) -> list[tuple[Fraction, int]]:
    """The largest positive roots, falling, with how often each occurs; all roots must be real.

    Together they cover ``count`` roots, or all positive ones if there are fewer.  The
    interval of a root is halved until it is a 2 ** -ROOT_BITS part of the largest root.
    """
    size = max(1, -polynomial[-2] if len(polynomial) > 1 else 1).bit_length()  # the sum of all roots bounds each
    bits = max(0, ROOT_BITS - size + 8)
    top = 1 << size + bits
    open_, found, covered = [(0, top, _above(polynomial, 0, 0), 0)], [], 0
    while open_ and covered < count:
        low, high, above_low, above_high = open_.pop()  # the highest interval
        inside = above_low - above_high
        if not inside:
            continue
        if inside == 1:
            low, high = _narrow(polynomial, low, high, bits)
        if high - low == 1 or inside == 1:
            found.append((Fraction(low + high, 2 << bits), inside))
            covered += inside
            continue
        middle = (low + high) // 2
        above = _above(polynomial, middle, bits)
        open_ += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def _narrow(polynomial: list[int], low: int, high: int, bits: int) -> tuple[int, int]:
    """Halve an interval (low, high] that holds one single root until it has length 1."""
    d = len(polynomial) - 1
    scaled = [c << bits * (d - k) for k, c in enumerate(polynomial)]

    def sign(x: int) -> int:
        value = 0
        for c in reversed(scaled):
            value = value * x + c
        return (value > 0) - (value < 0)

    upper = sign(high)
    if not upper:
        return high, high
    while high - low > 1:
        middle = (low + high) // 2
        at = sign(middle)
        if not at:
            return middle, middle
        low, high = (low, middle) if at == upper else (middle, high)
    return low, high


def null_vectors(matrix: list[list[int]], root: Fraction, count: int) -> list[list[float]]:
    """``count`` orthogonal unit vectors that the matrix stretches by ``root``.

    Inverse iteration in fixed-point integers, so that close roots stay apart.  The
    matrix less the root is factored once; three solves leave only its null space.
    """
    d = len(matrix)
    scale = max(1, max(abs(c) for row in matrix for c in row))
    one = 1 << WORK_BITS
    a = np.array([[(c * one) // scale for c in row] for row in matrix], dtype=object)
    for i in range(d):
        a[i, i] -= root.numerator * one // (root.denominator * scale)
    order = list(range(d))
    for k in range(d):
        pivot = max(range(k, d), key=lambda i: abs(a[i, k]))
        if pivot != k:
            a[[k, pivot]] = a[[pivot, k]]
            order[k], order[pivot] = order[pivot], order[k]
        if not a[k, k]:
            a[k, k] = 1  # the smallest step stands for an exact zero
        if k + 1 < d:
            a[k + 1 :, k] = (a[k + 1 :, k] << WORK_BITS) // a[k, k]
            a[k + 1 :, k + 1 :] -= (a[k + 1 :, k, None] * a[None, k, k + 1 :]) >> WORK_BITS

    def solve(b: np.ndarray) -> np.ndarray:
        x = b[order].copy()
        for k in range(d):
            x[k + 1 :] -= (a[k + 1 :, k] * x[k]) >> WORK_BITS
        for k in range(d - 1, -1, -1):
            x[k] = (x[k] << WORK_BITS) // a[k, k]
            x[:k] -= (a[:k, k] * x[k]) >> WORK_BITS
        return x

    def unit(x: np.ndarray) -> np.ndarray:
        return (x << WORK_BITS) // max(1, isqrt(int((x * x).sum())))

    found: list[np.ndarray] = []
    for which in range(count):
        x = unit(np.array([one // (1 + (i * (2 * which + 3) + which) % 97) for i in range(d)], dtype=object))
        for _ in range(3):
            x = unit(solve(x))
            for _ in range(2):  # twice, for full precision
                for other in found:
                    x = x - ((int((x * other).sum()) >> WORK_BITS) * other >> WORK_BITS)
                x = unit(x)
        found.append(x)
    return [[float(Fraction(int(c), one)) for c in x] for x in found]
