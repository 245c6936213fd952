"""Embedding whitening with exact spectra.

Vectors are rounded to whole numbers, so their scatter matrix is exact.  Its
characteristic polynomial is computed without rounding: the matrix is reduced
to Hessenberg form modulo many primes, each in a Spark task, and the results
are combined by the Chinese remainder theorem.  All roots are real, so the sign
changes of the shifted polynomial count the roots above any number exactly;
halving intervals isolates each root to ``DIGITS`` digits, also where roots lie
close together or coincide.  Inverse iteration at those digits gives the
eigenvectors.

What reaches the driver depends on the number of dimensions only.  Meant for up
to a few hundred dimensions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.tables import corpus_table, written

SCALE = 64
COMPONENTS = 16
DIGITS = 60
LIMB = 1 << 62


def whole_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the scaled entries rounded down.

    Vectors that are null, or hold null or non-finite entries, are left out;
    so are vectors with fewer entries than the longest.  Entries beyond 64
    bits take the nearest number that fits."""
    long = lambda c: F.floor(c.cast("double") * SCALE)
    good = F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c.cast("double")) == float("inf")))
    found = rows.where(good).select(F.col("vec_id").cast("long"), F.transform("embedding", long).alias("x"))
    most = found.agg(F.max(F.size("x"))).first()[0] or 0
    return found.where(F.size("x") == most)


def as_matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def products(x: np.ndarray) -> np.ndarray:
    """The exact ``x.T @ x``: in floating point while sums stay below 2^53."""
    most = int(np.abs(x.astype(float)).max(initial=1)) + 1
    if len(x) * most * most < 1 << 53:
        return (x.astype(float).T @ x.astype(float)).astype(np.int64).astype(object)
    return x.T.astype(object) @ x.astype(object)


def exact_sums(fit: DataFrame, dimensions: int) -> tuple[int, list[int], list[list[int]]]:
    """The number of vectors, their sum and the sum of their outer products.

    Each task adds up its own vectors; sums travel in two parts, so that they
    have no largest value."""
    upper = np.triu_indices(dimensions + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions + 1), dtype=object)
        for batch in batches:
            if batch.num_rows:
                x = as_matrix(batch["x"])
                total = total + products(np.hstack([np.ones((len(x), 1), dtype=np.int64), x]))
        values = total[upper].tolist()
        yield pa.RecordBatch.from_pydict({"place": pa.array(range(len(values)), pa.int32()),
                                          "high": list(map(str, (v // LIMB for v in values))), "low": [v % LIMB for v in values]})

    parts = fit.select("x").mapInArrow(add, "place int, high string, low long").groupBy("place").agg(
        F.sum(F.col("high").cast("decimal(38,0)")).alias("high"), F.sum(F.col("low").cast("decimal(38,0)")).alias("low"))
    both = np.zeros((dimensions + 1, dimensions + 1), dtype=object)
    for r in parts.collect():
        i, j = upper[0][r.place], upper[1][r.place]
        both[i, j] = both[j, i] = int(r.high) * LIMB + int(r.low)
    return both[0, 0], both[0, 1:].tolist(), both[1:, 1:].tolist()


def primes_below(top: int) -> Iterator[int]:
    """Primes in falling order, by a sieve over one stretch at a time."""
    small = np.ones(math.isqrt(top) + 1, dtype=bool)
    small[:2] = False
    for p in range(2, math.isqrt(len(small)) + 1):
        if small[p]:
            small[p * p::p] = False
    small, width = np.flatnonzero(small), 1 << 16
    for low in range(top - width, width, -width):
        free = np.ones(width, dtype=bool)
        for p in small.tolist():
            free[-low % p::p] = False
        yield from (low + np.flatnonzero(free)[::-1]).tolist()


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo ``p`` < 2^31, lowest first."""
    h, d = matrix % p, len(matrix)
    for k in range(1, d - 1):
        pivots = np.flatnonzero(h[k:, k - 1])
        if not len(pivots):
            continue
        at = k + pivots[0]
        h[[k, at]] = h[[at, k]]
        h[:, [k, at]] = h[:, [at, k]]
        times = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - times[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * times % p).sum(axis=1)) % p
    found = np.zeros((d + 1, d + 1), dtype=np.int64)  # row k belongs to the leading k x k part
    found[0, 0] = 1
    for k in range(d):
        chain, weights = 1, np.empty(k + 1, dtype=np.int64)
        for i in range(k, -1, -1):
            weights[i] = h[i, k] * chain % p
            chain = chain * int(h[i, i - 1]) % p if i else 0
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - (weights[:, None] * found[:k + 1] % p).sum(axis=0)) % p
    return found[d]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Coefficients of det(x - matrix), lowest first, for a whole-numbered
    symmetric matrix without negative eigenvalues."""
    d = len(matrix)
    # No coefficient exceeds that of (x + m)^d, m the mean eigenvalue.
    bits = d * (sum(matrix[i][i] for i in range(d)) // max(d, 1) + 2).bit_length() + 1
    primes = list(islice(primes_below(1 << 31), bits // 30 + 1))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = np.array(matrix, dtype=object)
        for batch in batches:
            ps = batch["prime"].to_pylist()
            rows = [polynomial_modulo((whole % p).astype(np.int64), p).tolist() for p in ps]
            yield pa.RecordBatch.from_pydict({"prime": ps, "coefficients": pa.array(rows, pa.list_(pa.int64()))})

    tasks = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(min(len(primes), 64), "prime")
    modulus, out = 1, [0] * (d + 1)
    for r in tasks.mapInArrow(reduce, "prime long, coefficients array<long>").collect():
        inverse = pow(modulus, -1, r.prime)
        out = [c + modulus * ((v - c) * inverse % r.prime) for c, v in zip(out, r.coefficients)]
        modulus *= r.prime
    return [c - modulus if 2 * c > modulus else c for c in out]


def roots_above(polynomial: list[int], numerator: int, shift: int) -> int:
    """How many roots, repeated ones counted as often, exceed
    ``numerator / 2 ** shift``.  Exact where all roots are real."""
    d = len(polynomial) - 1
    c = [v << shift * (d - k) for k, v in enumerate(polynomial)]  # roots times 2 ** shift
    for k in range(d):
        for j in range(d - 1, k - 1, -1):
            c[j] += numerator * c[j + 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[Decimal]:
    """The ``count`` largest positive roots in falling order, to ``DIGITS``
    digits of the largest; repeated roots stand as often as they count."""
    d = len(polynomial) - 1
    count = min(count, roots_above(polynomial, 0, 0))
    if not count:
        return []
    top = (-polynomial[d - 1]).bit_length()  # the roots sum to less than 2 ** top
    shift = max(0, DIGITS * 10 // 3 - top)
    roots: list[int] = []
    spans = [(0, 1 << top + shift, count, 0)]  # (low, high], roots above low and above high, up to count
    scaled = [v << shift * (d - k) for k, v in enumerate(polynomial)]

    while spans:
        low, high, above_low, above_high = spans.pop()
        if above_low == above_high:
            continue
        if above_low == above_high + 1 and roots_above(polynomial, low, shift) == above_low:
            while high - low > 1:  # one root: the sign tells the side
                middle, value = (low + high) // 2, 0
                for c in reversed(scaled):
                    value = value * middle + c
                low, high = (middle, high) if value and (value > 0) == bool(above_high % 2) else (low, middle)
        if high - low == 1:
            roots += [high] * (above_low - above_high)
            continue
        middle = (low + high) // 2
        above = min(count, roots_above(polynomial, middle, shift))
        spans += [(low, middle, above_low, above), (middle, high, above, above_high)]
    with localcontext(prec=2 * DIGITS):
        return [Decimal(n) / (1 << shift) for n in sorted(roots, reverse=True)]


def eigenvectors(matrix: list[list[int]], roots: list[Decimal]) -> np.ndarray:
    """Unit eigenvectors as columns, by inverse iteration at ``DIGITS`` digits
    and more.  Vectors of one root are made orthogonal to each other.  The
    largest entry of each is positive."""
    rng, d, found = np.random.default_rng(0), len(matrix), []
    with localcontext(prec=2 * DIGITS):
        whole = np.array([[Decimal(v) for v in row] for row in matrix], dtype=object).reshape(d, d)
        tiny = roots[0].scaleb(-2 * DIGITS) if roots else Decimal(0)
        for n, root in enumerate(roots):
            a, order, steps = whole - root * np.eye(d, dtype=object), np.arange(d), []
            for k in range(d):
                at = k + int(np.argmax(np.abs(a[k:, k])))
                a[[k, at]], order[[k, at]] = a[[at, k]], order[[at, k]]
                a[k, k] = a[k, k] or tiny
                a[k + 1:, k] = a[k + 1:, k] / a[k, k]
                a[k + 1:, k + 1:] = a[k + 1:, k + 1:] - np.outer(a[k + 1:, k], a[k, k + 1:])
            vector = np.array([Decimal(v) for v in rng.integers(1, 1000, d).tolist()], dtype=object)
            same = [v for v, r in zip(found, roots) if r == root]
            for _ in range(3):
                y = vector[order]
                for k in range(d):
                    y[k + 1:] = y[k + 1:] - a[k + 1:, k] * y[k]
                for k in range(d - 1, -1, -1):
                    y[k] = (y[k] - (a[k, k + 1:] @ y[k + 1:] if k + 1 < d else 0)) / a[k, k]
                for other in same:
                    y = y - (other @ y) * other
                vector = y / (y @ y).sqrt()
            found.append(vector if vector[np.argmax(np.abs(vector))] > 0 else -vector)
    return np.array(found, dtype=object).astype(float).reshape(len(found), d).T


def whitened(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector's place along the main axes of the distinct vectors, scaled
    to unit variance: one row per vector and component, the axis of the largest
    variance first.

    ``n`` is the number of distinct vectors, ``deviation`` the squared distance
    from their mean times n * n (null beyond 64 bits), ``explained`` the axis's
    share of the variance and ``identity_error`` the largest difference between
    the whitened vectors' covariance and the identity.  Repeated vectors count
    once when the axes are fitted but all get rows.  Axes without variance have
    no component, so a table without two distinct vectors gives no rows."""
    spark, kinds = rows.sparkSession, "vec_id long, component int, n long, deviation long, whitened double, explained double"
    vectors = written(whole_vectors(rows), "whitening_vectors")
    d = vectors.agg(F.max(F.size("x"))).first()[0] or 0
    fit = written(vectors.select("x").distinct(), "whitening_fit")
    n, total, outer = exact_sums(fit, d)
    scatter = [[n * outer[i][j] - total[i] * total[j] for j in range(d)] for i in range(d)]  # n * n times the covariance
    divisor = math.gcd(*[v for row in scatter for v in row])
    if not divisor:
        return spark.createDataFrame([], kinds + ", identity_error double")
    matrix = [[v // divisor for v in row] for row in scatter]
    roots = largest_roots(characteristic_polynomial(spark, matrix), components)
    k, trace = len(roots), sum(matrix[i][i] for i in range(d))
    with localcontext(prec=2 * DIGITS):
        deviations = np.array([float((r * divisor).sqrt() / n) for r in roots])
        explained = np.array([float(r / trace) for r in roots])
    basis = eigenvectors(matrix, roots) / deviations

    def place(x: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """n times each vector's difference from the mean, and its whitened form."""
        moved = n * as_matrix(x).astype(object) - np.array(total, dtype=object)
        return moved, (moved / n).astype(float) @ basis

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(first, 1000) for first in range(0, batch.num_rows, 1000)):
                moved, white = place(part["x"])
                far = pa.array([v if v < 1 << 63 else None for v in (moved * moved).sum(axis=1).tolist()], pa.int64())
                row = pa.array(np.repeat(np.arange(len(white)), k))
                yield pa.RecordBatch.from_arrays(
                    [part["vec_id"].take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(white))),
                     pa.array(np.full(len(row), n)), far.take(row), pa.array(white.ravel()), pa.array(np.tile(explained, len(white)))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained"])

    def covariance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, k))
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                white = place(batch["x"].slice(first, 1000))[1]
                sums += white.T @ white
        yield pa.RecordBatch.from_pydict({"i": np.repeat(np.arange(k), k), "j": np.tile(np.arange(k), k), "part": sums.ravel() / n})

    entries = fit.mapInArrow(covariance, "i long, j long, part double").groupBy("i", "j").agg(F.sum("part").alias("value"))
    error = entries.agg(F.max(F.abs(F.col("value") - (F.col("i") == F.col("j")).cast("double")))).first()[0]
    return vectors.mapInArrow(whiten, kinds).withColumn("identity_error", F.lit(error))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings along the 16 main axes of the distinct ones."""
    return whitened(corpus_table(spark, base_dir, "embeddings"))
