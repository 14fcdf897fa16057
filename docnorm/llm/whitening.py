"""Whiten embeddings with eigenvalues taken from the exact characteristic polynomial.

Entries are rounded to whole 64ths, so the vectors' scatter matrix consists of whole numbers
and Spark adds it up without any rounding.  Its characteristic polynomial is worked out
modulo many primes, in Spark tasks, by reduction to Hessenberg form, and put together by
Chinese remaindering.  All roots of that polynomial are real, so counting sign changes
isolates them exactly and halving the intervals gives them to any precision.  Each principal
component is then the null space of the scatter matrix less its eigenvalue, found by inverse
iteration.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docnorm.llm.corpus import stored, table

#: Entries beyond this are taken as this.
LARGEST = 1 << 62
#: Digits of exact sums on their way through Spark.
DIGIT = 40
#: Binary places to which roots are found.
PLACES = 64


def _whole(batch: pa.RecordBatch) -> np.ndarray:
    """The batch's vectors as whole 64ths, a row each; what is added to every entry has no effect on anything below."""
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(64 * values), -LARGEST, LARGEST).astype(np.int64).reshape(batch.num_rows, -1)


def _exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` without rounding."""
    most = int(np.abs(x).max(initial=0))
    if most * most * len(x) < 1 << 53:
        return (x.T.astype(np.float64) @ x.astype(np.float64)).astype(np.int64).astype(object)
    if most < 1 << 20:
        return sum(_exact_products(part) for part in np.array_split(x, 2))
    low = x & 0xFFFFF
    high = x >> 20  # x = high * 2**20 + low
    both = _exact_products(np.hstack([high, low]))
    d = x.shape[1]
    hh, hl, ll = both[:d, :d], both[:d, d:], both[d:, d:]
    return (hh << 40) + ((hl + hl.T) << 20) + ll


def _sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts, sums and products of the vectors, cut into digits that Spark can add up as longs."""
    total = 0
    for batch in batches:
        for part in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
            x = _whole(part)
            total = total + _exact_products(np.hstack([np.ones((len(x), 1), np.int64), x]))
    if np.ndim(total):
        i, j = np.triu_indices(len(total))
        sign, rest, place = np.where(total[i, j] < 0, -1, 1), np.abs(total[i, j]), 0
        while rest.any():
            digit = sign * (rest & ((1 << DIGIT) - 1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(np.full(len(i), place)), pa.array(digit)], ["i", "j", "place", "digit"])
            rest, place = rest >> DIGIT, place + 1


def scatter(vectors: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """``(n, sums, scatter)`` of the whole-numbered vectors, exactly; the scatter is n * n times their covariance."""
    moments = np.zeros((size + 1, size + 1), object)
    sums = vectors.mapInArrow(_sums, "i bigint, j bigint, place bigint, digit bigint").groupBy("i", "j", "place").agg(F.sum("digit").alias("digit"))
    for r in sums.collect():  # a few rows for each pair of dimensions
        moments[r.i, r.j] += r.digit << (DIGIT * r.place)
    moments = np.triu(moments) + np.triu(moments, 1).T
    n, total = int(moments[0, 0]), moments[0, 1:]
    return n, total, n * moments[1:, 1:] - np.outer(total, total)


def primes_below(top: int, wanted: int) -> list[int]:
    """The ``wanted`` largest primes below ``top``, in falling order."""
    small = np.ones(math.isqrt(top) + 1, bool)
    small[:2] = False
    for p in range(2, math.isqrt(len(small)) + 1):
        small[p * p :: p] = False
    found: list[int] = []
    while len(found) < wanted:
        low = top - (1 << 16)
        prime = np.ones(top - low, bool)
        for p in np.flatnonzero(small):
            prime[-low % p :: p] = False
        found += (np.flatnonzero(prime)[::-1] + low).tolist()
        top = low
    return found[:wanted]


def _inverse(a: np.ndarray, p: np.ndarray) -> np.ndarray:
    return np.array([pow(int(x), -1, int(q)) for x, q in zip(a, p)], np.int64)


def characteristic_polynomials(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Coefficients, constant first, of ``det(x - matrix)`` modulo each prime below 2**31: a row for each."""
    p, d = np.array(primes, np.int64), len(matrix)
    q, qq = p[:, None], p[:, None, None]
    h = np.array([(matrix % x).astype(np.int64) for x in primes])
    every = np.arange(len(p))
    for k in range(1, d - 1):
        below = h[:, k:, k - 1] != 0
        pivot = k + below.argmax(axis=1)  # any row that isn't zero, for each prime
        h[every, pivot], h[every, k] = h[every, k], h[every, pivot]
        h[every, :, pivot], h[every, :, k] = h[every, :, k], h[every, :, pivot]
        some = h[:, k, k - 1] != 0
        inverse = np.where(some, _inverse(np.where(some, h[:, k, k - 1], 1), p), 0)
        factor = h[:, k + 1 :, k - 1] * inverse[:, None] % q
        h[:, k + 1 :] = (h[:, k + 1 :] - factor[:, :, None] * h[:, k, None] % qq) % qq
        h[:, :, k] = (h[:, :, k] + (h[:, :, k + 1 :] * factor[:, None] % qq).sum(axis=2)) % q
    found = np.zeros((d + 1, len(p), d + 1), np.int64)  # of the leading k rows and columns
    found[0, :, 0] = 1
    for k in range(d):
        found[k + 1, :, 1:] = found[k, :, :-1]
        found[k + 1] -= h[:, k, k, None] * found[k] % q
        product = np.ones(len(p), np.int64)
        for i in range(k - 1, -1, -1):
            product = product * h[:, i + 1, i] % p
            found[k + 1] -= (h[:, i, k] * product % p)[:, None] * found[i] % q
        found[k + 1] %= q
    return found[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant first, of ``det(x - matrix)`` for a positive semidefinite matrix of whole numbers."""
    d = len(matrix)
    bits = d * ((int(matrix.trace()) // d + 2).bit_length()) + 2  # no coefficient exceeds (1 + mean eigenvalue) ** d
    primes = primes_below(1 << 31, bits // 30 + 1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 16) for i in range(0, batch.num_rows, 16)):
                residues = characteristic_polynomials(matrix, part.column("prime").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("prime"), pa.array(list(residues), pa.list_(pa.int64()))], ["prime", "residues"])

    tasks = min(len(primes) // 16 + 1, max(2, spark.sparkContext.defaultParallelism))
    listed = spark.createDataFrame([(p,) for p in primes], "prime bigint").repartition(tasks)
    value, modulus = np.zeros(d + 1, object), 1
    for row in listed.mapInArrow(run, "prime bigint, residues array<bigint>").collect():  # d + 1 numbers for each prime
        value = value + (np.array(row.residues, object) - value) * pow(modulus, -1, row.prime) % row.prime * modulus
        modulus *= row.prime
    return [int(v) if 2 * v < modulus else int(v) - modulus for v in value]


def _roots_above(polynomial: list[int], x: int) -> int:
    """How many roots exceed ``x``, for a polynomial whose roots are all real: the sign changes after moving ``x`` to 0."""
    c = list(polynomial)
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += x * c[j + 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _sign(polynomial: list[int], x: int) -> int:
    value = 0
    for c in reversed(polynomial):
        value = value * x + c
    return (value > 0) - (value < 0)


def largest_roots(polynomial: list[int], most: int) -> list[int]:
    """The ``most`` largest positive roots times 2**PLACES, rounded up, in falling order and as often as they occur.

    All roots must be real and none negative.
    """
    d = len(polynomial) - 1
    scaled = [c << (PLACES * (d - k)) for k, c in enumerate(polynomial)]
    top = 1 << (-polynomial[d - 1] << PLACES).bit_length()  # the roots' sum bounds each of them
    roots: list[int] = []
    open_ = [(0, top, _roots_above(scaled, 0), 0)]
    while open_ and len(roots) < most:
        low, high, above_low, above_high = open_.pop()
        if above_low == above_high:
            continue
        if above_low - above_high == 1:  # alone: the polynomial changes its sign there
            sign = 1 if above_high % 2 == 0 else -1
            while high - low > 1:
                middle = (low + high) // 2
                if _sign(scaled, middle) in (0, sign):
                    high = middle
                else:
                    low = middle
        if high - low == 1:
            roots += [high] * (above_low - above_high)
            continue
        middle = (low + high) // 2
        above = _roots_above(scaled, middle)
        open_ += [(low, middle, above_low, above), (middle, high, above, above_high)]  # the upper half comes next
    return roots[:most]


def eigenvectors(matrix: np.ndarray, values: list[float]) -> np.ndarray:
    """A unit vector, as a row, from the null space of ``matrix - value`` for each of the falling ``values``."""
    draw, found = np.random.default_rng(0), np.zeros((0, len(matrix)))
    for value in values:
        near = matrix - value * (1 + 2**-48) * np.eye(len(matrix))  # just off the eigenvalue, so that it can be solved
        v = draw.standard_normal(len(matrix))
        for _ in range(4):
            v = np.linalg.solve(near, v / np.linalg.norm(v))
            v -= found.T @ (found @ v)  # equal eigenvalues share a null space: take a new direction in it
        found = np.vstack([found, v / np.linalg.norm(v)])
    return found


def _squares(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0.0
    for batch in batches:
        w = batch.column("whitened").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        total = total + np.hstack([np.ones((len(w), 1)), w]).T @ np.hstack([np.ones((len(w), 1)), w])
    if np.ndim(total):
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "total"])


def identity_error(whitened: DataFrame, size: int) -> float:
    """Largest difference between the covariance of column ``whitened`` and the identity."""
    sums = np.zeros((size + 1, size + 1))
    for r in whitened.select("whitened").mapInArrow(_squares, "i bigint, j bigint, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        sums[r.i, r.j] = r.total
    mean = sums[0, 1:] / sums[0, 0]
    return float(np.abs(sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean) - np.eye(size)).max())


ROWS = "vec_id bigint, deviation bigint, whitened array<double>"


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 32) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for each vector and principal component.

    An entry c becomes the whole number ``floor(64 * c) + 1000000``; all vectors together
    give the components, numbered from 1 by falling variance.  ``whitened`` is the centred
    vector along the component in standard deviations, ``explained`` the component's part of
    the whole variance, ``deviation`` the exact sum of ``(n * x - sum of x) ** 2`` over the
    dimensions (null where a long can't hold it), and ``identity_error`` how far the
    covariance of all whitened vectors is from the identity.

    Vectors that are null or empty, or hold a null or an entry that isn't finite, are left
    out, as are those of another length than most have (of equally frequent lengths the
    largest counts).  Repeated rows count each time, and other columns are ignored.  A component without variance has
    ``whitened`` null and explains 0.  An empty table gives no rows.  The exact
    polynomial suits vectors of up to a few hundred dimensions.
    """
    spark = vectors.sparkSession
    entries = F.col(column).cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < float("inf")) & ~F.isnan(c))
    clean = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), entries.alias("vector")).where(finite & (F.size(entries) > 0))
    lengths = clean.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    clean = clean.where(F.size("vector") == lengths.size)

    n, total, matrix = scatter(clean.select("vector"), lengths.size)
    trace = int(matrix.trace())
    shown = min(components, lengths.size)
    roots = largest_roots(characteristic_polynomial(spark, matrix), shown) if trace else []
    values = [r / (trace << PLACES) for r in roots]  # as parts of the whole variance
    directions = eigenvectors((matrix / trace).astype(np.float64), values) if trace else np.zeros((0, lengths.size))
    scale = np.array([n / math.sqrt(v * trace) for v in values])  # over standard deviations
    mean, sums = np.array([s / n for s in total], np.float64), total

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _whole(batch)
            if (n * int(np.abs(x).max(initial=0)) + max(abs(int(s)) for s in sums)) ** 2 * x.shape[1] < 1 << 63:
                deviation = pa.array(((n * x - sums.astype(np.int64)) ** 2).sum(axis=1))
            else:
                exact = ((n * x.astype(object) - sums) ** 2).sum(axis=1)
                deviation = pa.array([int(v) if v < 1 << 63 else None for v in exact], pa.int64())
            whitened = (x - mean) @ directions.T * scale
            ends = pa.array(np.arange(len(x) + 1) * whitened.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), deviation, pa.ListArray.from_arrays(ends, pa.array(whitened.ravel()))], ["vec_id", "deviation", "whitened"])

    rows = stored(clean.mapInArrow(run, ROWS), "whitened-vectors")
    error = identity_error(rows, len(values)) if values else None
    explained = F.array(*(F.lit(v) for v in values + [0.0] * (shown - len(values))))
    component = F.explode(F.sequence(F.lit(1), F.lit(shown))).alias("component")
    return rows.select("vec_id", component, "deviation", "whitened").select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation",
        F.get("whitened", F.col("component") - 1).alias("whitened"), F.get(explained, F.col("component") - 1).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's embeddings along their 32 strongest components."""
    return whiten(table(spark, folder, "embeddings"))
