"""Whitened principal components of embeddings, from an exact characteristic polynomial.

Entries are taken as whole multiples of ``1 / scale``, so the scatter of all vectors is a
matrix of integers that Spark adds up without rounding.  Its characteristic polynomial is
found modulo many primes, by reduction to Hessenberg form, and put together by Chinese
remaindering.  All its roots are real, so the sign changes of the shifted polynomial count
the roots above any number exactly: bisection separates and refines the eigenvalues.
Components come from inverse iteration at these eigenvalues.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.embeddings import is_finite, matrix

_LARGEST = 1 << 62


@dataclass
class Components:
    """``vectors`` has a column per component, ``values`` the covariance's eigenvalues, ``explained`` their shares."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    values: np.ndarray
    explained: np.ndarray


def whole(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """Entries in units of ``1 / scale``, rounded down."""
    entries = np.floor(matrix(column, width) * scale)
    if entries.size and np.abs(entries).max() >= _LARGEST:
        raise ValueError(f"an entry times {scale} does not fit in 64 bits")
    return entries.astype(np.int64)


def exact_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``x.T @ y`` in 64-bit integers where they suffice, else in Python's."""
    most = int(np.abs(x).max(initial=0)) * int(np.abs(y).max(initial=0)) * len(x)
    if most < 1 << 53:
        return (x.T.astype(float) @ y.astype(float)).astype(np.int64)  # exact, and much faster than integers
    return x.T @ y if most < _LARGEST else x.T.astype(object) @ y.astype(object)


def scatter(vectors: DataFrame, vector_col: str, width: int, scale: int) -> tuple[int, list[int], list[list[int]]]:
    """Number of vectors, sums per dimension, and sums of products per pair of dimensions."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            x = whole(batch.column(0), width, scale)
            x = np.column_stack([np.ones(len(x), np.int64), x])
            total += exact_products(x, x)
        i, j = np.triu_indices(width + 1)
        sums = pa.array([str(v) for v in total[i, j]])
        yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), sums], names=["i", "j", "sum"])

    parts = vectors.select(vector_col).mapInArrow(add, "i int, j int, sum string")
    total = [[0] * (width + 1) for _ in range(width + 1)]
    for r in parts.groupBy("i", "j").agg(F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum")).collect():
        total[r["i"]][r["j"]] = total[r["j"]][r["i"]] = int(r["sum"])
    return total[0][0], total[0][1:], [row[1:] for row in total[1:]]


def primes_below(top: int, product: int) -> list[int]:
    """Descending primes whose product exceeds ``product``."""
    found, at = [], top
    while product > 0:
        at -= 1
        # These four bases decide every number below 3.2e9.
        if at % 2 and all(_probably_prime(at, a) for a in (2, 3, 5, 7)):
            found.append(at)
            product //= at
    return found


def _probably_prime(n: int, base: int) -> bool:
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    x = pow(base, odd, n)
    return x in (1, n - 1) or any((x := x * x % n) == n - 1 for _ in range(twos - 1))


def characteristic_modulo(a: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(t - a) modulo the prime ``p`` (below 2**31), lowest first."""
    a, d = a % p, len(a)
    for k in range(1, d - 1):
        pivots = np.flatnonzero(a[k:, k - 1])
        if not len(pivots):
            continue
        at = k + pivots[0]
        a[[k, at]], a[:, [k, at]] = a[[at, k]], a[:, [at, k]]
        factor = a[k + 1 :, k - 1] * pow(int(a[k, k - 1]), -1, p) % p
        a[k + 1 :] = (a[k + 1 :] - factor[:, None] * a[k] % p) % p
        for j in np.flatnonzero(factor):  # the inverse of the row steps, on columns
            a[:, k] = (a[:, k] + a[:, k + 1 + j] * factor[j]) % p
    poly = np.zeros((d + 1, d + 1), np.int64)
    poly[0, 0] = 1
    for k in range(d):
        poly[k + 1, 1:] = poly[k, :-1]
        poly[k + 1] = (poly[k + 1] - a[k, k] * poly[k]) % p
        product = 1
        for i in range(k - 1, -1, -1):
            product = product * int(a[i + 1, i]) % p
            poly[k + 1] = (poly[k + 1] - int(a[i, k]) * product % p * poly[i]) % p
    return poly[d]


def characteristic_polynomial(spark: SparkSession, a: list[list[int]]) -> list[int]:
    """Coefficients of det(t - a), lowest first, for a symmetric integer matrix without negative eigenvalues.

    One task works on a few primes at a time.  The trace bounds every coefficient.
    """
    d = len(a)
    bound = (1 + -(-sum(a[i][i] for i in range(d)) // d)) ** d
    primes = primes_below(1 << 31, 2 * bound)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch.column(0).to_pylist():
                residue = np.array([[v % p for v in row] for row in a], np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([p]), pa.array([characteristic_modulo(residue, p).tolist()])], names=["p", "c"])

    rows = spark.createDataFrame([(p,) for p in primes], "p long").repartition(min(len(primes), 64)).mapInArrow(reduce, "p long, c array<long>").collect()
    product, value = 1, [0] * (d + 1)
    for p, residues in rows:
        inverse = pow(product % p, -1, p)
        value = [v + product * ((r - v) * inverse % p) for v, r in zip(value, residues)]
        product *= p
    return [v - product if 2 * v > product else v for v in value]


def roots_above(poly: list[int], at: Fraction) -> int:
    """How many roots exceed ``at``, counted as often as they repeat; exact because all roots are real."""
    d = len(poly) - 1
    c = [v * at.denominator ** (d - i) for i, v in enumerate(poly)]  # roots times the denominator
    for i in range(d):
        for j in range(d - 1, i - 1, -1):
            c[j] += at.numerator * c[j + 1]
    signs = [v > 0 for v in c if v]
    return sum(s != t for s, t in zip(signs, signs[1:]))


def _positive(poly: list[int], at: Fraction) -> bool:
    value, power = 0, 1
    for c in reversed(poly):
        value = value * at.numerator + c * power
        power *= at.denominator
    return value > 0


def largest_roots(poly: list[int], top: int, upper: int, bits: int = 64) -> list[tuple[Fraction, int]]:
    """The largest positive roots, falling, with how often each repeats; together at least ``top`` if there are so many.

    ``upper`` is at least the largest.  Intervals are halved until each holds one root, or
    several that agree in ``bits`` bits, and then until they are that narrow.
    """
    found: list[tuple[Fraction, int]] = []
    todo = [(Fraction(0), Fraction(upper), roots_above(poly, Fraction(0)), 0)]
    while todo and sum(times for _, times in found) < top:
        low, high, beyond_low, beyond_high = todo.pop()
        while beyond_low > beyond_high and (high - low) * (1 << bits) > low:
            mid = (low + high) / 2
            if beyond_low - beyond_high > 1:
                beyond = roots_above(poly, mid)
            else:  # the sign of the polynomial tells the side
                beyond = beyond_low if _positive(poly, mid) == (beyond_low % 2 == 0) else beyond_high
            if beyond == beyond_high:
                high = mid
            else:
                if beyond < beyond_low:
                    todo.append((low, mid, beyond_low, beyond))
                low, beyond_low = mid, beyond
        if beyond_low > beyond_high:
            found.append(((low + high) / 2, beyond_low - beyond_high))
    return found


def inverse_iteration(a: np.ndarray, value: np.longdouble, others: list[np.ndarray], rng: np.random.Generator) -> np.ndarray:
    """A unit vector of the null space of ``a - value``, at right angles to ``others``."""
    d = len(a)
    m = a - value * np.eye(d, dtype=a.dtype)
    rows, tiny = np.arange(d), np.abs(a).max() * np.finfo(a.dtype).eps
    for k in range(d):
        at = k + int(np.abs(m[k:, k]).argmax())
        m[[k, at]], rows[[k, at]] = m[[at, k]], rows[[at, k]]
        if abs(m[k, k]) < tiny:
            m[k, k] = tiny
        m[k + 1 :, k] /= m[k, k]
        m[k + 1 :, k + 1 :] -= m[k + 1 :, k, None] * m[k, k + 1 :]
    v = rng.normal(size=d).astype(a.dtype)
    for _ in range(4):
        v = v[rows]
        for k in range(d):
            v[k + 1 :] -= m[k + 1 :, k] * v[k]
        for k in range(d - 1, -1, -1):
            v[k] /= m[k, k]
            v[:k] -= m[:k, k] * v[k]
        v /= np.abs(v).max()
        for _ in range(2):
            for other in others:
                v -= (other @ v) * other
        v /= np.sqrt(v @ v)
    return v


def fit(vectors: DataFrame, vector_col: str, width: int, scale: int, top: int) -> Components:
    """Up to ``top`` components of the vectors' covariance, by falling eigenvalue; those without variance are left out."""
    n, sums, products = scatter(vectors, vector_col, width, scale)
    spread = [[n * products[i][j] - sums[i] * sums[j] for j in range(width)] for i in range(width)]
    trace = sum(spread[i][i] for i in range(width))
    if not trace:
        return Components(n, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0))
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, spread), top, trace)
    # In units of the trace, so that any scale fits in floating point.
    a = np.array([[_ratio(v, trace) for v in row] for row in spread], np.longdouble)
    rng = np.random.default_rng(7)
    found: list[np.ndarray] = []
    values: list[Fraction] = []
    for root, times in roots:
        for _ in range(min(times, top - len(found))):
            found.append(inverse_iteration(a, _ratio(root, trace), found, rng))
            values.append(root)
    explained = np.array([float(e / trace) for e in values])
    return Components(n, sums, np.column_stack(found).astype(float), np.array([float(e / (n * n)) for e in values]), explained)


def _ratio(value: int | Fraction, total: int) -> np.longdouble:
    """``value / total`` to the last bit of an extended number."""
    part = (Fraction(value) * (1 << 80) / total).__round__()
    high = float(part)
    return (np.longdouble(high) + np.longdouble(part - int(high))) / np.longdouble(1 << 40) / np.longdouble(1 << 40)


def whitened_components(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 64, top: int = 32) -> DataFrame:
    """One row per vector and component: id, ``component`` (from 1), ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    ``deviation`` is the exact squared distance of ``n`` times the vector from the sum of all,
    ``whitened`` the vector's projection in standard deviations, ``explained`` the component's
    share of the variance, and ``identity_error`` the largest departure of the covariance of
    ``whitened``, measured over all rows, from the identity.  Vectors that are null or hold a
    null or non-finite entry are left out; shorter ones count as if they ended in zeros.
    Ids may be null or repeat.  Without variance, as in an empty table, there is no row.
    Other columns are not read.  The polynomial's cost grows with the fourth power of the
    number of dimensions; it is meant for up to a few hundred.
    """
    used = vectors.where(is_finite(F.col(vector_col))).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    width = used.agg(F.max(F.size("vector"))).first()[0] or 0
    schema = f"id {dict(used.dtypes)['id']}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not width:
        return used.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    model = fit(used, "vector", width, scale, top)
    found = len(model.values)
    basis = model.vectors / np.sqrt(model.values)
    mean = np.array([float(Fraction(s, max(model.n, 1))) for s in model.sums])

    def project(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        x = whole(column, width, scale)
        return x, (x - mean) @ basis

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((found + 1, found + 1))
        for batch in batches:
            w = project(batch.column(0))[1]
            w = np.column_stack([np.ones(len(w)), w])
            total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], names=["at", "sum"])

    sums = np.zeros((found + 1) ** 2)
    for r in used.select("vector").mapInArrow(products, "at int, sum double").groupBy("at").agg(F.sum("sum").alias("sum")).collect() if found else []:
        sums[r["at"]] = r["sum"]
    sums = sums.reshape(found + 1, found + 1) / max(model.n, 1)
    error = float(np.abs(sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) - np.eye(found)).max(initial=0.0))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows if found else 0, 1000):
                part = batch.slice(at, 1000)
                x, w = project(part.column("vector"))
                far = max(abs(int(x.max())), abs(int(x.min()))) * model.n + max(map(abs, model.sums))
                kind = np.int64 if far * far * width < _LARGEST else object
                away = x.astype(kind) * model.n - np.array(model.sums, kind)
                away = pa.array([int(v) for v in (away * away).sum(axis=1)], pa.decimal128(38, 0))
                row = np.repeat(np.arange(len(x)), found)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(row)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))), pa.array(np.full(len(row), model.n)), away.take(pa.array(row)), pa.array(w.ravel()), pa.array(np.tile(model.explained, len(x))), pa.array(np.full(len(row), error))],
                    names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return used.mapInArrow(answer, schema).withColumnRenamed("id", id_col)
