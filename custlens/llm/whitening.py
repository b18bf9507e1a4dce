"""Whitening of embeddings: leading directions with unit variance.

Tasks reduce their centred rows by QR, block by block, to one small triangle
each, and the triangles to one.  Householder reflections make it bidiagonal.
The dqds iteration finds all singular values to high relative accuracy, and a
twisted factorisation for each leading one gives its direction.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 4
#: Entries are whole multiples of one part in so many.
SCALE = 256
#: Tasks that merge the triangles of all others; the driver merges theirs.
MERGERS = 16
_EPS = np.finfo(float).eps


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection sends x to a multiple of its first axis."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The diagonal and upper diagonal of U'RW for orthogonal U and W, and W."""
    r, right = r.copy(), np.eye(r.shape[1])
    for k in range(len(r)):
        v = _reflector(r[k:, k])
        r[k:, k:] -= 2 * np.outer(v, v @ r[k:, k:])
        if k < len(r) - 2:
            v = _reflector(r[k, k + 1 :])
            r[k:, k + 1 :] -= 2 * np.outer(r[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(r).copy(), np.diag(r, 1).copy(), right


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One differential quotient-difference step; None if the shift exceeds the smallest value."""
    new_q, new_e, d = [], [], q[0] - shift
    least = d
    for k in range(len(e)):
        if d < 0:
            return None
        new_q.append(d + e[k])
        ratio = q[k + 1] / new_q[-1]
        new_e.append(e[k] * ratio)
        d = d * ratio - shift
        least = min(least, d)
    return None if d < 0 else ([*new_q, d], new_e, least)


def squared_singular_values(diagonal: np.ndarray, beside: np.ndarray) -> list[float]:
    """Squares of the singular values of an upper bidiagonal matrix, by shifted qd steps."""
    found, blocks = [], [((diagonal**2).tolist(), (beside**2).tolist(), 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        least = 0.0
        while len(q) > 1:
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= _EPS**2 * (moved + q[k + 1])), None)
            if cut is not None:
                blocks.append((q[: cut + 1], e[:cut], moved))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            if q[0] < q[-1]:  # small values leave at the end
                q, e = q[::-1], e[::-1]
            shift = least * 0.999
            while (after := _step(q, e, shift)) is None:
                shift = shift / 4 if shift > moved * _EPS else 0.0
            q, e, least = after
            moved += shift
        found.append(moved + q[0])
    return found


def _twisted(diagonal: np.ndarray, beside: np.ndarray, value: float, known: list[np.ndarray]) -> np.ndarray:
    """The eigenvector of B'B for an eigenvalue, orthogonal to those known."""
    n = len(diagonal)
    d, l = diagonal**2, beside / diagonal[:-1]
    tiny = _EPS**2 * max(value, 1e-300)
    down, up, s, p = np.zeros(n), np.zeros(n), np.empty(n), np.empty(n)
    s[0], p[-1] = -value, d[-1] - value
    for k in range(n - 1):
        pivot = d[k] + s[k] or tiny
        down[k] = d[k] * l[k] / pivot
        s[k + 1] = down[k] * l[k] * s[k] - value
    for k in range(n - 2, -1, -1):
        pivot = d[k] * l[k] ** 2 + p[k + 1] or tiny
        up[k] = l[k] * d[k] / pivot
        p[k] = p[k + 1] * d[k] / pivot - value
    best, size = np.zeros(n), 0.0
    for twist in np.argsort(np.abs(s + p + value)):
        z = np.zeros(n)
        z[twist] = 1
        for k in range(twist - 1, -1, -1):
            z[k] = -down[k] * z[k + 1]
        for k in range(twist, n - 1):
            z[k + 1] = -up[k] * z[k]
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in known:
                z -= (z @ other) * other
        if np.linalg.norm(z) > size:
            best, size = z, np.linalg.norm(z)
        if size > 0.1:  # values that nearly coincide may give one vector twice; another twist then gives a new one
            break
    return best / size


def leading_directions(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest squared singular values of R, and their right singular vectors as rows.

    Values that rounding alone can cause are left out.
    """
    norm = np.abs(r).max(initial=0.0)
    if not norm:
        return np.empty(0), np.empty((0, r.shape[1]))
    diagonal, beside, right = bidiagonal(r / norm)
    diagonal[np.abs(diagonal) < _EPS**2] = _EPS**2
    edges = [0, *(np.flatnonzero(np.abs(beside) <= _EPS**2) + 1).tolist(), len(diagonal)]
    values = sorted(((v, a, b) for a, b in zip(edges, edges[1:]) for v in squared_singular_values(diagonal[a:b], beside[a : b - 1])), reverse=True)
    values = [x for x in values[:count] if x[0] > (len(r) * _EPS) ** 2 * values[0][0]]
    rows, known = [], {}
    for value, a, b in values:
        z = np.zeros(len(diagonal))
        z[a:b] = _twisted(diagonal[a:b], beside[a : b - 1], value, known.setdefault(a, []))
        known[a].append(z[a:b])
        direction = right @ z
        rows.append(direction * np.sign(direction[np.abs(direction).argmax()]))
    return np.array([v for v, _, _ in values]) * norm**2, np.array(rows)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows and sums of each dimension; the high and low halves of entries apart, so that no sum overflows."""
    n, high, low = 0, 0, 0
    for batch in batches:
        if len(batch):
            x = _matrix(batch.column(0), len(batch.column(0)[0]))
            n, high, low = n + len(x), high + (x >> 32).sum(axis=0), low + (x & 0xFFFFFFFF).sum(axis=0)
    if n:
        dims = np.arange(len(high))
        yield pa.RecordBatch.from_arrays([pa.array(dims), pa.array(np.full(len(dims), n)), pa.array(high), pa.array(low)], ["dim", "n", "high", "low"])


def _triangle(mean: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.empty((0, len(mean)))
        for batch in batches:
            r = np.linalg.qr(np.vstack([r, _matrix(batch.column(0), len(mean)) - mean]), "r")
        yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], ["r"])

    return run


def _stack(triangles: list[bytes], width: int) -> np.ndarray:
    """The triangle of all rows below each other, as a square."""
    rows = np.frombuffer(b"".join(triangles)).reshape(-1, width)
    return np.linalg.qr(np.vstack([rows, np.zeros((width, width))]), "r")


def _merge(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((width, width))
        for batch in batches:
            for triangle in batch.column(0).to_pylist():
                r = _stack([r.tobytes(), triangle], width)
        yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], ["r"])

    return run


def _moments(mean: np.ndarray, whiten: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(whiten), len(whiten)))
        for batch in batches:
            w = (_matrix(batch.column(0), len(mean)) - mean) @ whiten.T
            total += w.T @ w
        at = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], ["at", "total"])

    return run


def _project(n: int, sums: list[int], mean: np.ndarray, whiten: np.ndarray) -> Callable:
    # Whole numbers modulo 2^64 give the exact deviation if it fits.
    n_low, sums_low = (np.array([x % 2**64 for x in v], np.uint64).view(np.int64) for v in ([n], sums))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), len(mean))
            deviation = ((n_low * x - sums_low) ** 2).sum(axis=1)
            fits = ((x - mean) ** 2).sum(axis=1) * float(n) ** 2 < 2.0**63 * (1 - 1e-9)
            columns = [
                batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), len(whiten)))),
                pa.array(np.tile(np.arange(1, len(whiten) + 1, dtype=np.int32), len(x))),
                pa.array(np.repeat(deviation, len(whiten)), mask=np.repeat(~fits, len(whiten))),
                pa.array(((x - mean) @ whiten.T).ravel()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "deviation", "whitened"])

    return run


def whiten(vectors: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """Project every embedding on the leading principal components, scaled to unit variance.

    Reads ``vec_id`` and ``embedding``.  Entries are rounded down to multiples
    of 1/``SCALE`` and counted in these.  The components come from the distinct
    vectors, each once.  A null embedding, one with a null or non-finite entry,
    and one whose length is not the most frequent length (the larger of two
    equally frequent ones) are left out.  Rows that share a vec_id stay apart.

    Returns vec_id, component (from 1), n (distinct vectors), deviation (exact
    sum over the dimensions of (n*x - sum)^2; null from 2^63 on), whitened,
    explained (the component's share of the variance) and identity_error
    (largest entry of the whitened covariance minus the identity).  Directions
    without variance are no components, so equal vectors alone give no rows.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))  # NaN exceeds infinity
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>")).where(finite)
    x = F.transform("embedding", lambda c: F.floor(c * SCALE))
    rows = rows.select(F.col("vec_id").cast("long"), x.alias("x"))
    empty = spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    length = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if length is None or not length.width:
        return empty
    width = length.width
    rows = rows.where(F.size("x") == width)

    fit = rows.select("x").distinct().checkpoint()
    parts = fit.mapInArrow(_sums, "dim long, n long, high long, low long").groupBy("dim").agg(*(F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("n", "high", "low"))).orderBy("dim").collect()
    n, sums = int(parts[0].n), [(int(p.high) << 32) + int(p.low) for p in parts]
    mean = np.array([s / n for s in sums])

    triangles = fit.mapInArrow(_triangle(mean), "r binary").repartition(MERGERS).mapInArrow(_merge(width), "r binary")
    r = _stack([row.r for row in triangles.collect()], width)
    squares, directions = leading_directions(r, count)
    if not len(squares):
        return empty
    scaled = directions / np.sqrt(squares / n)[:, None]
    moments = fit.mapInArrow(_moments(mean, scaled), "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()
    covariance = np.array([m.total for m in moments]).reshape(len(squares), -1) / n
    error = float(np.abs(covariance - np.eye(len(squares))).max())

    shares = F.array(*(F.lit(float(s / (r**2).sum())) for s in squares))
    projected = rows.mapInArrow(_project(n, sums, mean, scaled), "vec_id long, component int, deviation long, whitened double")
    return projected.select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", F.get(shares, F.col("component") - 1).alias("explained"), F.lit(error).alias("identity_error"))
