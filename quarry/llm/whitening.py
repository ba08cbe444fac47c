"""Whiten embeddings: project them on their main directions, each scaled to variance one.

Rows are never multiplied with each other over the whole table, which would square
their condition number. Every task reduces its centred rows to a triangle by blockwise
QR, and triangles are stacked and reduced again until one is left. Householder
reflections make that triangle bidiagonal; dqds finds its singular values to high
relative accuracy, and twisted factorisations give the directions that belong to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

EPS = np.finfo(float).eps
ROWS = 4096  # rows reduced at a time
TRIANGLES = 64  # triangles that may reach the driver
CLOSE = 1e-3  # relative gap below which directions are orthogonalised against each other


# ---------------------------------------------------------- small dense algebra


def bidiagonalize(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and V of B = U' R V by Householder reflections from both sides."""
    a, n = r.copy(), len(r)
    v = np.eye(n)

    def mirror(x: np.ndarray) -> np.ndarray:
        """Unit vector whose reflection leaves only the first entry of ``x``."""
        size = np.linalg.norm(x)
        if size == 0:
            return x
        u = x / size
        u[0] += np.copysign(1, u[0])
        return u / np.linalg.norm(u)

    for i in range(n):
        u = mirror(a[i:, i])
        a[i:, i:] -= 2 * np.outer(u, u @ a[i:, i:])
        if i + 2 < n:
            u = mirror(a[i, i + 1 :])
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ u, u)
            v[:, i + 1 :] -= 2 * np.outer(v[:, i + 1 :] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _dqds_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float] | None:
    """One differential qd step with a shift; none if the shift was too large."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = least = q[0] - shift
    for i in range(len(e)):
        new_q[i] = d + e[i]
        if d < 0 or new_q[i] <= 0:
            return None
        ratio = q[i + 1] / new_q[i]
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
        least = min(least, d)
    new_q[-1] = d
    return None if d < 0 else (new_q, new_e, least)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values by dqds, largest first."""
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if scale == 0:
        return np.zeros(len(diagonal))
    found, parts = [], [((diagonal / scale) ** 2, (above / scale) ** 2, 0.0)]
    while parts:
        q, e, moved = parts.pop()
        least = 0.0
        while len(q) > 1:
            cut = np.flatnonzero(e <= EPS**2 * (q[:-1] + q[1:] + moved))
            if len(cut):
                parts.append((q[cut[0] + 1 :], e[cut[0] + 1 :], moved))
                q, e = q[: cut[0] + 1], e[: cut[0]]
                continue
            # The smallest value lies below every pivot; shifts close to it converge fast.
            step, shift = None, least * (1 - 1e-3)
            while step is None:
                step = _dqds_step(q, e, shift)
                used, shift = shift, shift / 4 if shift > EPS * least / 4 else 0.0
                if step is None and used == 0:
                    step = (np.maximum(q, 0), np.where(q[:-1] > 0, e, 0), 0.0)  # a pivot vanished
            q, e, least = step
            moved += used
        found.append(q[0] + moved)
    return np.sort(np.array(found))[::-1] * scale**2


def _twisted(q: np.ndarray, e: np.ndarray, value: float, start: np.ndarray | None) -> np.ndarray:
    """Eigenvector of B'B, with B's squared entries q and e, from factors that meet in the middle.

    B'B - value is factored from the top and from the bottom; where the two
    meet with the smallest pivot, the vector is largest. ``start`` makes it
    a step of inverse iteration instead, for values that lie close together.
    """
    n, diagonal = len(q), q + np.append(0, e)
    # With a coarse floor under the pivots, no direction of a close group outweighs the others.
    tiny = (EPS**2 if start is None else EPS) * max(float(diagonal.max()), EPS)
    off = np.sqrt(q[:-1] * e)
    off[off <= 64 * EPS * np.sqrt(diagonal[:-1] * diagonal[1:])] = 0
    down, up = np.empty(n), np.empty(n)
    down[0], up[-1] = diagonal[0] - value, diagonal[-1] - value
    safe = lambda x: x if abs(x) > tiny else tiny
    for i in range(n - 1):
        down[i + 1] = diagonal[i + 1] - value - off[i] ** 2 / safe(down[i])
        j = n - 2 - i
        up[j] = diagonal[j] - value - off[j] ** 2 / safe(up[j + 1])
    pivot = down + up - (diagonal - value)
    k = int(np.abs(pivot).argmin())
    z = np.zeros(n) if start is None else start.copy()
    if start is not None:
        for i in range(k):
            z[i + 1] -= off[i] / safe(down[i]) * z[i]
        for i in range(n - 1, k, -1):
            z[i - 1] -= off[i - 1] / safe(up[i]) * z[i]
        z /= [safe(x) for x in (*down[:k], pivot[k], *up[k + 1 :])]
    else:
        z[k] = 1
    for i in range(k - 1, -1, -1):
        z[i] -= off[i] / safe(down[i]) * z[i + 1]
    for i in range(k + 1, n):
        z[i] -= off[i - 1] / safe(up[i]) * z[i - 1]
    return z / np.linalg.norm(z)


def principal_directions(triangle: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of ``triangle``, and the first ``most`` right singular vectors as columns."""
    diagonal, above, v = bidiagonalize(triangle)
    values = squared_singular_values(diagonal, above)
    signs = np.cumprod(np.append(1, np.where(diagonal[:-1] * above < 0, -1, 1)))  # the signs that squares lose
    most, close = min(most, len(values)), []
    rng = np.random.default_rng(0)
    columns = []
    for i in range(most):
        close = [*close, i - 1] if i and values[i - 1] - values[i] <= CLOSE * values[i - 1] + EPS * values[0] else []
        z = _twisted(diagonal**2, above**2, values[i], None)
        for _ in range(20 if close else 0):
            for j in (*close, *close):
                z = z - columns[j] * (columns[j] @ z)
            if np.linalg.norm(z) > 0.01:
                break
            z = _twisted(diagonal**2, above**2, values[i], rng.standard_normal(len(diagonal)))
        columns.append(z / np.linalg.norm(z))
    return values, v @ (np.column_stack(columns) * signs[:, None]) if columns else np.zeros((len(v), 0))


# ------------------------------------------------------------- work over all rows


@dataclass(frozen=True)
class Grid:
    """Entries become whole numbers: floor(scale * entry) + offset."""

    scale: float = 1024.0
    offset: int = 100_000

    def apply(self, batch: pa.Array) -> np.ndarray:
        flat = batch.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        return np.floor(self.scale * flat).astype(np.int64).reshape(len(batch), -1) + self.offset


@dataclass(frozen=True)
class Totals:
    """How many rows there are, and the exact sum of every dimension."""

    rows: int
    sums: tuple[int, ...]

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """rows * x - sums, exactly."""
        if int(np.abs(x).max(initial=0)) * self.rows * 2 < 1 << 62:
            return self.rows * x - np.array(self.sums, np.int64)
        return self.rows * x.astype(object) - np.array(self.sums, object)


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of rows whose vector is there and holds finite numbers only."""
    vector = F.col(vector_col).cast("array<double>")
    # Neither infinity, NaN nor anything near the limits of whole numbers is below this bound.
    fine = (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < 1e12, F.lit(False)))
    return df.where(F.col(vector_col).isNotNull() & fine).select(F.col(id_col).alias("id"), vector.alias("vector"))


def column_totals(vectors: DataFrame, grid: Grid) -> Totals | None:
    """Exact sums from one small row per task; none if there are no vectors."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums = 0, 0
        for batch in batches:
            if batch.num_rows:
                x = grid.apply(batch.column(0))
                high, low = x >> 31, x & (1 << 31) - 1
                rows, sums = rows + len(x), sums + (high.sum(axis=0).astype(object) << 31) + low.sum(axis=0)
        if rows:
            yield pa.record_batch([pa.array([rows]), pa.array([[str(s) for s in sums]])], names=["n", "sums"])

    parts = vectors.select("vector").mapInArrow(step, "n long, sums array<string>")
    total = parts.select("n", F.posexplode("sums").alias("at", "s")).groupBy("at").agg(F.sum("n").alias("n"), F.sum(F.col("s").cast("decimal(38,0)")).alias("s"))
    found = total.orderBy("at").collect()  # one row a dimension
    return Totals(found[0].n, tuple(int(r.s) for r in found)) if found else None


def _triangle(blocks: Iterator[np.ndarray]) -> np.ndarray | None:
    """The triangle R of all rows in ``blocks``, a block at a time."""
    r = None
    for block in blocks:
        r = np.linalg.qr(block if r is None else np.vstack([r, block]), mode="r")
    return r


def reduce_rows(vectors: DataFrame, grid: Grid, totals: Totals) -> np.ndarray:
    """The triangle R of all centred rows: within tasks, then over groups of tasks, then here."""

    def packed(r: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        if r is not None:
            yield pa.record_batch([pa.array([r.tobytes()], pa.binary())], names=["r"])

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (b.slice(i, ROWS).column(0) for b in batches for i in range(0, b.num_rows, ROWS))
        yield from packed(_triangle(totals.deviations(grid.apply(p)).astype(np.float64) / totals.rows for p in parts))

    def of_triangles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from packed(_triangle(unpack(r.as_buffer()) for b in batches for r in b.column(0)))

    unpack = lambda r: np.frombuffer(r).reshape(-1, len(totals.sums))
    triangles = vectors.select("vector").mapInArrow(of_rows, "r binary").repartition(TRIANGLES)
    r = _triangle(unpack(row.r) for row in triangles.mapInArrow(of_triangles, "r binary").collect())
    square = np.zeros((len(totals.sums),) * 2)
    square[: len(r)] = r  # fewer rows than dimensions
    return square


def whiten(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8, grid: Grid = Grid()
) -> DataFrame:
    """(id, n, deviation, whitened, explained, identity_error): one row for every usable vector.

    Entries are first laid on ``grid``. ``whitened`` lists the row's coordinates on
    the first ``components`` directions, largest variance first; ``explained`` lists
    the directions' shares of the total variance. A direction without variance, as in
    constant or very small tables, has null coordinates. ``deviation`` is the exact squared
    distance from the mean, times n squared. ``identity_error`` says how far the
    covariance of the result, measured over all rows, is from the identity.

    Rows whose vector is null, empty or holds a null or an entry that isn't a finite
    number below 1e12 are left out, and all others must have one length. Repeated rows count
    and are returned each; further columns are not looked at.
    """
    vectors = usable_vectors(df, id_col, vector_col)
    kind = df.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    totals = column_totals(vectors, grid)
    if totals is None:
        return df.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    values, directions = principal_directions(reduce_rows(vectors, grid, totals), components)
    some = values[: directions.shape[1]] > len(values) * EPS * values[0]
    project = directions[:, some] / np.sqrt(values[: len(some)][some] / totals.rows)
    shares = (values / max(values.sum(), np.finfo(float).tiny))[: len(some)].tolist()

    def coordinates(x: np.ndarray) -> np.ndarray:
        return totals.deviations(x).astype(np.float64) / totals.rows @ project

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(w.T @ w for w in (coordinates(grid.apply(b.column(0))) for b in batches if b.num_rows))
        if not isinstance(total, int):
            yield pa.record_batch([pa.array([total.ravel().tolist()])], names=["products"])

    sums = vectors.select("vector").mapInArrow(products, "products array<double>").select(F.posexplode("products").alias("at", "p"))
    found = sums.groupBy("at").agg(F.sum("p").alias("p")).orderBy("at").collect()  # components squared
    covariance = np.array([r.p for r in found]).reshape(project.shape[1], -1) / totals.rows if found else np.zeros((0, 0))
    error = float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = grid.apply(batch.column(1))
            away, rows = totals.deviations(x), len(x)
            if float(np.abs(away).max()) ** 2 * away.shape[1] >= 2**62:
                away = away.astype(object)
            whitened = np.full((rows, len(some)), None)
            whitened[:, some] = coordinates(x)
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array([totals.rows] * rows),
                    pa.array([int(d) for d in (away * away).sum(axis=1)], pa.decimal128(38, 0)),
                    pa.array(whitened.tolist(), pa.list_(pa.float64())),
                    pa.array([shares] * rows),
                    pa.array([error] * rows),
                ],
                names=["id", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.mapInArrow(step, schema).withColumnRenamed("id", id_col)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The stored embeddings on their first eight directions, one row per vector and component.

    ``deviation`` is null where it is too large for a whole number of 64 bits.
    """
    rows = whiten(read_table(spark, root, "embeddings", ["vec_id", "embedding"]))
    long = rows.select("vec_id", "n", F.expr("try_cast(deviation AS bigint)").alias("deviation"), "identity_error",
                       F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c"))
    return long.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")
