"""Feature preparation and evaluation on array-valued feature columns.

Feature vectors are ``ARRAY<DOUBLE>`` columns. Statistics (per-position
bounds, model parameters) are small and computed with partial aggregates;
they are applied back with built-in expressions, so scoring runs on
executors inside generated code.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize


def position_bounds(df: DataFrame, col: str) -> list[tuple[float, float]]:
    """Minimum and maximum of every array position over the non-null arrays."""
    rows = (
        df.where(F.col(col).isNotNull())
        .select(F.posexplode(col).alias("pos", "v"))
        .groupBy("pos")
        .agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
        .collect()
    )
    out = sorted((r["pos"], r["lo"], r["hi"]) for r in rows)
    return [(lo, hi) for _, lo, hi in out]


def scale_expr(col: Column, bounds: Sequence[tuple[float, float]], lo: float = 0.0, hi: float = 1.0) -> Column:
    """Rescale each position from its ``(min, max)`` to ``[lo, hi]``; constant positions go to ``lo``."""
    parts = []
    for j, (a, b) in enumerate(bounds):
        x = F.element_at(col, j + 1).cast("double")
        if b == a:
            parts.append(F.when(x.isNotNull(), F.lit(float(lo))))
        elif lo == 0.0 and hi == 1.0:
            parts.append((x - F.lit(a)) / F.lit(b - a))
        else:
            parts.append(F.lit(float(lo)) + (x - F.lit(a)) / F.lit(b - a) * F.lit(float(hi - lo)))
    return F.array(*parts)


def minmax_scale(df: DataFrame, col: str, lo: float = 0.0, hi: float = 1.0, out: str = "scaled") -> DataFrame:
    """Adds ``out``: ``col`` rescaled per position to ``[lo, hi]`` over the whole table.

    Constant positions map to the lower bound. Rows with null features are dropped.
    """
    bounds = position_bounds(df, col)
    return df.where(F.col(col).isNotNull()).withColumn(out, scale_expr(F.col(col), bounds, lo, hi))


def is_test_row(id_col: str, seed: int = 42, test_size: float = 0.2) -> Column:
    """True for about ``test_size`` of ids: a seeded hash of the id alone.

    The split does not depend on partitioning, row order or other rows, and
    every copy of an id falls on the same side.
    """
    u = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return u < F.lit(float(test_size))


def train_test_split(df: DataFrame, id_col: str, seed: int = 42, test_size: float = 0.2) -> DataFrame:
    """Adds ``is_test`` (see ``is_test_row``)."""
    return df.withColumn("is_test", is_test_row(id_col, seed, test_size))


SAMPLE_MAX_BUCKETS = 1 << 20


def sample_rows(
    df: DataFrame,
    id_col: str,
    n: int,
    seed: int = 42,
    columns: Sequence[str] = (),
    bucket_rows: int = 50_000,
) -> DataFrame:
    """Exactly ``n`` draws with replacement, each row equally likely.

    Rows are put in a random order that depends only on ``seed`` and the id
    (a 64-bit hash, ties by id), so the result does not depend on
    partitioning. Draw ``d`` takes the row at position ``floor(v_d * N)`` of
    that order, with ``v_d`` a seeded hash of ``d`` in [0, 1): every row is
    equally likely and draws are independent, so a row can be picked twice.

    The work is linear in the rows: one pass counts rows per hash bucket
    (about ``bucket_rows`` rows each, at most ``SAMPLE_MAX_BUCKETS`` buckets,
    whose counts are the only thing the driver sees), each draw's position is
    turned into a bucket and an offset, and rows are numbered only inside
    the at most ``n`` buckets drawn.
    """
    spark = df.sparkSession
    keep = [id_col, *columns]
    rows = df.select(*keep, F.xxhash64(F.lit(seed), F.col(id_col)).alias("_h"))
    total = rows.count()
    schema = ", ".join(["draw int", *[f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keep).schema]])
    if total == 0 or n <= 0:
        return spark.createDataFrame([], schema)
    bits = max(0, min(20, math.ceil(math.log2(max(1, total / bucket_rows)))))
    # Flipping the sign bit makes unsigned order equal signed order, so the
    # top bits give buckets in hash order.
    flipped = F.col("_h").bitwiseXOR(F.lit(-(1 << 63)).cast("long"))
    bucket = F.shiftrightunsigned(flipped, 64 - bits).cast("int") if bits else F.lit(0)
    rows = rows.withColumn("_b", bucket)
    counts = dict(rows.groupBy("_b").count().collect())
    starts, acc = {}, 0
    for b in sorted(counts):
        starts[b] = acc
        acc += counts[b]
    order = sorted(starts)
    targets = []
    for d in range(n):
        pos = min(int(xxhash_unit(seed, d) * total), total - 1)
        b = _bucket_of(order, starts, pos)
        targets.append((d, b, pos - starts[b]))
    tdf = spark.createDataFrame(targets, "draw int, _b int, _pos long")
    chosen = rows.join(F.broadcast(tdf.select("_b").distinct()), "_b", "left_semi")
    w = Window.partitionBy("_b").orderBy("_h", id_col)
    numbered = chosen.withColumn("_pos", (F.row_number().over(w) - 1).cast("long"))
    picked = F.broadcast(tdf).join(numbered, ["_b", "_pos"])
    return picked.select(F.col("draw").cast("int").alias("draw"), *keep)


def _bucket_of(order: list[int], starts: dict[int, int], pos: int) -> int:
    """The bucket whose rows cover position ``pos`` (buckets in hash order)."""
    lo, hi = 0, len(order) - 1
    while lo < hi:
        mid = (lo + hi + 1) // 2
        if starts[order[mid]] <= pos:
            lo = mid
        else:
            hi = mid - 1
    return order[lo]


def xxhash_unit(seed: int, d: int) -> float:
    """A number in [0, 1) from a seeded 64-bit hash of the draw number."""
    h = xxhash.xxh64_intdigest(f"{seed}:{d}".encode(), seed=seed)
    return (h >> 11) / float(1 << 53)


def head_rows(df: DataFrame, order: str, n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with their 0-based ``position`` (a top-n, not a sort)."""
    top = df.orderBy(order).limit(n)
    return top.withColumn("position", (F.row_number().over(Window.orderBy(order)) - 1).cast("int"))


def numbered(df: DataFrame, *order: Column) -> DataFrame:
    """Adds ``position``, 1 for the first row in ``order``, which must leave no ties.

    The rows are range-sorted over many tasks and written; a table of rows per
    sorted part gives each part's start, so no task ever sees all rows.
    """
    row = F.monotonically_increasing_id()  # part number above bit 33, row in the part below
    placed, _ = materialize(df.orderBy(*order).withColumn("_row", row), "ordered")
    placed = placed.withColumn("_part", F.shiftright("_row", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_part").agg(F.count("*").alias("_n"))
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(starts, "_part").select(*df.columns, (F.col("_start") + within + 1).alias("position"))


def one_hot(label: Column, n_classes: int) -> Column:
    """A ``n_classes``-wide 0/1 array with 1 at position ``label``."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(n_classes - 1)), lambda i: F.when(i == label, 1).otherwise(0)
    )


def argmax(values: Column) -> Column:
    """0-based position of the first largest value."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def union_labeled(a: DataFrame, b: DataFrame, label: str = "label") -> DataFrame:
    """Stack two labelled sets, keeping duplicates; the second set's binary label is flipped."""
    return a.unionByName(b.withColumn(label, (F.lit(1) - F.col(label)).cast("int")))


def accuracy(df: DataFrame, label: str, prediction: str) -> float:
    """Share of rows whose prediction equals the label (0.0 on no rows)."""
    r = df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("a")).first()
    return float(r["a"] or 0.0)


def misclassified(df: DataFrame, label: str, prediction: str) -> DataFrame:
    return df.where(F.col(label) != F.col(prediction))


def dot(a: Column, weights: Sequence[float]) -> Column:
    """Dot product of an array column with fixed weights, unrolled into plain arithmetic."""
    total = None
    for j, w in enumerate(weights):
        term = F.element_at(a, j + 1) * F.lit(float(w))
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def squared_distance(a: Column, centre: Sequence[float]) -> Column:
    """Squared Euclidean distance of an array column to a fixed point, unrolled."""
    total = None
    for j, c in enumerate(centre):
        d = F.element_at(a, j + 1) - F.lit(float(c))
        total = d * d if total is None else total + d * d
    return total if total is not None else F.lit(0.0)
