"""Mix sources to target weights by systematic sampling.

Each source gets a target size; a document's expected number of copies is the
target over the source's size. Documents of a source stand in a line, each as
long as its expected copies, and the line starts at one random offset: a
document is emitted once for every whole number inside its stretch. Shorter
texts stand before longer ones, so what is taken of a source stays within about
one of its longest texts of the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import materialize
from quarry.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SHARE = 100_000  # rows of one source and size that are lined up together


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """(source, source_size, place, target) from one row (source, source_size) per source.

    Targets share the total of all sizes by weight and stop at ``most`` times the
    source's size; the excess is shared again until no target is above. Since a
    source with little text per weight reaches its limit first, one pass in that
    order finds who is limited. ``weights`` repeat over the sources in code point
    order, null last.
    """
    everything = Window.partitionBy()
    ranked = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weighed = ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") - 1) % len(weights) + 1))
    limit = most * F.col("source_size")
    line = Window.orderBy(limit / F.col("weight"), "place")
    earlier = line.rowsBetween(Window.unboundedPreceding, -1)
    before = lambda x: F.coalesce(F.sum(x).over(earlier), F.lit(0.0))
    level = weighed.withColumn("turn", F.row_number().over(line)).withColumn(
        "level", (F.sum("source_size").over(everything) - before(limit)) / (F.sum("weight").over(everything) - before(F.col("weight")))
    )
    free = F.min(F.when(F.col("level") * F.col("weight") < limit, F.struct("turn", "level"))).over(everything)
    return level.withColumn("free", free).select(
        "source", "source_size", "place",
        F.when(F.col("turn") < F.coalesce(F.col("free.turn"), F.lit(1 << 40)), limit).otherwise(F.col("free.level") * F.col("weight")).alias("target"),
    )


def draw_copies(
    docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
    weights: Sequence[float] = (1, 2, 3), most: float = 3, seed: int = 42,
) -> DataFrame:
    """(id, size, source_size, target, copies, taken): how often the mix takes each document.

    ``size`` counts the text's words (null: none) and ``taken`` is ``copies``
    times that. No document is copied more than ``most`` times, rounded up. Null
    is a source of its own. The same rows and seed give the same mix; repeated
    rows are lined up one after another.
    """
    sized, _ = materialize(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "sized",
    )
    totals, _ = materialize(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most), "targets")
    # The line of a source is built in three steps, so no task sees a whole source:
    # sizes, shares of the documents of one size, documents within a share.
    shares = sized.count() // SHARE + 16
    share = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(shares))
    placed = sized.join(totals, sized["source"].eqNullSafe(totals["source"])).select(
        "id", "size", "source_size", "target", "place", share.alias("share")
    )
    counts = placed.groupBy("place", "size", "share").agg(F.count("*").alias("n"))
    ahead = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = counts.groupBy("place", "size").agg(F.sum("n").alias("n"))
    sizes = sizes.select("place", "size", ahead(Window.partitionBy("place").orderBy("size")).alias("smaller"))
    starts = counts.withColumn("ahead", ahead(Window.partitionBy("place", "size").orderBy("share"))).join(sizes, ["place", "size"])
    starts = starts.select("place", "size", "share", (F.col("ahead") + F.col("smaller")).alias("start"))
    within = Window.partitionBy("place", "size", "share").orderBy(F.xxhash64(F.lit(seed + 1), "id"), "id")
    lined = placed.withColumn("nth", F.row_number().over(within) - 1).join(starts, ["place", "size", "share"])

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "place"), F.lit(1 << 40)) / float(1 << 40)
    reach = lambda n: F.floor(rate * n + offset)
    at = F.col("start") + F.col("nth")
    copies = reach(at + 1) - reach(at)
    return lined.withColumn("copies", copies).select(
        F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3, ... takes."""
    return draw_copies(read_table(spark, root, "documents", ["doc_id", "source", "text"]))
