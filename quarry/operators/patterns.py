"""Frequent itemsets and association rules (level-wise Apriori on DataFrames).

Baskets are rows holding an array of items. Mining runs one level at a time:

* level 1 counts single items with a partial (map-side) aggregate;
* baskets are cut down to frequent items and identical baskets are merged into
  weighted rows, so a basket repeated millions of times is counted once;
* baskets with very many frequent items, and all baskets that are mined in groups, are counted
  in blocks (``wide_baskets``);
* for the others, level k extends every frequent (k-1)-set found in a basket by the basket's
  larger items, keeps only candidates whose (k-1)-subsets are all frequent
  (a broadcast semi-join with a size-checked candidate table) and sums weights
  per candidate.

The support denominator ``N`` counts every basket, empty ones included, and
thresholds are inclusive: ``freq / N >= min_support`` in double precision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators import wide_baskets
from quarry.session import materialize

WIDE = 100  # baskets with more frequent items are counted block by block


def clean_items(items: Column) -> Column:
    """Distinct non-null items, sorted ascending by code point."""
    return F.array_sort(F.array_distinct(F.filter(items, lambda x: x.isNotNull())))


def baskets_from_pairs(pairs: DataFrame, key: str, item: str) -> DataFrame:
    """One basket per non-null key: the sorted distinct non-null items of its rows.

    A key whose items are all null yields an empty basket.
    """
    return (
        pairs.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(clean_items(F.collect_set(item)).alias("items"))
    )


def basket_count(df: DataFrame, key: str) -> int:
    """Number of distinct non-null keys, the support denominator."""
    return df.where(F.col(key).isNotNull()).select(key).distinct().count()


def baskets_from_delimited(df: DataFrame, col: str, sep: str) -> DataFrame:
    """A basket per non-null delimited string, split without trimming.

    Empty pieces (from doubled or trailing separators) are items of their own.
    """
    pattern = "".join("\\" + c if not c.isalnum() else c for c in sep)
    return df.where(F.col(col).isNotNull()).select(
        clean_items(F.split(F.col(col), pattern, -1)).alias("items")
    )


def baskets_from_text(df: DataFrame, col: str, keep: Sequence[str] = ()) -> DataFrame:
    """A basket per text: its distinct Unicode code points (order is lost).

    An empty text gives an empty basket, which still counts in ``N``.
    """
    chars = F.regexp_extract_all(F.col(col), F.lit("(?s)(.)"), 1)
    return df.select(*keep, clean_items(chars).alias("items"))


def _threshold(min_support: float, decay: float, k: int) -> float:
    return min_support * decay ** (k - 1)


def _frequent(counts: DataFrame, n: int | DataFrame, thr: float, by: list[str], min_count: int) -> DataFrame:
    """Counts that reach both limits, with their support among ``n`` baskets (per group: a table of them)."""
    counts = counts.join(n, by) if by else counts.withColumn("_n", F.lit(n))
    support = F.col("freq").cast("double") / F.col("_n").cast("double")
    enough = (F.col("freq") >= min_count) & (F.col("support") >= F.lit(thr))
    return counts.withColumn("support", support).where(enough).drop("_n")


def extend_itemsets(itemsets: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Candidate k-sets: every k-set all of whose (k-1)-subsets are in ``itemsets``.

    Two (k-1)-sets sharing their first k-2 items are joined on that prefix
    (an equi-join, never a cross product); the candidate is kept only if all
    of its k subsets of size k-1 are present (explode plus semi-join, then a
    count of matches per candidate). With ``by``, sets of each group extend
    sets of the same group only.
    """
    by = list(by)
    prev = itemsets.where(F.size("items") == k - 1).select(*by, "items")
    if k == 2:
        raise ValueError("size-2 candidates are all pairs of frequent items; mine them directly")
    a = prev.select(
        *by, F.slice("items", 1, k - 2).alias("prefix"), F.element_at("items", -1).alias("a_last")
    )
    b = prev.select(
        *by, F.slice("items", 1, k - 2).alias("prefix"), F.element_at("items", -1).alias("b_last")
    )
    joined = a.join(b, [*by, "prefix"]).where(F.col("a_last") < F.col("b_last"))
    cands = joined.select(
        *by, F.concat("prefix", F.array("a_last", "b_last")).alias("items")
    ).distinct()
    subsets = cands.select(
        *by,
        "items",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.lit(k - 1)),
                lambda i: F.filter("items", lambda _x, j: j != i),
            )
        ).alias("sub"),
    )
    present = subsets.join(
        prev.withColumnRenamed("items", "sub"), [*by, "sub"], "left_semi"
    )
    return present.groupBy(*by, "items").count().where(F.col("count") == k).select(*by, "items")


def _prune_to_frequent(weighted: DataFrame, singles: DataFrame) -> DataFrame:
    """Remove infrequent items from weighted baskets and merge those that become equal.

    The support threshold bounds how many items are frequent, however many baskets there
    are. So the baskets stay where they are and meet one row that lists these items.
    """
    known = singles.agg(F.collect_list("item").alias("_known"))
    pruned = weighted.crossJoin(known).select(F.array_intersect("items", "_known").alias("items"), "w")
    return pruned.where(F.size("items") >= 2).groupBy("items").agg(F.sum("w").alias("w"))


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float,
    max_size: int,
    decay: float = 1.0,
    items_col: str = "items",
    n_baskets: int | None = None,
    weight_col: str | None = None,
    by: Sequence[str] = (),
    min_count: int = 1,
) -> DataFrame:
    """All itemsets of 1 to ``max_size`` items whose support reaches the threshold.

    The threshold for size k is ``min_support * decay**(k-1)``; with ``decay``
    below 1 a k-set must reach its own threshold and all its (k-1)-subsets
    must have reached theirs. ``n_baskets`` overrides the denominator (for
    example when empty baskets are not rows of ``baskets``); ``weight_col``
    holds how many baskets a row stands for, one each without it. With ``by``
    each group of baskets is mined on its own, all groups in the same jobs, and
    its baskets are its denominator. Sets in fewer than ``min_count`` baskets
    are never frequent.

    Returns ``items ARRAY<STRING>, size INT, freq BIGINT, support DOUBLE``,
    after the columns of ``by``.
    """
    by = list(by)
    merged = (
        baskets.groupBy(*by, clean_items(F.col(items_col)).alias("items"))
        .agg(F.sum(weight_col).alias("w") if weight_col else F.count("*").alias("w"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    cached = [merged]
    if by:
        n = merged.groupBy(*by).agg(F.sum("w").alias("_n"))
    else:
        n = (merged.agg(F.sum("w")).first()[0] or 0) if n_baskets is None else n_baskets

    def frequent(counts: DataFrame, k: int) -> DataFrame:
        return _frequent(counts, n, _threshold(min_support, decay, k), by, min_count)

    single_items = merged.select(*by, "w", F.explode("items").alias("item"))
    singles = frequent(single_items.groupBy(*by, "item").agg(F.sum("w").alias("freq")), 1).persist(StorageLevel.MEMORY_AND_DISK)
    cached.append(singles)
    levels = [
        singles.select(
            *by, F.array("item").alias("items"), F.lit(1).alias("size"), "freq", "support"
        )
    ]

    if max_size >= 2 and by:
        # Baskets are intersected with their group's frequent items in place, and dealt into blocks once.
        known = singles.groupBy(*by).agg(F.collect_list("item").alias("_known"))
        pruned = merged.join(known, by).select(*by, F.array_intersect("items", "_known").alias("items"), "w")
        pruned = pruned.where(F.size("items") >= 2)
        sizes = n.select(*by, (F.floor(F.col("_n") / wide_baskets.BLOCK) + 1).alias("blocks"))
        weighted = wide_baskets.dealt_into_blocks(pruned.join(sizes, by), by).persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(weighted)
        for k in range(2, max_size + 1):
            counts = wide_baskets.count_grouped_itemsets(weighted, k, levels[-1] if k >= 3 else None, by).groupBy(*by, "items").agg(F.sum("freq").alias("freq"))
            level = frequent(counts, k).select(*by, "items", F.lit(k).alias("size"), "freq", "support").persist(StorageLevel.MEMORY_AND_DISK)
            cached.append(level)
            if level.isEmpty():
                break
            levels.append(level)
    elif max_size >= 2:
        weighted = _prune_to_frequent(merged, singles).persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(weighted)
        # Each state row is a frequent (k-1)-set inside a basket, with the
        # basket's items that sort after the set's last item.
        wide = weighted.where(F.size("items") > WIDE)
        has_wide = not wide.isEmpty()
        state = weighted.where(F.size("items") <= WIDE).select(
            *by, "w", F.posexplode("items").alias("p", "x"), F.col("items").alias("_all")
        ).select(
            *by,
            "w",
            F.array("x").alias("prefix"),
            F.expr("slice(_all, p + 2, size(_all))").alias("rest"),
        ).where(F.size("rest") > 0)
        frequent_prev = levels[0]
        for k in range(2, max_size + 1):
            ext = state.select(
                *by, "w", "prefix", F.posexplode("rest").alias("p", "x"), "rest"
            ).select(
                *by,
                "w",
                F.concat("prefix", F.array("x")).alias("prefix"),
                F.expr("slice(rest, p + 2, size(rest))").alias("rest"),
            )
            cands = None
            if k >= 3:
                cands = extend_itemsets(frequent_prev, k, by)
                ext = ext.join(
                    cands.withColumnRenamed("items", "prefix"),
                    [*by, "prefix"],
                    "left_semi",
                )
            counts = ext.groupBy(*by, F.col("prefix").alias("items")).agg(F.sum("w").alias("freq"))
            if has_wide:
                both = counts.unionByName(wide_baskets.count_itemsets(wide, k, cands, by))
                counts = both.groupBy(*by, "items").agg(F.sum("freq").alias("freq"))
            level = frequent(counts, k).select(
                *by, "items", F.lit(k).alias("size"), "freq", "support"
            ).persist(StorageLevel.MEMORY_AND_DISK)
            cached.append(level)
            if level.isEmpty():
                break
            levels.append(level)
            frequent_prev = level
            if k < max_size:
                state = ext.where(F.size("rest") > 0).join(
                    level.select(*by, F.col("items").alias("prefix")),
                    [*by, "prefix"],
                    "left_semi",
                ).persist(StorageLevel.MEMORY_AND_DISK)
                cached.append(state)

    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    out, _ = materialize(out, "itemsets")
    for df in cached:
        df.unpersist()
    return out.select(
        *by, "items", F.col("size").cast("int"), F.col("freq").cast("bigint"), F.col("support").cast("double")
    )


def itemset_support(baskets: DataFrame, itemsets: DataFrame, n_baskets: int | None = None) -> DataFrame:
    """Support of the supplied itemsets over all baskets, with no threshold.

    A basket is matched only against candidates that start with one of its
    items (an equi-join on the candidate's first item), then containment is
    tested with ``array_except``. A candidate found in no basket is omitted.
    """
    b = baskets.select(clean_items(F.col("items")).alias("items"))
    n = b.count() if n_baskets is None else n_baskets
    cands = itemsets.select(clean_items(F.col("items")).alias("cand")).distinct()
    cands = cands.where(F.size("cand") > 0).withColumn("first", F.col("cand")[0])
    weighted = b.where(F.size("items") > 0).groupBy("items").agg(F.count("*").alias("w"))
    probes = weighted.select("items", "w", F.explode("items").alias("first"))
    hits = probes.join(cands, "first").where(
        F.size(F.array_except("cand", "items")) == 0
    )
    counts = hits.groupBy(F.col("cand").alias("items")).agg(F.sum("w").cast("bigint").alias("freq"))
    return counts.select(
        "items", "freq", (F.col("freq").cast("double") / F.lit(float(max(n, 1)))).alias("support")
    )


def association_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Every rule X => Y from a split of a frequent set Z into non-empty X and Y.

    ``support = support(Z)``, ``confidence = support(Z) / support(X)``, kept
    when ``confidence >= min_confidence``. Y may hold several items. The
    antecedent's support is found by an equi-join of X to the itemsets.
    """
    sets = itemsets.select("items", "support")
    z = itemsets.where(F.col("size") >= 2).select("items", "support")
    splits = z.select(
        "items",
        "support",
        F.explode(F.sequence(F.lit(1), F.expr("shiftleft(1, size(items)) - 2"))).alias("m"),
    ).select(
        F.expr("filter(items, (x, i) -> ((m >> i) & 1) = 1)").alias("antecedent"),
        F.expr("filter(items, (x, i) -> ((m >> i) & 1) = 0)").alias("consequent"),
        "support",
    )
    # The planner broadcasts the itemsets when their (cached, measured) size is small.
    lhs = sets.select(F.col("items").alias("antecedent"), F.col("support").alias("sx"))
    rules = splits.join(lhs, "antecedent").select(
        "antecedent", "consequent", "support", (F.col("support") / F.col("sx")).alias("confidence")
    )
    return rules.where(F.col("confidence") >= F.lit(float(min_confidence)))


def suggest_items(baskets: DataFrame, key: str, rules: DataFrame) -> DataFrame:
    """Items that a basket lacks but that rules expect beside the items it has.

    A rule applies when the basket holds its whole antecedent; suggested items
    make no further rule apply. Each basket has a ``key`` of its own and looks up
    the rules that start with one of its items. Returns ``key, item``, the largest
    ``confidence`` among the applying rules and their number, ``rules``.
    """
    # Stored rules have a known size, so the planner needn't shuffle the baskets to find out that they are few.
    rules, _ = materialize(rules, "rules")
    held = baskets.select(key, "items", F.explode("items").alias("first"))
    by_first = rules.select("antecedent", "consequent", "confidence", F.col("antecedent")[0].alias("first"))
    applying = held.join(by_first, "first").where(F.size(F.array_except("antecedent", "items")) == 0)
    missing = applying.select(key, "items", "confidence", F.explode(F.array_except("consequent", "items")).alias("item"))
    best = missing.groupBy(key, "items", "item").agg(F.max("confidence").alias("confidence"), F.count("*").alias("rules"))
    return best.select(key, "item", "confidence", "rules")


def top_itemsets(itemsets: DataFrame, n: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """The n best-supported itemsets of each size (and group): freq descending, ties by items.

    The row-number filter lets Spark keep a partial top n per partition
    before the shuffle (window group limit).
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*by, "size").orderBy(F.desc("freq"), F.asc("items"))
    return (
        itemsets.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(*by, "size", "rank", "items", "freq", "support")
    )


def frequent_itemsets_seeded(
    baskets: DataFrame, seeds: DataFrame, min_support: float, max_size: int, n_baskets: int
) -> DataFrame:
    """Mining with the frequent single items and their supports supplied.

    Baskets are restricted to the seed items (keeping ``N``), sizes 2 and up
    are mined, and the seeds are returned as the size-1 level.
    """
    vocab = seeds.select(F.col("items")[0].alias("item"))
    merged = baskets.groupBy(clean_items(F.col("items")).alias("items")).agg(F.count("*").alias("w"))
    restricted = _prune_to_frequent(merged, vocab)
    mined = frequent_itemsets(restricted, min_support, max_size, n_baskets=n_baskets, weight_col="w")
    return seeds.select("items", "size", "freq", "support").unionByName(mined.where(F.col("size") >= 2))
