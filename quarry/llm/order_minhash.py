"""Fingerprint documents with Order MinHash, which is sensitive to edit distance.

Word pairs are numbered by occurrence, so repetitions count, and hashed. The
hashes fall into slots; each slot selects its two smallest and hashes those word
pairs in the order in which they stand in the text. A slot that gets fewer than
two, as in short texts, takes the rest from the whole text, by a hash order of
its own. Two fingerprints agree in a slot when the texts share both pairs in the
same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import materialize
from quarry.sources.tables import read_table

SLOTS = 32
PLACE = (1 << 30) - 1  # low bits that hold a word pair's place in the text
SPACE = r"[\x20\x09-\x0D]+"


def with_slots(df: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Add a fingerprint column (array of ``SLOTS`` strings, null where empty) for each text column.

    ``texts`` maps new names to text columns without nulls. Texts with fewer
    than two word pairs are fingerprinted as a whole, in the first slot.
    """
    kept = [F.col(f"`{c}`") for c in df.columns]
    c = lambda step, name: f"__{step}_{name}"
    count = lambda a: F.when(F.size(a) > 0, F.sequence(F.lit(0), F.size(a) - 1)).otherwise(F.array().cast("array<int>"))

    def stage(df: DataFrame, step: str, make, keep: tuple[str, ...] = ()) -> DataFrame:
        old = [c(k, n) for k in keep for n in texts]
        return df.select(*kept, *old, *(make(n, t).alias(c(step, n)) for n, t in texts.items()))

    hash_of, place_of = lambda x: F.shiftright(x, 30), lambda x: x.bitwiseAND(F.lit(PLACE))
    slot_of = lambda x: F.shiftright(x, 58)

    def hashed(n: str, _: str) -> Column:
        w = c("w", n)
        pair = lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1)).bitwiseAND(F.lit(~PLACE)).bitwiseOR(i.cast("long"))
        places = F.when(F.size(w) > 1, F.sequence(F.lit(0), F.size(w) - 2)).otherwise(F.array().cast("array<int>"))
        return F.sort_array(F.transform(places, pair))

    def first_of_kind(n: str, _: str) -> Column:
        s = c("s", n)
        return F.filter(count(s), lambda i: ~hash_of(F.get(s, i)).eqNullSafe(hash_of(F.get(s, i - 1))))

    def numbered(n: str, _: str) -> Column:
        s, first = c("s", n), c("f", n)

        def occurrences(a: Column, j: Column) -> Column:
            same = F.slice(s, a + 1, F.coalesce(F.get(first, j + 1), F.size(s)) - a)
            return F.transform(same, lambda x, number: packed(F.xxhash64(hash_of(x), number), place_of(x)))

        packed = lambda h, place: (
            F.shiftleft(h.bitwiseAND(F.lit(SLOTS - 1)), 58)
            .bitwiseOR(F.shiftleft(F.shiftright(h, 5).bitwiseAND(F.lit((1 << 28) - 1)), 30))
            .bitwiseOR(place)
        )
        return F.sort_array(F.flatten(F.transform(first, occurrences)))

    def smallest(n: str, _: str) -> Column:
        p = c("p", n)
        return F.filter(p, lambda x, i: ~slot_of(x).eqNullSafe(slot_of(F.get(p, i - 2))))

    def in_order(n: str, x: Column, y: Column) -> Column:
        w = c("w", n)
        a, b = F.least(place_of(x), place_of(y)).cast("int"), F.greatest(place_of(x), place_of(y)).cast("int")
        pairs = F.xxhash64(F.get(w, a), F.get(w, a + 1), F.get(w, b), F.get(w, b + 1))
        return F.lower(F.lpad(F.hex(pairs.bitwiseAND(F.lit(0xFFFF))), 4, "0"))

    def tuples(n: str, _: str) -> Column:
        chosen = c("c", n)

        def ordered(x: Column, i: Column) -> Column:
            y = F.get(chosen, i + 1)
            return F.when(slot_of(x) == slot_of(y), F.struct(slot_of(x).cast("int").alias("slot"), in_order(n, x, y).alias("digits")))

        return F.filter(F.transform(chosen, ordered), lambda x: x.isNotNull())

    def refilled(n: str, _: str) -> Column:
        """For each slot without two pairs: its own pair if it has one, then the smallest others in the slot's order."""
        p = c("p", n)

        def two(j: Column) -> Column:
            own_order = lambda x: F.shiftrightunsigned(F.xxhash64(hash_of(x), j), 1).bitwiseAND(F.lit(~PLACE)).bitwiseOR(place_of(x))
            key = lambda x: F.when(slot_of(x) == j, place_of(x) - F.lit(1 << 62)).otherwise(own_order(x))
            return F.struct(j.alias("slot"), F.slice(F.sort_array(F.transform(p, key)), 1, 2).alias("pairs"))

        short = F.array_except(F.sequence(F.lit(0), F.lit(SLOTS - 1)), F.transform(c("t", n), lambda x: x["slot"]))
        return F.transform(F.when(F.size(p) > 1, short).otherwise(F.array().cast("array<int>")), two)

    def completed(n: str, _: str) -> Column:
        digits = lambda x: in_order(n, F.get(x["pairs"], F.lit(0)), F.get(x["pairs"], F.lit(1)))
        return F.concat(c("t", n), F.transform(c("r", n), lambda x: F.struct(x["slot"].alias("slot"), digits(x).alias("digits"))))

    def slots(n: str, text: str) -> Column:
        digits = F.lower(F.lpad(F.hex(F.xxhash64(text).bitwiseAND(F.lit(0xFFFF))), 4, "0"))
        whole = F.array(F.struct(F.lit(0).alias("slot"), digits.alias("digits")))
        return F.map_from_entries(F.when(F.size(c("a", n)) > 0, F.col(c("a", n))).otherwise(whole))

    def listed(n: str) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda j: F.element_at(c("m", n), j)).alias(n)

    df = stage(df, "w", lambda n, t: F.array_remove(F.split(t, SPACE), ""))
    df = stage(df, "s", hashed, ("w",))
    df = stage(df, "f", first_of_kind, ("w", "s"))
    df = stage(df, "p", numbered, ("w",))
    df = stage(df, "c", smallest, ("w", "p"))
    df = stage(df, "t", tuples, ("w", "p"))
    df = stage(df, "r", refilled, ("w", "t"))
    df = stage(df, "a", completed)
    df = stage(df, "m", slots)
    return df.select(*kept, *map(listed, texts))


def as_text(slots: Column) -> Column:
    """Four hexadecimal digits per slot, ``----`` where it is empty."""
    return F.array_join(slots, "", "----")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal slots among those that either text fills."""
    both = F.zip_with(a, b, lambda x, y: F.when(x.isNotNull() | y.isNotNull(), F.coalesce(x == y, F.lit(False))))
    filled = F.filter(both, lambda x: x.isNotNull())
    return F.size(F.filter(filled, lambda x: x)) / F.size(filled)


def following(ids: DataFrame) -> DataFrame:
    """(id, next_id, wanted) from distinct (id, n_chars): the next id in order (the first after the last).

    ``wanted`` is a quarter of the row's own length. Ids are sorted into ranges,
    and only the ranges' first ids meet in one place.
    """
    spark = ids.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged, _ = materialize(ids.repartitionByRange(parts, "id").withColumn("range", F.spark_partition_id()), "id_ranges")
    order = Window.orderBy("range")
    firsts = ranged.groupBy("range").agg(F.min("id").alias("first"))
    after = F.coalesce(F.lead("first").over(order), F.first("first").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    firsts = firsts.select("range", after.alias("after"))
    own = Window.partitionBy("range").orderBy("id")
    lined = ranged.withColumn("next_id", F.lead("id").over(own)).join(firsts, "range")
    return lined.select("id", F.coalesce("next_id", "after").alias("next_id"), F.floor(F.col("n_chars") / 4).cast("int").alias("wanted"))


def compare_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and the text with its last quarter replaced by the next document's beginning.

    Returns id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited text and to the next
    document). The next document is the one with the next larger id; after the
    last comes the first. Null texts count as empty. Repeated ids are compared
    with one row of the next id, the largest text among them.
    """
    base = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    line, _ = materialize(following(base.groupBy("id").agg(F.max(F.length("text")).alias("n_chars"))), "next_ids")
    asked = line.select(F.col("next_id"), F.col("id").alias("asker"), "wanted")
    heads = base.join(asked, base["id"] == asked["next_id"]).select(F.col("asker").alias("id"), F.expr("left(text, wanted)").alias("head"))
    heads = heads.groupBy("id").agg(F.max("head").alias("head"))
    kept = F.expr("left(text, length(text) - cast(floor(length(text) / 4) as int))")
    edited = F.concat(kept, F.expr("left(head, cast(floor(length(text) / 4) as int))"))
    texts = base.join(heads, "id").select("id", "text", edited.alias("edited"))
    made = with_slots(texts, {"slots": "text", "edited_slots": "edited"}).select(
        "id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "slots", "edited_slots"
    )
    made, _ = materialize(made, "order_minhash")
    others = made.groupBy(F.col("id").alias("next_id")).agg(F.max("slots").alias("next_slots"))
    return made.join(line.select("id", "next_id"), "id").join(others, "next_id").select(
        F.col("id").alias(id_col), "n_chars", "edited_sha256",
        as_text(F.col("slots")).alias("fingerprint"), as_text(F.col("edited_slots")).alias("edited_fingerprint"),
        likeness(F.col("slots"), F.col("edited_slots")).alias("near_edited"),
        likeness(F.col("slots"), F.col("next_slots")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document beside those of its edited text and of the next document."""
    return compare_edits(read_table(spark, root, "documents", ["doc_id", "text"]))
