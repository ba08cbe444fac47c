"""Turn raw documents into packed training sequences, stage by stage.

Each stage gets the documents that its predecessor kept, and its result is
written to the shared work folder before the next one starts, so a lost
executor costs at most the current stage. All but the last return the columns
of ``documents``. Ids are taken to be unique; rows repeated under one id share
its fate, and null counts as an id of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.mixing import draw_copies
from quarry.llm.packing import pack_with_stored_vocabulary
from quarry.llm.quality import judge_quality
from quarry.llm.simhash import near_duplicates
from quarry.llm.suffix_tree import remove_repeated_words
from quarry.session import materialize, remove_own_output
from quarry.sources.tables import read_table


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is among ``ids``."""
    ids = ids.select(F.col("doc_id").alias("kept_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _only(docs, judge_quality(docs.select("doc_id", "text")).where("kept"))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _only(docs, near_duplicates(docs).where("doc_id <=> component_id"))


def without_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 35 words and more that occur again; the rest is joined by spaces.

    Documents that are nothing but such passages go.
    """
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row")
    cut = remove_repeated_words(docs.select("doc_id", "text", others)).where("kept <> ''")
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return cut.select(*((new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns))


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their target weights."""
    copies = draw_copies(docs).groupBy(F.col("doc_id").alias("drawn_id")).agg(F.max("copies").cast("int").alias("copies"))
    drawn = docs.join(copies.where("copies > 0"), docs["doc_id"].eqNullSafe(copies["drawn_id"]))
    return drawn.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize with the vocabulary in TOKENIZER_DIR and fill sequences of 2048 ids."""
    return pack_with_stored_vocabulary(docs)


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("repeated_passages", without_repeats),
    ("source_mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs, previous = read_table(spark, root, "documents"), None
    for name, stage in STAGES:
        docs, path = materialize(stage(spark, docs, root), name)
        if previous:
            remove_own_output(spark, previous)
        previous = path
    return docs
