"""Allow or block web addresses by pattern rules.

Most rules have nothing to do with most addresses. Every rule is filed under
the rarest of the words that its matches must contain; an address looks up its
own words there, and only the rules it finds run their regular expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_WORD = r"[^a-z0-9]+"

# Words that mark a host as advertising, gambling, adult or junk.
HOST_WORDS = (
    "ads", "adult", "bets", "betting", "casino", "clickbait", "escort", "farm", "jackpot", "pills",
    "poker", "porn", "sex", "spam", "track", "tracker", "viagra", "warez", "xxx",
)


@dataclass(frozen=True)
class Rule:
    """``pattern`` runs on host and path, joined; every match contains ``words`` as whole words.

    Among the rules that match an address, the highest ``rank`` decides, and
    then the longest name.
    """

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    rank: int


def address_rule(address: str, verdict: str) -> Rule:
    """A rule like ``example.net/en/``: that host and its subdomains, paths starting with the given one."""
    words = re.findall(r"[a-z0-9]+(?=[^a-z0-9])", address.lower())
    return Rule(address, verdict, rf"^(?:[^/]*\.)?{re.escape(address)}", tuple(words), 1)


def host_word_rule(word: str, verdict: str = "block") -> Rule:
    """Hosts that have ``word`` between dots or hyphens."""
    return Rule(f"*{word}*", verdict, rf"^(?:[^/]*[.-])?{word}(?:[.-][^/]*)?(?:/|$)", (word,), 0)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for text without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def judge_urls(pages: DataFrame, rules: Iterable[Rule], url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` plus host, path, rule, verdict; without a matching rule the verdict is ``default``.

    Columns of ``pages`` that have one of these names give way to the result.

    Each distinct address is judged once, so repeated rows and crowded hosts
    cost little. Rules without a whole word are tried on every address.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url_col).cast("string"))
    parsed = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    addresses = parsed.select("host", "path").distinct()
    address = F.concat("host", "path")
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.translate(address, UPPER, LOWER), NO_WORD)))
    looked_up = addresses.select("host", "path", F.explode(words).alias("word"))

    rows = [(r.name, r.verdict, r.pattern, list(r.words) or [""], r.rank) for r in rules]
    book = spark.createDataFrame(rows, "name string, verdict string, pattern string, words array<string>, rank int")
    book = book.select("name", "verdict", "pattern", "rank", F.explode("words").alias("word"))
    seen = looked_up.join(book.select("word").distinct(), "word").groupBy("word").agg(F.count("*").alias("n"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))
    index = book.join(seen, "word", "left").groupBy("name", "verdict", "pattern", "rank").agg(rarest["word"].alias("word"))

    hits = looked_up.join(index, "word").where(F.expr("concat(host, path) rlike pattern"))
    best = F.max(F.struct("rank", F.length("name").alias("size"), "name", "verdict")).alias("best")
    judged = hits.groupBy("host", "path").agg(best)
    return parsed.join(judged, ["host", "path"], "left").select(
        *(f"`{c}`" for c in parsed.columns),
        F.col("best.name").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path and verdict of every page; host words decide where no address rule fits."""
    rules = [
        address_rule("net/", "block"),
        address_rule("example.net/en/", "allow"),
        address_rule("example.com/de/", "block"),
        address_rule("org/fr/", "allow"),
    ]
    pages = read_table(spark, root, "pages", ["page_id", "url"])
    judged = judge_urls(pages, rules + [host_word_rule(w) for w in HOST_WORDS])
    named = F.when(F.col("rule").isin([r.name for r in rules]), F.col("rule"))
    return judged.select("page_id", "host", "path", named.alias("rule"), "verdict")
