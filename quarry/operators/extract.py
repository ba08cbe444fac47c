"""Extraction jobs over landed payloads: chat messages, room statistics,
directory listings and streamer names from room pages.

All parsing is done with built-in expressions (regular expressions and
``from_json``), so it runs inside whole-stage code generation on executors.
"""

from __future__ import annotations

import html as _html

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.fields import field_text, field_value, strict_int, utc_date

CHAT_COLUMNS = [
    "room_id",
    "day",
    "seq",
    "received_at",
    "user_id",
    "nickname",
    "level",
    "content",
    "badge",
    "badge_level",
    "color",
]

NO_BADGE = "NONE"


def chat_messages(payloads: DataFrame, col: str = "payload", dedupe: bool = True) -> DataFrame:
    """One row per chat message in landed payloads.

    A message needs a non-empty ``txt`` and ``uid``; other payloads (gifts,
    entries, keep-alives, null or truncated ones) give no row. Strings are
    kept exactly as written. ``level``, ``bl`` and ``col`` become integers,
    0 when absent or not an integer; a missing or empty badge is ``NONE``.
    ``day`` is the UTC date of ``received_at``. With ``dedupe`` a repeated
    ``seq`` (a payload delivered twice) gives one row; the filter runs
    before the de-duplicating shuffle, so only messages are shuffled.
    """
    p = F.col(col)

    def iv(key: str):
        return F.coalesce(strict_int(field_text(p, key)), F.lit(0))

    badge = field_text(p, "bnn")
    msgs = payloads.where(p.contains("txt@=")).select(
        "room_id",
        utc_date(F.col("received_at")).alias("day"),
        "seq",
        "received_at",
        field_text(p, "uid").alias("user_id"),
        field_value(p, "nn").alias("nickname"),
        iv("level").alias("level"),
        field_text(p, "txt").alias("content"),
        F.when(badge == "", F.lit(NO_BADGE)).otherwise(badge).alias("badge"),
        iv("bl").alias("badge_level"),
        iv("col").alias("color"),
    ).where((F.length("content") > 0) & (F.length("user_id") > 0))
    if dedupe:
        msgs = msgs.dropDuplicates(["seq"])
    return msgs.select(*CHAT_COLUMNS)


def gifts(payloads: DataFrame, col: str = "payload") -> DataFrame:
    """One row per gift message (type ``dgb``) with a sender and a kind of gift.

    ``gifts`` is how many were sent at once, 1 when the payload gives no
    integer. A repeated ``seq`` gives one row.
    """
    p = F.col(col)
    return payloads.where(p.contains("dgb") & (field_text(p, "type") == "dgb")).select(
        "room_id",
        utc_date(F.col("received_at")).alias("day"),
        "seq",
        field_text(p, "uid").alias("user_id"),
        field_text(p, "gfid").alias("gift_id"),
        F.coalesce(strict_int(field_text(p, "gfcnt"), "bigint"), F.lit(1)).alias("gifts"),
    ).where((F.length("user_id") > 0) & (F.length("gift_id") > 0)).dropDuplicates(["seq"])


def room_stats(snapshots: DataFrame, col: str = "payload") -> DataFrame:
    """Heat and followers from room-info responses, one row per kept response.

    A response is kept when it is valid JSON with ``error`` 0 and ``data`` an
    object. ``hot = data.hn`` and ``fans = data.fans_num`` accept JSON numbers
    or numeric strings and are null when missing or not an integer.
    """
    env = F.from_json(F.col(col), "error bigint, data string")
    return (
        snapshots.select("room_id", "received_at", env.alias("_env"))
        .where((F.col("_env.error") == 0) & F.ltrim(F.col("_env.data")).startswith("{"))
        .select(
            "room_id",
            utc_date(F.col("received_at")).alias("day"),
            "received_at",
            F.from_json(F.col("_env.data"), "hn string, fans_num string").alias("_d"),
        )
        .select(
            "room_id",
            "day",
            "received_at",
            strict_int(F.col("_d.hn"), "bigint").alias("hot"),
            strict_int(F.col("_d.fans_num"), "bigint").alias("fans"),
        )
    )


LISTING_SCHEMA = (
    "error bigint, data array<struct<room_id: string, room_src: string, nickname: string>>"
)


def room_listing(listings: DataFrame, col: str = "payload", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per room listed in directory responses.

    ``room_id`` is the decimal text whether JSON gives a number or a string;
    ``file_name`` is ``nickname_roomid.jpg`` with nothing cleaned. Columns
    named in ``keep`` are carried from each response to its rows.
    """
    env = F.from_json(F.col(col), LISTING_SCHEMA)
    kept = list(keep)
    return (
        listings.select("listing_id", *kept, env.alias("_env"))
        .where(F.col("_env.error") == 0)
        .select("listing_id", *kept, F.posexplode("_env.data").alias("position", "_r"))
        .select(
            "listing_id",
            *kept,
            F.col("position").cast("int").alias("position"),
            F.col("_r.room_id").alias("room_id"),
            F.col("_r.nickname").alias("nickname"),
            F.col("_r.room_src").alias("image_url"),
            F.concat(F.col("_r.nickname"), F.lit("_"), F.col("_r.room_id"), F.lit(".jpg")).alias(
                "file_name"
            ),
        )
    )


@F.pandas_udf(T.StringType())
def _unescape_html(s: pd.Series) -> pd.Series:
    return s.map(lambda v: _html.unescape(v) if isinstance(v, str) else v)


def element_text(df: DataFrame, col: str, tag: str = "a", css_class: str = "zb-name") -> DataFrame:
    """Adds ``name``: the text of the first ``tag`` element carrying ``css_class``.

    The class attribute is split on white space and compared case-sensitively;
    inner tags are stripped, character references decoded, and white space
    kept as is. ``name`` is null when no such element exists.
    """
    elements = F.regexp_extract_all(
        F.col(col), F.lit(rf"(?is)<{tag}(?:\s[^>]*)?>.*?</{tag}\s*>"), 0
    )

    def class_value(e):
        opening = F.regexp_extract(e, rf"(?is)^<{tag}(\s[^>]*)?>", 1)
        dq = F.regexp_extract(opening, r"(?is)\sclass\s*=\s*\"([^\"]*)\"", 1)
        sq = F.regexp_extract(opening, r"(?is)\sclass\s*=\s*'([^']*)'", 1)
        bare = F.regexp_extract(opening, r"(?is)\sclass\s*=\s*([^\s\"'>]+)", 1)
        return F.concat_ws(" ", dq, sq, bare)

    token = rf"(^|\s){css_class}(\s|$)"
    hits = F.filter(elements, lambda e: class_value(e).rlike(token))
    first = F.try_element_at(hits, F.lit(1))
    inner = F.regexp_extract(first, rf"(?is)^<{tag}(?:\s[^>]*)?>(.*)</{tag}\s*>$", 1)
    text = F.regexp_replace(inner, r"<[^>]*>", "")
    decoded = F.when(text.contains("&"), _unescape_html(text)).otherwise(text)
    return df.withColumn("name", F.when(F.size(hits) > 0, decoded))
