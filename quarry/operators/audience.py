"""Audience report over the chat table, per room and day (or any grouping).

Every operator takes the chat table (see ``extract.chat_messages``) and
``by``, the grouping columns. The plans aggregate in two steps: first per
sender (or per badge and sender), a shuffle on a key with many distinct
values, then per group with partial aggregation. A room holding a large
share of all messages therefore never sends its raw rows to one task.

A sender's profile in a group is their message with the smallest ``seq``
(``min`` over a struct led by ``seq``, which aggregates partially).
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.colors import color_name
from quarry.operators.extract import NO_BADGE
from quarry.operators.features import numbered

BY = ("room_id", "day")


def viewer_profiles(chat: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """One row per sender and group: the first message's fields and the message count."""
    by = list(by)
    first = F.min(
        F.struct("seq", "nickname", "level", "badge", "badge_level", "color")
    ).alias("p")
    return (
        chat.groupBy(*by, "user_id")
        .agg(
            first,
            F.count("*").alias("messages"),
            F.count_if(F.col("color") == 0).alias("white"),
        )
        .select(
            *by,
            "user_id",
            F.col("p.seq").alias("first_seq"),
            F.col("p.nickname").alias("nickname"),
            F.col("p.level").alias("level"),
            F.col("p.badge").alias("badge"),
            F.col("p.badge_level").alias("badge_level"),
            F.col("p.color").alias("color"),
            "messages",
            "white",
        )
    )


def badge_holders(chat: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """For every badge other than ``NONE``: each wearer's first message with it."""
    by = list(by)
    return (
        chat.where(F.col("badge") != NO_BADGE)
        .groupBy(*by, "badge", "user_id")
        .agg(F.min(F.struct("seq", "level", "badge_level")).alias("h"))
        .select(
            *by,
            "badge",
            "user_id",
            F.col("h.seq").alias("seq"),
            F.col("h.level").alias("level"),
            F.col("h.badge_level").alias("badge_level"),
        )
    )


def badge_profiles(holders: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per badge and group: wearers, mean badge level, mean level, holders below level."""
    by = list(by)
    return holders.groupBy(*by, "badge").agg(
        F.count("*").alias("wearers"),
        F.avg(F.col("badge_level").cast("double")).alias("mean_badge_level"),
        F.avg(F.col("level").cast("double")).alias("mean_level"),
        F.count_if(F.col("badge_level") < F.col("level")).alias("below_level"),
    )


def leading_badge(profiles: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """The badge with the most wearers per group, ties to the smallest badge."""
    by = list(by)
    key = F.struct((-F.col("wearers")).alias("nw"), F.col("badge").alias("b"))
    best = F.min_by(F.struct("badge", "wearers", "mean_badge_level", "below_level"), key)
    return profiles.groupBy(*by).agg(best.alias("t")).select(
        *by,
        F.col("t.badge").alias("top_badge"),
        F.col("t.wearers").alias("top_badge_wearers"),
        F.col("t.mean_badge_level").alias("mean_badge_level"),
        F.col("t.below_level").alias("badge_below_level"),
    )


def ranked(df: DataFrame, by: Sequence[str], order, n: int) -> DataFrame:
    """Rows ranked 1..n within each group (a top-n the planner limits per partition)."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def top_chatters(profiles: DataFrame, by: Sequence[str] = BY, n: int = 5) -> DataFrame:
    by = list(by)
    top = ranked(profiles, by, [F.desc("messages"), F.asc("user_id")], n)
    return top.select(*by, "rank", "user_id", "nickname", "messages")


def top_badges(profiles: DataFrame, by: Sequence[str] = BY, n: int = 5) -> DataFrame:
    by = list(by)
    top = ranked(profiles, by, [F.desc("wearers"), F.asc("badge")], n)
    return top.select(*by, "rank", "badge", "wearers")


def top_badge_shares(top: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Each leading badge's percentage of the wearers of the returned badges only."""
    by = list(by)
    total = F.sum("wearers").over(Window.partitionBy(*by))
    return top.select(*by, "rank", "badge", (F.lit(100.0) * F.col("wearers") / total).alias("percent"))


def leading_badge_holders(holders: DataFrame, leading: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Holders of the group's leading badge (a semi-join on group and badge)."""
    by = list(by)
    keys = leading.where(F.col("top_badge").isNotNull()).select(*by, F.col("top_badge").alias("badge"))
    # One row per group: adaptive execution broadcasts it when its measured size is small.
    return holders.join(keys, [*by, "badge"], "left_semi")


def audience_report(chat: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """One summary row per group: messages, senders, colours, levels and the leading badge.

    Messages are aggregated once, per sender and badge; a sender's profile is
    the row with their first message. Totals and badges then come from the
    same table of one row per group and badge.
    """
    by = list(by)
    worn = chat.groupBy(*by, "user_id", "badge").agg(
        F.min(F.struct("seq", "level", "badge_level")).alias("first"),
        F.count("*").alias("messages"),
        F.count_if(F.col("color") == 0).alias("white"),
    )
    earliest = F.min("first.seq").over(Window.partitionBy(*by, "user_id"))
    level, badge_level = F.col("first.level"), F.col("first.badge_level")
    profile_level = F.when(F.col("is_profile"), level)
    badges = worn.withColumn("is_profile", F.col("first.seq") == earliest).groupBy(*by, "badge").agg(
        F.sum("messages").alias("messages"),
        F.sum("white").alias("white"),
        F.count_if("is_profile").alias("viewers"),
        F.sum(profile_level).alias("levels"),
        F.count(profile_level).alias("known_levels"),
        F.count("*").alias("wearers"),
        F.avg(badge_level.cast("double")).alias("mean_badge_level"),
        F.count_if(badge_level < level).alias("below_level"),
    )
    ranked_badge = F.struct((-F.col("wearers")).alias("fewer"), "badge", "wearers", "mean_badge_level", "below_level")
    return badges.groupBy(*by).agg(
        F.sum("messages").alias("messages"),
        F.sum("viewers").alias("viewers"),
        F.sum("white").alias("white_messages"),
        (F.sum("levels") / F.sum("known_levels")).alias("mean_level"),
        F.min(F.when(F.col("badge") != NO_BADGE, ranked_badge)).alias("top"),
    ).select(
        *by,
        "messages",
        "viewers",
        "white_messages",
        (F.col("messages") - F.col("white_messages")).alias("colored_messages"),
        "mean_level",
        F.col("top.badge").alias("top_badge"),
        F.col("top.wearers").alias("top_badge_wearers"),
        F.col("top.mean_badge_level").alias("mean_badge_level"),
        F.col("top.below_level").alias("badge_below_level"),
    )


def color_counts(chat: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Messages per colour code; tied colours share a rank."""
    by = list(by)
    counts = chat.groupBy(*by, "color").agg(F.count("*").alias("messages"))
    w = Window.partitionBy(*by).orderBy(F.desc("messages"))
    return counts.withColumn("rank", F.rank().over(w)).select(*by, "color", "messages", "rank")


def color_shares(chat: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Named non-white colours with their share of the coloured messages."""
    by = list(by)
    counts = chat.where(F.col("color") != 0).groupBy(*by, "color").agg(F.count("*").alias("messages"))
    total = F.sum("messages").over(Window.partitionBy(*by))
    return counts.select(
        *by,
        "color",
        color_name(F.col("color")).alias("name"),
        "messages",
        (F.lit(100.0) * F.col("messages") / total).alias("percent"),
    )


def level_histogram(df: DataFrame, value: str, count_name: str, by: Sequence[str] = BY) -> DataFrame:
    """Rows per integer value from the group's smallest to largest, zero-filled."""
    by = list(by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count("*").alias(count_name))
    bounds = counts.groupBy(*by).agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    bins = bounds.select(*by, F.explode(F.sequence("lo", "hi")).alias(value))
    return (
        bins.join(counts, [*by, value], "left")
        .select(*by, F.col(value).cast("int").alias(value), F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name))
    )


def legacy_level_histogram(profiles: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Sender levels in the legacy report's bins, for comparison with old charts.

    Edges run from the smallest level ``lo`` to ``E``, the largest even value
    not above the maximum; the last bin is closed and takes levels ``E-1`` and
    ``E``; levels above ``E`` are not counted; no bins when ``E <= lo``.
    """
    by = list(by)
    # Senders per level first (partial aggregation), so the bounds join and
    # the re-binning see one row per level, however many senders a group has.
    counts = (
        profiles.where(F.col("level").isNotNull())
        .groupBy(*by, "level")
        .agg(F.count("*").alias("n"))
    )
    bounds = counts.groupBy(*by).agg(F.min("level").alias("lo"), F.max("level").alias("hi")).withColumn(
        "E", F.when(F.col("hi") % 2 == 0, F.col("hi")).otherwise(F.col("hi") - 1)
    )
    binned = (
        counts.join(bounds, by)
        .where(F.col("level") <= F.col("E"))
        .select(
            *by,
            F.when(F.col("level") == F.col("E"), F.col("E") - 1).otherwise(F.col("level")).alias("bin_start"),
            "n",
        )
        .groupBy(*by, "bin_start")
        .agg(F.sum("n").alias("senders"))
    )
    bins = bounds.where(F.col("E") > F.col("lo")).select(
        *by, F.explode(F.sequence("lo", F.col("E") - 1)).alias("bin_start")
    )
    return bins.join(binned, [*by, "bin_start"], "left").select(
        *by,
        F.col("bin_start").cast("int").alias("bin_start"),
        F.coalesce(F.col("senders"), F.lit(0)).cast("bigint").alias("senders"),
    )


def viewer_count_approx(chat: DataFrame, by: Sequence[str] = BY, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct senders per group (DataSketches sketches).

    A sketch keeps small groups as a list of 26-bit hash coupons, so counts
    up to a few thousand are exact in practice (no register collisions), and
    switches to 2**lg_config_k registers beyond (relative standard error
    about 1.04 / sqrt(2**14), under 1%). Sketches merge map-side, so no sender
    list is ever shuffled; repeated rows and row order do not change the
    estimate.
    """
    by = list(by)
    sketch = F.hll_sketch_agg("user_id", lg_config_k)
    return chat.groupBy(*by).agg(F.hll_sketch_estimate(sketch).cast("double").alias("viewers_approx"))


def hourly_activity(chat: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Messages and distinct senders per group and UTC hour; hours without messages have no row.

    Messages are counted per sender first, so a busy hour is never gathered whole.
    """
    hour = F.pmod(F.floor(F.unix_seconds("received_at") / 3600), F.lit(24)).cast("int").alias("hour")
    per_sender = chat.groupBy(*by, hour, "user_id").agg(F.count("*").alias("n"))
    return per_sender.groupBy(*by, "hour").agg(F.sum("n").alias("messages"), F.count("*").alias("viewers"))


def first_seen(chat: DataFrame) -> DataFrame:
    """Senders per room and day, split into those who never wrote in the room before and those who return.

    One list of days per room and sender tells both; repeated messages change nothing.
    """
    days = chat.groupBy("room_id", "user_id").agg(F.array_sort(F.collect_set("day")).alias("days"))
    seen = days.select("room_id", F.posexplode("days").alias("nth", "day"))
    return seen.groupBy("room_id", "day").agg(
        F.count("*").alias("viewers"), F.count_if(F.col("nth") == 0).alias("new_viewers"), F.count_if(F.col("nth") > 0).alias("returning_viewers")
    )


def room_moves(chat: DataFrame) -> DataFrame:
    """(src, dst, moves): how often senders wrote in room ``dst`` next after room ``src``.

    Messages are put in order within each sender's hours; only the first and last
    room of an hour are then compared with the neighbouring hours, so even a sender
    of very many messages is spread over tasks.
    """
    hour = F.floor(F.unix_micros("received_at") / 3_600_000_000).alias("hour")
    order = F.struct("received_at", "seq")
    sent = chat.select("user_id", hour, "received_at", "seq", "room_id")
    in_hour = Window.partitionBy("user_id", "hour").orderBy("received_at", "seq")
    within = sent.select(F.lag("room_id").over(in_hour).alias("src"), F.col("room_id").alias("dst"))
    hours = sent.groupBy("user_id", "hour").agg(F.min_by("room_id", order).alias("first"), F.max_by("room_id", order).alias("last"))
    by_hour = Window.partitionBy("user_id").orderBy("hour")
    between = hours.select(F.lag("last").over(by_hour).alias("src"), F.col("first").alias("dst"))
    moves = within.unionByName(between).where("src <> dst")
    return moves.groupBy("src", "dst").agg(F.count("*").alias("moves"))


def badge_retention(holders: DataFrame, chat: DataFrame) -> DataFrame:
    """Holders per room, day and badge, and those of them who chat in the room on a later day.

    A sender returns if their last day in the room is later, so one date per
    room and sender is all that is joined.
    """
    last = chat.groupBy("room_id", "user_id").agg(F.max("day").alias("last_day"))
    returned = F.count_if(F.col("last_day") > F.col("day"))
    seen = holders.select("room_id", "day", "badge", "user_id").join(last, ["room_id", "user_id"])
    out = seen.groupBy("room_id", "day", "badge").agg(F.count("*").alias("holders"), returned.alias("returned"))
    return out.withColumn("retention", F.col("returned") / F.col("holders"))


def badge_standings(chat: DataFrame) -> DataFrame:
    """All badges ranked by their wearers, over every room and day.

    Spellings that differ only in the case of A to Z or in trailing spaces are
    one badge, named by its lower-case text. Repeated messages change nothing.
    """
    folded = F.rtrim(F.translate("badge", string.ascii_uppercase, string.ascii_lowercase))
    worn = chat.select("room_id", "user_id", F.col("badge").alias("spelling"), folded.alias("badge"))
    totals = worn.where(F.col("badge") != NO_BADGE.lower()).groupBy("badge").agg(
        F.count_distinct("spelling").alias("spellings"),
        F.count_distinct("user_id").alias("wearers"),
        F.count_distinct("room_id").alias("rooms"),
    )
    ranked_all = numbered(totals, F.desc("wearers"), F.asc("badge"))
    return ranked_all.select(F.col("position").cast("int").alias("rank"), "badge", "spellings", "wearers", "rooms")


def audience_overlap(chat: DataFrame) -> DataFrame:
    """For every two rooms with a common sender: both audiences, the shared senders and their Jaccard similarity.

    Senders who chat in the same set of rooms are merged into one weighted row
    before pairs are formed, so the pairs follow the distinct room sets.
    """
    room_sets = (
        chat.groupBy("user_id").agg(F.array_sort(F.collect_set("room_id")).alias("rooms"))
        .groupBy("rooms").agg(F.count("*").alias("senders"))
    )
    sizes = room_sets.select("senders", F.explode("rooms").alias("room")).groupBy("room").agg(F.sum("senders").alias("viewers"))
    shared = (
        room_sets.select("senders", "rooms", F.posexplode("rooms").alias("p", "room_a"))
        .select("senders", "room_a", F.explode(F.expr("slice(rooms, p + 2, size(rooms))")).alias("room_b"))
        .groupBy("room_a", "room_b").agg(F.sum("senders").alias("shared"))
    )
    a = sizes.select(F.col("room").alias("room_a"), F.col("viewers").alias("viewers_a"))
    b = sizes.select(F.col("room").alias("room_b"), F.col("viewers").alias("viewers_b"))
    either = F.col("viewers_a") + F.col("viewers_b") - F.col("shared")
    return shared.join(a, "room_a").join(b, "room_b").select(
        "room_a", "room_b", "viewers_a", "viewers_b", "shared", (F.col("shared") / either).alias("similarity")
    )


def gift_report(gifts: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per group and kind of gift: messages, gifts, givers and the most generous giver (ties to the smallest id)."""
    by = list(by)
    per_giver = gifts.groupBy(*by, "gift_id", "user_id").agg(F.count("*").alias("sends"), F.sum("gifts").alias("gifts"))
    most = F.struct((-F.col("gifts")).alias("fewer"), F.col("user_id").alias("id"))
    return per_giver.groupBy(*by, "gift_id").agg(
        F.sum("sends").alias("sends"),
        F.sum("gifts").alias("gifts"),
        F.count("*").alias("givers"),
        F.min_by("user_id", most).alias("top_giver"),
    )
