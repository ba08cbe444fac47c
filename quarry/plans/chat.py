"""Chat jobs: extraction into the chat table and the audience report.

The chat table holds one row per message (see ``extract.chat_messages``),
partitioned by ``room_id`` and ``day``. Report jobs read the landed payloads,
extract messages and aggregate per room and day in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import kept
from quarry.operators import audience, audit, extract, graph, patterns
from quarry.session import materialize
from quarry.sources.chat_table import read_chat_table, read_room_day, write_partitions
from quarry.sources.tables import read_table

PAYLOAD_COLUMNS = ["room_id", "received_at", "seq", "payload"]


def payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chat_payloads", PAYLOAD_COLUMNS)


def chat(spark: SparkSession, root: str) -> DataFrame:
    """Messages extracted from the landed payloads, one row per distinct seq."""
    return extract.chat_messages(payloads(spark, root))


def backfill(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Extract every message into ``table``, replacing each written partition whole."""
    write_partitions(chat(spark, root), table)
    return read_chat_table(spark, table)


def _chat_table(spark: SparkSession, root: str) -> str:
    """Where the chat table of the landed payloads is, extracted when these files have none yet."""
    folder = kept.location(spark, "chat", root, "chat_payloads")
    return kept.finished(spark, folder, lambda path: write_partitions(chat(spark, root), path, unread=True))


def chat_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The chat table of the landed payloads."""
    return read_chat_table(spark, _chat_table(spark, root))


ROOM_DAY_SCAN_ROOM = "520777"
ROOM_DAY_SCAN_DAY = "2026-03-10"


def room_day_scan(spark: SparkSession, root: str, room: str = ROOM_DAY_SCAN_ROOM, day: str = ROOM_DAY_SCAN_DAY) -> DataFrame:
    """One room's messages on one day, reading only that partition of the chat table."""
    df = read_room_day(spark, _chat_table(spark, root), room, day).where(
        (F.col("room_id") == F.lit(room)) & (F.col("day") == F.lit(day).cast("date"))
    )
    return df.select("seq", "user_id", "nickname", "content")


def audience_report(spark: SparkSession, root: str) -> DataFrame:
    return audience.audience_report(chat(spark, root))


def color_counts(spark: SparkSession, root: str) -> DataFrame:
    return audience.color_counts(chat(spark, root))


def color_shares(spark: SparkSession, root: str) -> DataFrame:
    return audience.color_shares(chat(spark, root))


def viewer_profiles(spark: SparkSession, root: str) -> DataFrame:
    return audience.viewer_profiles(chat(spark, root)).drop("white")


def top_chatters(spark: SparkSession, root: str) -> DataFrame:
    return audience.top_chatters(audience.viewer_profiles(chat(spark, root)))


def _badge_profiles(spark: SparkSession, root: str) -> DataFrame:
    return audience.badge_profiles(audience.badge_holders(chat(spark, root)))


def top_badges(spark: SparkSession, root: str) -> DataFrame:
    return audience.top_badges(_badge_profiles(spark, root))


def top_badge_shares(spark: SparkSession, root: str) -> DataFrame:
    return audience.top_badge_shares(audience.top_badges(_badge_profiles(spark, root)))


def badge_profiles(spark: SparkSession, root: str) -> DataFrame:
    return _badge_profiles(spark, root)


def _leading_holders(spark: SparkSession, root: str) -> DataFrame:
    holders = audience.badge_holders(chat(spark, root))
    leading = audience.leading_badge(audience.badge_profiles(holders))
    return audience.leading_badge_holders(holders, leading)


def top_badge_holders(spark: SparkSession, root: str) -> DataFrame:
    return _leading_holders(spark, root).select(
        "room_id", "day", "user_id", "badge", "seq", "level", "badge_level"
    )


def room_hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Messages and distinct senders per room, day and UTC hour of landing."""
    return audience.hourly_activity(chat(spark, root))


def badge_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of each day's holders of the leading badge, how many chat in the room on a later day."""
    return audience.badge_retention(_leading_holders(spark, root), chat(spark, root))


def capture_audit(spark: SparkSession, root: str) -> DataFrame:
    """What became of every landed payload, per room and day.

    Faulty payloads are set aside with their reason, in a table kept for these files.
    """
    judged = audit.judged_payloads(payloads(spark, root))
    quarantined_payloads(spark, root)
    return audit.capture_counts(judged)


def quarantined_payloads(spark: SparkSession, root: str) -> DataFrame:
    """The faulty payloads that ``capture_audit`` sets aside."""
    folder = kept.location(spark, "quarantine", root, "chat_payloads")
    return kept.kept_table(spark, folder, lambda: audit.faulty_payloads(audit.judged_payloads(payloads(spark, root))))


def room_flow_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rooms ranked by where the audience moves: PageRank over senders' moves between chats."""
    # Every step below reads these few columns, so payloads are parsed once.
    messages, _ = materialize(chat(spark, root).select("user_id", "received_at", "seq", "room_id"), "room_flow_messages")
    moves, _ = materialize(audience.room_moves(messages), "room_moves")
    rooms = messages.select("room_id").distinct()
    links = moves.select("src", "dst", F.col("moves").cast("double").alias("weight"))
    ranks = graph.pagerank(rooms, links, damping=0.85, tol=1e-9, id_col="room_id").ranks
    into = moves.groupBy(F.col("dst").alias("id")).agg(F.sum("moves").alias("arrivals"))
    out_of = moves.groupBy(F.col("src").alias("id")).agg(F.sum("moves").alias("departures"))
    counted = ranks.join(into, "id", "left").join(out_of, "id", "left").fillna(0, ["arrivals", "departures"])
    return counted.select(F.col("id").alias("room_id"), "arrivals", "departures", "rank")


def sender_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Whether a room's audience grows or returns: new and returning senders per day."""
    return audience.first_seen(extract.chat_messages(payloads(spark, root), dedupe=False))


def badge_standings(spark: SparkSession, root: str) -> DataFrame:
    """All fan badges of the site by wearers; copies of a message need no removal to count them."""
    return audience.badge_standings(extract.chat_messages(payloads(spark, root), dedupe=False))


def room_audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Which rooms share their audience: for every two rooms, how many senders chat in both."""
    return audience.audience_overlap(extract.chat_messages(payloads(spark, root), dedupe=False))


def gift_report(spark: SparkSession, root: str) -> DataFrame:
    """Gifts of each kind sent per room and day, their givers and the most generous one."""
    return audience.gift_report(extract.gifts(payloads(spark, root)))


def badge_level_histogram(spark: SparkSession, root: str) -> DataFrame:
    return audience.level_histogram(_leading_holders(spark, root), "badge_level", "holders")


def badge_vs_level(spark: SparkSession, root: str) -> DataFrame:
    return _leading_holders(spark, root).select(
        "room_id",
        "day",
        "user_id",
        "level",
        "badge_level",
        (F.col("badge_level") < F.col("level")).cast("int").alias("below"),
    )


def viewer_level_histogram(spark: SparkSession, root: str) -> DataFrame:
    return audience.level_histogram(audience.viewer_profiles(chat(spark, root)), "level", "senders")


def viewer_level_histogram_legacy(spark: SparkSession, root: str) -> DataFrame:
    return audience.legacy_level_histogram(audience.viewer_profiles(chat(spark, root)))


def viewer_count_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct senders; repeated payloads need no de-duplicating shuffle."""
    msgs = extract.chat_messages(payloads(spark, root), dedupe=False)
    return audience.viewer_count_approx(msgs)


# Character-set job: support 0.5% for single characters, halved at each
# larger size, sets of up to four characters, the top 20 per size.
CHAR_MIN_SUPPORT = 0.005
CHAR_DECAY = 0.5
CHAR_MAX_SIZE = 4
CHAR_TOP = 20
CHAR_MIN_CONFIDENCE = 1.0
ROOM_CHAR_MIN_COUNT = 5


def character_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """All frequent character sets of chat messages under the halving threshold."""
    baskets = patterns.baskets_from_text(chat(spark, root), "content")
    return patterns.frequent_itemsets(
        baskets, CHAR_MIN_SUPPORT, CHAR_MAX_SIZE, decay=CHAR_DECAY
    )


def hot_characters(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most frequent character sets of each size (1 to 4)."""
    return patterns.top_itemsets(character_itemsets(spark, root), CHAR_TOP)


def hot_characters_by_room(spark: SparkSession, root: str) -> DataFrame:
    """Each room's 20 most frequent character sets of each size, among sets in at least 5 of its messages."""
    messages = chat(spark, root)
    baskets = patterns.baskets_from_text(messages, "content", keep=("room_id",))
    found = patterns.frequent_itemsets(
        baskets, CHAR_MIN_SUPPORT, CHAR_MAX_SIZE, decay=CHAR_DECAY, by=["room_id"], min_count=ROOM_CHAR_MIN_COUNT
    )
    return patterns.top_itemsets(found, CHAR_TOP, by=["room_id"])


def hot_character_rules(spark: SparkSession, root: str) -> DataFrame:
    """Character rules that always hold (confidence 1) over all frequent sets."""
    return patterns.association_rules(character_itemsets(spark, root), CHAR_MIN_CONFIDENCE)
