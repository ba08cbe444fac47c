"""Account for landed chat payloads: which became messages, which are faulty, and how."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.fields import field_text, utc_date

FAULTS = ["empty", "cut", "incomplete"]


def judged_payloads(payloads: DataFrame) -> DataFrame:
    """``payloads`` with their UTC ``day`` and a ``verdict``: message, one of ``FAULTS``, or other.

    ``cut`` payloads end inside a field; ``incomplete`` ones are chat messages
    without text or sender. What is cut off behind both is still a message.
    """
    p = F.col("payload")
    filled = lambda key: F.length(field_text(p, key)) > 0
    verdict = (
        F.when(filled("txt") & filled("uid"), "message")
        .when(F.coalesce(p, F.lit("")) == "", "empty")
        .when(~p.endswith("/"), "cut")
        .when(field_text(p, "type") == "chatmsg", "incomplete")
        .otherwise("other")
    )
    return payloads.withColumn("day", utc_date(F.col("received_at"))).withColumn("verdict", verdict)


def capture_counts(judged: DataFrame) -> DataFrame:
    """Payloads per room and day by verdict; rows beyond the first of a ``seq`` count as copies."""
    once = judged.groupBy("room_id", "day", "seq").agg(F.count("*").alias("n"), F.min("verdict").alias("verdict"))
    kinds = {"messages": "message", **{f: f for f in FAULTS}, "other": "other"}
    return once.groupBy("room_id", "day").agg(
        F.sum("n").alias("payloads"),
        F.sum(F.col("n") - 1).alias("copies"),
        *(F.count_if(F.col("verdict") == verdict).alias(name) for name, verdict in kinds.items()),
    )


def faulty_payloads(judged: DataFrame) -> DataFrame:
    """(room_id, seq, payload, reason) of every faulty payload, once."""
    faulty = judged.where(F.col("verdict").isin(FAULTS)).dropDuplicates(["seq"])
    return faulty.select("room_id", "seq", "payload", F.col("verdict").alias("reason"))
