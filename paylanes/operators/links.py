"""Groups of senders that share devices, phones, cards or documents."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylanes.operators import dedupe
from paylanes.operators.components import connected_components

MONEY = "decimal(25,2)"


def sender_links(identifiers: DataFrame, max_senders: int = 20) -> DataFrame:
    """Links (a, b) between senders: each with the smallest sender of every identifier that they share.

    Values compare without outer spaces and without regard to the case of A-Z; empty and null ones are left
    out. An identifier of more than ``max_senders`` senders is public, such as a shop terminal, and links nobody.
    """
    value = F.translate(F.trim("value"), ascii_uppercase, ascii_lowercase)
    used = identifiers.select("kind", value.alias("value"), "sender_id") \
        .filter((F.col("value") != "") & F.col("kind").isNotNull()).distinct()
    shared = used.groupBy("kind", "value").agg(F.count("*").alias("senders"), F.min("sender_id").alias("first")) \
        .filter(F.col("senders").between(2, max_senders))
    return used.join(shared, ["kind", "value"]).filter("sender_id <> first") \
        .select(F.col("sender_id").alias("a"), F.col("first").alias("b")).distinct()


def linked_senders(identifiers: DataFrame, profiles: DataFrame, alerts: DataFrame, max_senders: int = 20) -> DataFrame:
    """One row per sender who is linked with another, however long the chain, with the totals of the group.

    ``group_id`` is the group's smallest sender. Copies of an alert count once; senders without a profile
    have sent nothing.
    """
    groups = connected_components(sender_links(identifiers, max_senders)).toDF("sender_id", "group_id")
    raised = dedupe.keep_first_landed(alerts, ["alert_id", "timestamp", "transaction_id"]) \
        .groupBy("sender_id").agg(F.count("*").alias("_alerts"))
    members = groups.join(profiles.select("sender_id", "total_sent_usd"), "sender_id", "left") \
        .join(raised, "sender_id", "left") \
        .withColumn("total_sent_usd", F.coalesce("total_sent_usd", F.lit(0)).cast(MONEY))
    totals = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("total_sent_usd").cast(MONEY).alias("group_sent_usd"),
        F.coalesce(F.sum("_alerts"), F.lit(0)).alias("group_alerts"))
    return members.join(totals, "group_id") \
        .select("sender_id", "group_id", "group_size", "total_sent_usd", "group_sent_usd", "group_alerts")
