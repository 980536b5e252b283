"""The table that fraud models learn from: what was known of a sender at each transfer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylanes.operators import dedupe, fraud, sequence

KEY = list(dedupe.TRANSFER_KEY)
FIRST_USES = {"new_recipient": "recipient_id", "new_channel": "channel_id", "new_origin": "origin_country"}


def first_uses(txns: DataFrame) -> DataFrame:
    """The transfers in which a sender first used a recipient, a channel or an origin country.

    Returns (transaction_id, timestamp) and the names of ``FIRST_USES`` that apply. Each sender's values
    are reduced to their first transfer, which is all that has to be joined with the transfers again.
    """
    used = F.array(*[F.struct(F.lit(name).alias("use"), F.col(c).alias("value")) for name, c in FIRST_USES.items()])
    return txns.select(*KEY, "sender_id", F.inline(used)).filter(F.col("value").isNotNull()) \
        .groupBy("sender_id", "use", "value").agg(F.min(F.struct("timestamp", "transaction_id")).alias("first")) \
        .groupBy("first.transaction_id", "first.timestamp").agg(F.collect_set("use").alias("uses"))


def seconds_since_previous(feat: DataFrame) -> DataFrame:
    """Add the seconds since the sender's previous transfer, however long ago.

    Within two time buckets it is known already; beyond, it is the last one of an earlier bucket.
    """
    before = Window.partitionBy("sender_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = feat.groupBy("sender_id", "_bucket").agg(F.max("_us").alias("_end")) \
        .select("sender_id", "_bucket", F.max("_end").over(before).alias("_earlier"))
    gap = F.col("_us") - F.coalesce("prev_us", "_earlier")
    return feat.join(ends, ["sender_id", "_bucket"]).withColumn("seconds_since_previous", gap / F.lit(float(sequence.MICROS)))


def fraud_feature_table(txns: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row per transfer: amounts and counts against the sender's past, first uses, and the alerts' outcome.

    Only ``alert_outcome`` looks ahead: ``resolved`` if any alert of the transaction id was, else
    ``false_positive`` if any was. Later transfers change no other column.
    """
    feat = seconds_since_previous(fraud.fraud_features(txns))
    outcome = alerts.filter(F.col("status").isin("resolved", "false_positive")) \
        .groupBy("transaction_id").agg(F.max("status").alias("alert_outcome"))  # resolved is the greater
    rows = feat.join(first_uses(txns), KEY, "left").join(outcome, "transaction_id", "left")
    new = [F.when(F.col(c).isNotNull(), F.coalesce(F.array_contains("uses", name), F.lit(False))).alias(name)
           for name, c in FIRST_USES.items()]
    return rows.select(
        *KEY, "sender_id", F.col("usd").alias("amount_usd"),
        (F.col("usd").cast("double") / F.col("typical_amount").cast("double")).alias("amount_ratio"),
        F.col("prior_1h").cast("long").alias("txn_count_1h"), F.col("prior_24h").cast("long").alias("txn_count_24h"),
        "seconds_since_previous", *new, F.datediff(F.to_date("timestamp"), "sender_customer_since").alias("customer_days"),
        "alert_outcome")
