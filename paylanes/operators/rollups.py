"""Maintained rollups: sender profiles and windows, corridor / channel days, geo months.

All are hash or sort aggregates with map-side partial aggregation, so a hot key costs one
pre-aggregated row per map task, never a whole group in one task. "First row" attributes
use ``min_by`` over the (timestamp, transaction_id) order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylanes import config
from paylanes.functions import keys, money

DEC = "decimal(25,2)"


def settled(txns: DataFrame) -> DataFrame:
    return txns.filter(F.col("status").isin(*config.SETTLED_STATUSES))


def completed(txns: DataFrame) -> DataFrame:
    return txns.filter(F.col("status") == config.COMPLETED)


def first_order() -> Column:
    """Ordering key of 'first row': earliest timestamp, then smallest transaction id."""
    return F.struct(F.col("timestamp"), F.col("transaction_id"))


def with_usd(txns: DataFrame, rates: dict | None = None, default=None) -> DataFrame:
    return txns.withColumn("usd", money.to_usd("send_amount", "send_currency", rates, default))


def sender_profiles(txns: DataFrame, rates: dict | None = None, default=None) -> DataFrame:
    """Lifetime profile per sender over settled transfers; identity from the first row."""
    t = with_usd(settled(txns), rates, default)
    ident = F.min_by(F.struct(
        F.col("sender_name").alias("name"), F.col("sender_email").alias("email"),
        F.col("sender_phone").alias("phone"), F.col("sender_kyc_level").alias("kyc_level"),
        F.col("sender_customer_since").alias("registration_date"),
        F.col("origin_country").alias("country_of_residence")), first_order())
    g = t.groupBy("sender_id").agg(
        ident.alias("_id"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("usd").cast(DEC).alias("total_sent_usd"),
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    return g.select(
        "sender_id", "_id.name", "_id.email", "_id.phone", "_id.kyc_level", "_id.registration_date",
        "_id.country_of_residence", "total_transactions", "total_sent_usd",
        money.mean_cents_half_up(money.cents("total_sent_usd"), F.col("total_transactions"))
        .alias("average_transaction_usd"),
        F.to_date("_first").alias("first_transaction_date"),
        F.to_date("_last").alias("last_transaction_date"))


def sender_windows(txns: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Per sender: counts and raw amount sums over the last 1, 7 and 30 days (zero if none)."""
    spans = {"24h": 86400, "7d": 7 * 86400, "30d": 30 * 86400}
    aggs = []
    for label, secs in spans.items():
        inside = keys.in_span("timestamp", as_of, secs)
        aggs.append(F.count_if(inside).cast("long").alias(f"txn_count_{label}"))
    for label, secs in spans.items():
        inside = keys.in_span("timestamp", as_of, secs)
        aggs.append(F.coalesce(F.sum(F.when(inside, F.col("send_amount"))), F.lit(0))
                    .cast(DEC).alias(f"txn_amount_{label}"))
    return txns.groupBy("sender_id").agg(*aggs)


def corridor_daily(txns: DataFrame, rates: dict | None = None, default=None) -> DataFrame:
    """Settled transfers per corridor (origin country, destination region) and UTC day."""
    t = with_usd(settled(txns), rates, default) \
        .filter(F.col("origin_country").isNotNull() & F.col("dest_region").isNotNull())
    g = t.groupBy("origin_country", "dest_region", keys.day_start().alias("window_start")).agg(
        F.min_by(F.struct("origin_city", "dest_country"), first_order()).alias("_f"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("usd").cast(DEC).alias("total_volume_usd"))
    return g.select(
        keys.corridor_key().alias("corridor_id"), "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_end"),
        F.lit("daily").alias("window_type"), "origin_country",
        F.col("_f.origin_city").alias("origin_city"),
        F.col("_f.dest_country").alias("destination_country"),
        F.col("dest_region").alias("destination_region"), "transaction_count", "total_volume_usd",
        money.mean_cents_half_up(money.cents("total_volume_usd"), F.col("transaction_count"))
        .alias("average_transaction_usd"))


def _trunc_div(a: Column, b: Column) -> Column:
    q = money.exact_int_div(F.abs(a), b)
    return F.when(a < 0, -q).otherwise(q)


def channel_daily(txns: DataFrame, rates: dict | None = None, default=None) -> DataFrame:
    """Settled transfers per channel, agent and UTC day: volume, success, failure, latency."""
    t = with_usd(settled(txns), rates, default) \
        .filter(F.col("channel_id").isNotNull() & F.col("agent_id").isNotNull())
    g = t.groupBy("channel_id", "agent_id", keys.day_start().alias("window_start")).agg(
        F.min_by(F.struct("channel_name", "agent_name", "channel_type", "dest_city", "dest_country"),
                 first_order()).alias("_f"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("usd").cast(DEC).alias("transaction_volume_usd"),
        F.count_if(F.col("status") == "completed").alias("_ok"),
        F.count_if(F.col("status") == "failed").alias("_ko"),
        F.sum("processing_time_ms").alias("_ms"), F.count("processing_time_ms").alias("_ms_n"))
    n = F.col("transaction_count").cast("decimal(20,0)")
    return g.select(
        "channel_id", "agent_id", "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_end"),
        F.col("_f.channel_name").alias("channel_name"), F.col("_f.agent_name").alias("agent_name"),
        F.col("_f.channel_type").alias("channel_type"),
        F.concat(F.col("_f.dest_city"), F.lit(", "), F.col("_f.dest_country")).alias("location"),
        "transaction_count", "transaction_volume_usd",
        F.round(F.col("_ok").cast("decimal(20,0)") / n, 4).cast("decimal(10,4)").alias("success_rate"),
        F.round(F.col("_ko").cast("decimal(20,0)") / n, 4).cast("decimal(10,4)").alias("failure_rate"),
        F.when(F.col("_ms_n") > 0, _trunc_div(F.col("_ms"), F.col("_ms_n"))).cast("int")
        .alias("avg_processing_time_ms"))


def geo_rows(txns: DataFrame) -> DataFrame:
    """Completed transfers with a full receiving place, keyed by geo_id and month."""
    return (completed(txns)
            .filter(F.col("dest_country").isNotNull() & F.col("dest_region").isNotNull()
                    & F.col("dest_city").isNotNull())
            .withColumn("geo_id", keys.geo_id())
            .withColumn("window_start", keys.month_start()))


def geo_monthly(txns: DataFrame) -> DataFrame:
    """Completed transfers per receiving place and calendar month."""
    g = geo_rows(txns).groupBy("geo_id", "dest_country", "dest_region", "dest_city", "window_start").agg(
        F.min_by(F.col("dest_province"), first_order()).alias("province"),
        F.sum("receive_amount").cast(DEC).alias("total_received_php"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.countDistinct("recipient_id").alias("unique_recipients"))
    return g.select(
        "geo_id", "window_start", keys.add_months_ts(F.col("window_start"), 1).alias("window_end"),
        F.col("dest_country").alias("country"), F.col("dest_region").alias("region"), "province",
        F.col("dest_city").alias("city"), "total_received_php", "transaction_count", "unique_recipients",
        money.mean_cents_half_up(money.cents("total_received_php"), F.col("transaction_count"))
        .alias("average_transaction_php"))


def top_origins(txns: DataFrame, k: int = 10) -> DataFrame:
    """Origin countries ranked by received volume per place and month, with their share."""
    rows = geo_rows(txns)
    per_origin = rows.groupBy("geo_id", "window_start", "origin_country").agg(
        F.sum("receive_amount").alias("_v"))
    totals = per_origin.groupBy("geo_id", "window_start").agg(F.sum("_v").alias("_total"))
    w = Window.partitionBy("geo_id", "window_start") \
        .orderBy(F.col("_v").desc_nulls_last(), F.col("origin_country").asc())
    ranked = per_origin.filter(F.col("origin_country").isNotNull()) \
        .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    out = ranked.join(totals, ["geo_id", "window_start"])
    share = F.when(F.col("_total") != 0, F.round(F.col("_v") / F.col("_total"), 4))
    return out.select("geo_id", "window_start", F.col("rank").cast("int"),
                      F.col("origin_country").alias("country"),
                      F.col("_v").cast(DEC).alias("volume_php"),
                      share.cast("decimal(10,4)").alias("share"))


def late_row_repair(txns: DataFrame, delay_seconds: int = 600, rates: dict | None = None,
                    default=None) -> DataFrame:
    """Corridor-day rows touched by settled transfers that landed later than ``delay``.

    Each returned row is recomputed over all transfers of its group, late or not, and can
    replace the stored row.
    """
    late = settled(txns).filter(
        F.col("origin_country").isNotNull() & F.col("dest_region").isNotNull()
        & (F.unix_micros("created_at") - F.unix_micros("timestamp") > delay_seconds * 1_000_000))
    touched = late.select(keys.corridor_key().alias("_corridor"), keys.day_start().alias("_day")).distinct()
    # Only the touched groups are re-aggregated: a semi join on the group key first.
    keyed = txns.withColumn("_corridor", keys.corridor_key()).withColumn("_day", keys.day_start())
    affected = keyed.join(touched, ["_corridor", "_day"], "left_semi").drop("_corridor", "_day")
    return corridor_daily(affected, rates, default)


def is_late(delay_seconds: int) -> Column:
    """Whether a transfer landed more than ``delay_seconds`` after it was made."""
    return F.unix_micros("created_at") - F.unix_micros("timestamp") > delay_seconds * 1_000_000


def _late(txns: DataFrame, delay_seconds: int) -> DataFrame:
    return txns.filter(is_late(delay_seconds))


def late_channel_repair(txns: DataFrame, delay_seconds: int = 600, rates: dict | None = None,
                        default=None) -> DataFrame:
    """Channel-agent-day rows touched by late settled transfers, recomputed over all rows."""
    key = [F.col("channel_id"), F.col("agent_id"), keys.day_start().alias("_day")]
    touched = _late(settled(txns), delay_seconds).select(*key).distinct()
    affected = txns.withColumn("_day", keys.day_start()) \
        .join(touched, ["channel_id", "agent_id", "_day"], "left_semi").drop("_day")
    return channel_daily(affected, rates, default)


def late_geo_transfers(txns: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """All completed transfers, late or not, of the place-months that late ones touch."""
    touched = _late(geo_rows(txns), delay_seconds).select("geo_id", "window_start").distinct()
    return geo_rows(txns).join(touched, ["geo_id", "window_start"], "left_semi").drop("geo_id", "window_start")
