"""Operational reports over a recent span: dashboard, hourly, fraud, corridor, channel, geo.

Reports count every status and sum raw send amounts (mixed currencies) unless stated.
Each takes ``as_of`` explicitly and covers the span (as_of - span, as_of]; the span filter
is a plain timestamp predicate, so Spark pushes it into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylanes import config
from paylanes.functions import keys, money

DEC = "decimal(25,2)"


def _span_seconds(span) -> int:
    if isinstance(span, int):
        return span
    if span not in config.SPANS:
        raise ValueError(f"span must be one of {sorted(config.SPANS)}")
    return config.SPANS[span]


def _check_limit(limit: int, high: int) -> int:
    limit = int(limit)
    if not 1 <= limit <= high:
        raise ValueError(f"limit must be between 1 and {high}")
    return limit


def dashboard_metrics(txns: DataFrame, alerts: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """One row for the last 24 h: transfers, volume, mean, alerts, senders, completed share.

    Transfers and alerts are stacked and summarised by one global aggregate, so the row
    exists even for an empty span and no join is needed.
    """
    t = txns.filter(keys.in_span("timestamp", as_of, 86400)).select(
        F.lit(1).alias("_t"), "sender_id", "send_amount", "status")
    a = alerts.filter(keys.in_span("timestamp", as_of, 86400)).select(
        F.lit(0).alias("_t"), F.lit(None).cast("string").alias("sender_id"),
        F.lit(None).cast("decimal(15,2)").alias("send_amount"), F.lit(None).cast("string").alias("status"))
    s = t.unionByName(a).agg(
        F.sum("_t").alias("n"),
        F.sum("send_amount").alias("vol"),
        F.avg("send_amount").alias("mean"),
        F.sum(1 - F.col("_t")).alias("alerts"),
        F.countDistinct("sender_id").alias("senders"),
        F.count_if(F.col("status") == config.COMPLETED).alias("done"))
    n = F.coalesce(F.col("n"), F.lit(0))
    return s.select(
        n.cast("long").alias("total_transactions_24h"),
        F.coalesce(F.col("vol").cast("double"), F.lit(0.0)).alias("total_volume_24h"),
        F.coalesce(F.col("mean").cast("double"), F.lit(0.0)).alias("average_transaction"),
        F.coalesce(F.col("alerts"), F.lit(0)).cast("long").alias("fraud_alerts_24h"),
        F.col("senders").cast("long").alias("active_senders"),
        F.when(n > 0, F.col("done") / n).otherwise(F.lit(0.0)).cast("double").alias("success_rate"))


def hourly_stats(txns: DataFrame, as_of=config.DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """Per UTC clock hour of the last ``hours`` hours: count, raw volume, mean ingest score."""
    hours = int(hours)
    if not 1 <= hours <= 168:
        raise ValueError("hours must be between 1 and 168")
    return (txns.filter(keys.in_span("timestamp", as_of, hours * 3600))
            .groupBy(F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("count"),
                 F.sum("send_amount").cast(DEC).alias("volume"),
                 F.avg("fraud_score").cast("double").alias("avg_fraud_score"))
            .orderBy("hour"))


def fraud_stats(alerts: DataFrame, txns: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """One row for the last 24 h: alerts by severity and status, mean score, flagged share."""
    a = alerts.filter(keys.in_span("timestamp", as_of, 86400)).select(
        F.lit(1).alias("_a"), "severity", "status", "fraud_score",
        F.lit(None).cast("boolean").alias("is_flagged"))
    t = txns.filter(keys.in_span("timestamp", as_of, 86400)).select(
        F.lit(0).alias("_a"), F.lit(None).cast("string").alias("severity"),
        F.lit(None).cast("string").alias("status"), F.lit(None).cast("decimal(5,4)").alias("fraud_score"),
        "is_flagged")
    s = a.unionByName(t).agg(
        F.count_if(F.col("_a") == 1).alias("total"),
        F.count_if(F.col("severity") == "high").alias("high"),
        F.count_if(F.col("severity") == "medium").alias("medium"),
        F.count_if(F.col("severity") == "low").alias("low"),
        F.count_if((F.col("_a") == 1) & (F.col("status") == "open")).alias("open"),
        F.avg("fraud_score").alias("score"),
        F.count_if(F.col("_a") == 0).alias("txn"),
        F.count_if((F.col("_a") == 0) & (F.col("is_flagged") == F.lit(True))).alias("flagged"))
    return s.select(
        F.col("total").cast("long").alias("total_alerts"),
        F.col("high").cast("long").alias("high_severity"),
        F.col("medium").cast("long").alias("medium_severity"),
        F.col("low").cast("long").alias("low_severity"),
        F.col("open").cast("long").alias("open_alerts"),
        F.col("score").cast("double").alias("avg_fraud_score"),
        F.when(F.col("txn") > 0, F.col("flagged") / F.col("txn")).otherwise(F.lit(0.0))
        .cast("double").alias("flagged_transaction_rate"))


def top_corridors(txns: DataFrame, as_of=config.DEFAULT_AS_OF, span="7d", limit: int = 20) -> DataFrame:
    """Top corridors (origin country -> destination region) by raw volume over a span."""
    limit = _check_limit(limit, 50)
    g = (txns.filter(keys.in_span("timestamp", as_of, _span_seconds(span)))
         .filter(F.col("origin_country").isNotNull() & F.col("dest_region").isNotNull())
         .groupBy("origin_country", "dest_region")
         .agg(F.count(F.lit(1)).alias("transaction_count"),
              F.sum("send_amount").alias("_vol"), F.avg("send_amount").alias("_avg")))
    return (g.select(keys.corridor_label().alias("corridor_id"), "origin_country",
                     F.col("dest_region").alias("destination_region"), "transaction_count",
                     F.col("_vol").cast("double").alias("total_volume"),
                     F.col("_avg").cast("double").alias("average_transaction"))
            .orderBy(F.col("total_volume").desc_nulls_last(), F.col("corridor_id").asc())
            .limit(limit))


def _channel_counts(txns: DataFrame, as_of, span) -> DataFrame:
    return (txns.filter(keys.in_span("timestamp", as_of, _span_seconds(span)))
            .filter(F.col("channel_name").isNotNull())
            .groupBy("channel_name")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.count_if(F.col("status") == config.COMPLETED).alias("_done"),
                 F.sum("processing_time_ms").alias("_ms"),
                 F.count("processing_time_ms").alias("_ms_n")))


def channel_report(txns: DataFrame, as_of=config.DEFAULT_AS_OF, span="7d") -> DataFrame:
    """Per channel name: count, completed share, mean latency rounded half-up, fixed rating."""
    g = _channel_counts(txns, as_of, span)
    return (g.select("channel_name", "transaction_count",
                     (F.col("_done") / F.col("transaction_count")).cast("double").alias("success_rate"),
                     money.half_up_div(F.col("_ms"), F.col("_ms_n")).cast("int").alias("avg_processing_time"),
                     F.lit(config.CHANNEL_RATING).cast("double").alias("average_rating"))
            .orderBy(F.col("transaction_count").desc(), F.col("channel_name").asc()))


def channel_health(txns: DataFrame, as_of=config.DEFAULT_AS_OF, span="7d") -> DataFrame:
    """Completed percentage per channel, banded green (>= 95), orange (>= 90) or red."""
    g = _channel_counts(txns, as_of, span)
    pct = F.col("_done").cast("decimal(20,0)") * 100 / F.col("transaction_count").cast("decimal(20,0)")
    health = F.when(pct >= config.HEALTH_GREEN, "green").when(pct >= config.HEALTH_ORANGE, "orange") \
        .otherwise("red")
    return g.select("channel_name", "transaction_count",
                    F.round(pct, 1).cast("double").alias("success_percent"), health.alias("health"))


def channel_share(txns: DataFrame, as_of=config.DEFAULT_AS_OF, span="7d") -> DataFrame:
    """Each channel's share of all transfers in the span (pie chart data)."""
    g = _channel_counts(txns, as_of, span).select("channel_name", "transaction_count")
    total = F.sum("transaction_count").over(Window.partitionBy(F.lit(0)))
    return g.select("channel_name", "transaction_count",
                    (F.col("transaction_count") / total).cast("double").alias("share"))


def geographic_report(txns: DataFrame, as_of=config.DEFAULT_AS_OF, region: str | None = None,
                      limit: int = 50) -> DataFrame:
    """Per destination region and city over 30 days: count, received total and mean, senders."""
    t = txns.filter(keys.in_span("timestamp", as_of, config.SPANS["30d"]))
    if region:
        t = t.filter(F.col("dest_region") == F.lit(region))
    g = t.groupBy("dest_region", "dest_city").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("receive_amount").cast("double").alias("total_received"),
        F.avg("receive_amount").cast("double").alias("avg_transaction"),
        F.countDistinct("sender_id").alias("unique_senders"))
    return g.orderBy(F.col("total_received").desc_nulls_last(), F.col("dest_region").asc_nulls_last(),
                     F.col("dest_city").asc_nulls_last()).limit(limit)


def realtime_summary(txns: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Hourly summary of the last 24 h, newest hour first."""
    return (txns.filter(keys.in_span("timestamp", as_of, 86400))
            .groupBy(F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.sum("send_amount").cast(DEC).alias("total_volume_usd"),
                 F.avg("send_amount").cast("double").alias("avg_transaction_usd"),
                 F.avg("fraud_score").cast("double").alias("avg_fraud_score"),
                 F.count_if(F.col("is_flagged") == F.lit(True)).alias("flagged_count"),
                 F.countDistinct("sender_id").alias("unique_senders"),
                 F.countDistinct("channel_id").alias("active_channels"))
            .orderBy(F.col("hour").desc()))


def corridor_summary(txns: DataFrame, as_of=config.DEFAULT_AS_OF, limit: int = 20) -> DataFrame:
    """Top corridors of the last 30 days by raw volume, with mean and distinct senders."""
    return (txns.filter(keys.in_span("timestamp", as_of, config.SPANS["30d"]))
            .filter(F.col("origin_country").isNotNull() & F.col("dest_region").isNotNull())
            .groupBy("origin_country", "dest_region")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.sum("send_amount").cast(DEC).alias("total_volume_usd"),
                 F.avg("send_amount").cast("double").alias("avg_transaction_usd"),
                 F.countDistinct("sender_id").alias("unique_senders"))
            .orderBy(F.col("total_volume_usd").desc_nulls_last(), "origin_country", "dest_region")
            .limit(limit))


def channel_summary(txns: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Per channel over 7 days: count, raw volume, unrounded mean latency, completed share."""
    return (txns.filter(keys.in_span("timestamp", as_of, config.SPANS["7d"]))
            .groupBy("channel_id", "channel_name", "channel_type")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.sum("send_amount").cast(DEC).alias("total_volume_usd"),
                 F.avg("processing_time_ms").cast("double").alias("avg_processing_time"),
                 (F.count_if(F.col("status") == config.COMPLETED) / F.count(F.lit(1)))
                 .cast("double").alias("success_rate"))
            .orderBy(F.col("total_volume_usd").desc_nulls_last(), F.col("channel_id").asc_nulls_last(),
                     F.col("channel_name").asc_nulls_last(), F.col("channel_type").asc_nulls_last()))


def latest_transactions(txns: DataFrame, limit: int = 50) -> DataFrame:
    """The newest transfers (ties by id descending) with the list-view columns."""
    limit = _check_limit(limit, 100)
    return (txns.select("transaction_id", "timestamp", "sender_name", "recipient_name", "send_amount",
                        "send_currency", "receive_amount", "status", "fraud_score", "risk_level")
            .orderBy(F.col("timestamp").desc(), F.col("transaction_id").desc()).limit(limit))


def list_alerts(alerts: DataFrame, limit: int = 50, severity: str | None = None,
                status: str | None = None) -> DataFrame:
    """The newest alerts, optionally filtered by exact severity and status."""
    limit = _check_limit(limit, 200)
    a = alerts
    if severity:
        a = a.filter(F.col("severity") == F.lit(severity))
    if status:
        a = a.filter(F.col("status") == F.lit(status))
    return (a.select("alert_id", "timestamp", "transaction_id", "alert_type", "severity", "description",
                     "sender_id", "fraud_score", "recommended_action", "status")
            .orderBy(F.col("timestamp").desc(), F.col("alert_id").desc()).limit(limit))


def transaction_detail(txns: DataFrame, alerts: DataFrame, ids: DataFrame | list | None = None) -> DataFrame:
    """Transfers looked up by id, each with every stored alert raised for it (maybe none).

    ``ids`` is a list or a one-column DataFrame of transaction ids; by default every
    transaction id that has an alert.
    """
    spark = txns.sparkSession
    if ids is None:
        id_df = alerts.select("transaction_id").where(F.col("transaction_id").isNotNull()).distinct()
    elif isinstance(ids, DataFrame):
        id_df = ids.toDF("transaction_id").distinct()
    else:
        id_df = spark.createDataFrame([(i,) for i in ids], "transaction_id string").distinct()
    picked = txns.join(id_df, "transaction_id", "left_semi")
    per_txn = (alerts.join(id_df, "transaction_id", "left_semi")
               .groupBy("transaction_id")
               .agg(F.array_sort(F.collect_list(F.struct(
                   "timestamp", "alert_id", "alert_type", "severity", "fraud_score", "status")))
                   .alias("_alerts")))
    out = picked.join(per_txn, "transaction_id", "left")
    alerts_col = F.transform(F.coalesce("_alerts", F.array()), lambda x: F.struct(
        x["alert_id"].alias("alert_id"), x["timestamp"].alias("timestamp"),
        x["alert_type"].alias("alert_type"), x["severity"].alias("severity"),
        x["fraud_score"].alias("fraud_score"), x["status"].alias("status")))
    return out.select("transaction_id", "timestamp", "sender_id", "send_amount", "send_currency",
                      "status", "fraud_score", alerts_col.alias("alerts"))
