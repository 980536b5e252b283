"""Batch queries over a folder of stored tables: each takes (spark, data_dir).

Every function loads what it reads with explicit schemas, deduplicates landed rows by their
business key, and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylanes import config
from paylanes.functions import derive, keys
from paylanes.operators import (alert_ids, cohorts, dedupe, enrich, extended, features, fraud, links, payouts,
                                 providers, reports, rollups, senders, trends, triage)
from paylanes.sources import messages, tables


def transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored transfers, one row per (transaction_id, timestamp), earliest landing kept."""
    return dedupe.dedupe_transfers(tables.transfers(spark, data_dir))


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fraud alerts, one row per (alert_id, timestamp), earliest landing kept."""
    return dedupe.dedupe_alerts(tables.alert_log(spark, data_dir))


def _features(spark, data_dir):
    return fraud.fraud_features(transfers(spark, data_dir))


def _scored(spark, data_dir):
    return fraud.score_transfers(transfers(spark, data_dir))


# Fraud rules and scoring ---------------------------------------------------------------

def velocity_check_24h(spark, data_dir):
    return fraud.single_rule(_features(spark, data_dir), "velocity_check_24h")


def velocity_check_1h(spark, data_dir):
    return fraud.single_rule(_features(spark, data_dir), "velocity_check_1h")


def rapid_succession(spark, data_dir):
    return fraud.single_rule(_features(spark, data_dir), "rapid_succession")


def amount_anomaly(spark, data_dir):
    return fraud.single_rule(_features(spark, data_dir), "amount_anomaly")


def large_transaction(spark, data_dir):
    return fraud.single_rule(_features(spark, data_dir), "large_transaction")


def geographic_anomaly(spark, data_dir):
    return fraud.geographic_anomaly(_features(spark, data_dir))


def rule_hits(spark, data_dir):
    return fraud.with_rule_hits(_features(spark, data_dir)).select(
        "transaction_id", "timestamp", "sender_id", "hits", "hit_count")


def fraud_score_action(spark, data_dir):
    return fraud.score_and_action(_scored(spark, data_dir))


def profile_lookup(spark, data_dir):
    return fraud.profile_lookup(_features(spark, data_dir))


def sender_history(spark, data_dir, seconds: int = 86400):
    return fraud.sender_history(transfers(spark, data_dir), seconds)


def fraud_review_queue(spark, data_dir):
    """Which transfers need review and why: score at least 0.5, with the rules that fired."""
    return fraud.review_queue(_scored(spark, data_dir))


def fraud_detection(spark, data_dir):
    return fraud.detection_result(_scored(spark, data_dir))


def fraud_alerts(spark, data_dir):
    return fraud.alert_rows(_scored(spark, data_dir))


def alert_events(spark, data_dir):
    return fraud.alert_events(_scored(spark, data_dir))


def sender_risk(spark, data_dir):
    return senders.sender_risk(fraud.detection_result(_scored(spark, data_dir)))


# Per-row derivations ------------------------------------------------------------------

def dedupe_transfers(spark, data_dir):
    return transfers(spark, data_dir)


def to_usd(spark, data_dir):
    return derive.to_usd(transfers(spark, data_dir))


def derive_amounts(spark, data_dir):
    return derive.derive_amounts(transfers(spark, data_dir))


def derive_lifecycle(spark, data_dir):
    return derive.derive_lifecycle(transfers(spark, data_dir))


def ingest_risk_label(spark, data_dir):
    return derive.ingest_risk_label(transfers(spark, data_dir))


def derive_keys(spark, data_dir):
    return derive.derive_keys(transfers(spark, data_dir))


def derive_calendar(spark, data_dir):
    return derive.derive_calendar(transfers(spark, data_dir))


def report_labels(spark, data_dir):
    return derive.report_labels(transfers(spark, data_dir))


def enrich_dimensions(spark, data_dir):
    return enrich.enrich_dimensions(transfers(spark, data_dir), tables.pay_channels(spark, data_dir),
                                    tables.pay_agents(spark, data_dir), tables.dest_places(spark, data_dir))


# Topic -------------------------------------------------------------------------------

def decode_events(spark, data_dir):
    return messages.decode_events(tables.transfer_messages(spark, data_dir))


# Reports -------------------------------------------------------------------------------

def dashboard_metrics(spark, data_dir, as_of=config.DEFAULT_AS_OF):
    return reports.dashboard_metrics(transfers(spark, data_dir), alerts(spark, data_dir), as_of)


def hourly_stats(spark, data_dir, as_of=config.DEFAULT_AS_OF, hours: int = 24):
    return reports.hourly_stats(transfers(spark, data_dir), as_of, hours)


def fraud_stats(spark, data_dir, as_of=config.DEFAULT_AS_OF):
    return reports.fraud_stats(alerts(spark, data_dir), transfers(spark, data_dir), as_of)


def top_corridors(spark, data_dir, as_of=config.DEFAULT_AS_OF, span="7d", limit: int = 20):
    return reports.top_corridors(transfers(spark, data_dir), as_of, span, limit)


def channel_report(spark, data_dir, as_of=config.DEFAULT_AS_OF, span="7d"):
    return reports.channel_report(transfers(spark, data_dir), as_of, span)


def channel_health(spark, data_dir, as_of=config.DEFAULT_AS_OF, span="7d"):
    return reports.channel_health(transfers(spark, data_dir), as_of, span)


def channel_share(spark, data_dir, as_of=config.DEFAULT_AS_OF, span="7d"):
    return reports.channel_share(transfers(spark, data_dir), as_of, span)


def geographic_report(spark, data_dir, as_of=config.DEFAULT_AS_OF, region=None):
    return reports.geographic_report(transfers(spark, data_dir), as_of, region)


def realtime_summary(spark, data_dir, as_of=config.DEFAULT_AS_OF):
    return reports.realtime_summary(transfers(spark, data_dir), as_of)


def corridor_summary(spark, data_dir, as_of=config.DEFAULT_AS_OF):
    return reports.corridor_summary(transfers(spark, data_dir), as_of)


def channel_summary(spark, data_dir, as_of=config.DEFAULT_AS_OF):
    return reports.channel_summary(transfers(spark, data_dir), as_of)


def latest_transactions(spark, data_dir, limit: int = 50):
    newest = dedupe.newest_keys(tables.transfers(spark, data_dir), dedupe.TRANSFER_KEY, limit)
    return reports.latest_transactions(dedupe.dedupe_transfers(newest), limit)


def list_alerts(spark, data_dir, limit: int = 50, severity=None, status=None):
    landed = tables.alert_log(spark, data_dir)
    if not (severity or status):  # which copy counts decides whether an alert fits a filter
        landed = dedupe.newest_keys(landed, dedupe.ALERT_KEY, limit)
    return reports.list_alerts(dedupe.dedupe_alerts(landed), limit, severity, status)


def transaction_detail(spark, data_dir, ids=None):
    return reports.transaction_detail(transfers(spark, data_dir), alerts(spark, data_dir), ids)


def sender_detail(spark, data_dir, ids=None):
    return senders.sender_detail(transfers(spark, data_dir), ids)


# Rollups -------------------------------------------------------------------------------

def sender_profiles(spark, data_dir):
    return rollups.sender_profiles(transfers(spark, data_dir))


def sender_windows(spark, data_dir, as_of=config.DEFAULT_AS_OF):
    return rollups.sender_windows(transfers(spark, data_dir), as_of)


def corridor_daily(spark, data_dir):
    return rollups.corridor_daily(transfers(spark, data_dir))


def channel_daily(spark, data_dir):
    return rollups.channel_daily(transfers(spark, data_dir))


def geo_monthly(spark, data_dir):
    return rollups.geo_monthly(transfers(spark, data_dir))


def top_origins(spark, data_dir, k: int = 10):
    return rollups.top_origins(transfers(spark, data_dir), k)


def preferred_channels(spark, data_dir):
    return senders.preferred_channels(transfers(spark, data_dir))


def common_recipients(spark, data_dir):
    return senders.common_recipients(transfers(spark, data_dir))


def hourly_pattern(spark, data_dir):
    return senders.hourly_pattern(transfers(spark, data_dir))


def peak_hours(spark, data_dir, k: int = 3):
    return senders.peak_hours(transfers(spark, data_dir), k)


def sender_profile_table(spark, data_dir, as_of=config.DEFAULT_AS_OF):
    return senders.sender_profile_table(transfers(spark, data_dir), as_of)


def hourly_pattern_table(spark, data_dir):
    pattern = senders.hourly_pattern(transfers(spark, data_dir))
    return pattern.withColumn("peak_hours", senders.peak_hours_of("hour_counts"))


# Trends --------------------------------------------------------------------------------

def _daily(spark, data_dir):
    return rollups.corridor_daily(transfers(spark, data_dir))


def _geo(spark, data_dir):
    return rollups.geo_monthly(transfers(spark, data_dir))


def corridor_baseline(spark, data_dir):
    return trends.corridor_baseline(_daily(spark, data_dir))


def corridor_anomalies(spark, data_dir):
    return trends.corridor_anomalies(transfers(spark, data_dir))


def active_anomalies(spark, data_dir, as_of=config.DEFAULT_AS_OF):
    """Anomalies visible at ``as_of``; reads only the days that their baselines cover."""
    needed = keys.in_span("timestamp", as_of, config.RESULT_TTL_SECONDS + 30 * 86400)
    return trends.active_anomalies(trends.corridor_anomalies(transfers(spark, data_dir).filter(needed)), as_of)


def corridor_anomaly_table(spark, data_dir):
    return trends.with_expiry(trends.corridor_anomalies(transfers(spark, data_dir)))


def geo_growth(spark, data_dir):
    return trends.geo_growth(_geo(spark, data_dir))


def corridor_growth(spark, data_dir, as_of=config.DEFAULT_GROWTH_AS_OF, k: int = 5):
    """Corridors that grew most in a week; reads only the two weeks and the day that ``as_of`` is in."""
    next_day = keys.parse_instant(as_of) + timedelta(days=1)
    recent = transfers(spark, data_dir).filter(keys.in_span("timestamp", next_day, 15 * 86400))
    return trends.corridor_growth(rollups.corridor_daily(recent), as_of, k)


def economic_impact(spark, data_dir):
    return trends.economic_impact(_geo(spark, data_dir))


def geo_seasonality(spark, data_dir):
    return trends.geo_seasonality(_geo(spark, data_dir))


def corridor_period_growth(spark, data_dir):
    return trends.corridor_period_growth(_daily(spark, data_dir))


def geo_monthly_table(spark, data_dir, k: int = 10):
    """The full monthly geography row: rollup, top origins, growth and economic impact."""
    t = transfers(spark, data_dir)
    geo = rollups.geo_monthly(t)
    return geo_rollup_row(geo, rollups.top_origins(t, k))


def geo_rollup_row(geo: DataFrame, origins: DataFrame) -> DataFrame:
    tops = origins.groupBy("geo_id", "window_start").agg(
        F.array_sort(F.collect_list(F.struct("rank", "country", "volume_php", "share"))).alias("_t"))
    top_col = F.transform(F.coalesce("_t", F.array()), lambda x: F.struct(
        x["country"].alias("country"), x["volume_php"].alias("volume_php"), x["share"].alias("share")))
    key = ["geo_id", "window_start"]
    out = geo.join(tops, key, "left") \
        .join(trends.geo_growth(geo).drop("total_received_php"), key, "left") \
        .join(trends.economic_impact(geo), key, "left")
    return out.select("geo_id", "window_start", "window_end", "country", "region", "province", "city",
                      "total_received_php", "transaction_count", "unique_recipients",
                      "average_transaction_php", top_col.alias("top_origin_countries"), "mom_growth",
                      "yoy_growth", "per_capita_remittance", "gdp_contribution_estimate",
                      "remittance_dependency_index")


def with_growth(rows: DataFrame) -> DataFrame:
    """Monthly geography rows with their growth computed anew from the totals among them."""
    growth = trends.geo_growth(rows).drop("total_received_php")
    return rows.drop("mom_growth", "yoy_growth").join(growth, ["geo_id", "window_start"], "left") \
        .select(*rows.columns)


# Extended analytics --------------------------------------------------------------------

def sender_habits(spark, data_dir):
    return senders.sender_habits(transfers(spark, data_dir))


def corridor_population(spark, data_dir):
    return extended.corridor_population(transfers(spark, data_dir))


def corridor_distributions(spark, data_dir):
    return extended.corridor_distributions(transfers(spark, data_dir))


def corridor_rates(spark, data_dir):
    return extended.corridor_rates(transfers(spark, data_dir))


def channel_latency(spark, data_dir, sla_ms: int = 5000):
    return extended.channel_latency(transfers(spark, data_dir), sla_ms)


def channel_latency_approx(spark, data_dir):
    return extended.channel_latency_approx(transfers(spark, data_dir))


def corridor_senders_approx(spark, data_dir, as_of=config.DEFAULT_AS_OF):
    return extended.corridor_senders_approx(transfers(spark, data_dir), as_of)


def channel_competition(spark, data_dir):
    return extended.channel_competition(transfers(spark, data_dir))


def fx_rates(spark, data_dir):
    return extended.fx_rates(tables.fx_quotes(spark, data_dir))


def fx_signals(spark, data_dir):
    return extended.fx_signals(extended.fx_rates(tables.fx_quotes(spark, data_dir)))


def fraud_feature_table(spark, data_dir):
    return features.fraud_feature_table(transfers(spark, data_dir), tables.alert_log(spark, data_dir))


def fraud_alert_dedupe(spark, data_dir):
    return alert_ids.alerts_with_own_ids(tables.alert_log(spark, data_dir))


def sender_cohorts(spark, data_dir):
    return cohorts.sender_cohorts(transfers(spark, data_dir))


def provider_savings(spark, data_dir):
    return providers.provider_savings(transfers(spark, data_dir), tables.fx_quotes(spark, data_dir))


def alert_triage_model(spark, data_dir):
    return triage.alert_triage(tables.alert_log(spark, data_dir), transfers(spark, data_dir))


def payout_forecast(spark, data_dir, as_of=config.DEFAULT_FORECAST_AS_OF):
    return payouts.payout_forecast(transfers(spark, data_dir), as_of)


def linked_senders(spark, data_dir, max_senders: int = 20):
    return links.linked_senders(tables.sender_identifiers(spark, data_dir), sender_profiles(spark, data_dir),
                                tables.alert_log(spark, data_dir), max_senders)
