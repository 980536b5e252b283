"""Per-row derivations: amounts, lifecycle, intake risk labels, keys, calendar, display labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylanes import config
from paylanes.functions import keys, money

INTAKE_HIGH = config.RISK_HIGH
INTAKE_MEDIUM = config.RISK_MEDIUM


def derive_amounts(txns: DataFrame) -> DataFrame:
    """receive = send x rate rounded half-up to cents; total deducted = send minus fees."""
    return txns.select(
        "transaction_id", "timestamp",
        F.round(F.col("send_amount") * F.col("exchange_rate"), 2).cast("decimal(15,2)").alias("receive_amount"),
        (F.col("send_amount") - F.col("fees")).cast("decimal(15,2)").alias("total_deducted"))


def derive_lifecycle(txns: DataFrame) -> DataFrame:
    """Event type, completion time and failure reason implied by status and latency."""
    done = F.coalesce(F.col("status") == config.COMPLETED, F.lit(False))
    completion = F.timestamp_micros(F.unix_micros("timestamp") + F.col("processing_time_ms").cast("long") * 1000)
    return txns.select(
        "transaction_id", "timestamp",
        F.when(done, "remittance_completed").otherwise("remittance_initiated").alias("event_type"),
        F.when(done, completion).alias("completion_timestamp"),
        F.when(F.col("status") == "failed", F.col("failure_reason")).alias("failure_reason"))


def ingest_risk_label(txns: DataFrame) -> DataFrame:
    """Intake labels from the ingest score: strict thresholds (0.7 is medium, unflagged)."""
    s = F.col("fraud_score")
    flagged = s > F.lit(INTAKE_HIGH)
    risk = F.when(s > F.lit(INTAKE_HIGH), "high").when(s > F.lit(INTAKE_MEDIUM), "medium") \
        .when(s.isNotNull(), "low")
    return txns.select("transaction_id", "timestamp", "fraud_score", risk.alias("risk_level"),
                       flagged.alias("is_flagged"), flagged.alias("verification_required"))


def to_usd(txns: DataFrame, rates: dict | None = None, default=None) -> DataFrame:
    """USD rate and USD amount of each transfer."""
    return txns.select("transaction_id", "timestamp", "send_currency",
                       money.usd_rate("send_currency", rates, default).alias("usd_rate"),
                       money.to_usd("send_amount", "send_currency", rates, default).alias("amount_usd"))


def derive_keys(txns: DataFrame) -> DataFrame:
    """Corridor keys, place key, location label and alert id of each transfer."""
    return txns.select("transaction_id", "timestamp",
                       keys.corridor_key().alias("corridor_key"), keys.corridor_label().alias("corridor_label"),
                       keys.geo_id().alias("geo_id"), keys.location().alias("location"),
                       keys.alert_id().alias("alert_id"))


def derive_calendar(txns: DataFrame) -> DataFrame:
    """UTC hour of day and the day, month, previous-month and last-year month bounds."""
    month = keys.month_start()
    return txns.select("transaction_id", "timestamp",
                       F.hour("timestamp").cast("int").alias("hour_of_day"),
                       keys.day_start().alias("day_start"), month.alias("month_start"),
                       keys.add_months_ts(month, -1).alias("prev_month_start"),
                       keys.add_months_ts(month, -12).alias("last_year_month_start"))


def money_label(amount: Column, symbol: Column) -> Column:
    """``{symbol}1,234.50``: comma thousands, exactly two decimals; null amount gives null."""
    return F.when(amount.isNotNull(), F.concat(symbol, F.format_number(amount, 2)))


def report_labels(txns: DataFrame) -> DataFrame:
    """Money labels and status / risk markers for the transfer views."""
    peso, dollar = "₱", "$"
    send_symbol = F.when(F.col("send_currency") == "PHP", F.lit(peso)).otherwise(F.lit(dollar))
    status_icon = F.when(F.col("status") == "completed", "✅") \
        .when(F.col("status") == "processing", "⏳").otherwise("❌")
    risk_icon = F.when(F.col("risk_level") == "high", "\U0001f534") \
        .when(F.col("risk_level") == "medium", "\U0001f7e1").otherwise("\U0001f7e2")
    return txns.select("transaction_id", "timestamp",
                       money_label(F.col("send_amount"), send_symbol).alias("send_label"),
                       money_label(F.col("receive_amount"), F.lit(peso)).alias("receive_label"),
                       status_icon.alias("status_icon"), risk_icon.alias("risk_icon"))
