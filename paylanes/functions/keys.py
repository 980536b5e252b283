"""Keys and labels derived from a transfer row, and the UTC calendar bounds."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def corridor_key(origin: str = "origin_country", region: str = "dest_region") -> Column:
    """Stored corridor key ``{origin}_{region}``; null if a part is null."""
    return F.concat(F.col(origin), F.lit("_"), F.col(region))


def corridor_label(origin: str = "origin_country", region: str = "dest_region") -> Column:
    """Display corridor ``{origin} -> {region}``."""
    return F.concat(F.col(origin), F.lit(" -> "), F.col(region))


def geo_id() -> Column:
    """Receiving place key ``GEO_{country}_{region}_{city}``."""
    return F.concat(F.lit("GEO_"), F.col("dest_country"), F.lit("_"), F.col("dest_region"),
                    F.lit("_"), F.col("dest_city"))


def location() -> Column:
    """Location label ``{city}, {country}`` of the receiving place."""
    return F.concat(F.col("dest_city"), F.lit(", "), F.col("dest_country"))


def alert_id(ts: str = "timestamp", txn: str = "transaction_id") -> Column:
    """``ALERT_{yyyyMMdd_HHmmss}_{last 6 characters of the transaction id}`` in UTC."""
    return F.concat(F.lit("ALERT_"), F.date_format(F.col(ts), "yyyyMMdd_HHmmss"), F.lit("_"),
                    F.expr(f"right({txn}, 6)"))


def day_start(ts: str = "timestamp") -> Column:
    return F.date_trunc("day", F.col(ts))


def month_start(ts: str = "timestamp") -> Column:
    return F.date_trunc("month", F.col(ts))


def add_months_ts(ts: Column, months: int) -> Column:
    """Month-start timestamp shifted by whole calendar months (input is a month start)."""
    return F.to_timestamp(F.add_months(F.to_date(ts), months))


def epoch_micros(ts: str = "timestamp") -> Column:
    return F.unix_micros(F.col(ts))


def parse_instant(value) -> datetime:
    """An ISO-8601 time (``Z``, an offset, or none meaning UTC) as an aware UTC datetime."""
    if isinstance(value, datetime):
        dt = value
    else:
        text = str(value).strip().replace(" ", "T")
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        dt = datetime.fromisoformat(text)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def instant(value) -> Column:
    """Timestamp literal for an ISO-8601 time, independent of the session time zone."""
    return F.lit(parse_instant(value))


def in_span(ts: str, as_of, seconds: int) -> Column:
    """``ts`` in the half-open span (as_of - seconds, as_of]; pushed down to the scan."""
    end = parse_instant(as_of)
    start = end - timedelta(seconds=int(seconds))
    return (F.col(ts) > F.lit(start)) & (F.col(ts) <= F.lit(end))
