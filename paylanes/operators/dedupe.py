"""Deduplication of landed rows: one row per business key, earliest landing wins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRANSFER_KEY = ("transaction_id", "timestamp")
ALERT_KEY = ("alert_id", "timestamp")


# Copies that landed at the same instant but differ are ordered by these few columns, so the
# kept copy rarely depends on scheduling. A tie-break over every column would force every
# query to scan and shuffle all columns, so copies equal in these are kept arbitrarily.
TRANSFER_TIE_BREAK = ("status", "send_amount", "receive_amount", "send_currency")


def first_landed(landed_col: str = "created_at", tie_break=()) -> list[Column]:
    """The order of copies: earliest ``landed_col`` first, null last."""
    return [F.col(c).asc_nulls_last() for c in (landed_col, *tie_break)]


def keep_first_landed(df: DataFrame, keys, landed_col: str = "created_at", tie_break=()) -> DataFrame:
    """Keep one row per ``keys``: the earliest ``landed_col`` (null last).

    Exact repeats and redeliveries collapse; the same id at another time stays separate.
    The ``row_number() = 1`` filter lets Spark insert a partial group limit before the
    shuffle, so repeated rows are dropped map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*first_landed(landed_col, tie_break))
    return df.withColumn("_copy_rank", F.row_number().over(w)).filter("_copy_rank = 1") \
        .drop("_copy_rank")


def newest_keys(rows: DataFrame, keys, limit: int) -> DataFrame:
    """All copies of the ``limit`` newest rows by ``keys`` = (id, time); later times and ids come first.

    Each task passes on only its own newest rows, so a short list is deduplicated without shuffling the history.
    """
    row_id, time = keys
    place = F.dense_rank().over(Window.orderBy(F.col(time).desc(), F.col(row_id).desc()))
    return rows.withColumn("_place", place).filter(F.col("_place") <= limit).drop("_place")


def dedupe_transfers(transfers: DataFrame) -> DataFrame:
    """One row per (transaction_id, timestamp), keeping the earliest created_at."""
    return keep_first_landed(transfers, TRANSFER_KEY, tie_break=TRANSFER_TIE_BREAK)


def dedupe_alerts(alerts: DataFrame) -> DataFrame:
    """One row per (alert_id, timestamp), keeping the earliest created_at."""
    return keep_first_landed(alerts, ALERT_KEY)


def dedupe_quotes(quotes: DataFrame) -> DataFrame:
    """One row per (rate_id, timestamp); copies of a quote are identical."""
    return quotes.dropDuplicates(["rate_id", "timestamp"])
