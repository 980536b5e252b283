"""Readers for the stored tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylanes import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """The path of a table for file streams, whether it is one file or a folder of files.

    Streams look only into folders, or for what a pattern matches; this pattern matches the table alone.
    """
    return table_path(base_dir, name)[:-1] + "[t]"


def ensure_utc(spark: SparkSession) -> None:
    """Days, hours and months are UTC throughout; make the session agree before planning."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table (Parquet) from ``base_dir`` with its declared schema."""
    ensure_utc(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "transfers")


def transfer_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "transfer_messages")


def topic_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_history")


def sender_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sender_identifiers")


def alert_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "alert_log")


def fx_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fx_quotes")


def pay_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pay_channels")


def pay_agents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pay_agents")


def dest_places(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dest_places")
