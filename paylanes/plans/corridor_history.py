"""The daily corridor table with its past: what was published for each corridor's day, and when.

A corridor's day changes after it is over, as transfers land late. Each landing day is one run, which adds
a version for every corridor's day that it changed. Versions are only added and never rewritten. How long one
stood follows from the next one when the table is read, so merged batches give the same rows.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylanes.functions import keys, money
from paylanes.operators import dedupe, rollups
from paylanes.session import new_run_dir
from paylanes.sources import sinks, tables

CORRIDOR_DAY = ["origin_country", "dest_region", "window_start"]
FIGURES = {"transaction_count": "long", "total_volume_usd": rollups.DEC, "average_transaction_usd": rollups.DEC}


def landing_day() -> Column:
    """The UTC day on which a transfer landed: that of created_at, or of the transfer if that is null."""
    return F.to_date(F.coalesce("created_at", "timestamp"))


class CorridorHistory:
    """All published versions under ``root``. One writer at a time; any number of readers.

    A batch holds whole runs, and readers see it only once it is complete.
    """

    def __init__(self, spark: SparkSession, root: str, merge_width: int = sinks.MERGE_WIDTH):
        self.spark, self.merge_width = spark, merge_width
        self.versions = sinks.VersionedTable(spark, root, "valid_from", folders=False)

    def last_day(self) -> date | None:
        """The newest landing day that changed a published figure."""
        batches = self.versions.batches()
        return self.versions.read_appended(batches[-1]).agg(F.max("valid_from")).first()[0] if batches else None

    def publish(self, landed: DataFrame, until: date) -> None:
        """Publish the runs of all landing days after the last published one, up to ``until``.

        ``landed`` is the table of landed transfers, copies included. Days must be over when they are published:
        publishing one again changes nothing. A run reads the transfers between the first and the last day that
        it touches, which for most runs are few, and counts only those of touched corridors' days again.
        """
        last = self.last_day()
        day = landing_day()
        since = F.lit(True) if last is None else day > F.lit(last)
        settled = rollups.settled(landed).filter(F.col("origin_country").isNotNull() & F.col("dest_region").isNotNull())
        new = settled.filter(since & (day <= F.lit(until)))
        first, newest = new.agg(F.min(keys.day_start()), F.max(keys.day_start())).first()
        if first is None:
            return
        touched = new.select("origin_country", "dest_region", keys.day_start().alias("window_start")).distinct()
        near = landed.filter((F.col("timestamp") >= F.lit(first)) & (F.col("timestamp") < F.lit(newest + timedelta(days=1))))
        usd = rollups.with_usd(rollups.settled(dedupe.dedupe_transfers(near))).filter(day <= F.lit(until)) \
            .withColumns({"window_start": keys.day_start(), "valid_from": day}).join(touched, CORRIDOR_DAY, "left_semi")
        so_far = Window.partitionBy(*CORRIDOR_DAY).orderBy("valid_from")
        versions = usd.groupBy(*CORRIDOR_DAY, "valid_from").agg(F.count("*").alias("_n"), F.sum("usd").alias("_usd")) \
            .select(*CORRIDOR_DAY, "valid_from", F.sum("_n").over(so_far).alias("transaction_count"),
                    F.sum("_usd").over(so_far).cast(rollups.DEC).alias("total_volume_usd")) \
            .filter(F.lit(True) if last is None else F.col("valid_from") > F.lit(last)) \
            .withColumn("average_transaction_usd",
                        money.mean_cents_half_up(money.cents("total_volume_usd"), F.col("transaction_count")))
        batch = max(self.versions.batches(), default=-1) + 1
        self.versions.merge(batch, appended=True, width=self.merge_width)
        self.versions.write_batch(versions, batch)

    def read(self) -> DataFrame:
        """Every version with the days from and until which it stood; ``valid_until`` is null while it stands."""
        versions = self.versions.read_appended()
        if versions is None:
            versions = self.spark.createDataFrame([], ", ".join(
                ["origin_country string, dest_region string, window_start timestamp, valid_from date",
                 *[f"{name} {kind}" for name, kind in FIGURES.items()]]))
        following = Window.partitionBy(*CORRIDOR_DAY).orderBy("valid_from")
        return versions.select(keys.corridor_key().alias("corridor_id"), "window_start", "valid_from",
                               F.lead("valid_from").over(following).alias("valid_until"), *FIGURES)


def corridor_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the runs of all landing days, a month of them in each batch; all versions."""
    landed = tables.transfers(spark, data_dir)
    history = CorridorHistory(spark, new_run_dir(spark, "corridor-history"))
    month_end = F.last_day(landing_day()).alias("month_end")
    for row in sorted(landed.select(month_end).distinct().collect()):
        history.publish(landed, row.month_end)
    return history.read()
