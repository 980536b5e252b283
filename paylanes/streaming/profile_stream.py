"""Sender profiles kept live from transfer events.

Accepted events land by sender, beside the stored transfers. A micro-batch recomputes the profiles of the
senders in it from all their rows, so late events and the order of arrival make no difference. One clock, the
latest time of any transfer, serves all senders: when it moves, the recent windows of senders who sent
nothing more are counted anew from the rows of the longest window.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylanes import schemas
from paylanes.operators import rollups, senders
from paylanes.sources import sinks
from paylanes.streaming import ingest

PART = "_part"
PARTS = 64
LONGEST_WINDOW = timedelta(days=30)
WINDOWS = [f"txn_{what}_{span}" for what in ("count", "amount") for span in ("24h", "7d", "30d")]
NEEDED = ("transaction_id", "timestamp", "status", "sender_id", "sender_name", "sender_email", "sender_phone",
          "sender_kyc_level", "sender_customer_since", "origin_country", "recipient_id", "channel_name", "send_amount",
          "send_currency")


def _with_part(rows: DataFrame) -> DataFrame:
    return rows.withColumn(PART, F.pmod(F.xxhash64("sender_id"), F.lit(PARTS)).cast("int"))


class ProfileStream:
    """foreachBatch handler for raw topic messages; ``start`` must have stored the history before.

    Every table has one folder for each batch, so a retried batch replaces its own output and counts
    nothing twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.intake = ingest.TransferIngest(spark, f"{root}/accepted", f"{root}/quarantine")
        self.landed, self.profiles, self.changes = (
            sinks.VersionedTable(spark, f"{root}/{name}", PART, folders=False) for name in ("landed", "sender_profiles", "changes"))

    def start(self, history: DataFrame) -> None:
        """Store the transfers known before the stream, one row for each, and build their senders' profiles."""
        self.landed.write_batch(_with_part(history.select(*NEEDED)), 0)
        self._refresh(0)

    def __call__(self, raw: DataFrame, batch_id: int) -> None:
        batch = batch_id + 1  # batch 0 is the history
        self.landed.merge(batch, appended=True)
        self.profiles.merge(batch)
        self.intake(raw, batch)
        accepted = self.intake.table.read_appended(batch)
        if accepted is None:
            return
        # an event that is stored already doesn't count
        known = self.landed.read_appended(before=batch).select("transaction_id", "timestamp")
        new = accepted.select(*NEEDED).join(known, ["transaction_id", "timestamp"], "left_anti")
        self.landed.write_batch(_with_part(new), batch)
        self._refresh(batch)

    def _refresh(self, batch: int) -> None:
        new = self.landed.read_appended(batch)
        latest = None if new is None else new.agg(F.max("timestamp")).first()[0]
        if latest is None:
            return
        rows = self.landed.read_appended(before=batch + 1)
        stored = self.profiles.read(before=batch)
        before = None if stored is None else stored.agg(F.max("as_of")).first()[0]
        clock = max(latest, before or latest)
        touched = new.select(PART, "sender_id").distinct()
        theirs = rows if stored is None else rows.join(touched, [PART, "sender_id"], "left_semi")
        changed = _with_part(senders.sender_profile_table(theirs.drop(PART), clock.isoformat()))
        if stored is not None and clock > before:
            idle = stored.filter("txn_count_30d > 0").join(touched, [PART, "sender_id"], "left_anti").drop("as_of")
            recent = rollups.sender_windows(rows.filter(F.col("timestamp") > F.lit(clock - LONGEST_WINDOW)), clock.isoformat())
            counted = idle.drop(*WINDOWS).join(recent, "sender_id", "left").na.fill(0, WINDOWS).select(*idle.columns)
            changed = changed.unionByName(counted.exceptAll(idle))
        # stored once, as the profiles are costly to compute and needed three times
        self.changes.write_batch(changed.withColumn("as_of", F.lit(clock)), batch)
        changed = self.changes.read_appended(batch)
        self.profiles.upsert(changed, ["sender_id"], batch)
        told = changed.drop("as_of", PART)
        if stored is not None:
            told = told.exceptAll(stored.select(*told.columns))
        sinks.change_events(told, ["sender_id"], "profile_updated") \
            .write.mode("overwrite").parquet(f"{self.root}/notices/{sinks.BATCH_COL}={batch}")

    def read(self) -> DataFrame:
        """All profiles as they stand, with the time of the latest transfer as their common clock."""
        stored = self.profiles.read()
        if stored is None:
            none = self.spark.createDataFrame([], schemas.TRANSFERS)
            return senders.sender_profile_table(none).withColumn("as_of", F.lit(None).cast("timestamp"))
        clock = stored.agg(F.max("as_of")).first()[0]
        return stored.drop("as_of", PART).withColumn("as_of", F.lit(clock))
