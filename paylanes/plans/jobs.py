"""Batch jobs that write: fraud detection with write-back and alerts, rollup upserts,
quarantine of bad messages, topic publishing, late-row repair and snapshot refreshes.

Each ``run_*`` function takes input and output locations and does the writes; the matching
query function of (spark, data_dir) runs it into a fresh folder under the session's work
root and returns what was written, read back from storage (which also cuts the lineage).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylanes import config, schemas
from paylanes.functions import keys
from paylanes.operators import dedupe, fraud, reports, rollups, senders, trends
from paylanes.plans import batch
from paylanes.session import new_run_dir
from paylanes.sources import messages, sinks, tables
from paylanes.streaming import ingest

DATE_COL = "date"
# Derived fraud tables (scores, alerts) are partitioned by UTC month: far fewer, larger
# files than daily folders, and still pruned by time.
MONTH_COL = "month"
PART_ROWS = 200_000  # transfers of a day that are handled and written together


def _with_date(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    return df.withColumn(DATE_COL, F.to_date(F.col(ts)))


ALERT_JSON = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _with_month(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    return df.withColumn(MONTH_COL, F.date_format(F.col(ts), "yyyy-MM"))


def apply_fraud_results_frame(landed: DataFrame, results: DataFrame) -> DataFrame:
    """Stored rows with score, both flags and risk level replaced by key; all else kept.

    ``landed`` may hold copies of a transfer; the first one landed is kept. Rows come out together by ``date``,
    ready to be written: whole transfers are wide, so they are shuffled and sorted only once, with their results
    among them. A day of many transfers is split into several parts.
    """
    key = [DATE_COL, "_part", *dedupe.TRANSFER_KEY]
    found = _with_date(results.select(*dedupe.TRANSFER_KEY, F.struct(
        "fraud_score", "is_flagged", "verification_required", "risk_level").alias("_found")))
    parts = found.groupBy(DATE_COL).agg(F.ceil(F.count("*") / PART_ROWS).alias("_parts"))
    rows = _with_date(landed.select(*schemas.TRANSFER_COLUMNS)).unionByName(found, allowMissingColumns=True) \
        .join(F.broadcast(parts), DATE_COL, "left") \
        .withColumn("_part", F.pmod(F.xxhash64("transaction_id"), F.coalesce("_parts", F.lit(1)))).drop("_parts")
    # a transfer's result comes before its copies
    copies = Window.partitionBy(*key).orderBy(F.col("_found").isNull(), *dedupe.first_landed(tie_break=dedupe.TRANSFER_TIE_BREAK))
    rows = rows.repartition(DATE_COL, "_part").withColumns(
        {"_place": F.row_number().over(copies), "_result": F.first("_found").over(copies)}) \
        .filter(F.col("_found").isNull() & (F.col("_place") == F.when(F.col("_result").isNull(), 1).otherwise(2)))
    replaced = {c: F.when(F.col("_result.fraud_score").isNotNull(), F.col(f"_result.{c}")).otherwise(F.col(c))
                for c in ("fraud_score", "is_flagged", "verification_required", "risk_level")}
    return rows.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in schemas.TRANSFER_COLUMNS], DATE_COL)


def run_fraud_detection(spark: SparkSession, landed: DataFrame, out_root: str, batch_id: int = 0) -> str:
    """Score transfers, write the results and the updated transfers, append and publish alerts.

    Of copies of a transfer in ``landed``, the first one landed counts. Scores are written once and reused by
    every output, so the scoring plan runs once.
    """
    scored = fraud.score_transfers(dedupe.dedupe_transfers(landed))
    keep = ["transaction_id", "timestamp", "sender_id", "send_amount", "send_currency", "rules", "hits",
            "hit_count", "prior_24h", "typical_amount", "fraud_score_new", "recommended_action_new",
            "auto_action_taken_new", "is_flagged_new", "verification_required_new", "risk_level_new"]
    results = sinks.VersionedTable(spark, f"{out_root}/fraud_scores", MONTH_COL)
    results.write_batch(_with_month(scored.select(*keep)), batch_id)
    stored = results.read_appended(batch_id)
    detection = fraud.detection_result(stored)
    updated = apply_fraud_results_frame(landed, detection)
    # Upsert by transfer key: only the date partitions holding scored transfers are rewritten,
    # as a new folder named by the batch id, so the folders being read are never overwritten.
    sinks.VersionedTable(spark, f"{out_root}/transfers", DATE_COL).upsert(
        updated, ["transaction_id", "timestamp"], batch_id, arranged=True)
    alert_table = sinks.VersionedTable(spark, f"{out_root}/fraud_alerts", MONTH_COL)
    alert_table.write_batch(_with_month(fraud.alert_rows(stored)), batch_id)
    publish_alerts(fraud.alert_events(stored), f"{out_root}/alert_topic", batch_id)
    return out_root


def publish_alerts(events: DataFrame, topic_path: str, batch_id: int = 0) -> None:
    """Publish alert events as JSON, nulls kept and times to the microsecond."""
    value = F.to_json(F.struct("*"), ALERT_JSON).alias("value")
    sinks.write_text_topic(events.select(value), topic_path, batch_id)


def alert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested alert event of each flagged transfer, as published to the alert topic."""
    out = new_run_dir(spark, "alerts")
    events = batch.alert_events(spark, data_dir)
    events.write.parquet(f"{out}/events")
    stored = spark.read.schema(events.schema).parquet(f"{out}/events")
    publish_alerts(stored, f"{out}/alert_topic")
    return stored


def fraud_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored transfer, write scores back, raise and publish alerts."""
    out = run_fraud_detection(spark, tables.transfers(spark, data_dir), new_run_dir(spark, "fraud"))
    stored = sinks.VersionedTable(spark, f"{out}/fraud_scores", MONTH_COL).read_appended()
    return fraud.detection_result(stored)


def fraud_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rows of flagged transfers, as appended to the alert table by the detection job."""
    out = run_fraud_detection(spark, tables.transfers(spark, data_dir), new_run_dir(spark, "fraud"))
    return sinks.VersionedTable(spark, f"{out}/fraud_alerts", MONTH_COL).read_appended().drop(MONTH_COL)


def apply_fraud_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transfer table after fraud results are written back by (transaction_id, timestamp)."""
    out = run_fraud_detection(spark, tables.transfers(spark, data_dir), new_run_dir(spark, "fraud"))
    return sinks.VersionedTable(spark, f"{out}/transfers", DATE_COL).read() \
        .select(*schemas.TRANSFER_COLUMNS)


def run_publish(txns: DataFrame, topic_path: str, batch_id: int = 0) -> None:
    """Publish stored transfers as JSON events to a text-folder topic."""
    sinks.write_text_topic(messages.publish_transfer_events(txns), topic_path, batch_id)


def publish_transfer_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode transfers as nested JSON messages, write them to a topic folder, read them back."""
    root = new_run_dir(spark, "publish")
    msgs = messages.publish_transfer_events(batch.transfers(spark, data_dir))
    msgs.write.mode("overwrite").option("compression", "zstd").parquet(f"{root}/messages")
    written = spark.read.parquet(f"{root}/messages")
    sinks.write_text_topic(written, f"{root}/topic", 0)
    return written


def run_validation(spark: SparkSession, raw: DataFrame, out_root: str, batch_id: int = 0) -> None:
    """Decode and check messages; write accepted rows and a quarantine with reasons."""
    checked = messages.checked_messages(raw)
    checked.write.mode("overwrite").parquet(f"{out_root}/checked/{sinks.BATCH_COL}={batch_id}")
    stored = spark.read.parquet(f"{out_root}/checked/{sinks.BATCH_COL}={batch_id}")
    stored.filter(~F.col("valid")).select(*messages.MESSAGE_KEY, "value", "reasons") \
        .write.mode("overwrite").parquet(f"{out_root}/quarantine/{sinks.BATCH_COL}={batch_id}")


def accepted_events(spark: SparkSession, topic: DataFrame, out_root: str, batch_id: int = 0) -> DataFrame:
    """The accepted events of a topic as transfers, one for each key, that landed when they reached the topic.

    Rejected messages go to the quarantine under ``out_root``, with their reasons.
    """
    run_validation(spark, topic, out_root, batch_id)
    accepted, _ = ingest.accepted_in_batch(topic, spark.read.parquet(f"{out_root}/checked/{sinks.BATCH_COL}={batch_id}"))
    reached = topic.groupBy(*messages.MESSAGE_KEY).agg(F.min("broker_time").alias("created_at"))
    return accepted.join(reached, list(messages.MESSAGE_KEY)).select(*schemas.TRANSFER_COLUMNS)


def validate_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation result per message; rejected messages land in a quarantine folder."""
    root = new_run_dir(spark, "validate")
    run_validation(spark, tables.transfer_messages(spark, data_dir), root)
    return spark.read.parquet(f"{root}/checked/{sinks.BATCH_COL}=0") \
        .select(*messages.MESSAGE_KEY, "transaction_id", "valid", "reasons")


def _sender_part(df: DataFrame, buckets: int = 64) -> DataFrame:
    return df.withColumn("_part", F.pmod(F.xxhash64("sender_id"), F.lit(buckets)).cast("int"))


def run_sender_profiles(spark: SparkSession, txns: DataFrame, table_root: str, events_root: str,
                        batch_id: int, as_of=config.DEFAULT_AS_OF) -> None:
    """Upsert full profile rows by sender and emit one profile_updated event per sender."""
    rows = _sender_part(senders.sender_profile_table(txns, as_of))
    table = sinks.VersionedTable(spark, table_root, "_part")
    table.upsert(rows, ["sender_id"], batch_id)
    sinks.change_events(rows, ["sender_id"], "profile_updated") \
        .write.mode("overwrite").parquet(f"{events_root}/{sinks.BATCH_COL}={batch_id}")


def sender_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the sender profile table (upsert by sender) and read it back."""
    root = new_run_dir(spark, "profiles")
    run_sender_profiles(spark, batch.transfers(spark, data_dir), f"{root}/sender_profiles",
                        f"{root}/profile_events", 0)
    return sinks.VersionedTable(spark, f"{root}/sender_profiles", "_part").read().drop("_part")


def run_late_row_repair(spark: SparkSession, txns: DataFrame, root: str, batch_id: int,
                        delay_seconds: int = 600) -> DataFrame:
    """Recompute the rollup rows that late transfers touch and put them in place of the stored ones.

    ``root`` holds the tables ``corridor_analytics``, ``channel_performance`` and ``geo_analytics``.
    The geography table has one row per place and month; it is rewritten whole, since growth in
    other months compares with the repaired ones. Returns the repaired corridor rows.
    """
    def table(name: str) -> sinks.VersionedTable:
        return sinks.VersionedTable(spark, f"{root}/{name}", DATE_COL, folders=False)

    repaired = table("repaired_corridors")
    repaired.write_batch(_with_date(rollups.late_row_repair(txns, delay_seconds), "window_start"), batch_id)
    corridors = repaired.read_appended(batch_id)
    table("corridor_analytics").upsert(corridors, ["corridor_id", "window_start"], batch_id)
    table("channel_performance").upsert(_with_date(rollups.late_channel_repair(txns, delay_seconds), "window_start"),
                                        ["channel_id", "agent_id", "window_start"], batch_id)
    late = rollups.late_geo_transfers(txns, delay_seconds)
    months = _with_date(batch.geo_rollup_row(rollups.geo_monthly(late), rollups.top_origins(late)), "window_start")
    stored = table("geo_analytics").read(before=batch_id)
    if stored is not None:
        others = stored.join(months.select("geo_id", "window_start"), ["geo_id", "window_start"], "left_anti")
        months = batch.with_growth(months.unionByName(others))
    table("geo_analytics").write_batch(months, batch_id)
    return corridors.drop(DATE_COL)


def late_row_repair(spark: SparkSession, data_dir: str, delay_seconds: int = 600) -> DataFrame:
    """Build the rollups from the transfers that landed in time, then repair them for the late ones.

    Returns the repaired corridor rows.
    """
    root, txns = new_run_dir(spark, "repair"), batch.transfers(spark, data_dir)
    in_time = txns.filter(~F.coalesce(rollups.is_late(delay_seconds), F.lit(False)))
    built = {"corridor_analytics": rollups.corridor_daily(in_time),
             "channel_performance": rollups.channel_daily(in_time),
             "geo_analytics": batch.geo_rollup_row(rollups.geo_monthly(in_time), rollups.top_origins(in_time))}
    for name, rows in built.items():
        sinks.VersionedTable(spark, f"{root}/{name}", DATE_COL, folders=False).write_batch(_with_date(rows, "window_start"), 0)
    return run_late_row_repair(spark, txns, root, 1, delay_seconds)


def run_snapshot_refresh(spark: SparkSession, txns: DataFrame, out_root: str, batch_id: int,
                         as_of=config.DEFAULT_AS_OF, growth_as_of=config.DEFAULT_GROWTH_AS_OF) -> None:
    """Recompute the hourly, corridor and channel summaries and the growth insights.

    Each snapshot is written as a new batch folder; readers take the newest complete one,
    so a refresh never overwrites what a reader may be scanning.
    """
    snaps = {
        "realtime_summary": reports.realtime_summary(txns, as_of),
        "corridor_summary": reports.corridor_summary(txns, as_of),
        "channel_summary": reports.channel_summary(txns, as_of),
        "corridor_insights": trends.corridor_growth(rollups.corridor_daily(txns), growth_as_of)
        .withColumn("expires_at", F.current_timestamp() + F.expr(f"INTERVAL {config.RESULT_TTL_SECONDS} SECONDS")),
    }
    for name, df in snaps.items():
        df.withColumn("refreshed_at", F.current_timestamp()).write.mode("overwrite") \
            .parquet(f"{out_root}/{name}/{sinks.BATCH_COL}={batch_id}")


INSIGHTS = ("insight_type string, corridor_id string, transaction_id string, transaction_time timestamp, "
            "growth_percent decimal(20,2), current_volume decimal(25,2), amount_usd decimal(15,2), mean_amount double, "
            "z_score double, generated_at timestamp, expires_at timestamp")


def run_insights(growth: DataFrame, anomalies: DataFrame, root: str, as_of=config.DEFAULT_GROWTH_AS_OF) -> None:
    """Store the insight set of one hourly run: fast-growing corridors and anomalies still active."""
    now = keys.parse_instant(as_of)
    rows = growth.select("insight_type", "corridor_id", "growth_percent", "current_volume").unionByName(
        anomalies.select(F.lit("corridor_anomaly").alias("insight_type"), "corridor_id", "transaction_id",
                         F.col("timestamp").alias("transaction_time"), "amount_usd", "mean_amount", "z_score"),
        allowMissingColumns=True)
    ends = now + timedelta(seconds=config.RESULT_TTL_SECONDS)
    rows.withColumns({"generated_at": F.lit(now), "expires_at": F.lit(ends)}) \
        .write.mode("overwrite").parquet(f"{root}/{sinks.BATCH_COL}={int(now.timestamp())}")


def latest_insights(spark: SparkSession, root: str, at) -> DataFrame:
    """The insight set of the latest run up to a time, or nothing if it has expired by then."""
    now = keys.parse_instant(at)
    runs = [b for b in sinks.list_batches(spark, root) if b <= now.timestamp()]
    if not runs:
        return spark.createDataFrame([], INSIGHTS)
    stored = spark.read.schema(INSIGHTS).parquet(f"{root}/{sinks.BATCH_COL}={runs[-1]}")
    return stored.filter(F.col("expires_at") > F.lit(now))


def corridor_anomaly_insights(spark: SparkSession, data_dir: str, as_of=config.DEFAULT_GROWTH_AS_OF) -> DataFrame:
    """Run the hourly insight job once and read the set that it leaves."""
    root = new_run_dir(spark, "insights")
    run_insights(batch.corridor_growth(spark, data_dir, as_of), batch.active_anomalies(spark, data_dir, as_of), root, as_of)
    return latest_insights(spark, root, as_of)
