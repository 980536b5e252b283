"""Streaming jobs over landed files, each run to completion with ``availableNow``.

In production the same handlers run with a processing-time trigger on the live topic.
Every query keeps its checkpoint and output under a fresh folder of the session's work
root, so a restart resumes from the checkpoint and a retried micro-batch rewrites the
folders named by its batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylanes import schemas
from paylanes.config import (CANDIDATE_RULES, DEFAULT_AS_OF, DEFAULT_FREQUENCY_DAYS, DEFAULT_RISK_SCORE, DEFAULT_RULES,
                             DEFAULT_TYPICAL_AMOUNT, FraudRules)
from paylanes.operators import dedupe, fraud, rollups, senders
from paylanes.plans import batch, jobs
from paylanes.session import new_run_dir
from paylanes.sources import sinks, tables
from paylanes.streaming import ingest, rollup_stream, state
from paylanes.streaming.profile_stream import ProfileStream
from paylanes.streaming.rollup_stream import AnomalyStream, RollupStream


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def transfer_stream(spark: SparkSession, source: str) -> DataFrame:
    """Stored transfer files of ``source``, a folder or pattern, replayed as a stream, fixed schema."""
    tables.ensure_utc(spark)
    return spark.readStream.schema(schemas.TRANSFERS).parquet(source)


# Intake --------------------------------------------------------------------------------

def run_ingest(spark: SparkSession, data_dir: str, root: str) -> ingest.TransferIngest:
    raw = ingest.message_stream(spark, tables.stream_path(data_dir, "transfer_messages"))
    handler = ingest.TransferIngest(spark, f"{root}/transfers", f"{root}/quarantine")
    _await(ingest.start_ingest(raw, handler, f"{root}/_checkpoints/ingest"))
    return handler


def ingest_transfer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode, validate, quarantine and deduplicate the topic into the transfers table."""
    root = new_run_dir(spark, "ingest")
    handler = run_ingest(spark, data_dir, root)
    out = handler.read()
    return out.select(*schemas.TRANSFER_COLUMNS) if out is not None else \
        spark.createDataFrame([], schemas.TRANSFERS)


# Live fraud scoring -------------------------------------------------------------------

SCORED = ("transaction_id", "timestamp", "sender_id", "send_amount", "send_currency", "rules", "hits", "hit_count",
          "prior_24h", "typical_amount", "fraud_score_new", "recommended_action_new", "auto_action_taken_new",
          "is_flagged_new", "verification_required_new", "risk_level_new")


class FraudSink:
    """foreachBatch: score features with the batch rule expressions; write scores and alerts."""

    def __init__(self, spark: SparkSession, root: str, rules: FraudRules = DEFAULT_RULES):
        self.spark, self.root, self.rules = spark, root, rules
        self.settings, self.spans = {"current": rules}, state.rule_spans(rules)

    def __call__(self, feats: DataFrame, batch_id: int) -> None:
        target = f"{self.root}/scores/{sinks.BATCH_COL}={batch_id}"
        fraud.score_features(state.for_rules(feats, self.spans, self.rules), self.rules).select(*SCORED).write.mode("overwrite").parquet(target)
        stored = self.spark.read.parquet(target)
        fraud.alert_rows(stored).write.mode("overwrite").parquet(f"{self.root}/alerts/{sinks.BATCH_COL}={batch_id}")
        jobs.publish_alerts(fraud.alert_events(stored), f"{self.root}/alert_topic", batch_id)


class ShadowSink:
    """foreachBatch: score the same features under two sets of rules and write both results side by side.

    One pass over the sender state serves both. No transfer is changed and no alert is raised.
    """

    def __init__(self, root: str, current: FraudRules, candidate: FraudRules):
        self.root = root
        self.settings = {"current": current, "candidate": candidate}
        self.spans = state.rule_spans(current, candidate)

    def __call__(self, feats: DataFrame, batch_id: int) -> None:
        key = ["transaction_id", "timestamp", "sender_id"]
        rows = feats
        for name, rules in self.settings.items():
            scored = fraud.score_features(state.for_rules(rows, self.spans, rules), rules)
            rows = scored.select(*rows.columns, F.col("fraud_score_new").alias(f"{name}_score"),
                                 F.col("recommended_action_new").alias(f"{name}_action"), F.col("rules").alias(f"{name}_rules"))
        rows.select(*key, *[f"{name}_{part}" for part in ("score", "action", "rules") for name in self.settings]) \
            .write.mode("overwrite").parquet(f"{self.root}/{sinks.BATCH_COL}={batch_id}")


def run_live_scoring(spark: SparkSession, data_dir: str, root: str, sink: FraudSink | ShadowSink) -> None:
    """Hand accepted topic events, with the features of their senders, to ``sink``.

    A start without state first stores the history of all senders, so that the first event already finds its
    sender's past. Each micro-batch then joins that history and is judged by it.
    """
    events = run_ingest(spark, data_dir, root).read()
    if events is None:
        return
    history = state.SenderHistory(spark, f"{root}/senders", *sink.settings.values())
    if not history.totals.batches():
        history.add(batch.transfers(spark, data_dir), 0)

    def judge(rows: DataFrame, batch_id: int) -> None:
        history.landed.merge(batch_id + 1, appended=True)
        history.add(rows, batch_id + 1)
        sink(history.activity(rows, batch_id + 1, sink.spans), batch_id)

    _await(_stored_events(spark, root, events).writeStream.foreachBatch(judge)
           .option("checkpointLocation", f"{root}/_checkpoints/fraud").trigger(availableNow=True).start())


def _stored_events(spark: SparkSession, root: str, events: DataFrame) -> DataFrame:
    """The events that the intake accepted, as a stream."""
    return spark.readStream.schema(events.schema).option("basePath", f"{root}/transfers").parquet(f"{root}/transfers")


def stream_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live scores of accepted topic events, history seeded from the stored transfers."""
    root = new_run_dir(spark, "live-fraud")
    run_live_scoring(spark, data_dir, root, FraudSink(spark, f"{root}/fraud"))
    ids = sinks.list_batches(spark, f"{root}/fraud/scores")
    if not ids:
        return fraud.detection_result(spark.createDataFrame([], _scores_schema()))
    stored = spark.read.option("basePath", f"{root}/fraud/scores").parquet(
        *[f"{root}/fraud/scores/{sinks.BATCH_COL}={b}" for b in ids]).drop(sinks.BATCH_COL)
    return fraud.detection_result(stored)


BOTH_SCORES = ("transaction_id string, timestamp timestamp, sender_id string, current_score decimal(5,4), "
               "candidate_score decimal(5,4), current_action string, candidate_action string, "
               "current_rules array<string>, candidate_rules array<string>")


def shadow_rule_scoring(spark: SparkSession, data_dir: str, candidate: FraudRules = CANDIDATE_RULES,
                        current: FraudRules = DEFAULT_RULES) -> DataFrame:
    """Live events whose recommended action would change under the ``candidate`` rule settings."""
    root = new_run_dir(spark, "shadow")
    run_live_scoring(spark, data_dir, root, ShadowSink(f"{root}/scores", current, candidate))
    if not sinks.list_batches(spark, f"{root}/scores"):
        return spark.createDataFrame([], BOTH_SCORES)
    return spark.read.schema(BOTH_SCORES).parquet(f"{root}/scores").drop(sinks.BATCH_COL) \
        .filter(F.col("current_action") != F.col("candidate_action"))


# Stored profiles ------------------------------------------------------------------------

def stored_profiles(txns: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What the fraud desk knows of each sender: typical amount, frequency, risk and recent count."""
    risk = senders.sender_risk(fraud.detection_result(fraud.score_transfers(txns)))
    return rollups.sender_profiles(txns).select("sender_id", F.col("average_transaction_usd").alias("average_transaction")) \
        .join(senders.sender_habits(txns).select("sender_id", F.col("avg_days_between").alias("frequency_days")), "sender_id", "left") \
        .join(risk.select("sender_id", F.col("avg_fraud_score").alias("risk_score")), "sender_id", "left") \
        .join(rollups.sender_windows(txns, as_of).select("sender_id", "txn_count_24h"), "sender_id", "left")


def look_up_profiles(events: DataFrame, profiles: DataFrame, rules: FraudRules = DEFAULT_RULES) -> DataFrame:
    """Attach to each event its sender's stored profile, with defaults for what is unknown or zero."""
    known = profiles.withColumn("has_profile", F.lit(True))
    defaults = {"average_transaction": (DEFAULT_TYPICAL_AMOUNT, "decimal(25,2)"), "frequency_days": (DEFAULT_FREQUENCY_DAYS, "double"),
                "risk_score": (DEFAULT_RISK_SCORE, "decimal(5,4)"), "txn_count_24h": (0, "long")}
    value = {c: F.when(F.col(c) != 0, F.col(c)).otherwise(F.lit(default)).cast(kind) for c, (default, kind) in defaults.items()}
    return events.select("transaction_id", "timestamp", "sender_id", "send_amount").join(known, "sender_id", "left").select(
        "transaction_id", "timestamp", "sender_id", F.coalesce("has_profile", F.lit(False)).alias("has_profile"),
        *[v.alias(c) for c, v in value.items()],
        F.coalesce(F.col("send_amount") > rules.amount_multiplier * value["average_transaction"], F.lit(False)).alias("amount_anomaly"))


def stored_profile_lookup(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the profile table from stored transfers, then look up each live event's sender in it as it arrives.

    The table stands until it is written anew; live events don't change it.
    """
    root = new_run_dir(spark, "profile-lookup")
    stored_profiles(batch.transfers(spark, data_dir), as_of).write.parquet(f"{root}/sender_profiles")
    profiles = spark.read.parquet(f"{root}/sender_profiles")
    events = run_ingest(spark, data_dir, root).read()
    if events is None:
        return look_up_profiles(spark.createDataFrame([], schemas.TRANSFERS), profiles)
    found = look_up_profiles(_stored_events(spark, root, events), profiles)
    _await(found.writeStream.format("parquet").option("path", f"{root}/lookups")
           .option("checkpointLocation", f"{root}/_checkpoints/lookups").trigger(availableNow=True).start())
    return spark.read.schema(found.schema).parquet(f"{root}/lookups")


def _scores_schema():
    return T.StructType([
        T.StructField("transaction_id", T.StringType()), T.StructField("timestamp", T.TimestampType()),
        T.StructField("sender_id", T.StringType()), T.StructField("rules", T.ArrayType(T.StringType())),
        T.StructField("fraud_score_new", T.DecimalType(5, 4)),
        T.StructField("recommended_action_new", T.StringType()),
        T.StructField("auto_action_taken_new", T.StringType()),
        T.StructField("is_flagged_new", T.BooleanType()),
        T.StructField("verification_required_new", T.BooleanType()),
        T.StructField("risk_level_new", T.StringType())])


# Rollups ---------------------------------------------------------------------------------

def run_rollups(spark: SparkSession, source: str, handler: RollupStream) -> None:
    """Drain the transfer files of ``source`` into the handler's tables.

    With the same root it resumes from its checkpoint: only new files are read, and what they
    touch is recomputed.
    """
    _await(transfer_stream(spark, source).writeStream.foreachBatch(handler)
           .option("checkpointLocation", f"{handler.root}/_checkpoints").trigger(availableNow=True).start())


def _drained(spark: SparkSession, data_dir: str, *wanted: rollup_stream.Rollup) -> RollupStream:
    handler = RollupStream(spark, new_run_dir(spark, "rollups"), *wanted)
    run_rollups(spark, tables.stream_path(data_dir, "transfers"), handler)
    return handler


def corridor_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming daily corridor rollup, kept by (corridor, day), with change notices."""
    return _drained(spark, data_dir, rollup_stream.CORRIDOR_DAYS).read(rollup_stream.CORRIDOR_DAYS)


def channel_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming daily channel-agent rollup, kept by key, with change notices."""
    return _drained(spark, data_dir, rollup_stream.CHANNEL_DAYS).read(rollup_stream.CHANNEL_DAYS)


def geo_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming monthly geography rollup with top origins, growth and impact."""
    return _drained(spark, data_dir, rollup_stream.GEO_MONTHS).read(rollup_stream.GEO_MONTHS)


def rollup_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change notices (key, time, kind) of sender profiles and corridor, channel and geography rollups."""
    return _drained(spark, data_dir, rollup_stream.SENDER_DAYS, rollup_stream.CORRIDOR_DAYS,
                    rollup_stream.CHANNEL_DAYS, rollup_stream.GEO_MONTHS).notices()


def hour_patterns(handler: RollupStream) -> DataFrame:
    """Each sender's current hour-of-day pattern and peak hours, from the stored hour counts."""
    return senders.pattern_of_hours(handler.read(rollup_stream.SENDER_HOURS)) \
        .withColumn("peak_hours", senders.peak_hours_of("hour_counts"))


def hourly_pattern_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-of-day histogram and peak hours per sender, from hour counts that a stream maintains."""
    return hour_patterns(_drained(spark, data_dir, rollup_stream.SENDER_HOURS))


def corridor_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed transfers far from their corridor's baseline, judged as they arrive."""
    handler = AnomalyStream(spark, new_run_dir(spark, "anomalies"))
    run_rollups(spark, tables.stream_path(data_dir, "transfers"), handler)
    return handler.anomalies()


# Sender profiles ------------------------------------------------------------------------

def stream_sender_profiles(spark: SparkSession, data_dir: str, files_at_once: int | None = None) -> DataFrame:
    """Sender profiles of stored transfers and live events, updated with every micro-batch."""
    root = new_run_dir(spark, "profile-stream")
    handler = ProfileStream(spark, root)
    handler.start(batch.transfers(spark, data_dir))
    raw = ingest.message_stream(spark, tables.stream_path(data_dir, "transfer_messages"), files_at_once)
    _await(ingest.start_ingest(raw, handler, f"{root}/_checkpoints/profiles"))
    profiles = handler.read()
    return profiles.select("sender_id", "as_of", *[c for c in profiles.columns if c not in ("sender_id", "as_of")])


# Snapshot refresh -----------------------------------------------------------------------

class SnapshotRefresh:
    """foreachBatch: when new transfer files land, rebuild the summary snapshots.

    Each refresh writes new folders named by the batch id and readers take the newest one,
    so a refresh never overwrites a snapshot that is being read.
    """

    def __init__(self, spark: SparkSession, source: str, root: str):
        self.spark = spark
        self.source = source
        self.root = root

    def __call__(self, _landed: DataFrame, batch_id: int) -> None:
        stored = self.spark.read.schema(schemas.TRANSFERS).parquet(self.source)
        jobs.run_snapshot_refresh(self.spark, dedupe.dedupe_transfers(stored), self.root, batch_id)


def start_snapshot_refresh(spark: SparkSession, source: str, root: str,
                           every: str | None = "300 seconds"):
    """Start the refresh stream: a processing-time trigger, or one pass when ``every`` is None."""
    landed = transfer_stream(spark, source).select("transaction_id")
    writer = landed.writeStream.foreachBatch(SnapshotRefresh(spark, source, root)) \
        .option("checkpointLocation", f"{root}/_checkpoints")
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    return writer.start()


def snapshot_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pass of the snapshot refresh stream; returns the newest corridor growth insights."""
    root = new_run_dir(spark, "snapshot-stream")
    _await(start_snapshot_refresh(spark, tables.stream_path(data_dir, "transfers"), root, every=None))
    newest = max(sinks.list_batches(spark, f"{root}/corridor_insights"))
    return spark.read.parquet(f"{root}/corridor_insights/{sinks.BATCH_COL}={newest}")
