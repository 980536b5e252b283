"""Streams replayed with availableNow equal their batch counterparts on the same input."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

from paylanes import schemas
from paylanes.config import DEFAULT_RULES
from paylanes.operators import fraud, senders, trends
from paylanes.plans import batch, streams
from paylanes.sources import tables
from tests.rows import at, transfer


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_corridor_stream_equals_batch(spark, sf0001):
    cols = ["corridor_id", "window_start", "transaction_count", "total_volume_usd", "average_transaction_usd"]
    _same(streams.corridor_daily_job(spark, sf0001).select(*cols), batch.corridor_daily(spark, sf0001).select(*cols))


def test_channel_stream_equals_batch(spark, sf0001):
    cols = ["channel_id", "agent_id", "window_start", "transaction_count", "success_rate",
            "avg_processing_time_ms"]
    _same(streams.channel_daily_job(spark, sf0001).select(*cols), batch.channel_daily(spark, sf0001).select(*cols))


def test_hour_pattern_stream_equals_batch(spark, sf0001):
    cols = ["sender_id", "hour_counts", "session_start", "last_seen"]
    _same(streams.hourly_pattern_job(spark, sf0001).select(*cols),
          senders.hourly_pattern(batch.transfers(spark, sf0001)).select(*cols))


def test_anomaly_stream_equals_batch(spark, sf0001):
    cols = ["transaction_id", "timestamp", "corridor_id", "amount_usd"]
    _same(streams.corridor_anomaly_job(spark, sf0001).select(*cols),
          trends.corridor_anomalies(batch.transfers(spark, sf0001)).select(*cols))


def test_live_scores_equal_batch_scores_over_history_and_events(spark, sf0001):
    live = streams.stream_fraud_scoring(spark, sf0001)
    events = streams.ingest_transfer_stream(spark, sf0001)
    history = batch.transfers(spark, sf0001)
    both = history.unionByName(events.select(*schemas.TRANSFER_COLUMNS))
    expected = fraud.detection_result(fraud.score_transfers(both)) \
        .join(events.select("transaction_id", "timestamp"), ["transaction_id", "timestamp"], "left_semi")
    assert live.count() == events.count()
    _same(live, expected)


def _days_of_transfers() -> list[dict]:
    """Ten transfers on each of twelve days, the last day with one far larger than the rest."""
    rows = [transfer(f"T{d:02d}{i}", at(d * 86400 + i * 60), amount=str(100 + i + d % 3), receive_amount=Decimal(10 + i))
            for d in range(12) for i in range(10)]
    return [*rows, transfer("BIG", at(11 * 86400 + 7200), amount="90000", receive_amount=Decimal(9))]


def test_change_notices_cover_every_kind_of_rollup(spark, sf0001):
    kinds = {r.kind for r in streams.rollup_change_events(spark, sf0001).select("kind").distinct().collect()}
    assert kinds == {"profile_updated", "corridor_updated", "performance_updated", "geo_updated"}


def test_streams_read_tables_of_several_files(spark, sf0001, tmp_path):
    for name in ("transfers", "transfer_messages"):
        tables.read_table(spark, sf0001, name).repartition(2).write.parquet(tables.table_path(str(tmp_path), name))
    for job in (streams.corridor_daily_job, streams.ingest_transfer_stream):
        rows = job(spark, str(tmp_path)).count()
        assert rows == job(spark, sf0001).count() > 0
    assert streams.snapshot_refresh_job(spark, str(tmp_path)).count() == streams.snapshot_refresh_job(spark, sf0001).count()
