"""Alert batches, exchange rates without buy rates, and large daily averages."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from paylanes.operators import trends
from paylanes.plans import jobs
from paylanes.session import new_run_dir
from paylanes.sources import sinks
from tests.rows import T0, at, frame, transfer


def _flagged(name: str, start):
    return [transfer(f"TXN_{name}{i}", start + timedelta(minutes=i, microseconds=123456), sender=f"SND_{name}",
                     amount="60000.00") for i in range(7)]


def test_alert_batches_add_up_and_publish_only_their_own(spark):
    out = new_run_dir(spark, "alert-test")
    batches = [_flagged("A", T0), _flagged("B", T0 + timedelta(days=5)), _flagged("C", T0 + timedelta(days=40))]
    for number, rows in [*enumerate(batches), (1, batches[1])]:  # the last is a retry
        jobs.run_fraud_detection(spark, frame(spark, rows), out, number)
    alerts = sinks.VersionedTable(spark, f"{out}/fraud_alerts", jobs.MONTH_COL).read_appended()
    senders = {r.sender_id: r["count"] for r in alerts.groupBy("sender_id").count().collect()}
    assert set(senders) == {"SND_A", "SND_B", "SND_C"} and len(set(senders.values())) == 1
    events = spark.read.text(f"{out}/alert_topic").select(F.col("value"))
    assert events.count() == alerts.count()
    assert events.filter(F.col("value").contains(".123456")).count() == events.count()


def test_results_reach_the_first_copy_of_each_transfer(spark, monkeypatch):
    monkeypatch.setattr(jobs, "PART_ROWS", 2)  # days are split
    out = new_run_dir(spark, "copies-test")
    rows = [r | {"sender_name": "first"} for r in _flagged("A", T0)]
    late = [r | {"created_at": r["created_at"] + timedelta(hours=1), "sender_name": "late"} for r in rows]
    jobs.run_fraud_detection(spark, frame(spark, late + rows), out)
    found = sinks.VersionedTable(spark, f"{out}/transfers", jobs.DATE_COL).read().collect()
    assert sorted((r.transaction_id, r.sender_name) for r in found) == [(r["transaction_id"], "first") for r in rows]
    scores = sinks.VersionedTable(spark, f"{out}/fraud_scores", jobs.MONTH_COL).read_appended().collect()
    assert {r.transaction_id: r.fraud_score for r in found} == {r.transaction_id: r.fraud_score_new for r in scores}


def test_whole_transfers_are_shuffled_once_to_write_results_back(spark):
    landed = frame(spark, _flagged("A", T0))
    results = landed.select("transaction_id", "timestamp", "fraud_score", "is_flagged", "verification_required", "risk_level")
    plan = jobs.apply_fraud_results_frame(landed, results)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_COL") == 1 and "SortMergeJoin" not in plan and plan.count("ENSURE_REQUIREMENTS") == 1


def test_baseline_of_very_large_daily_averages(spark):
    daily = spark.createDataFrame([("X", T0 + timedelta(days=i), Decimal("40000000.00")) for i in range(9)],
                                  "corridor_id string, window_start timestamp, average_transaction_usd decimal(15,2)")
    last = trends.corridor_baseline(daily).orderBy(F.desc("day")).first()
    assert (last.baseline_mean, last.baseline_std) == (40000000.0, 0.0)
