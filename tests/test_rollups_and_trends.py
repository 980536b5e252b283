"""Hand-worked cases for queues, hour patterns, growth, impact, anomalies and labels."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from paylanes.functions import derive
from paylanes.operators import dedupe, reports, rollups, senders, trends
from paylanes.plans import batch, jobs
from paylanes.sources import sinks
from tests.rows import at, frame, transfer


def test_preferred_channel_queue_example(spark):
    names = "A B C D E A F A".split()
    rows = [transfer(f"T{i}", at(i * 60), channel_name=n) for i, n in enumerate(names)]
    rows.append(transfer("X", at(9999), channel_name="Z", status="processing"))
    out = senders.preferred_channels(frame(spark, rows)).collect()
    assert [list(r.preferred_channels) for r in out] == [["C", "D", "E", "F", "A"]]


def test_queue_across_days_and_senders(spark):
    # Repeats across day boundaries and two senders interleaved in time.
    names = ["A", "A", "B", "A", "C", "D", "E", "F", "B", "A", "G"]
    rows = [transfer(f"T{i:02d}", at(i * 50000), channel_name=n) for i, n in enumerate(names)]
    rows += [transfer(f"U{i:02d}", at(i * 50000 + 1), sender="S2", channel_name=n) for i, n in enumerate("XYX")]
    out = {r.sender_id: list(r.preferred_channels) for r in senders.preferred_channels(frame(spark, rows)).collect()}
    queue = []
    for n in names:
        if n not in queue:
            queue.append(n)
            queue = queue[-5:]
    assert out == {"SND_1": queue, "S2": ["X", "Y"]}


def test_peak_hours_keep_midnight(spark):
    rows = [transfer("A", datetime(2024, 3, 1, 0, 5, tzinfo=timezone.utc)),
            transfer("B", datetime(2024, 3, 1, 0, 9, tzinfo=timezone.utc)),
            transfer("C", datetime(2024, 3, 1, 14, 0, tzinfo=timezone.utc))]
    out = senders.peak_hours(frame(spark, rows)).collect()
    assert list(out[0].peak_hours) == [0, 14]


def test_hour_pattern_restarts_after_a_week(spark):
    rows = [transfer("A", datetime(2024, 3, 1, 9, tzinfo=timezone.utc)),
            transfer("B", datetime(2024, 3, 9, 15, tzinfo=timezone.utc))]
    r = senders.hourly_pattern(frame(spark, rows)).collect()[0]
    assert r.hour_counts[15] == 1 and sum(r.hour_counts) == 1


def test_geo_growth_respects_gaps(spark):
    geo = spark.createDataFrame(
        [("G", datetime(2023, m, 1, tzinfo=timezone.utc), Decimal(v)) for m, v in ((1, 100), (3, 150), (4, 300))]
        + [("G", datetime(2024, 1, 1, tzinfo=timezone.utc), Decimal(250))],
        "geo_id string, window_start timestamp, total_received_php decimal(25,2)")
    out = {r.window_start.month + 12 * (r.window_start.year - 2023): r
           for r in trends.geo_growth(geo).collect()}
    assert out[3].mom_growth is None
    assert out[4].mom_growth == Decimal("1.0000")
    assert out[13].yoy_growth == Decimal("1.5000")


def test_economic_impact_example(spark):
    geo = spark.createDataFrame([("G", datetime(2024, 1, 1), Decimal("90000"), 2)],
                                "geo_id string, window_start timestamp, total_received_php decimal(25,2), "
                                "unique_recipients bigint")
    r = trends.economic_impact(geo).collect()[0]
    assert (r.per_capita_remittance, r.gdp_contribution_estimate, r.remittance_dependency_index) == \
        (Decimal("10000.00"), Decimal("9.00000000"), Decimal("0.6667"))


def _anomaly_rows(today_amount: str):
    rows = []
    for d in range(8):
        amt = "90.00" if d % 2 == 0 else "110.00"
        rows.append(transfer(f"D{d}", at(d * 86400), amount=amt))
    rows.append(transfer("X", at(8 * 86400 + 60), amount=today_amount))
    return rows


def test_anomaly_threshold_is_strict(spark):
    assert trends.corridor_anomalies(frame(spark, _anomaly_rows("130.00"))).count() == 0
    out = trends.corridor_anomalies(frame(spark, _anomaly_rows("131.00"))).collect()
    assert [r.transaction_id for r in out] == ["X"]
    assert abs(out[0].z_score - 3.1) < 1e-9


def test_anomaly_needs_more_than_seven_points(spark):
    rows = _anomaly_rows("500.00")[1:]
    assert trends.corridor_anomalies(frame(spark, rows)).count() == 0


def test_dedupe_keeps_distinct_times(spark):
    rows = [transfer("A", at(0)), transfer("A", at(0), created_at=at(5)), transfer("A", at(10))]
    out = dedupe.dedupe_transfers(frame(spark, rows)).collect()
    assert len(out) == 2


def test_success_and_latency_rounding(spark):
    rows = [transfer("A", at(0), processing_time_ms=1000),
            transfer("B", at(10), status="failed", processing_time_ms=1001)]
    daily = rollups.channel_daily(frame(spark, rows)).collect()[0]
    assert (daily.success_rate, daily.avg_processing_time_ms) == (Decimal("0.5000"), 1000)
    rep = reports.channel_report(frame(spark, rows), as_of=at(60), span="24h").collect()[0]
    assert rep.avg_processing_time == 1001


def test_empty_span_reports_one_row(spark):
    empty = frame(spark, [transfer("A", at(0))]).filter(F.lit(False))
    alerts = spark.createDataFrame([], "timestamp timestamp, severity string, status string, "
                                       "fraud_score decimal(5,4)")
    d = reports.dashboard_metrics(empty, alerts.select("timestamp")).collect()
    assert len(d) == 1 and d[0].total_transactions_24h == 0 and d[0].success_rate == 0.0
    f = reports.fraud_stats(alerts, empty).collect()
    assert len(f) == 1 and f[0].avg_fraud_score is None and f[0].flagged_transaction_rate == 0.0


def test_intake_label_is_strict_and_usd_rates(spark):
    rows = [transfer("A", at(0), fraud_score=Decimal("0.7")), transfer("B", at(1), currency="SGD"),
            transfer("C", at(2), currency="PHP"), transfer("D", at(3), currency="JPY"),
            transfer("E", at(4), currency="usd")]
    lab = derive.ingest_risk_label(frame(spark, rows)).filter("transaction_id = 'A'").collect()[0]
    assert (lab.risk_level, lab.is_flagged) == ("medium", False)
    usd = {r.transaction_id: r.amount_usd for r in derive.to_usd(frame(spark, rows)).collect()}
    assert usd == {"A": Decimal("100.00"), "B": Decimal("74.00"), "C": Decimal("1.80"),
                   "D": Decimal("27.00"), "E": Decimal("27.00")}


def test_money_labels(spark):
    rows = [transfer("A", at(0), amount="1234.5", currency="PHP", receive_amount=Decimal("-1234.50"))]
    r = derive.report_labels(frame(spark, rows)).collect()[0]
    assert (r.send_label, r.receive_label, r.status_icon) == ("₱1,234.50", "₱-1,234.50", "✅")


def _brute_queue(names, cap):
    queue = []
    for n in names:
        if n is not None and n not in queue:
            queue.append(n)
            queue = queue[-cap:]
    return queue


def test_queues_do_not_depend_on_chunks(spark):
    # A sender cycling through 13 recipients, one with 11 of which one is rare, and one with few.
    busy = [f"R{(i * 7 + i // 5) % 13}" for i in range(200)]
    rare = ["R10" if i in (3, 90) else f"R{i % 10}" for i in range(120)]
    rows = [transfer(f"T{i:04d}", at(i * 137), recipient_id=n) for i, n in enumerate(busy)]
    rows += [transfer(f"V{i:04d}", at(i * 3600), sender="S3", recipient_id=n) for i, n in enumerate(rare)]
    rows += [transfer(f"U{i:02d}", at(i * 50), sender="S2", recipient_id=f"R{i % 3}") for i in range(20)]
    rows += [transfer("W", at(0), sender="S4", recipient_id=None)]
    expected = {"SND_1": _brute_queue(busy, 10), "S2": ["R0", "R1", "R2"], "S3": _brute_queue(rare, 10), "S4": []}
    for chunk_rows in (15, 100_000):
        out = senders.first_use_queue(frame(spark, rows), "recipient_id", 10, "q", chunk_rows).collect()
        assert {r.sender_id: list(r.q) for r in out} == expected


def test_hours_count_from_the_last_long_break(spark):
    week = 7 * 86400
    rows = [transfer(f"T{i}", at(s)) for i, s in enumerate((0, 60, 60 + week, 61 + 2 * week, 62 + 2 * week, 7200 + 2 * week))]
    row = senders.hourly_pattern(frame(spark, rows)).first()
    assert {h: n for h, n in enumerate(row.hour_counts) if n} == {9: 2, 11: 1}


def test_late_rows_repair_every_rollup_they_touch(spark):
    rows = [transfer("A", at(0)), transfer("B", at(60), created_at=at(7200)),
            transfer("C", at(3 * 86400), channel_id="CH_009")]
    df = frame(spark, rows)
    corridor = rollups.late_row_repair(df).collect()
    channel = rollups.late_channel_repair(df).collect()
    geo = rollups.geo_monthly(rollups.late_geo_transfers(df)).collect()
    assert [r.transaction_count for r in corridor] == [2]
    assert [(r.channel_id, r.transaction_count) for r in channel] == [("CH_001", 2)]
    assert [r.transaction_count for r in geo] == [3]


def test_repair_puts_late_transfers_into_stored_rollups_and_refreshes_growth(spark, tmp_path):
    april = timedelta(days=31)
    rows = [transfer("A", at(0), receive_amount=Decimal(100)), transfer("C", at(0) + april, receive_amount=Decimal(300)),
            transfer("D", at(0), dest_city="City B", receive_amount=Decimal(7))]
    late = transfer("B", at(60), created_at=at(7200), receive_amount=Decimal(50))
    in_time, everything = frame(spark, rows), frame(spark, [*rows, late])

    def geo(txns):
        return batch.geo_rollup_row(rollups.geo_monthly(txns), rollups.top_origins(txns))

    built = {"corridor_analytics": rollups.corridor_daily, "channel_performance": rollups.channel_daily,
             "geo_analytics": geo}
    tables = {name: sinks.VersionedTable(spark, f"{tmp_path}/{name}", "date", folders=False) for name in built}
    for name, rollup in built.items():
        tables[name].write_batch(rollup(in_time).withColumn("date", F.to_date("window_start")), 0)
    assert jobs.run_late_row_repair(spark, everything, str(tmp_path), 1).first().transaction_count == 3
    for name, rollup in built.items():
        expected = rollup(everything)
        stored = tables[name].read().select(*expected.columns)
        assert sorted(map(str, stored.collect())) == sorted(map(str, expected.collect()))
