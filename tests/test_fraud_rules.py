"""Hand-worked cases for the five scoring rules, the score, actions and alerts."""

from __future__ import annotations

from decimal import Decimal

from paylanes.operators import fraud
from tests.rows import at, frame, transfer


def _features(spark, rows):
    return fraud.fraud_features(frame(spark, rows))


def _rule(spark, rows, rule):
    out = fraud.single_rule(_features(spark, rows), rule).collect()
    return {r.transaction_id: r for r in out}


def test_sixth_transfer_trips_velocity_24h(spark):
    rows = [transfer(f"T{i}", at(i * 7200)) for i in range(6)]
    hits = _rule(spark, rows, "velocity_check_24h")
    assert list(hits) == ["T5"]
    assert hits["T5"].actual_value == Decimal("5.00")
    assert hits["T5"].description == "Sender has 5 transactions in 24h (threshold: 5)"


def test_prior_exactly_24h_old_does_not_count(spark):
    rows = [transfer("T0", at(0))] + [transfer(f"T{i}", at(i * 3600 * 5)) for i in range(1, 5)]
    rows.append(transfer("T9", at(86400)))
    assert "T9" not in _rule(spark, rows, "velocity_check_24h")


def test_same_instant_rows_order_by_id(spark):
    rows = [transfer(f"T{i}", at(0)) for i in range(4)]
    rapid = _rule(spark, rows, "rapid_succession")
    assert sorted(rapid) == ["T1", "T2", "T3"]
    assert all(r.actual_value == 0 for r in rapid.values())
    assert list(_rule(spark, rows, "velocity_check_1h")) == ["T3"]


def test_rapid_succession_edges(spark):
    rows = [transfer("A0", at(0)), transfer("A1", at(299.999999)),
            transfer("B0", at(10000), sender="S2"), transfer("B1", at(10300), sender="S2")]
    rapid = _rule(spark, rows, "rapid_succession")
    assert list(rapid) == ["A1"]
    assert rapid["A1"].actual_value == Decimal("299.00")


def test_amount_anomaly_threshold_and_default(spark):
    rows = [transfer("A", at(0), amount="1500.00"), transfer("B", at(0), sender="S2", amount="1500.01")]
    assert list(_rule(spark, rows, "amount_anomaly")) == ["B"]


def test_unsettled_prior_keeps_default_typical(spark):
    rows = [transfer("A", at(0), amount="10.00", status="processing"), transfer("B", at(60), amount="100.00")]
    assert _rule(spark, rows, "amount_anomaly") == {}


def test_raw_amount_compared_with_usd_typical(spark):
    rows = [transfer("A", at(0), currency="EUR"), transfer("B", at(3600 * 30), currency="EUR")]
    hits = _rule(spark, rows, "amount_anomaly")
    assert list(hits) == ["B"]
    assert hits["B"].threshold == Decimal("81.00")


def test_first_large_transfer(spark):
    rows = [transfer("A", at(0), amount="50000.00")]
    scored = fraud.score_transfers(frame(spark, rows))
    r = fraud.detection_result(scored).collect()[0]
    assert r.rules == ["amount_anomaly", "large_transaction"]
    assert r.fraud_score == Decimal("0.4500")
    assert (r.recommended_action, r.risk_level, r.is_flagged) == ("enhanced_monitoring", "medium", False)


def test_scores_and_single_alert(spark):
    rows = [transfer(f"T{i}", at(i * 60)) for i in range(5)] + [transfer("T5", at(300), amount="60000.00")]
    scored = fraud.score_transfers(frame(spark, rows))
    scores = {r.transaction_id: r.fraud_score for r in fraud.detection_result(scored).collect()}
    assert [scores[f"T{i}"] for i in range(6)] == [Decimal(x) for x in ("0", ".15", ".15", ".45", ".45", "1")]
    alerts = fraud.alert_rows(scored).collect()
    assert len(alerts) == 1
    a = alerts[0]
    assert (a.alert_type, a.severity, a.threshold, a.actual_value, a.recommended_action) == \
        ("velocity_check_24h", "high", Decimal("5.00"), Decimal("5.00"), "auto_block")
    assert a.description == "5 fraud rules triggered"
    assert a.alert_id == "ALERT_20240301_090500_T5"
    events = fraud.alert_events(scored).collect()
    assert events[0].rules_triggered == ["velocity_check_24h", "velocity_check_1h", "rapid_succession",
                                         "amount_anomaly", "large_transaction"]


def test_history_lists_prior_rows_in_order(spark):
    rows = [transfer("B", at(0)), transfer("A", at(0)), transfer("C", at(100)), transfer("D", at(86499))]
    hist = {r.transaction_id: [h.transaction_id for h in r.history]
            for r in fraud.sender_history(frame(spark, rows)).collect()}
    assert hist == {"A": [], "B": ["A"], "C": ["A", "B"], "D": ["C"]}


def test_history_across_days_equals_a_search_of_all_rows(spark):
    times = [0, 0, 10, 50_000, 86_399, 86_400, 86_410, 136_000, 172_800]
    rows = [transfer(f"T{9 - i}", at(t)) for i, t in enumerate(times)]
    key = lambda r: (r["timestamp"], r["transaction_id"])
    expected = {r["transaction_id"]: [p["transaction_id"] for p in sorted(rows, key=key) if key(p) < key(r)
                                      and (r["timestamp"] - p["timestamp"]).total_seconds() < 86_400] for r in rows}
    found = fraud.sender_history(frame(spark, rows)).collect()
    assert {r.transaction_id: [p.transaction_id for p in r.history] for r in found} == expected
    assert all(r.history_count == len(r.history) for r in found)


def test_geographic_anomaly_within_a_day(spark):
    rows = [transfer("A", at(0)), transfer("B", at(600), origin_country="Otherland"),
            transfer("C", at(200000))]
    out = fraud.geographic_anomaly(_features(spark, rows)).collect()
    assert [(r.transaction_id, r.previous_country) for r in out] == [("B", "Testland")]


def test_busy_sender_across_many_days_matches_running_totals(spark):
    # One sender with rows every 3 hours for 20 days: features cross bucket edges.
    rows = [transfer(f"T{i:03d}", at(i * 3 * 3600), amount=f"{100 + i}.00") for i in range(160)]
    feat = {r.transaction_id: r for r in _features(spark, rows).collect()}
    for i in range(160):
        r = feat[f"T{i:03d}"]
        assert r.prior_24h == min(i, 7)
        assert r.settled_before == i
        assert r.settled_cents_before == sum((100 + k) * 100 for k in range(i))
