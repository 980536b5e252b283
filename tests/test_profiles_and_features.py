"""Live profiles, model features, alert ids, cohorts and insights against brute force; all rows are made up for the tests."""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal

from paylanes.operators import cohorts, features
from paylanes.plans import jobs
from paylanes.session import new_run_dir
from tests.rows import at, frame, transfer

DAY = 86400


def test_features_equal_a_walk_through_each_senders_past(spark):
    chance, rows = random.Random(8), []
    for i in range(150):
        rows.append(transfer(f"T{chance.randint(100, 999)}_{i}", at(chance.choice([0, 1, 1, 3, 40]) * DAY + chance.choice([0, 60, 4000, 90000])),
                             chance.choice(["SND_1", "SND_1", "SND_2"]), chance.choice(["10", "2000", None]),
                             recipient_id=chance.choice("ABCDE"), channel_id=chance.choice(["C1", "C2", None]),
                             origin_country=chance.choice(["X", "Y", None]), sender_customer_since=at(-chance.randint(0, 9) * DAY).date()))
    outcomes = [("open", 3), ("resolved", 3), ("false_positive", 3), ("false_positive", 4), (None, 5), ("resolved", None)]
    alerts = spark.createDataFrame([(s, None if k is None else rows[k]["transaction_id"]) for s, k in outcomes], "status string, transaction_id string")
    found = {r.transaction_id: r for r in features.fraud_feature_table(frame(spark, rows), alerts).collect()}
    assert len(found) == len(rows)
    place = lambda r: (r["timestamp"], r["transaction_id"])
    for t in rows:
        past = sorted((r for r in rows if r["sender_id"] == t["sender_id"] and place(r) < place(t)), key=place)
        row, age = found[t["transaction_id"]], lambda r: (t["timestamp"] - r["timestamp"]).total_seconds()
        assert row.txn_count_1h == sum(age(r) < 3600 for r in past)
        assert row.txn_count_24h == sum(age(r) < DAY for r in past)
        assert row.seconds_since_previous == (age(past[-1]) if past else None)
        for name, column in (("new_recipient", "recipient_id"), ("new_channel", "channel_id"), ("new_origin", "origin_country")):
            assert row[name] == (None if t[column] is None else all(r[column] != t[column] for r in past))
        assert row.customer_days == (t["timestamp"].date() - t["sender_customer_since"]).days
        usd = [r["send_amount"] for r in past if r["send_amount"] is not None]
        usual = float(round(sum(usd) / len(usd), 2)) if usd else 500.0
        assert (row.amount_ratio is None) == (t["send_amount"] is None)
        assert t["send_amount"] is None or abs(row.amount_ratio - float(t["send_amount"]) / usual) < 1e-4 * row.amount_ratio
    assert [found[rows[k]["transaction_id"]].alert_outcome for k in (3, 4, 5)] == ["resolved", "false_positive", None]


def _alerts(spark, rows):
    return spark.createDataFrame(rows, "alert_id string, timestamp timestamp, transaction_id string, created_at timestamp, note string")


def test_cohorts_have_every_month(spark):
    rows = [transfer("T1", at(0), "SND_1", "10"), transfer("T2", at(95 * DAY), "SND_1", "20"), transfer("T3", at(1), "SND_2", None),
            transfer("T4", at(40 * DAY), "SND_3", "5", status="failed"), transfer("T5", at(200 * DAY), "SND_4", "5", status="processing")]
    found = cohorts.sender_cohorts(frame(spark, rows)).orderBy("cohort_month", "month").collect()
    assert [(r.cohort_month.month, r.month.month, r.month_number, r.cohort_size, r.active_senders, r.retention, int(r.volume_usd))
            for r in found] == [(3, 3, 0, 2, 2, 1.0, 10), (3, 4, 1, 2, 0, 0.0, 0), (3, 5, 2, 2, 0, 0.0, 0), (3, 6, 3, 2, 1, 0.5, 20),
                                (4, 4, 0, 1, 1, 1.0, 5), (4, 5, 1, 1, 0, 0.0, 0), (4, 6, 2, 1, 0, 0.0, 0)]
    assert cohorts.sender_cohorts(frame(spark, [])).count() == 0


def test_insights_are_replaced_and_expire(spark):
    growth = spark.createDataFrame([("high_growth_corridor", "A_B", Decimal(12), Decimal(99))],
                                   "insight_type string, corridor_id string, growth_percent decimal(20,2), current_volume decimal(25,2)")
    anomalies = spark.createDataFrame([("A_B", "T1", at(0), Decimal(5), 1.0, 4.0), ("A_B", "T2", at(1), Decimal(6), 1.0, 5.0)],
                                      "corridor_id string, transaction_id string, timestamp timestamp, amount_usd decimal(15,2), "
                                      "mean_amount double, z_score double")
    root, now = new_run_dir(spark, "insights"), at(0)
    assert jobs.latest_insights(spark, root, now).count() == 0
    jobs.run_insights(growth, anomalies, root, now)
    jobs.run_insights(growth, anomalies.limit(0), root, now + timedelta(hours=1))
    assert jobs.latest_insights(spark, root, now).count() == 3
    assert jobs.latest_insights(spark, root, now + timedelta(minutes=90)).count() == 1
    assert jobs.latest_insights(spark, root, now + timedelta(hours=2)).count() == 0
