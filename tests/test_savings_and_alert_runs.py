"""Provider savings, monthly alert runs, shadow scoring and profile look-ups; all rows are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from paylanes import config, schemas
from paylanes.operators import fraud, providers
from paylanes.plans import alert_runs, streams
from paylanes.session import new_run_dir
from tests.rows import at, frame, transfer

CENT = Decimal("0.01")


def _quotes(spark, rows):
    fields = {f.name: None for f in schemas.TABLES["fx_quotes"].fields}
    return spark.createDataFrame([tuple((fields | r).values()) for r in rows], schemas.TABLES["fx_quotes"])


def test_savings_equal_a_search_of_all_quotes(spark):
    chance = random.Random(11)
    pick = lambda *values: chance.choice(values)
    quotes = [dict(rate_id=f"R{i:03d}", timestamp=at(pick(0, 10, 3599, 3600, 90_000, 400_000) + chance.randint(0, 3) * 3600),
                   from_currency=pick("USD", "USD", "SAR", None), to_currency=pick("PHP", "PHP", "USD"),
                   buy_rate=pick(None, Decimal(chance.randint(1, 9)), Decimal("7.1235")), provider=pick("A", "B", "C", None))
              for i in range(150)]
    quotes.append(quotes[5])
    sent = [transfer(f"T{i}", at(chance.randint(-100, 500_000) if i % 3 else 3600), amount=pick(None, "0.50", "123.45"),
                     currency=pick("USD", "SAR", "usd", None), status=pick("completed", "completed", "failed"),
                     receive_amount=pick(None, Decimal("500.00"))) for i in range(120)]
    found = providers.provider_savings(frame(spark, sent), _quotes(spark, quotes), 3600).collect()
    assert len(found) == sum(t["status"] == "completed" for t in sent)
    given = {t["transaction_id"]: t for t in sent}
    for row in found:
        t, standing = given[row.transaction_id], {}
        for q in sorted(quotes, key=lambda q: (q["timestamp"], q["rate_id"])):
            if q["timestamp"] <= t["timestamp"] and q["provider"] and q["from_currency"] and q["buy_rate"] \
                    and (q["from_currency"], q["to_currency"]) == (t["send_currency"], "PHP"):
                standing[q["provider"]] = q["buy_rate"]
        rate, provider = min(((-r, p) for p, r in standing.items()), default=(None, None))
        assert (row.best_provider, row.best_rate) == (provider, None if rate is None else -rate)
        amount = None if rate is None or t["send_amount"] is None else (-rate * t["send_amount"]).quantize(CENT, ROUND_HALF_UP)
        assert row.best_receive_amount == amount
        assert row.saving == (None if amount is None or t["receive_amount"] is None else amount - t["receive_amount"])


def test_savings_without_quotes_or_transfers(spark):
    none = _quotes(spark, [])
    found = providers.provider_savings(frame(spark, [transfer("T1", at())]), none).collect()
    assert [(r.transaction_id, r.best_rate, r.saving) for r in found] == [("T1", None, None)]
    assert providers.provider_savings(frame(spark, []), none).count() == 0


def _landed_rows() -> list[dict]:
    """Bursts of two senders over three months; some land weeks late, some twice, and some have no landing time."""
    chance, rows = random.Random(5), []
    for i in range(160):
        made = datetime(2024, 1, 20, tzinfo=timezone.utc) + timedelta(days=chance.choice([0, 0, 9, 12, 14, 30]),
                                                                      seconds=chance.randint(0, 7200))
        late = timedelta(days=chance.choice([0, 0, 0, 12, 40]))
        rows.append(transfer(f"T{i:03d}", made, sender=chance.choice(["SND_1", "SND_1", "SND_2"]),
                             amount=chance.choice(["20", "700", "60000"]), status=chance.choice(["completed", "failed", None]),
                             created_at=None if i % 11 == 0 else made + late))
    return [*rows, *[r | {"created_at": r["timestamp"] + timedelta(days=35), "send_amount": Decimal(1)} for r in rows[::9]]]


def _alerts(runs) -> dict:
    return {r.transaction_id: (r.run_month, r.rules, r.fraud_score, r.recommended_action) for r in runs.alerts.read_appended().collect()}


def test_alert_runs_equal_scoring_all_that_had_landed(spark):
    rows = _landed_rows()
    txns = frame(spark, rows)
    runs = alert_runs.AlertRuns(spark, new_run_dir(spark, "runs"))
    months = alert_runs.landing_months(txns)
    assert len(months) >= 3
    landing = lambda r: r["created_at"] or r["timestamp"]
    first = {}
    for r in sorted(rows, key=landing):
        first.setdefault(r["transaction_id"], r)
    want, before = {}, {}
    for month in months:
        runs.run(txns.filter(alert_runs.landed_in(month)), month)
        seen = [r for r in first.values() if landing(r).date().replace(day=1) <= month]
        new = {r["transaction_id"] for r in seen if landing(r).date().replace(day=1) == month}
        for r in fraud.detection_result(fraud.score_transfers(frame(spark, seen))).collect():
            if r.transaction_id in new and r.fraud_score >= config.FLAG_SCORE:
                want[r.transaction_id] = (month, r.rules, r.fraud_score, r.recommended_action)
        found = _alerts(runs)
        assert found == want
        assert before.items() <= found.items()
        before = found
    runs.run(txns.filter(alert_runs.landed_in(months[1])), months[1])
    assert _alerts(runs) == want
    published = spark.read.text(f"{runs.root}/alert_topic")
    assert published.count() == runs.alerts.read_appended().count() == len(want)


def test_shadow_scores(spark, sf0001):
    assert streams.shadow_rule_scoring(spark, sf0001, config.DEFAULT_RULES).count() == 0
    strict = config.FraudRules(velocity_24h_seconds=3 * 86400, velocity_24h_count=2, velocity_1h_seconds=7200, large_amount=Decimal(300))
    found = streams.shadow_rule_scoring(spark, sf0001, strict).collect()
    current = {r.transaction_id: r for r in streams.stream_fraud_scoring(spark, sf0001).collect()}
    assert found
    for r in found:
        now = current[r.transaction_id]
        assert (r.current_score, r.current_action, r.current_rules) == (now.fraud_score, now.recommended_action, now.rules)
    both = streams.batch.transfers(spark, sf0001).unionByName(streams.ingest_transfer_stream(spark, sf0001))
    expected = {r.transaction_id: (r.fraud_score, r.recommended_action, r.rules)
                for r in fraud.detection_result(fraud.score_transfers(both, strict)).collect() if r.transaction_id in current}
    changed = {i for i, (_, action, _) in expected.items() if action != current[i].recommended_action}
    assert {r.transaction_id: (r.candidate_score, r.candidate_action, r.candidate_rules) for r in found} \
        == {i: expected[i] for i in changed}


def test_profile_lookup_defaults(spark):
    profiles = spark.createDataFrame(
        [("SND_1", Decimal(100), 3.5, Decimal("0.2"), 4), ("SND_2", Decimal(0), None, Decimal(0), 0)],
        "sender_id string, average_transaction decimal(25,2), frequency_days double, risk_score decimal(5,4), txn_count_24h long")
    events = [transfer("T1", at(), "SND_1", "300.01"), transfer("T2", at(), "SND_1", "300"), transfer("T3", at(), "SND_2", "1500.01"),
              transfer("T4", at(), "snd_1", None), transfer("T5", at(), "SND_1 ", "9")]
    found = streams.look_up_profiles(frame(spark, events), profiles).orderBy("transaction_id").drop("timestamp").collect()
    known, unknown = (True, Decimal(100), 3.5, Decimal("0.2"), 4), (Decimal(500), 14.0, Decimal("0.1"), 0)
    assert [tuple(r)[2:] for r in found] == [(*known, True), (*known, False), (True, *unknown, True), (False, *unknown, False),
                                             (False, *unknown, False)]


def test_stored_profiles_come_from_transfers_alone(spark, sf0001):
    found = streams.stored_profile_lookup(spark, sf0001)
    history = streams.batch.transfers(spark, sf0001)
    known = history.filter(F.col("status").isin("completed", "failed")).select("sender_id").distinct()
    events = streams.ingest_transfer_stream(spark, sf0001)
    assert found.count() == events.count()
    assert found.filter("has_profile").count() == events.join(known, "sender_id", "left_semi").count()
