"""Linked senders, alert triage, rebuilds and topic reconciliation; all rows are made up for the tests."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from paylanes import schemas
from paylanes.operators import links, rollups, triage
from tests.rows import at, frame, transfer

DAY = 86400


def _alerts(spark, rows: list[dict]):
    blank = dict.fromkeys(schemas.ALERT_LOG.names)
    return spark.createDataFrame([tuple((blank | r).values()) for r in rows], schemas.ALERT_LOG)


def test_groups_equal_a_walk_along_shared_identifiers(spark):
    chance = random.Random(4)
    given = [(f"S{i:03d}", "device", f" Chain{i // 2 * 2} ") for i in range(80)]
    given += [(f"S{i:03d}", "device", f"chain{(i - 1) // 2 * 2}+") for i in range(1, 81)]
    given += [(f"R{chance.randint(0, 60):03d}", chance.choice(["phone", "card", None]), chance.choice(["", " ", None, *map(str, range(40))]))
              for _ in range(90)]
    given += [(f"R{i:03d}", "phone", "terminal") for i in range(21)] + given[:5]
    rows = [(n, s, kind, value, at(n)) for n, (s, kind, value) in enumerate(given)]
    users = {}
    for sender, kind, value in given:
        if kind and (value or "").strip(" "):
            users.setdefault((kind, value.strip(" ").lower()), set()).add(sender)
    group = {s: {s} for s, _, _ in given}
    for same in users.values():
        if len(same) <= 20:
            joined = set().union(*(group[s] for s in same))
            group |= dict.fromkeys(joined, joined)
    sent = rollups.sender_profiles(frame(spark, [transfer("T1", at(), "S003", "5"), transfer("T2", at(), "S070", "7.50")]))
    raised = dict(alert_id="A1", timestamp=at(), transaction_id="T1", sender_id="S003")
    alerts = _alerts(spark, [raised, raised | {"created_at": at(5)}, raised | {"transaction_id": None}])
    found = {r.sender_id: r for r in links.linked_senders(
        spark.createDataFrame(rows, schemas.SENDER_IDENTIFIERS), sent, alerts).collect()}
    assert {s: (r.group_id, r.group_size) for s, r in found.items()} == \
        {s: (min(g), len(g)) for s, g in group.items() if len(g) > 1}
    assert found["S080"].group_id == "S000"
    assert (found["S070"].total_sent_usd, found["S071"].total_sent_usd) == (Decimal("7.50"), 0)
    assert (found["S071"].group_sent_usd, found["S071"].group_alerts) == (Decimal("12.50"), 2)


def _closed_alerts() -> list[dict]:
    """Alerts of two rules, of which one is nearly always wrong."""
    chance, rows = random.Random(6), []
    for i in range(400):
        rule = chance.choice(["amount_anomaly", "rapid_succession"])
        wrong = chance.random() < (0.9 if rule == "amount_anomaly" else 0.1)
        rows.append(dict(alert_id=f"A{i:03d}", timestamp=at(i // 3 * 5000), transaction_id=f"T{i}", sender_id="SND_1", rule_triggered=rule,
                         status="open" if i % 10 == 0 else "false_positive" if wrong else "resolved"))
    return rows


def test_triage_learns_from_the_earliest_closed_alerts_only(spark):
    rows = _closed_alerts()
    txns = frame(spark, [transfer(f"T{i}", at(i * 1000)) for i in range(0, 400, 7)])
    found = {r.alert_id: r for r in triage.alert_triage(_alerts(spark, [*rows, rows[3]]), txns).collect()}
    closed = [r["alert_id"] for r in sorted(rows, key=lambda r: (r["timestamp"], r["alert_id"])) if r["status"] != "open"]
    train = set(closed[:len(closed) * 4 // 5])
    assert {a: r.part for a, r in found.items()} == \
        {r["alert_id"]: "open" if r["status"] == "open" else "train" if r["alert_id"] in train else "test" for r in rows}
    mean = lambda rule: [sum(p) / len(p) for p in [[found[r["alert_id"]].false_positive_probability
                                                    for r in rows if r["rule_triggered"] == rule]]][0]
    assert mean("amount_anomaly") > 0.65 and mean("rapid_succession") < 0.35
    other = {"false_positive": "resolved", "resolved": "false_positive"}
    turned = [r | {"status": other[r["status"]]} if found[r["alert_id"]].part == "test" else r for r in rows]
    assert {r.alert_id: r for r in triage.alert_triage(_alerts(spark, turned), txns).collect()} == found


def test_triage_without_closed_alerts_or_with_one_outcome(spark):
    none = frame(spark, [])
    assert triage.alert_triage(_alerts(spark, []), none).count() == 0
    one = triage.alert_triage(_alerts(spark, [dict(alert_id="A", timestamp=at())]), none).first()
    assert one.part == "open" and abs(one.false_positive_probability - 0.5) < 1e-6
    alike = triage.alert_triage(_alerts(spark, [dict(alert_id=f"A{i}", timestamp=at(), status="resolved") for i in range(20)]), none)
    assert all(0 < r.false_positive_probability < 0.2 for r in alike.collect())


def _reason_count(spark, root: str) -> int:
    return spark.read.parquet(f"{root}/quarantine").filter(F.size("reasons") > 0).count()
