"""Decoding, validation and the JSON round trip of transfer events."""

from __future__ import annotations

import json

from paylanes import schemas
from paylanes.sources import sinks
from tests.rows import at, transfer


def _messages(spark, values):
    rows = [("remittance-transfers", 0, i, at(0), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.TRANSFER_MESSAGES)


def _event(**over):
    ev = {"transaction_id": "TXN_1", "timestamp": "2024-12-25T01:00:00.123456Z", "event_type": "remittance_completed",
          "status": "completed", "processing_time_ms": 1000, "fraud_score": 0.01, "fraud_flags": [],
          "sender": {"sender_id": "SND_1", "kyc_level": "basic", "customer_since": "2020-01-02"},
          "recipient": {"recipient_id": "RCP_1", "account_number": 12345678901},
          "amount": {"send_amount": "100.5", "send_currency": "USD", "receive_currency": "PHP",
                     "exchange_rate": 56.1234, "fees": 5},
          "device_info": {"ip_address": "2001:db8::1"}, "unknown_field": 1}
    ev.update(over)
    return json.dumps(ev)


def test_topics_are_compressed_and_read_as_text(spark, tmp_path):
    events = spark.range(3000).selectExpr("concat('the same event, ', id) AS value")
    sinks.write_text_topic(events, str(tmp_path), 0)
    files = [f for f in (tmp_path / "_batch=0").iterdir() if f.name.startswith("part-")]
    assert sum(f.stat().st_size for f in files) < 30_000
    assert spark.read.text(str(tmp_path)).select("value").exceptAll(events).count() == 0
