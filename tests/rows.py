"""Small transfer rows built by tests (all values are made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from paylanes import schemas

T0 = datetime(2024, 3, 1, 9, 0, 0, tzinfo=timezone.utc)


def at(seconds: float = 0, base: datetime = T0) -> datetime:
    return base + timedelta(seconds=seconds)


def transfer(txn: str, ts: datetime, sender: str = "SND_1", amount: str | None = "100.00",
             currency: str = "USD", status: str | None = "completed", **extra) -> dict:
    row = {name: None for name in schemas.TRANSFER_COLUMNS}
    row.update(transaction_id=txn, timestamp=ts, event_type="remittance_completed", status=status,
               sender_id=sender, recipient_id="RCP_1", send_amount=None if amount is None else Decimal(amount),
               send_currency=currency, receive_currency="PHP", origin_country="Testland",
               dest_country="Philippines", dest_region="Region A", dest_city="City A",
               channel_id="CH_001", agent_id="AGT_001", channel_name="Chan A", fraud_flags=[],
               processing_time_ms=1000, created_at=ts + timedelta(seconds=1))
    row.update(extra)
    return row


def frame(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[c] for c in schemas.TRANSFER_COLUMNS) for r in rows],
                                 schemas.TRANSFERS)
