"""Published corridor figures, payout forecasts and newest rows; all rows are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from statistics import median

import pytest

from paylanes import config
from paylanes.operators import dedupe, payouts, rollups
from paylanes.plans.corridor_history import CorridorHistory
from paylanes.session import new_run_dir
from tests.rows import at, frame, transfer

DAY = 86400


def _landed() -> list[dict]:
    """Transfers of ten days, of which some land days later, twice, or without a landing time."""
    chance, rows = random.Random(8), []
    for i in range(150):
        made = at(chance.randrange(10 * DAY))
        lands = made + timedelta(days=chance.choice([0, 0, 0, 1, 3]), seconds=5)
        row = transfer(f"T{i:03d}", made, amount=chance.choice(["10.01", "7.50", None]), created_at=lands,
                       status=chance.choice(["completed", "failed", "pending", None]),
                       dest_region=chance.choice(["Region A", "Region A", "Region B", None]))
        if i % 10 == 0:
            rows.append(row | {"created_at": lands + timedelta(days=2), "send_amount": Decimal("99.00")})
        rows.append(row | {"created_at": None} if i % 17 == 1 else row)
    return rows


def _landing_day(row: dict) -> date:
    return (row["created_at"] or row["timestamp"]).date()


def _expected_versions(rows: list[dict]) -> set:
    """The figures after each landing day, counted afresh from all that had landed."""
    first = {}
    for row in sorted(rows, key=lambda r: r["created_at"] or datetime.max.replace(tzinfo=timezone.utc)):
        first.setdefault(row["transaction_id"], row)
    counted = [r for r in first.values() if r["status"] in config.SETTLED_STATUSES and r["dest_region"]]
    published = defaultdict(list)
    for day in sorted({_landing_day(r) for r in counted}):
        amounts = defaultdict(list)
        for row in counted:
            if _landing_day(row) <= day:
                amounts[row["dest_region"], row["timestamp"].date()].append(row["send_amount"])
        for key, values in amounts.items():
            known = [v for v in values if v is not None]
            figures = (len(values), sum(known) if known else None)
            if not published[key] or published[key][-1][1:] != figures:
                published[key].append((day, *figures))
    return {(f"Testland_{region}", made, day, following[0] if following else None, n, volume)
            for (region, made), versions in published.items()
            for (day, n, volume), following in zip(versions, [*versions[1:], None])}


def _found_versions(history: CorridorHistory) -> set:
    rows = history.read().collect()
    found = {(r.corridor_id, r.window_start.date(), r.valid_from, r.valid_until, r.transaction_count, r.total_volume_usd) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("days_at_once", [1, 6])
def test_every_published_figure_stays_readable(spark, days_at_once):
    rows = _landed()
    landed = frame(spark, rows).persist()
    history = CorridorHistory(spark, new_run_dir(spark, "history"), merge_width=3)
    assert history.read().count() == 0
    days = sorted({_landing_day(r) for r in rows})
    for until in [*days[::days_at_once], days[-1]]:
        history.publish(landed, until)
    assert _found_versions(history) == _expected_versions(rows)

    batches = history.versions.batches()
    history.publish(landed, days[-1])
    assert history.versions.batches() == batches
    current = history.read().filter("valid_until is null").drop("valid_from", "valid_until")
    daily = rollups.corridor_daily(dedupe.dedupe_transfers(landed)).select(*current.columns)
    assert sorted(map(str, current.collect())) == sorted(map(str, daily.collect()))
    if days_at_once == 1:
        folders = {name.rsplit("/", 2)[-2] for name in history.versions.read_appended().inputFiles()}
        assert any("-" in f for f in folders) and len(folders) < len(batches) / 2
    landed.unpersist()


def _payouts(channel: str, daily: list[float], end: datetime) -> list[dict]:
    """Two transfers for each day with a payout, the last of them on the day before ``end``."""
    return [transfer(f"{channel}{i}{half}", end - timedelta(days=len(daily) - i, hours=-9), channel_id=channel,
                     receive_amount=Decimal(str(paid)) / 2) for i, paid in enumerate(daily) if paid for half in "ab"]


def test_payout_forecast(spark):
    end, chance = datetime(2024, 6, 1, tzinfo=timezone.utc), random.Random(2)
    steady = [chance.choice([0, 100, 200, 300]) for _ in range(150)]
    moved = [1000] * 98 + [50] * 52  # only the shortest span forgets the old level in time
    rows = _payouts("steady", steady, end) + _payouts("moved", moved, end) + _payouts("old", [80] + [0] * 300, end)
    rows += [transfer("F", end - timedelta(days=1), channel_id="failing", status="failed", receive_amount=Decimal(5)),
             transfer("N", end - timedelta(days=1), channel_id=None, receive_amount=Decimal(5)),
             transfer("M", end - timedelta(days=400), channel_id="empty", receive_amount=None)]
    forecast = lambda given, **how: {(r.channel_id, r.day): (r.payout, r.payout_high) for r in payouts.payout_forecast(
        frame(spark, given), "2024-06-01T00:00:00Z", **how).collect()}
    found = forecast(rows)
    week = [date(2024, 6, 1) + timedelta(days=d) for d in range(7)]
    assert set(found) == {(c, d) for c in ("steady", "moved", "old", "empty") for d in week}
    assert all(found["moved", d] == (50, 50) and found["old", d] == found["empty", d] == (0, 0) for d in week)
    assert forecast(rows, spans=(56,))["steady", week[0]][0] == median(steady[-56:])
    assert found["steady", week[0]][0] in {median(steady[-span:]) for span in (28, 56, 112)}
    later = [transfer("L", end, channel_id="steady", receive_amount=Decimal(10 ** 6)), transfer("L", end, channel_id="new")]
    assert forecast(rows + later) == found
    assert forecast([]) == {}
    with pytest.raises(ValueError):
        payouts.payout_forecast(frame(spark, []), "2024-06-01T10:00:00Z")


def test_newest_keys_keep_all_copies_of_the_newest_rows(spark):
    rows = [transfer(f"T{i % 7}", at(i % 5), amount=str(i)) for i in range(90)]
    newest = sorted({(r["timestamp"], r["transaction_id"]) for r in rows}, reverse=True)[:8]
    found = dedupe.newest_keys(frame(spark, rows).repartition(5), dedupe.TRANSFER_KEY, 8)
    assert sorted(int(r.send_amount) for r in found.collect()) == \
        sorted(i for i, r in enumerate(rows) if (r["timestamp"], r["transaction_id"]) in newest)
