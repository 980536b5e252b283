"""Results do not depend on input order or partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from paylanes.operators import fraud, rollups
from tests.rows import at, frame, transfer


def _rows(seconds, senders, amounts):
    return [transfer(f"T{i:03d}", at(s), sender=f"S{p}", amount=f"{a}.00")
            for i, (s, p, a) in enumerate(zip(seconds, senders, amounts))]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(0, 400000), min_size=5, max_size=40), st.randoms(use_true_random=False))
def test_scores_ignore_order_and_partitioning(spark, seconds, rnd):
    n = len(seconds)
    rows = _rows(seconds, [i % 3 for i in range(n)], [50 + (i * 37) % 900 for i in range(n)])
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    a = fraud.detection_result(fraud.score_transfers(frame(spark, rows)))
    b = fraud.detection_result(fraud.score_transfers(frame(spark, shuffled).repartition(7)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_counts_sum_to_settled_count(spark):
    rows = _rows([i * 5000 for i in range(60)], [i % 4 for i in range(60)], [100 + i for i in range(60)])
    rows[3]["status"] = "processing"
    rows[7]["status"] = "failed"
    df = frame(spark, rows)
    total = rollups.corridor_daily(df).groupBy().sum("transaction_count").collect()[0][0]
    assert total == rollups.settled(df).count()
