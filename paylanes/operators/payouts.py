"""Forecast what each channel pays out on the coming days, so that its accounts can be funded in time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylanes.functions import keys
from paylanes.operators import rollups

WEEK = 7


def _quantile(values: Column, n: int, share: float) -> Column:
    """The value below which ``share`` of an array of ``n`` numbers lies, between neighbours in proportion."""
    below, part = divmod(share * (n - 1), 1)
    ordered = F.array_sort(values)
    low, high = ordered[int(below)], ordered[min(int(below) + 1, n - 1)]
    return low + (high - low) * part


def _miss(actual: Column, forecast: Column, share: float) -> Column:
    """The cost of a forecast that ``share`` of the actual values should not exceed."""
    return F.greatest((actual - forecast) * share, (forecast - actual) * (1 - share))


def payout_forecast(txns: DataFrame, as_of, spans: tuple[int, ...] = (56, 28, 112), trial_weeks: int = 4,
                    high: float = 0.9) -> DataFrame:
    """One row per channel and day of the week from ``as_of``, a UTC midnight, on.

    ``payout`` is the median of the channel's daily payouts over its last days, and ``payout_high`` the level that
    a share of ``high`` of them stayed within. How many days count is chosen for each channel among ``spans``: those
    that would have forecast its last ``trial_weeks`` weeks best, the first if several did. A channel that grows
    or shrinks thus gets a short span, a steady one a long span. Days without a payout count as 0.
    """
    end = keys.parse_instant(as_of)
    if end != end.replace(hour=0, minute=0, second=0, microsecond=0):
        raise ValueError("as_of must be a UTC midnight")
    days = max(spans) + WEEK * trial_weeks
    ago = F.date_diff(F.lit(end.date()), F.to_date("timestamp")).alias("ago")
    paid = rollups.completed(txns).filter((F.col("timestamp") < F.lit(end)) & F.col("channel_id").isNotNull()) \
        .groupBy("channel_id", ago).agg(F.sum("receive_amount").cast("double").alias("paid"))
    # One short list for each channel, from yesterday back: it grows with neither transfers nor history.
    recent = F.map_from_entries(F.collect_list(F.when(F.col("ago") <= days, F.struct("ago", "paid"))))
    daily = F.transform(F.sequence(F.lit(1), F.lit(days)), lambda d: F.greatest(F.coalesce(F.col("recent")[d], F.lit(0.0)), F.lit(0.0)))
    channels = paid.groupBy("channel_id").agg(recent.alias("recent")).select("channel_id", daily.alias("daily"))

    def forecast(span: int, skipped: int, share: float) -> Column:
        return _quantile(F.slice("daily", skipped + 1, span), span, share)

    tried = []
    for place, span in enumerate(spans):
        missed = F.lit(0.0)
        for week in range(trial_weeks):
            actual = F.slice("daily", WEEK * week + 1, WEEK)
            for share in (0.5, high):
                then = forecast(span, WEEK * (week + 1), share)
                missed += F.aggregate(F.transform(actual, lambda a: _miss(a, then, share)), F.lit(0.0), lambda s, m: s + m)
        tried.append(F.named_struct(F.lit("missed"), missed, F.lit("place"), F.lit(place), F.lit("payout"), forecast(span, 0, 0.5),
                                    F.lit("payout_high"), forecast(span, 0, high)))
    coming = F.array(*[F.lit(end.date() + timedelta(days=d)) for d in range(WEEK)])
    return channels.select("channel_id", F.array_min(F.array(*tried)).alias("best"), F.explode(coming).alias("day")) \
        .select("channel_id", "day", "best.payout", "best.payout_high")
