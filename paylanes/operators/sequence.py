"""Per-sender ordered features without putting a whole sender in one task.

A naive ``Window.partitionBy("sender_id")`` sends all of one sender's rows to a single
task; a payroll account holding a large share of all transfers would then serialise the
job. Here every trailing-span feature is computed inside (sender, time bucket) partitions
whose width equals the span, with a *halo*: each row is also copied into the next bucket
as read-only context. A partition therefore holds at most two buckets of one sender, no
matter how busy the sender is.

Lifetime prefixes (the sender's settled count and USD total before a row) are split the
same way: per-bucket totals, a running sum over the small (sender, bucket) table, plus a
running sum inside the bucket.

Counts over a trailing span use the difference of two running counts (both evaluated by
Spark incrementally), never a sliding frame that is re-aggregated per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylanes import config
from paylanes.functions import money

MICROS = 1_000_000
SEQ_ORDER = ("_us", "transaction_id")


def with_buckets(df: DataFrame, width_seconds: int, sender: str = "sender_id") -> DataFrame:
    """Add ``_us`` (epoch micros) and ``_bucket`` (floor of time / width)."""
    width = width_seconds * MICROS
    us = F.unix_micros(F.col("timestamp"))
    return df.withColumn("_us", us).withColumn(
        "_bucket", ((F.col("_us") - F.pmod(F.col("_us"), F.lit(width))) / F.lit(width)).cast("long"))


def with_halo(bucketed: DataFrame, width_seconds: int, reach_seconds: int | None = None) -> DataFrame:
    """Own rows (``_halo`` false) plus copies moved to the next bucket (``_halo`` true).

    Only rows within ``reach_seconds`` of the next bucket's start are copied. Both come
    from one pass over the input (an ``explode``), not a self-union.
    """
    reach = width_seconds if reach_seconds is None else reach_seconds
    width = width_seconds * MICROS
    own = F.struct(F.lit(False).alias("h"), F.col("_bucket").alias("b"))
    copy = F.struct(F.lit(True).alias("h"), (F.col("_bucket") + 1).alias("b"))
    if reach < width_seconds:
        near_end = F.col("_us") >= (F.col("_bucket") + 1) * F.lit(width) - F.lit(reach * MICROS)
        copies = F.when(near_end, F.array(own, copy)).otherwise(F.array(own))
    else:
        copies = F.array(own, copy)
    return bucketed.withColumn("_copy", F.explode(copies)) \
        .withColumn("_halo", F.col("_copy.h")).withColumn("_bucket", F.col("_copy.b")).drop("_copy")


def seq_window(sender: str = "sender_id") -> Window:
    return Window.partitionBy(sender, "_bucket").orderBy(*SEQ_ORDER)


def prior_count_within(seconds: int, sender: str = "sender_id") -> Column:
    """Rows earlier in (time, id) order whose time is more than ``t - seconds`` (needs halo).

    = (rows before this one) - (rows at or before t - seconds); both are running counts.
    """
    before = F.row_number().over(seq_window(sender)) - 1
    old_w = Window.partitionBy(sender, "_bucket").orderBy("_us") \
        .rangeBetween(Window.unboundedPreceding, -seconds * MICROS)
    old = F.count(F.lit(1)).over(old_w)
    return (before - old).cast("int")


def bucket_seconds(*rules: config.FraudRules) -> int:
    """Width of the time buckets: the longest span that a rule looks back over."""
    return max(s for r in rules for s in (r.velocity_24h_seconds, r.velocity_1h_seconds, r.rapid_seconds, r.geo_window_seconds))


def _with_settled(txns: DataFrame, width: int, rates: dict | None, default_rate, sender: str) -> DataFrame:
    """Add the bucket, the USD amount, and what a row adds to its sender's typical amount."""
    # A prior row feeds the typical amount when settled and its USD amount is known.
    counts = F.col("status").isin(*config.SETTLED_STATUSES) & F.col("usd").isNotNull()
    base = with_buckets(txns.withColumn("usd", money.to_usd("send_amount", "send_currency", rates, default_rate)),
                        width, sender)
    return base.withColumn("_t_flag", F.coalesce(counts, F.lit(False)).cast("int")) \
        .withColumn("_t_cents", F.when(F.col("_t_flag") == 1, money.cents("usd")).otherwise(F.lit(0)))


def _settled_totals(rows: DataFrame, sender: str) -> DataFrame:
    return rows.groupBy(sender, "_bucket").agg(F.sum("_t_flag").alias("_b_n"), F.sum("_t_cents").alias("_b_c"))


def bucket_totals(txns: DataFrame, rules: config.FraudRules = config.DEFAULT_RULES, rates: dict | None = None,
                  default_rate=None, sender: str = "sender_id", width: int | None = None) -> DataFrame:
    """Per sender and bucket, the settled transfers and their USD cents; parts of a history add up."""
    return _settled_totals(_with_settled(txns, width or bucket_seconds(rules), rates, default_rate, sender), sender)


def sender_activity(txns: DataFrame, rules: config.FraudRules = config.DEFAULT_RULES,
                    rates: dict | None = None, default_rate=None,
                    sender: str = "sender_id", totals: DataFrame | None = None,
                    width: int | None = None, spans: list[int] = ()) -> DataFrame:
    """Attach each transfer's view of its sender's past, strictly before it.

    Adds: ``prior_24h`` / ``prior_1h`` (rows younger than the rule spans), ``prev_timestamp``
    and ``prev_origin_country`` (latest prior row if within the bucket reach), ``usd``,
    ``settled_before`` and ``settled_cents_before`` (completed or failed prior rows, all
    history). Output keeps every input column; one row per input row.

    ``txns`` may hold only a part of the history if ``totals`` gives the ``bucket_totals`` of all of it.
    ``spans`` adds ``prior_counts``, the rows younger than each of these seconds; buckets of ``width`` must cover them.
    """
    width = width or bucket_seconds(rules)
    base = _with_settled(txns, width, rates, default_rate, sender)
    u = with_halo(base, width)
    more = {"prior_counts": F.array(*[prior_count_within(s, sender) for s in spans])} if spans else {}
    w = seq_window(sender)
    run_w = w.rowsBetween(Window.unboundedPreceding, -1)
    own = ~F.col("_halo")
    u = (u.withColumn("prev_us", F.lag("_us").over(w))
          .withColumn("prev_origin_country", F.lag("origin_country").over(w))
          .withColumn("_in_n", F.coalesce(
              F.sum(F.when(own, F.col("_t_flag")).otherwise(0)).over(run_w), F.lit(0)))
          .withColumn("_in_c", F.coalesce(
              F.sum(F.when(own, F.col("_t_cents")).otherwise(0)).over(run_w), F.lit(0)))
          .withColumn("prior_24h", prior_count_within(rules.velocity_24h_seconds, sender))
          .withColumn("prior_1h", prior_count_within(rules.velocity_1h_seconds, sender))
          .withColumns(more)
          .filter(~F.col("_halo")))
    # Lifetime prefix per (sender, bucket): totals of the small (sender, bucket) table before
    # this bucket. The totals come from the rows already partitioned by (sender, bucket),
    # so they reuse that shuffle; only the small table is shuffled again, by sender.
    per_bucket = _settled_totals(u, sender) if totals is None else totals
    before_w = Window.partitionBy(sender).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(
        sender, "_bucket",
        F.coalesce(F.sum("_b_n").over(before_w), F.lit(0)).alias("_pre_n"),
        F.coalesce(F.sum("_b_c").over(before_w), F.lit(0)).alias("_pre_c"))
    out = u.join(prefix, [sender, "_bucket"], "left")
    out = (out.withColumn("settled_before", (F.col("_pre_n") + F.col("_in_n")).cast("long"))
              .withColumn("settled_cents_before", (F.col("_pre_c") + F.col("_in_c")).cast("long"))
              .withColumn("prev_timestamp", F.timestamp_micros("prev_us")))
    return out.drop("_halo", "_b_n", "_b_c", "_pre_n", "_pre_c", "_in_n", "_in_c",
                    "_t_flag", "_t_cents")


def typical_amount(n: Column | str = "settled_before",
                   total_cents: Column | str = "settled_cents_before") -> Column:
    """Mean prior settled USD rounded half-up to cents; the default when none or zero."""
    n = F.col(n) if isinstance(n, str) else n
    c = F.col(total_cents) if isinstance(total_cents, str) else total_cents
    mean = money.mean_cents_half_up(c, n).cast("decimal(15,2)")
    default = F.lit(config.DEFAULT_TYPICAL_AMOUNT).cast("decimal(15,2)")
    return F.when((n > 0) & (mean != 0), mean).otherwise(default)


def totals_before(df: DataFrame, keys: list[str], bucket: str, order: list[str],
                  values: dict[str, Column]) -> DataFrame:
    """Add, per row, the sums of ``values`` over rows of the same ``keys`` that come earlier
    in (``bucket``, ``order``) order.

    The work is split by (keys, bucket): a running sum inside each bucket plus the totals
    of the earlier buckets, taken from the small (keys, bucket) table. A hot key therefore
    spreads over as many tasks as it has buckets.
    """
    names = list(values)
    base = df.withColumns({f"_v_{n}": c for n, c in values.items()})
    run_w = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    base = base.withColumns({f"_in_{n}": F.coalesce(F.sum(f"_v_{n}").over(run_w), F.lit(0)) for n in names})
    per_bucket = base.groupBy(*keys, bucket).agg(*[F.sum(f"_v_{n}").alias(f"_b_{n}") for n in names])
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(*keys, bucket, *[F.coalesce(F.sum(f"_b_{n}").over(before), F.lit(0))
                                                 .alias(f"_p_{n}") for n in names])
    out = base.join(prefix, [*keys, bucket], "left")
    out = out.withColumns({n: F.col(f"_in_{n}") + F.coalesce(F.col(f"_p_{n}"), F.lit(0)) for n in names})
    return out.drop(*[f"_{k}_{n}" for k in ("v", "in", "p") for n in names])


def latest_known(df: DataFrame, keys: list[str], bucket: str, order: list[str], value: str) -> DataFrame:
    """Replace ``value`` by the last one that isn't null among rows of the same ``keys`` up to each row.

    Rows follow each other by (``bucket``, ``order``). As in ``totals_before``, a hot key is split into its
    buckets; what stands at the start of a bucket comes from the small (keys, bucket) table.
    """
    so_far = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    last = F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order)))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = df.groupBy(*keys, bucket).agg(last.alias("_last")) \
        .select(*keys, bucket, F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    return df.withColumn("_known", F.last(value, ignorenulls=True).over(so_far)).join(carried, [*keys, bucket], "left") \
        .withColumn(value, F.coalesce("_known", "_carried")).drop("_known", "_carried")
