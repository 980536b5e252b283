"""Per-sender behaviour: channel and recipient queues, hour-of-day pattern, habits, risk.

The hour-of-day sessions are found from one row per sender and hour, so a busy sender costs
its task no more than its hours. The queues are an order-dependent fold:
after an exact parallel reduction that removes repeats of the previous name, chunks of each
sender's rows are folded in parallel until every chunk starts where the one before it ended.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylanes import config
from paylanes.operators import rollups, sequence
from paylanes.session import new_run_dir

WEEK_SECONDS = 7 * 86400


def _drop_repeats(rows: DataFrame, value: str, width_seconds: int = 86400) -> DataFrame:
    """Remove rows whose value equals the sender's previous row's value.

    Such a row never changes a first-use queue (the name was just used, so it is present).
    The comparison runs inside (sender, day) partitions; the first row of a day is kept
    even if it repeats, which is harmless.
    """
    b = sequence.with_buckets(rows, width_seconds)
    w = Window.partitionBy("sender_id", "_bucket").orderBy("_us", "transaction_id")
    b = b.withColumn("_prev", F.lag(value).over(w))
    return b.filter(F.col("_prev").isNull() | (F.col("_prev") != F.col(value))).drop("_prev")


# Rows of one sender that a task folds in one go.
CHUNK_ROWS = 100_000
_FOLDED = "sender_id string, chunk long, start array<string>, end array<string>"


def _fold_chunks(batches: Iterator[pd.DataFrame], cap: int) -> Iterator[pd.DataFrame]:
    """Fold sorted rows of (sender_id, chunk, start, value) into each chunk's end queue.

    The first row of a chunk may carry the queue that the chunk starts from, and no value.
    """
    key, start, queue, done = None, [], [], []
    for pdf in batches:
        for sender, chunk, given, value in zip(pdf["sender_id"], pdf["chunk"], pdf["start"], pdf["value"]):
            if (sender, chunk) != key:
                if key is not None:
                    done.append((*key, start, queue))
                key, start = (sender, chunk), [] if given is None else list(given)
                queue = list(start)
            if value is not None and value not in queue:
                queue = [*queue, value][-cap:]
        if len(done) >= 10_000:
            yield pd.DataFrame(done, columns=["sender_id", "chunk", "start", "end"])
            done = []
    if key is not None:
        yield pd.DataFrame([*done, (*key, start, queue)], columns=["sender_id", "chunk", "start", "end"])


def first_use_queue(txns: DataFrame, value: str, cap: int, out_name: str,
                    chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Per sender with a settled row: the queue of the last ``cap`` first-used values.

    Settled rows are read in (timestamp, transaction_id) order; a value not in the queue is
    appended and the oldest dropped beyond ``cap``; a repeat does not move. Each sender's
    rows are cut into chunks of ``chunk_rows``, which are folded in parallel, at first all
    from an empty queue. Chunks whose predecessor ended with another queue than they started
    from are folded again, until there are none. A sender's first chunk is right from the
    beginning and each round settles at least one more, so this ends, with the queues that
    one pass over all rows would give. Every round is written to the work folder.
    """
    settled = rollups.settled(txns)
    spark, root = txns.sparkSession, new_run_dir(txns.sparkSession, "queues")
    rows = _drop_repeats(settled.filter(F.col(value).isNotNull() & F.col("sender_id").isNotNull()).select(
        "sender_id", "timestamp", "transaction_id", F.col(value).alias("value")), "value")
    rows = sequence.totals_before(rows, ["sender_id"], "_bucket", ["_us", "transaction_id"], {"_place": F.lit(1)})
    rows.select("sender_id", F.floor(F.col("_place") / chunk_rows).alias("chunk"), "_us", "transaction_id",
                F.lit(None).cast("array<string>").alias("start"), "value").write.parquet(f"{root}/rows")
    rows = spark.read.parquet(f"{root}/rows")

    def folded(some: DataFrame, name: str) -> DataFrame:
        some.repartition("sender_id", "chunk").sortWithinPartitions("sender_id", "chunk", "_us", "transaction_id") \
            .select("sender_id", "chunk", "start", "value") \
            .mapInPandas(lambda batches: _fold_chunks(batches, cap), _FOLDED).write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    queues, turn = folded(rows, "queues-0"), 0
    while True:
        before = queues.select("sender_id", (F.col("chunk") + 1).alias("chunk"), F.col("end").alias("given"))
        moved = queues.join(before, ["sender_id", "chunk"]).filter("start <> given") \
            .select("sender_id", "chunk", F.col("given").alias("start"))
        if moved.isEmpty():
            break
        turn += 1
        moved.write.parquet(f"{root}/moved-{turn}")
        moved = spark.read.parquet(f"{root}/moved-{turn}")
        # a null time sorts the start queue before the chunk's rows
        again = folded(rows.join(moved.drop("start"), ["sender_id", "chunk"], "left_semi")
                       .unionByName(moved, allowMissingColumns=True), f"again-{turn}")
        queues.join(moved, ["sender_id", "chunk"], "left_anti").unionByName(again) \
            .write.parquet(f"{root}/queues-{turn}")
        queues = spark.read.parquet(f"{root}/queues-{turn}")
    last = queues.groupBy("sender_id").agg(F.max_by("end", "chunk").alias("queue"))
    return settled.select("sender_id").distinct().join(last, "sender_id", "left").select(
        "sender_id", F.coalesce("queue", F.array().cast("array<string>")).alias(out_name))


def preferred_channels(txns: DataFrame, cap: int = 5) -> DataFrame:
    return first_use_queue(txns, "channel_name", cap, "preferred_channels")


def common_recipients(txns: DataFrame, cap: int = 10) -> DataFrame:
    return first_use_queue(txns, "recipient_id", cap, "common_recipients")


def sender_hours(txns: DataFrame) -> DataFrame:
    """Completed transfers per sender and UTC hour: their count, first and last time."""
    return rollups.completed(txns).groupBy("sender_id", F.date_trunc("hour", "timestamp").alias("window_start")).agg(
        F.count("*").alias("transaction_count"), F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"))


def pattern_of_hours(hours: DataFrame, gap_seconds: int = WEEK_SECONDS) -> DataFrame:
    """Per sender: counts by hour of day since the last idle gap of more than ``gap_seconds``.

    The gap must be over an hour, so that an hour belongs to one session only. A busy sender has
    one row per hour here, however many transfers it makes.
    """
    by_sender = Window.partitionBy("sender_id")
    idle = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(by_sender.orderBy("window_start")))
    starts = F.when(idle.isNull() | (idle > gap_seconds * sequence.MICROS), F.col("first_at"))
    g = hours.withColumn("_start", starts).withColumn("session_start", F.max("_start").over(by_sender)) \
        .filter(F.col("first_at") >= F.col("session_start")).groupBy("sender_id", "session_start").agg(
            *[F.sum(F.when(F.hour("window_start") == h, F.col("transaction_count")).otherwise(0)).alias(f"_h{h}")
              for h in range(24)],
            F.max("last_at").alias("last_seen"))
    return g.select("sender_id", F.array(*[F.col(f"_h{h}") for h in range(24)]).alias("hour_counts"),
                    "session_start", "last_seen")


def hourly_pattern(txns: DataFrame, gap_seconds: int = WEEK_SECONDS) -> DataFrame:
    """Per sender: completed transfers by UTC hour since the last idle gap over 7 days."""
    return pattern_of_hours(sender_hours(txns), gap_seconds)


def peak_hours_of(hour_counts: str = "hour_counts", k: int = 3):
    """The ``k`` busiest hours with count > 0, ties to the earlier hour."""
    items = F.transform(F.sequence(F.lit(0), F.lit(23)),
                        lambda h: F.struct((-F.element_at(hour_counts, h + 1)).alias("neg"), h.alias("hour")))
    busy = F.filter(items, lambda x: x["neg"] < 0)
    return F.transform(F.slice(F.array_sort(busy), 1, k), lambda x: x["hour"])


def peak_hours(txns: DataFrame, k: int = 3) -> DataFrame:
    return hourly_pattern(txns).select("sender_id", peak_hours_of("hour_counts", k).alias("peak_hours"))


def sender_habits(txns: DataFrame, rates: dict | None = None, default=None) -> DataFrame:
    """Mean days between settled transfers, middle half of USD amounts, favourite weekdays."""
    s = rollups.with_usd(rollups.settled(txns), rates, default)
    g = s.groupBy("sender_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("timestamp").alias("_lo"), F.max("timestamp").alias("_hi"))
    g = g.join(exact_percentiles(s, ["sender_id"], "usd", {"amount_p25": 0.25, "amount_p75": 0.75}),
               "sender_id", "left")
    span_days = (F.unix_micros("_hi") - F.unix_micros("_lo")) / F.lit(86400.0 * 1_000_000)
    g = g.select("sender_id",
                 F.when(F.col("_n") >= 2, span_days / (F.col("_n") - 1)).cast("double").alias("avg_days_between"),
                 "amount_p25", "amount_p75")
    wd = s.groupBy("sender_id", (F.weekday("timestamp") + 1).alias("wd")).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("sender_id").orderBy(F.col("_c").desc(), F.col("wd").asc())
    top = wd.withColumn("_r", F.row_number().over(w)).filter("_r <= 3").groupBy("sender_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "wd"))), lambda x: x["wd"].cast("int"))
        .alias("top_weekdays"))
    return g.join(top, "sender_id", "left")


def exact_percentiles(df: DataFrame, keys: list[str], value: str, points: dict[str, float]) -> DataFrame:
    """Exact percentiles (linear interpolation at position (n-1)p) per group of ``keys``.

    Rows are first counted per (group, value) with map-side partial aggregation, so a busy
    group ships one row per distinct value, not one per transfer; positions are then found
    with running counts over the distinct values, computed per (group, value band).
    """
    v = df.filter(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v")).agg(
        F.count(F.lit(1)).alias("_c"))
    # Running counts over the distinct values, split by a logarithmic value band so one
    # group's values spread over many tasks.
    band = F.floor(F.signum("_v") * F.log10(F.abs(F.col("_v").cast("double")) + 1) * 64).cast("long")
    v = sequence.totals_before(v.withColumn("_band", band), keys, "_band", ["_v"], {"_before": F.col("_c")})
    v = v.withColumn("_cum", F.col("_before") + F.col("_c")) \
        .join(v.groupBy(*keys).agg(F.sum("_c").alias("_n")), keys)
    aggs = []
    for name, p in points.items():
        pos = (F.col("_n") - 1) * F.lit(p)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [F.min(F.when(F.col("_cum") > lo, F.col("_v"))).alias(f"_{name}_lo"),
                 F.min(F.when(F.col("_cum") > hi, F.col("_v"))).alias(f"_{name}_hi"),
                 F.first(pos - lo).alias(f"_{name}_f")]
    g = v.groupBy(*keys).agg(*aggs)
    out = [(F.col(f"_{n}_lo").cast("double") + (F.col(f"_{n}_hi").cast("double") - F.col(f"_{n}_lo").cast("double"))
            * F.col(f"_{n}_f")).alias(n) for n in points]
    return g.select(*keys, *out)


def sender_risk(scored: DataFrame) -> DataFrame:
    """Per sender: mean fraud score, its band, flagged and scored counts, last scored time."""
    g = scored.groupBy("sender_id").agg(
        F.sum("fraud_score").alias("_s"), F.count(F.lit(1)).alias("scored_count"),
        F.count_if(F.col("fraud_score") >= F.lit(config.FLAG_SCORE)).alias("flagged_count"),
        F.max("timestamp").alias("last_scored_at"))
    mean = F.round(F.col("_s") / F.col("scored_count").cast("decimal(20,0)"), 4).cast("decimal(5,4)")
    g = g.withColumn("avg_fraud_score", mean)
    risk = F.when(F.col("avg_fraud_score") >= F.lit(config.RISK_HIGH), "high") \
        .when(F.col("avg_fraud_score") >= F.lit(config.RISK_MEDIUM), "medium").otherwise("low")
    return g.select("sender_id", "avg_fraud_score", risk.alias("risk_level"),
                    F.col("flagged_count").cast("long"), F.col("scored_count").cast("long"),
                    "last_scored_at")


def sender_detail(txns: DataFrame, ids: DataFrame | list | None = None, recent: int = 10) -> DataFrame:
    """Profiles of the given senders (default all) with their ``recent`` newest transfers.

    The ``row_number() <= recent`` filter becomes a partial top-k before the shuffle, so a
    busy sender ships at most ``recent`` rows per map task.
    """
    t = txns
    if ids is not None:
        spark = txns.sparkSession
        id_df = ids.toDF("sender_id") if isinstance(ids, DataFrame) else \
            spark.createDataFrame([(i,) for i in ids], "sender_id string")
        t = t.join(id_df.distinct(), "sender_id", "left_semi")
    profiles = rollups.sender_profiles(t).select("sender_id", "name", "total_transactions",
                                                 "total_sent_usd", "average_transaction_usd")
    w = Window.partitionBy("sender_id").orderBy(F.col("timestamp").desc(), F.col("transaction_id").desc())
    newest = t.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= recent)
    lists = newest.groupBy("sender_id").agg(F.array_sort(F.collect_list(F.struct(
        "_r", "transaction_id", "timestamp", "send_amount", "send_currency", "dest_region",
        "channel_name", "status"))).alias("_l"))
    recent_col = F.transform("_l", lambda x: F.struct(
        x["transaction_id"].alias("transaction_id"), x["timestamp"].alias("timestamp"),
        x["send_amount"].alias("send_amount"), x["send_currency"].alias("send_currency"),
        x["dest_region"].alias("dest_region"), x["channel_name"].alias("channel_name"),
        x["status"].alias("status")))
    return profiles.join(lists, "sender_id", "left").select(
        "sender_id", "name", "total_transactions", "total_sent_usd", "average_transaction_usd",
        recent_col.alias("recent"))


def sender_profile_table(txns: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """The full sender profile row: lifetime totals, recent windows, queues and peak hours."""
    prof = rollups.sender_profiles(txns)
    win = rollups.sender_windows(txns, as_of)
    out = (prof.join(win, "sender_id", "left")
           .join(preferred_channels(txns), "sender_id", "left")
           .join(common_recipients(txns), "sender_id", "left")
           .join(peak_hours(txns).withColumnRenamed("peak_hours", "peak_sending_hours"), "sender_id", "left"))
    zero = F.lit(0)
    return out.select(
        "sender_id", "name", "email", "phone", "kyc_level", "registration_date", "country_of_residence",
        "total_transactions", "total_sent_usd", "average_transaction_usd", "first_transaction_date",
        "last_transaction_date",
        *[F.coalesce(F.col(f"txn_count_{s}"), zero.cast("long")).alias(f"txn_count_{s}")
          for s in ("24h", "7d", "30d")],
        *[F.coalesce(F.col(f"txn_amount_{s}"), zero.cast("decimal(25,2)")).alias(f"txn_amount_{s}")
          for s in ("24h", "7d", "30d")],
        F.coalesce("preferred_channels", F.array().cast("array<string>")).alias("preferred_channels"),
        F.coalesce("common_recipients", F.array().cast("array<string>")).alias("common_recipients"),
        F.coalesce("peak_sending_hours", F.array().cast("array<int>")).alias("peak_sending_hours"))

