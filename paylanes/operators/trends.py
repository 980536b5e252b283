"""Trends over the rollups: growth, baselines, anomalies, economic impact, seasonality.

These read the small daily / monthly rollup tables, never the raw fact table, except the
corridor anomaly check which joins each transfer to its corridor-day baseline.
Comparisons that decide membership (the anomaly threshold) are done in exact integer
cents, so a constant baseline has a standard deviation of exactly zero.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylanes import config
from paylanes.functions import keys, money
from paylanes.operators import rollups, sequence

D38 = "decimal(38,0)"


def _growth(cur: Column, base: Column) -> Column:
    """(cur - base) / base rounded half-up to 4 places; null unless base > 0."""
    return F.when(base > 0, money.div_half_up(cur - base, base, 4)).cast("decimal(20,4)")


def geo_growth(geo: DataFrame) -> DataFrame:
    """Month-over-month and year-over-year growth of each place's received total."""
    g = geo.select("geo_id", "window_start", "total_received_php")
    prev = g.select("geo_id", keys.add_months_ts(F.col("window_start"), 1).alias("window_start"),
                    F.col("total_received_php").alias("_mom_base"))
    year = g.select("geo_id", keys.add_months_ts(F.col("window_start"), 12).alias("window_start"),
                    F.col("total_received_php").alias("_yoy_base"))
    out = g.join(prev, ["geo_id", "window_start"], "left").join(year, ["geo_id", "window_start"], "left")
    return out.select("geo_id", "window_start", "total_received_php",
                      _growth(F.col("total_received_php"), F.col("_mom_base")).alias("mom_growth"),
                      _growth(F.col("total_received_php"), F.col("_yoy_base")).alias("yoy_growth"))


def economic_impact(geo: DataFrame) -> DataFrame:
    """Per-capita remittance, GDP contribution estimate and dependency index per place-month."""
    recips = F.coalesce(F.when(F.col("unique_recipients") != 0, F.col("unique_recipients")), F.lit(1))
    households = recips.cast("decimal(20,0)") * F.lit(config.HOUSEHOLD_SIZE).cast("decimal(2,1)")
    total = F.col("total_received_php").cast("decimal(25,2)")
    per_capita = money.div_half_up(total, households, 2, scale=2)
    dependency = money.div_half_up(total, households * F.lit(config.DEPENDENCY_SCALE), 4, scale=2)
    return geo.select(
        "geo_id", "window_start",
        per_capita.cast("decimal(25,2)").alias("per_capita_remittance"),
        (total * F.lit(config.GDP_FACTOR)).cast("decimal(25,8)").alias("gdp_contribution_estimate"),
        F.least(dependency, F.lit(1)).cast("decimal(10,4)").alias("remittance_dependency_index"))


def geo_seasonality(geo: DataFrame) -> DataFrame:
    """Month total over the mean of the place's rows in the trailing 12 months (inclusive)."""
    month_no = F.year("window_start") * 12 + F.month("window_start")
    w = Window.partitionBy("geo_id").orderBy("_m").rangeBetween(-11, 0)
    g = geo.withColumn("_m", month_no).select(
        "geo_id", "window_start", "total_received_php",
        F.count("total_received_php").over(w).alias("_n"),
        F.count(F.lit(1)).over(w).alias("months_used"),
        F.sum("total_received_php").over(w).alias("_s"))
    mean = F.col("_s") / F.col("_n").cast("decimal(20,0)")
    index = money.div_half_up(F.col("total_received_php") * F.col("_n").cast("decimal(20,0)"), F.col("_s"), 4)
    return g.select("geo_id", "window_start", F.col("months_used").cast("int"),
                    mean.cast("double").alias("trailing_mean"),
                    index.cast("decimal(20,4)").alias("seasonality_index"))


def corridor_period_growth(daily: DataFrame) -> DataFrame:
    """Daily volume growth against the previous day and the same date a year earlier."""
    d = daily.select("corridor_id", "window_start", "total_volume_usd")
    prev = d.select("corridor_id", (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_start"),
                    F.col("total_volume_usd").alias("_dod"))
    # The base of date D is the same date a year earlier (29 February maps to 28 February).
    year = d.withColumn("_target", F.to_timestamp(F.add_months(F.col("window_start").cast("date"), -12)))
    base = d.select("corridor_id", F.col("window_start").alias("_target"),
                    F.col("total_volume_usd").alias("_yoy"))
    with_year = year.join(base, ["corridor_id", "_target"], "left").drop("_target")
    out = with_year.join(prev, ["corridor_id", "window_start"], "left")
    return out.select("corridor_id", "window_start", "total_volume_usd",
                      _growth(F.col("total_volume_usd"), F.col("_dod")).alias("dod_growth"),
                      _growth(F.col("total_volume_usd"), F.col("_yoy")).alias("yoy_growth"))


def corridor_growth(daily: DataFrame, as_of=config.DEFAULT_GROWTH_AS_OF, k: int = 5) -> DataFrame:
    """The ``k`` corridors whose USD volume grew most this week against the previous week."""
    cur = keys.in_span("window_start", as_of, 7 * 86400)
    end_prev = keys.parse_instant(as_of) - timedelta(days=7)
    prev = keys.in_span("window_start", end_prev, 7 * 86400)
    g = daily.filter(cur | prev).groupBy("corridor_id").agg(
        F.sum(F.when(cur, F.col("total_volume_usd"))).alias("_c"),
        F.sum(F.when(prev, F.col("total_volume_usd"))).alias("_p"),
        F.count_if(cur).alias("_nc"), F.count_if(prev).alias("_np"))
    q = g.filter((F.col("_nc") > 0) & (F.col("_np") > 0) & (F.col("_p") > 0))
    growth = money.div_half_up((F.col("_c") - F.col("_p")) * 100, F.col("_p"), 2).cast("decimal(20,2)")
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("growth_percent").desc(), F.col("corridor_id").asc())
    top = q.withColumn("growth_percent", growth).orderBy(F.col("growth_percent").desc(),
                                                         F.col("corridor_id").asc()).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "corridor_id",
                      F.col("_c").cast("decimal(25,2)").alias("current_volume"),
                      F.col("_p").cast("decimal(25,2)").alias("previous_volume"),
                      "growth_percent", F.lit("high_growth_corridor").alias("insight_type"))


def corridor_baseline(daily: DataFrame) -> DataFrame:
    """Per corridor-day: mean and population std of daily averages over days d-29..d."""
    d = daily.select("corridor_id", F.to_date("window_start").alias("day"), "average_transaction_usd") \
        .withColumn("_dn", F.unix_date("day"))
    w = Window.partitionBy("corridor_id").orderBy("_dn").rangeBetween(-29, 0)
    v = F.when(F.col("average_transaction_usd") != 0, money.cents("average_transaction_usd"))
    g = d.select("corridor_id", "day",
                 F.count(F.lit(1)).over(w).alias("point_count"),
                 F.count(v).over(w).alias("_n"),
                 F.sum(v.cast(D38)).over(w).alias("_s"),
                 F.sum(v.cast("decimal(19,0)") * v.cast("decimal(19,0)")).over(w).alias("_q"))
    ok = (F.col("point_count") > 7) & (F.col("_n") > 0)
    mean_c = F.col("_s") / F.col("_n").cast(D38)
    var_num = F.col("_q") * F.col("_n") - F.col("_s") * F.col("_s")
    std = F.sqrt(var_num.cast("double")) / F.col("_n").cast("double") / 100.0
    return g.select("corridor_id", "day", F.col("point_count").cast("int"),
                    F.when(ok, (mean_c / 100).cast("double")).alias("baseline_mean"),
                    F.when(ok, std).alias("baseline_std"))


def corridor_anomalies(txns: DataFrame, daily: DataFrame | None = None, z: int = 3,
                       rates: dict | None = None, default=None) -> DataFrame:
    """Completed transfers more than ``z`` std from their corridor's baseline before them.

    Points: the corridor's daily averages on the 29 previous days, plus the mean of the
    same day's earlier settled transfers when there are any. Needs more than 7 points.
    """
    if daily is None:
        daily = rollups.corridor_daily(txns, rates, default)
    d = daily.select("corridor_id", F.unix_date(F.to_date("window_start")).alias("_dn"),
                     "average_transaction_usd")
    w = Window.partitionBy("corridor_id").orderBy("_dn").rangeBetween(-29, -1)
    v = F.when(F.col("average_transaction_usd") != 0, money.cents("average_transaction_usd"))
    base = d.select("corridor_id", "_dn",
                    F.count(F.lit(1)).over(w).alias("_pts"),
                    F.coalesce(F.count(v).over(w), F.lit(0)).alias("_bn"),
                    F.coalesce(F.sum(v.cast(D38)).over(w), F.lit(0).cast(D38)).alias("_bs"),
                    F.coalesce(F.sum(v.cast("decimal(19,0)") * v.cast("decimal(19,0)")).over(w), F.lit(0).cast(D38)).alias("_bq"))

    s = rollups.with_usd(rollups.settled(txns), rates, default) \
        .filter(F.col("origin_country").isNotNull() & F.col("dest_region").isNotNull()) \
        .select("transaction_id", "timestamp", "status", "usd",
                keys.corridor_key().alias("corridor_id"),
                F.unix_date(F.to_date("timestamp")).alias("_dn"))
    # Count and cents of the same corridor-day's earlier settled rows, split by hour so a
    # busy corridor-day is spread over up to 24 tasks.
    s = sequence.totals_before(
        s.withColumn("_hour", F.hour("timestamp")), ["corridor_id", "_dn"], "_hour",
        ["timestamp", "transaction_id"],
        {"_tn": F.when(F.col("usd").isNotNull(), F.lit(1)).otherwise(F.lit(0)),
         "_tc": F.coalesce(money.cents("usd"), F.lit(0))})
    c = s.filter((F.col("status") == config.COMPLETED) & F.col("usd").isNotNull())
    j = c.join(base, ["corridor_id", "_dn"], "left")
    # Today's point: the mean of the earlier rows in cents, half-up, in long arithmetic.
    j = j.withColumn("_today", F.expr(
        "CASE WHEN _tn > 0 THEN sign(_tc) * ((2 * abs(_tc) + _tn) div (2 * _tn)) END"))
    j = j.withColumn("_tnz", F.expr("CASE WHEN _today <> 0 THEN _today END"))
    j = j.select("*",
                 (F.coalesce(F.col("_pts"), F.lit(0)) + F.col("_today").isNotNull().cast("int")).alias("_pts2"),
                 (F.coalesce(F.col("_bn"), F.lit(0)) + F.col("_tnz").isNotNull().cast("int")).alias("_n"),
                 (F.col("_bs") + F.coalesce(F.col("_tnz"), F.lit(0))).cast(D38).alias("_s"),
                 (F.col("_bq") + F.coalesce(F.col("_tnz").cast(D38) * F.col("_tnz").cast(D38),
                                            F.lit(0).cast(D38))).cast(D38).alias("_q"))
    return flag_anomalies(j, z)


def flag_anomalies(points: DataFrame, z: int = 3) -> DataFrame:
    """Keep rows whose ``usd`` is more than ``z`` std from the baseline points.

    Input columns: ``_pts2`` (all points), ``_n``, ``_s``, ``_q`` (count, sum and sum of
    squares of the non-zero points, in cents). With mean S/n and variance (nQ - S^2)/n^2,
    |x - mean| > z std  <=>  (n x - S)^2 > z^2 (n Q - S^2), decided in exact integers.
    """
    j = points.filter((F.col("_pts2") > 7) & (F.col("_n") > 0))
    n = F.col("_n").cast(D38)
    dev = money.cents("usd").cast(D38) * n - F.col("_s").cast(D38)
    var_num = F.col("_q").cast(D38) * n - F.col("_s").cast(D38) * F.col("_s").cast(D38)
    anomalous = (var_num > 0) & (dev * dev > F.lit(z * z) * var_num)
    mean = F.col("_s").cast("double") / F.col("_n").cast("double") / 100
    zval = F.when(var_num > 0, dev.cast("double") / F.sqrt(var_num.cast("double"))).otherwise(F.lit(0.0))
    return j.filter(anomalous).select("transaction_id", "timestamp", "corridor_id",
                                      F.col("usd").alias("amount_usd"),
                                      mean.cast("double").alias("mean_amount"),
                                      zval.alias("z_score"))


def active_anomalies(anomalies: DataFrame, as_of=config.DEFAULT_AS_OF,
                     ttl_seconds: int = config.RESULT_TTL_SECONDS) -> DataFrame:
    """Anomaly records still visible at ``as_of``, each with its ``expires_at``."""
    return anomalies.filter(keys.in_span("timestamp", as_of, ttl_seconds)) \
        .withColumn("expires_at", F.col("timestamp") + F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS"))


def with_expiry(anomalies: DataFrame, ttl_seconds: int = config.RESULT_TTL_SECONDS) -> DataFrame:
    return anomalies.withColumn("expires_at",
                                F.col("timestamp") + F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS"))
