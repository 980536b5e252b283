"""Learn from closed fraud alerts how likely each alert is a false positive."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylanes import config
from paylanes.operators import dedupe, fraud, sequence
from paylanes.sources.sinks import stored

KEY = list(dedupe.ALERT_KEY)
CLOSED = ("false_positive", "resolved")
# Copies that landed at the same time but differ are ordered by the columns that matter here.
TIE_BREAK = ("status", "transaction_id", "sender_id", "rule_triggered", "severity", "actual_value", "threshold")
RULES = (*config.RULE_ORDER, "geographic_anomaly")


def _band(value: Column, low: int, high: int) -> Column:
    """``value`` as a whole number of steps from ``low`` to ``high``; 0 if unknown."""
    return F.coalesce(F.greatest(F.lit(low), F.least(F.lit(high), F.round(value).cast("int"))), F.lit(0))


def _doublings(value: Column) -> Column:
    return F.log2(F.when(value > 0, value.cast("double")))


def with_parts(alerts: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Add ``part``: the earliest closed alerts are 'train', later ones 'test', and all others 'open'.

    Alerts follow each other by time, then id. Places are running counts by day, so no task sorts all alerts.
    """
    rows = alerts.withColumns({"_closed": F.coalesce(F.col("status").isin(*CLOSED), F.lit(False)),
                               "_day": F.to_date("timestamp")})
    train = int(rows.filter("_closed").count() * round(train_share * 1000) // 1000)
    placed = sequence.totals_before(rows, ["_closed"], "_day", ["timestamp", "alert_id"], {"_place": F.lit(1)})
    part = F.when(~F.col("_closed"), "open").when(F.col("_place") < train, "train").otherwise("test")
    return placed.withColumn("part", part).drop("_closed", "_day", "_place")


def known_when_raised(alerts: DataFrame, txns: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add what an alert itself and its sender's transfers told when it was raised; also the added names.

    The sender's past is taken as it stood at the alert's transfer, if that isn't later than the alert. All
    values are coarse bands, so alerts have at most some 40,000 different descriptions, however many there are.
    """
    past = fraud.fraud_features(txns).select(
        "transaction_id", "sender_id", F.col("timestamp").alias("_made"), F.struct(
            F.col("timestamp").alias("made"), _band(F.log2(F.col("prior_24h") + 1.0), 0, 4).alias("recent"),
            _band(F.log2(F.col("settled_before") + 1.0), 0, 5).alias("settled"),
            _band(_doublings(F.col("usd") / F.col("typical_amount")), -3, 3).alias("amount")).alias("_past"))
    reason = alerts.select(*KEY, "transaction_id", "sender_id").join(past, ["transaction_id", "sender_id"]) \
        .filter(F.col("_made") <= F.col("timestamp")).groupBy(*KEY).agg(F.max("_past").alias("_past"))
    told = {f"is_{rule}": F.coalesce(F.col("rule_triggered") == rule, F.lit(False)).cast("int") for rule in RULES}
    told["severity_rank"] = F.coalesce(*[F.when(F.col("severity") == name, F.lit(rank))
                                         for rank, name in enumerate(config.SEVERITY_ORDER)], F.lit(0))
    told["excess"] = _band(_doublings(F.col("actual_value") / F.when(F.col("threshold") > 0, F.col("threshold"))), -2, 4)
    told |= {f"sender_{name}": F.coalesce(f"_past.{name}", F.lit(0)) for name in ("recent", "settled", "amount")}
    return alerts.join(reason, KEY, "left").withColumns(told).drop("_past"), list(told)


def alert_triage(alerts: DataFrame, txns: DataFrame, caution: float = 100.0) -> DataFrame:
    """One row per alert: its part and the probability that it is a false positive.

    A logistic regression learns from all train alerts. ``caution`` is the number of alerts that it takes to
    outweigh the belief that a value says nothing: with few closed alerts, probabilities stay near the common
    share. Alerts are first counted by description and outcome; the fit then runs over this bounded table in a
    fixed order, so the same alerts always give the same probabilities. One made-up alert of each outcome keeps
    the fit defined when closed alerts all ended alike or there are none.
    """
    once = dedupe.keep_first_landed(alerts, KEY, tie_break=TIE_BREAK)
    rows, names = known_when_raised(with_parts(once), txns)
    rows = stored(rows.select(*KEY, "part", "status", *names), "alert-descriptions")
    outcome = (F.col("status") == "false_positive").cast("double").alias("outcome")
    usual = rows.sparkSession.createDataFrame([(0.0,), (1.0,)], "outcome double") \
        .select(*[F.lit(0).alias(n) for n in names], "outcome", F.lit(1).alias("alerts"))
    seen = rows.filter("part = 'train'").groupBy(*names, outcome).agg(F.count("*").alias("alerts")).union(usual)
    counts = stored(seen.coalesce(1).sortWithinPartitions(*names, "outcome", "alerts"), "alert-outcomes")
    total = counts.agg(F.sum("alerts")).first()[0]

    vector = VectorAssembler(inputCols=names, outputCol="told")
    model = LogisticRegression(featuresCol="told", labelCol="outcome", weightCol="alerts", regParam=caution / total) \
        .fit(vector.transform(counts.coalesce(1)))
    return model.transform(vector.transform(rows)) \
        .select(*KEY, "part", vector_to_array("probability")[1].alias("false_positive_probability"))
