"""Monthly alert runs: score the transfers that landed in a month and append their alerts.

Two times matter: when a transfer was made orders it among its sender's transfers, and when it landed
decides which run sees it. A run scores its own transfers against all that landed up to its month, so a
late transfer changes nothing that was decided before. Besides the month's rows, a run reads only the
history of their senders since the earliest of them, and one row of totals for each sender.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylanes import config
from paylanes.operators import dedupe, fraud
from paylanes.plans import jobs
from paylanes.session import new_run_dir
from paylanes.sources import sinks, tables
from paylanes.streaming.state import DAY, KEY, SenderHistory


def landed_in(month: date) -> Column:
    """Whether a transfer landed in a UTC month: at created_at, or when it was made if that is null."""
    start, end = F.lit(month).cast("timestamp"), F.add_months(F.lit(month), 1).cast("timestamp")
    within = lambda c: (F.col(c) >= start) & (F.col(c) < end)
    return within("created_at") | (F.col("created_at").isNull() & within("timestamp"))


class AlertRuns:
    """The state and results of all runs under ``root``; a run writes folders named by its month.

    Running a month again, with the same rows, replaces its folders by equal ones.
    """

    def __init__(self, spark: SparkSession, root: str, rules: config.FraudRules = config.DEFAULT_RULES):
        self.spark, self.root, self.rules = spark, root, rules
        self.history = SenderHistory(spark, root, rules)
        self.alerts = sinks.VersionedTable(spark, f"{root}/fraud_alerts", DAY, folders=False)

    def run(self, landed: DataFrame, month: date) -> None:
        """Score the transfers that landed in ``month``, append their alerts and publish them."""
        batch = month.year * 100 + month.month
        self.history.add(dedupe.keep_first_landed(landed.withColumn("_at", F.coalesce("created_at", "timestamp")), KEY, "_at",
                                                  dedupe.TRANSFER_TIE_BREAK), batch)
        feats = self.history.activity(self.history.landed.read_appended(batch), batch)
        flagged = fraud.score_features(feats, self.rules) \
            .filter(F.col("fraud_score_new") >= F.lit(config.FLAG_SCORE)) \
            .withColumns({"run_month": F.lit(month), DAY: F.to_date("timestamp")}).persist()
        self.alerts.write_batch(fraud.alert_rows(flagged, "rules", "run_month", DAY), batch)
        jobs.publish_alerts(fraud.alert_events(flagged), f"{self.root}/alert_topic", batch)
        flagged.unpersist()


def landing_months(txns: DataFrame) -> list[date]:
    """The UTC months in which transfers landed, oldest first."""
    month = F.trunc(F.coalesce("created_at", "timestamp"), "month").alias("month")
    return sorted(r.month for r in txns.select(month).distinct().collect())


def incremental_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all months of landed transfers in turn; the alerts of all runs."""
    stored = tables.transfers(spark, data_dir)
    runs = AlertRuns(spark, new_run_dir(spark, "alert-runs"))
    for month in landing_months(stored):
        runs.run(stored.filter(landed_in(month)), month)
    columns = [*KEY, "alert_id", "sender_id", "run_month", "rules", "fraud_score", "recommended_action"]
    found = runs.alerts.read_appended()
    if found is None:
        none = fraud.score_transfers(stored.limit(0)).withColumn("run_month", F.lit(None).cast("date"))
        found = fraud.alert_rows(none, "rules", "run_month")
    return found.select(*columns)
