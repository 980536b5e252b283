"""How senders stay, by the month of their first transfer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylanes.operators import rollups


def sender_cohorts(txns: DataFrame) -> DataFrame:
    """Per month of first settled transfer and each month since: senders still active and their USD volume.

    Months in which nobody of a cohort sent are included, up to the latest month of all. Transfers are
    reduced to one row for each sender and month before senders are followed.
    """
    monthly = rollups.with_usd(rollups.settled(txns)).groupBy("sender_id", F.to_date(F.date_trunc("month", "timestamp")).alias("month")) \
        .agg(F.sum("usd").alias("usd"))
    started = monthly.groupBy("sender_id").agg(F.min("month").alias("cohort_month"))
    active = monthly.join(started, "sender_id").groupBy("cohort_month", "month") \
        .agg(F.count("*").alias("active_senders"), F.sum("usd").alias("volume_usd"))
    # from here on there is one row for each cohort and month
    last = F.max("month").over(Window.partitionBy())
    grid = active.withColumn("_last", last).filter("month = cohort_month").select(
        "cohort_month", F.col("active_senders").alias("cohort_size"),
        F.explode(F.sequence("cohort_month", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    senders = F.coalesce("active_senders", F.lit(0))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", "month", F.months_between("month", "cohort_month").cast("int").alias("month_number"), "cohort_size",
        senders.cast("long").alias("active_senders"), (senders / F.col("cohort_size")).alias("retention"),
        F.coalesce("volume_usd", F.lit(0)).cast("decimal(25,2)").alias("volume_usd"))
