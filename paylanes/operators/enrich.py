"""Attach reference data (channels, agents, receiving places) to transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich_dimensions(txns: DataFrame, channels: DataFrame, agents: DataFrame,
                      places: DataFrame) -> DataFrame:
    """Left-join channel, agent and place attributes; no transfer is dropped or repeated.

    Reference keys are made unique first (smallest city_code per city and region), so the
    joins can never multiply rows.
    """
    ch = channels.groupBy("channel_id").agg(
        F.min_by(F.struct("channel_name", "channel_type", "active"), "channel_name").alias("_c")) \
        .select("channel_id", F.col("_c.channel_name").alias("ref_channel_name"),
                F.col("_c.channel_type").alias("ref_channel_type"), F.col("_c.active").alias("channel_active"))
    ag = agents.groupBy("agent_id").agg(
        F.min_by(F.struct("agent_name", "home_country"), "agent_name").alias("_a")) \
        .select("agent_id", F.col("_a.agent_name").alias("ref_agent_name"),
                F.col("_a.home_country").alias("agent_home_country"))
    pl = places.groupBy(F.col("city").alias("dest_city"), F.col("region").alias("dest_region")).agg(
        F.min("city_code").alias("city_code"), F.min_by("province", "city_code").alias("ref_province"))
    t = txns.select("transaction_id", "timestamp", "channel_id", "agent_id", "dest_city", "dest_region")
    out = t.join(ch, "channel_id", "left") \
        .join(ag, "agent_id", "left") \
        .join(pl, ["dest_city", "dest_region"], "left")
    return out.select("transaction_id", "timestamp", "channel_id", "ref_channel_name", "ref_channel_type",
                      "channel_active", "agent_id", "ref_agent_name", "agent_home_country", "city_code",
                      "ref_province")
