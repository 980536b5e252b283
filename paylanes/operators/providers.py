"""What a transfer would have brought at the best exchange rate that a provider quoted then."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylanes.operators import rollups, sequence

PAIR = ["send_currency", "receive_currency"]
QUOTE_BUCKET = 86400
TRANSFER_BUCKET = 3600


def best_rates(quotes: DataFrame, bucket_seconds: int = QUOTE_BUCKET) -> DataFrame:
    """The best standing quote of each currency pair from every time on at which one was given.

    A provider's quote stands until its next one for the pair; of quotes at one time the highest
    ``rate_id`` counts. Quotes without provider, currency or buy rate are ignored, copies don't matter.
    Returns (send_currency, receive_currency, timestamp, best), with best as (worse, provider) whose
    least is the highest rate, of equal ones the first provider. Each time is looked up for each provider
    of its pair, so the cost is that of quotes times providers of a pair.
    """
    given = quotes.select(F.col("from_currency").alias(PAIR[0]), F.col("to_currency").alias(PAIR[1]), "provider",
                          "timestamp", "rate_id", "buy_rate").na.drop(subset=[*PAIR, "provider", "buy_rate"]) \
        .groupBy(*PAIR, "provider", "timestamp").agg(F.max(F.struct("rate_id", "buy_rate")).alias("_q")) \
        .select(*PAIR, "provider", "timestamp", F.col("_q.buy_rate").alias("rate"))
    providers = given.groupBy(*PAIR).agg(F.collect_set("provider").alias("_all"))
    times = given.select(*PAIR, "timestamp").distinct().join(providers, PAIR) \
        .select(*PAIR, F.explode("_all").alias("provider"), "timestamp", F.lit(None).cast("decimal(10,4)").alias("rate"))
    # of a quote and the question at the same time, the question comes last and sees the quote
    rows = sequence.with_buckets(given.withColumn("_asks", F.lit(0)).unionByName(times.withColumn("_asks", F.lit(1))), bucket_seconds)
    standing = sequence.latest_known(rows, [*PAIR, "provider"], "_bucket", ["_us", "_asks"], "rate")
    return standing.filter((F.col("_asks") == 1) & F.col("rate").isNotNull()).groupBy(*PAIR, "timestamp") \
        .agg(F.min(F.struct((-F.col("rate")).alias("worse"), "provider")).alias("best"))


def provider_savings(txns: DataFrame, quotes: DataFrame, bucket_seconds: int = TRANSFER_BUCKET) -> DataFrame:
    """Each completed transfer with the best provider at its time and what the recipient would have gained.

    Transfers and changes of the best rate lie on one time line for each currency pair, split into
    buckets, so that a pair with most of the transfers takes many tasks. Without a standing quote the
    provider's columns are null; a saving is negative where the transfer did better. Fees don't count.
    """
    asked = rollups.completed(txns).select("transaction_id", "timestamp", *PAIR, "send_amount", "receive_amount",
                                           F.lit(1).alias("_asks"))
    rows = asked.unionByName(best_rates(quotes).withColumn("_asks", F.lit(0)), allowMissingColumns=True)
    rows = sequence.latest_known(sequence.with_buckets(rows, bucket_seconds), PAIR, "_bucket", ["_us", "_asks"], "best")
    rate = (-F.col("best.worse")).cast("decimal(10,4)")
    amount = F.round(F.col("send_amount") * rate, 2).cast("decimal(25,2)")
    return rows.filter("_asks = 1").select(
        "transaction_id", "timestamp", *PAIR, F.col("best.provider").alias("best_provider"), rate.alias("best_rate"),
        amount.alias("best_receive_amount"), (amount - F.col("receive_amount")).cast("decimal(25,2)").alias("saving"))
