"""Rule-based fraud scoring: rule hits, score, action, risk flags and alerts.

All rules are column expressions over the per-sender features of
``paylanes.operators.sequence``; the same expressions score a batch table and each
micro-batch of the live stream.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylanes import config
from paylanes.functions import keys
from paylanes.operators import sequence

HIT = T.StructType([
    T.StructField("rule", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("threshold", T.DecimalType(15, 2)),
    T.StructField("actual_value", T.DecimalType(15, 2)),
])
MONEY = "decimal(15,2)"


def _plain(value: Decimal) -> str:
    """Decimal as plain text without exponent or trailing zeros after an integer."""
    text = format(Decimal(value), "f")
    return text.split(".")[0] if "." in text and set(text.split(".")[1]) <= {"0"} else text


def fraud_features(txns: DataFrame, rules: config.FraudRules = config.DEFAULT_RULES,
                   rates: dict | None = None, default_rate=None, totals: DataFrame | None = None) -> DataFrame:
    """Deduplicated transfers plus their sender features and the typical USD amount."""
    feat = sequence.sender_activity(txns, rules, rates, default_rate, totals=totals)
    return feat.withColumn("typical_amount", sequence.typical_amount())


def _hit(rule: str, cond: Column, threshold: Column, actual: Column,
         rules: config.FraudRules) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.struct(
        F.lit(rule).alias("rule"),
        F.lit(rules.severities[rule]).alias("severity"),
        threshold.cast(MONEY).alias("threshold"),
        actual.cast(MONEY).alias("actual_value")))


def gap_seconds() -> Column:
    """Whole seconds since the sender's previous transfer, truncated."""
    gap_us = F.col("_us") - F.col("prev_us")
    return ((gap_us - F.pmod(gap_us, F.lit(sequence.MICROS))) / F.lit(sequence.MICROS)).cast("long")


def rule_hit_columns(rules: config.FraudRules = config.DEFAULT_RULES) -> dict[str, Column]:
    """One nullable hit struct per scoring rule, in rule order."""
    amount = F.col("send_amount")
    typical3 = (F.col("typical_amount") * rules.amount_multiplier).cast(MONEY)
    rapid_cond = F.col("prev_us").isNotNull() & \
        (F.col("_us") - F.col("prev_us") < rules.rapid_seconds * sequence.MICROS)
    return {
        "velocity_check_24h": _hit("velocity_check_24h",
                                   F.col("prior_24h") >= rules.velocity_24h_count,
                                   F.lit(rules.velocity_24h_count), F.col("prior_24h"), rules),
        "velocity_check_1h": _hit("velocity_check_1h",
                                  F.col("prior_1h") >= rules.velocity_1h_count,
                                  F.lit(rules.velocity_1h_count), F.col("prior_1h"), rules),
        "rapid_succession": _hit("rapid_succession", rapid_cond,
                                 F.lit(rules.rapid_seconds), gap_seconds(), rules),
        "amount_anomaly": _hit("amount_anomaly", amount > typical3, typical3, amount, rules),
        "large_transaction": _hit("large_transaction", amount >= F.lit(rules.large_amount),
                                  F.lit(rules.large_amount), amount, rules),
    }


def rule_description(rule: str, rules: config.FraudRules = config.DEFAULT_RULES) -> Column:
    """Human-readable text of one rule's hit, as shown to fraud analysts."""
    if rule == "velocity_check_24h":
        return F.format_string(f"Sender has %d transactions in 24h (threshold: {rules.velocity_24h_count})",
                               F.col("prior_24h"))
    if rule == "velocity_check_1h":
        return F.format_string(f"Sender has %d transactions in 1h (threshold: {rules.velocity_1h_count})",
                               F.col("prior_1h"))
    if rule == "rapid_succession":
        return F.format_string(f"Transaction within %ds of previous (threshold: {rules.rapid_seconds}s)",
                               gap_seconds())
    if rule == "amount_anomaly":
        ratio = F.col("send_amount").cast("double") / F.col("typical_amount").cast("double")
        return F.format_string("Amount $%s is %.1fx typical $%s", F.col("send_amount").cast("string"),
                               ratio, F.col("typical_amount").cast("string"))
    if rule == "large_transaction":
        return F.format_string(f"Large transaction: $%s (threshold: ${_plain(rules.large_amount)})",
                               F.col("send_amount").cast("string"))
    raise ValueError(f"unknown rule {rule}")


def single_rule(feat: DataFrame, rule: str,
                rules: config.FraudRules = config.DEFAULT_RULES) -> DataFrame:
    """Transfers on which one scoring rule fires, with severity, threshold, value and text."""
    hit = rule_hit_columns(rules)[rule]
    return (feat.withColumn("_hit", hit).filter(F.col("_hit").isNotNull())
            .select("transaction_id", "timestamp", "sender_id",
                    F.col("_hit.severity").alias("severity"),
                    F.col("_hit.threshold").alias("threshold"),
                    F.col("_hit.actual_value").alias("actual_value"),
                    rule_description(rule, rules).alias("description")))


def with_rule_hits(feat: DataFrame, rules: config.FraudRules = config.DEFAULT_RULES) -> DataFrame:
    """Add ``hits`` (array of hit structs in rule order) and ``hit_count``."""
    cols = rule_hit_columns(rules)
    hits = F.array_compact(F.array(*[cols[r] for r in config.RULE_ORDER]))
    return feat.withColumn("hits", hits.cast(T.ArrayType(HIT))) \
        .withColumn("hit_count", F.size("hits"))


def severity_weight(severity: Column) -> Column:
    expr = F.lit(config.DEFAULT_WEIGHT).cast("decimal(10,1)")
    for name, weight in config.SEVERITY_WEIGHTS.items():
        expr = F.when(severity == F.lit(name), F.lit(weight).cast("decimal(10,1)")).otherwise(expr)
    return expr


def score_from_hits(hits: Column) -> Column:
    """round(min(sum of severity weights / 2, 1), 4); no hits gives 0."""
    total = F.aggregate(hits, F.lit(Decimal("0")).cast("decimal(10,1)"),
                        lambda acc, h: (acc + severity_weight(h["severity"])).cast("decimal(10,1)"))
    return F.round(F.least(total / 2, F.lit(Decimal("1"))), 4).cast("decimal(5,4)")


def action_columns(score: Column) -> dict[str, Column]:
    """Recommended action, action taken, both flags and risk level from a score."""
    rec = F.lit(config.NO_ACTION[0])
    taken = F.lit(config.NO_ACTION[1])
    for floor, action, done in reversed(config.ACTION_BANDS):
        rec = F.when(score >= F.lit(floor), F.lit(action)).otherwise(rec)
        taken = F.when(score >= F.lit(floor), F.lit(done)).otherwise(taken)
    flagged = score >= F.lit(config.FLAG_SCORE)
    risk = F.when(score >= F.lit(config.RISK_HIGH), "high") \
        .when(score >= F.lit(config.RISK_MEDIUM), "medium").otherwise("low")
    return {"recommended_action": rec, "auto_action_taken": taken, "is_flagged": flagged,
            "verification_required": flagged, "risk_level": risk}


def score_transfers(txns: DataFrame, rules: config.FraudRules = config.DEFAULT_RULES,
                    totals: DataFrame | None = None) -> DataFrame:
    """Score deduplicated transfers: features, hits, score and actions (one row each).

    See ``sequence.sender_activity`` for ``totals``.
    """
    return score_features(fraud_features(txns, rules, totals=totals), rules)


def score_features(feat: DataFrame, rules: config.FraudRules = config.DEFAULT_RULES) -> DataFrame:
    """Add hits, score and actions to rows that have their sender features."""
    feat = with_rule_hits(feat, rules)
    feat = feat.withColumn("fraud_score_new", score_from_hits(F.col("hits")))
    acts = action_columns(F.col("fraud_score_new"))
    return feat.withColumns({f"{k}_new": v for k, v in acts.items()}) \
        .withColumn("rules", F.transform("hits", lambda h: h["rule"]))


def detection_result(scored: DataFrame) -> DataFrame:
    """The scoring result per transfer: rules fired, score, actions, flags, risk level."""
    return scored.select(
        "transaction_id", "timestamp", "sender_id", "rules",
        F.col("fraud_score_new").alias("fraud_score"),
        F.col("recommended_action_new").alias("recommended_action"),
        F.col("auto_action_taken_new").alias("auto_action_taken"),
        F.col("is_flagged_new").alias("is_flagged"),
        F.col("verification_required_new").alias("verification_required"),
        F.col("risk_level_new").alias("risk_level"))


def score_and_action(scored: DataFrame) -> DataFrame:
    return detection_result(scored).drop("rules", "sender_id")


def review_queue(scored: DataFrame) -> DataFrame:
    """Transfers that need review (score at least 0.5), with the rules that fired."""
    return scored.filter(F.col("fraud_score_new") >= F.lit(config.FLAG_SCORE)).select(
        "transaction_id", "timestamp", "sender_id", "send_amount", "send_currency",
        F.col("fraud_score_new").alias("fraud_score"),
        F.col("recommended_action_new").alias("recommended_action"), "rules")


def _max_severity(hits: Column) -> Column:
    ranks = {name: i for i, name in enumerate(config.SEVERITY_ORDER)}

    def rank_of(severity: Column) -> Column:
        return F.coalesce(*[F.when(severity == n, F.lit(i)) for n, i in ranks.items()], F.lit(-1))

    top = F.array_max(F.transform(hits, lambda h: rank_of(h["severity"])))
    out = F.lit(None).cast("string")
    for name, i in ranks.items():
        out = F.when(top == i, F.lit(name)).otherwise(out)
    return out


def alert_context() -> Column:
    return F.struct(
        F.col("typical_amount").cast(MONEY).alias("average_transaction"),
        F.lit(config.DEFAULT_FREQUENCY_DAYS).cast("int").alias("frequency_days"),
        F.lit(config.DEFAULT_RISK_SCORE).cast("decimal(5,4)").alias("risk_score"),
        F.col("prior_24h").cast("int").alias("txn_count_24h"))


def _flagged(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("fraud_score_new") >= F.lit(config.FLAG_SCORE)) \
        .withColumn("_first", F.col("hits")[0])


def alert_rows(scored: DataFrame, *more: str) -> DataFrame:
    """Flat fraud alert rows, one per flagged transfer, carrying the first hit's details and ``more`` columns."""
    return _flagged(scored).select(
        keys.alert_id().alias("alert_id"), "timestamp", "transaction_id",
        F.coalesce(F.col("_first.rule"), F.lit("unknown")).alias("alert_type"),
        F.coalesce(_max_severity(F.col("hits")), F.lit("low")).alias("severity"),
        F.coalesce(F.col("_first.rule"), F.lit("unknown")).alias("rule_triggered"),
        F.coalesce(F.col("_first.threshold"), F.lit(0).cast(MONEY)).alias("threshold"),
        F.coalesce(F.col("_first.actual_value"), F.lit(0).cast(MONEY)).alias("actual_value"),
        F.format_string("%d fraud rules triggered", F.col("hit_count")).alias("description"),
        "sender_id",
        F.col("fraud_score_new").alias("fraud_score"),
        F.col("recommended_action_new").alias("recommended_action"),
        F.col("auto_action_taken_new").alias("auto_action_taken"),
        alert_context().alias("context"),
        F.lit("open").alias("status"), *more)


def alert_events(scored: DataFrame) -> DataFrame:
    """Nested alert events, one per flagged transfer, holding every hit."""
    return _flagged(scored).select(
        keys.alert_id().alias("alert_id"), "transaction_id", "timestamp", "sender_id",
        F.coalesce(F.col("_first.rule"), F.lit("unknown")).alias("alert_type"),
        F.coalesce(_max_severity(F.col("hits")), F.lit("low")).alias("severity"),
        F.col("fraud_score_new").alias("fraud_score"),
        F.col("recommended_action_new").alias("recommended_action"),
        F.col("rules").alias("rules_triggered"),
        "hits",
        F.format_string("%d fraud rules triggered", F.col("hit_count")).alias("description"),
        F.lit("open").alias("status"),
        F.lit(None).cast("string").alias("assigned_to"),
        F.lit(None).cast("string").alias("resolution_notes"))


def profile_lookup(feat: DataFrame) -> DataFrame:
    """Each transfer with its sender's profile as it stood just before it."""
    return feat.select(
        "transaction_id", "timestamp", "sender_id",
        F.col("typical_amount").alias("average_transaction"),
        F.lit(config.DEFAULT_FREQUENCY_DAYS).cast("int").alias("frequency_days"),
        F.lit(config.DEFAULT_RISK_SCORE).cast("decimal(5,4)").alias("risk_score"),
        F.col("prior_24h").cast("int").alias("txn_count_24h"))


def geographic_anomaly(feat: DataFrame, rules: config.FraudRules = config.DEFAULT_RULES) -> DataFrame:
    """Transfers sent from another origin country than the sender's previous one within 24 h.

    Off by default in scoring: this rule only reports.
    """
    within = F.col("prev_us").isNotNull() & \
        (F.col("_us") - F.col("prev_us") < rules.geo_window_seconds * sequence.MICROS)
    differs = F.col("prev_origin_country").isNotNull() & F.col("origin_country").isNotNull() & \
        (F.col("prev_origin_country") != F.col("origin_country"))
    return feat.filter(within & differs).select(
        "transaction_id", "timestamp", "sender_id",
        F.col("prev_origin_country").alias("previous_country"), "origin_country",
        F.lit(rules.severities["geographic_anomaly"]).alias("severity"))


def sender_history(txns: DataFrame, seconds: int = 86400) -> DataFrame:
    """Each transfer with the sender's prior transfers younger than ``seconds``.

    Uses (sender, bucket) groups of width ``seconds`` with a halo, so the list for a row never
    needs rows further back than the previous bucket. Each group is sorted once, and the list
    of a row is a slice of it.
    """
    cols = txns.select("transaction_id", "timestamp", "sender_id", "send_amount", "send_currency")
    u = sequence.with_halo(sequence.with_buckets(cols, seconds), seconds)
    until = F.rank().over(sequence.seq_window()) - 1
    too_old = F.count(F.lit(1)).over(Window.partitionBy("sender_id", "_bucket").orderBy("_us")
                                     .rangeBetween(Window.unboundedPreceding, -seconds * sequence.MICROS))
    u = u.withColumns({"_old": too_old.cast("int"), "_until": until})
    row = F.struct("timestamp", "transaction_id", "send_amount", "send_currency", "_halo", "_old", "_until")
    groups = u.groupBy("sender_id", "_bucket").agg(F.sort_array(F.collect_list(row)).alias("_rows"))
    item = lambda r: F.struct(r.transaction_id, r.timestamp, r.send_amount, r.send_currency)
    # in a step of its own, so that a group's list is made once and not for each of its rows
    lists = groups.select("sender_id", F.transform("_rows", item).alias("_all"), F.filter("_rows", lambda r: ~r["_halo"]).alias("_own"))
    own = lists.select("sender_id", "_all", F.explode("_own").alias("_row"))
    count = F.col("_row._until") - F.col("_row._old")
    return own.select("_row.transaction_id", "_row.timestamp", "sender_id",
                      F.slice("_all", F.col("_row._old") + 1, count).alias("history"), count.alias("history_count"))
