"""Reference SQL (DuckDB dialect, session time zone UTC) for queries plain SQL can state.

The views are the stored tables under their own names. Each statement re-states a query
independently of the Spark code and is used only to test it.
"""

# One row per transfer key, earliest landing kept.
_T = """t AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id, "timestamp"
                                 ORDER BY created_at ASC NULLS LAST, status ASC NULLS LAST,
                                          send_amount ASC NULLS LAST, receive_amount ASC NULLS LAST,
                                          send_currency ASC NULLS LAST) AS rn
    FROM transfers) WHERE rn = 1)"""

_A = """a AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY alert_id, "timestamp"
                                 ORDER BY created_at ASC NULLS LAST) AS rn
    FROM alert_log) WHERE rn = 1)"""

# USD per unit by send currency, with the default for any other code.
_RATE = """CASE send_currency WHEN 'USD' THEN 1.0000 WHEN 'AED' THEN 0.2700 WHEN 'SAR' THEN 0.2700
            WHEN 'PHP' THEN 0.0180 WHEN 'SGD' THEN 0.7400 ELSE 0.2700 END"""
_USD = f"round(send_amount * ({_RATE}), 2)"

_AS_OF = "TIMESTAMPTZ '2024-12-25 00:00:00+00'"


def _mean_cents(total: str, n: str) -> str:
    """Mean of a 2-place decimal total over n rows, rounded half-up to cents, exactly."""
    c = f"CAST({total} * 100 AS HUGEINT)"
    return (f"CAST(CAST(sign({c}) * ((2 * abs({c}) + {n}) // (2 * {n})) AS DECIMAL(38,0)) / 100 "
            f"AS DECIMAL(25,2))")


def _span(seconds: int, col: str = '"timestamp"') -> str:
    return f"{col} > {_AS_OF} - INTERVAL {seconds} SECOND AND {col} <= {_AS_OF}"


# Sender features of the fraud rules: counts of earlier rows in the trailing spans, the
# previous row's time and the typical (mean prior settled) USD amount.
_FEATURES = f"""{_T},
f AS (
  SELECT *, epoch_us("timestamp") AS us,
    {_USD} AS usd,
    count(*) OVER (PARTITION BY sender_id ORDER BY epoch_us("timestamp"), transaction_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_before,
    count(*) OVER (PARTITION BY sender_id ORDER BY epoch_us("timestamp")
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 86400000000 PRECEDING) AS old24,
    count(*) OVER (PARTITION BY sender_id ORDER BY epoch_us("timestamp")
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 3600000000 PRECEDING) AS old1,
    lag(epoch_us("timestamp")) OVER (PARTITION BY sender_id ORDER BY epoch_us("timestamp"), transaction_id) AS prev_us,
    count(CASE WHEN status IN ('completed', 'failed') THEN {_USD} END) OVER w_prior AS s_n,
    sum(CASE WHEN status IN ('completed', 'failed') THEN CAST({_USD} * 100 AS BIGINT) END) OVER w_prior AS s_c
  FROM t
  WINDOW w_prior AS (PARTITION BY sender_id ORDER BY epoch_us("timestamp"), transaction_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
g AS (
  SELECT *, n_before - old24 AS c24, n_before - old1 AS c1,
    CASE WHEN s_n > 0 AND (2 * abs(s_c) + s_n) // (2 * s_n) <> 0
         THEN CAST(sign(s_c) * ((2 * abs(s_c) + s_n) // (2 * s_n)) AS DECIMAL(18,0)) / 100
         ELSE 500.00 END AS typical
  FROM f)"""

QUERIES: dict[str, str] = {
    "dedupe_transfers": f"WITH {_T} SELECT * FROM t",

    "to_usd": f"""WITH {_T}
SELECT transaction_id, "timestamp", send_currency, CAST({_RATE} AS DECIMAL(6,4)) AS usd_rate,
       CAST({_USD} AS DECIMAL(15,2)) AS amount_usd FROM t""",

    "derive_keys": f"""WITH {_T}
SELECT transaction_id, "timestamp", origin_country || '_' || dest_region AS corridor_key,
       origin_country || ' -> ' || dest_region AS corridor_label,
       'GEO_' || dest_country || '_' || dest_region || '_' || dest_city AS geo_id,
       dest_city || ', ' || dest_country AS location,
       'ALERT_' || strftime("timestamp", '%Y%m%d_%H%M%S') || '_' || right(transaction_id, 6) AS alert_id
FROM t""",

    "derive_amounts": f"""WITH {_T}
SELECT transaction_id, "timestamp", CAST(round(send_amount * exchange_rate, 2) AS DECIMAL(15,2)) AS receive_amount,
       CAST(send_amount - fees AS DECIMAL(15,2)) AS total_deducted FROM t""",

    "ingest_risk_label": f"""WITH {_T}
SELECT transaction_id, "timestamp", fraud_score,
  CASE WHEN fraud_score > 0.7 THEN 'high' WHEN fraud_score > 0.4 THEN 'medium'
       WHEN fraud_score IS NOT NULL THEN 'low' END AS risk_level,
  fraud_score > 0.7 AS is_flagged, fraud_score > 0.7 AS verification_required FROM t""",

    "large_transaction": f"""WITH {_T}
SELECT transaction_id, "timestamp", sender_id, 'medium' AS severity, CAST(50000 AS DECIMAL(15,2)) AS threshold,
       send_amount AS actual_value,
       'Large transaction: $' || CAST(send_amount AS VARCHAR) || ' (threshold: $50000)' AS description
FROM t WHERE send_amount >= 50000""",

    "velocity_check_24h": f"""WITH {_FEATURES}
SELECT transaction_id, "timestamp", sender_id, 'medium' AS severity, CAST(5 AS DECIMAL(15,2)) AS threshold,
       CAST(c24 AS DECIMAL(15,2)) AS actual_value,
       'Sender has ' || c24 || ' transactions in 24h (threshold: 5)' AS description
FROM g WHERE c24 >= 5""",

    "velocity_check_1h": f"""WITH {_FEATURES}
SELECT transaction_id, "timestamp", sender_id, 'high' AS severity, CAST(3 AS DECIMAL(15,2)) AS threshold,
       CAST(c1 AS DECIMAL(15,2)) AS actual_value,
       'Sender has ' || c1 || ' transactions in 1h (threshold: 3)' AS description
FROM g WHERE c1 >= 3""",

    "rapid_succession": f"""WITH {_FEATURES}
SELECT transaction_id, "timestamp", sender_id, 'medium' AS severity, CAST(300 AS DECIMAL(15,2)) AS threshold,
       CAST((us - prev_us) // 1000000 AS DECIMAL(15,2)) AS actual_value,
       'Transaction within ' || ((us - prev_us) // 1000000) || 's of previous (threshold: 300s)' AS description
FROM g WHERE prev_us IS NOT NULL AND us - prev_us < 300000000""",

    "profile_lookup": f"""WITH {_FEATURES}
SELECT transaction_id, "timestamp", sender_id, CAST(typical AS DECIMAL(15,2)) AS average_transaction,
       14 AS frequency_days, CAST(0.1 AS DECIMAL(5,4)) AS risk_score, CAST(c24 AS INTEGER) AS txn_count_24h
FROM g""",

    "fraud_score_action": f"""WITH {_FEATURES},
h AS (
  SELECT transaction_id, "timestamp",
    (CASE WHEN c24 >= 5 THEN 0.3 ELSE 0 END) + (CASE WHEN c1 >= 3 THEN 0.6 ELSE 0 END)
    + (CASE WHEN prev_us IS NOT NULL AND us - prev_us < 300000000 THEN 0.3 ELSE 0 END)
    + (CASE WHEN send_amount > 3 * typical THEN 0.6 ELSE 0 END)
    + (CASE WHEN send_amount >= 50000 THEN 0.3 ELSE 0 END) AS w
  FROM g),
s AS (SELECT transaction_id, "timestamp", CAST(round(least(w / 2, 1), 4) AS DECIMAL(5,4)) AS fraud_score FROM h)
SELECT transaction_id, "timestamp", fraud_score,
  CASE WHEN fraud_score >= 0.8 THEN 'auto_block' WHEN fraud_score >= 0.5 THEN 'manual_review'
       WHEN fraud_score >= 0.3 THEN 'enhanced_monitoring' ELSE 'none' END AS recommended_action,
  CASE WHEN fraud_score >= 0.8 THEN 'blocked' WHEN fraud_score >= 0.5 THEN 'flagged_for_review'
       WHEN fraud_score >= 0.3 THEN 'monitored' ELSE 'approved' END AS auto_action_taken,
  fraud_score >= 0.5 AS is_flagged, fraud_score >= 0.5 AS verification_required,
  CASE WHEN fraud_score >= 0.7 THEN 'high' WHEN fraud_score >= 0.4 THEN 'medium' ELSE 'low' END AS risk_level
FROM s""",

    "dashboard_metrics": f"""WITH {_T}, {_A},
x AS (SELECT count(*) AS n, sum(send_amount) AS vol, avg(send_amount) AS mean,
             count(DISTINCT sender_id) AS senders, count(*) FILTER (WHERE status = 'completed') AS done
      FROM t WHERE {_span(86400)}),
y AS (SELECT count(*) AS alerts FROM a WHERE {_span(86400)})
SELECT CAST(n AS BIGINT) AS total_transactions_24h, CAST(coalesce(vol, 0) AS DOUBLE) AS total_volume_24h,
       CAST(coalesce(mean, 0) AS DOUBLE) AS average_transaction, CAST(alerts AS BIGINT) AS fraud_alerts_24h,
       CAST(senders AS BIGINT) AS active_senders,
       CASE WHEN n > 0 THEN CAST(done AS DOUBLE) / n ELSE 0.0 END AS success_rate
FROM x, y""",

    "hourly_stats": f"""WITH {_T}
SELECT date_trunc('hour', "timestamp") AS hour, count(*) AS count,
       CAST(sum(send_amount) AS DECIMAL(25,2)) AS volume, CAST(avg(fraud_score) AS DOUBLE) AS avg_fraud_score
FROM t WHERE {_span(86400)} GROUP BY 1 ORDER BY 1""",

    "fraud_stats": f"""WITH {_T}, {_A},
x AS (SELECT count(*) AS total, count(*) FILTER (WHERE severity = 'high') AS high,
             count(*) FILTER (WHERE severity = 'medium') AS medium, count(*) FILTER (WHERE severity = 'low') AS low,
             count(*) FILTER (WHERE status = 'open') AS open, avg(fraud_score) AS score
      FROM a WHERE {_span(86400)}),
y AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_flagged) AS flagged FROM t WHERE {_span(86400)})
SELECT CAST(total AS BIGINT) AS total_alerts, CAST(high AS BIGINT) AS high_severity,
       CAST(medium AS BIGINT) AS medium_severity, CAST(low AS BIGINT) AS low_severity,
       CAST(open AS BIGINT) AS open_alerts, CAST(score AS DOUBLE) AS avg_fraud_score,
       CASE WHEN n > 0 THEN CAST(flagged AS DOUBLE) / n ELSE 0.0 END AS flagged_transaction_rate
FROM x, y""",

    "top_corridors": f"""WITH {_T}
SELECT origin_country || ' -> ' || dest_region AS corridor_id, origin_country, dest_region AS destination_region,
       count(*) AS transaction_count, CAST(sum(send_amount) AS DOUBLE) AS total_volume,
       CAST(avg(send_amount) AS DOUBLE) AS average_transaction
FROM t WHERE {_span(7 * 86400)} AND origin_country IS NOT NULL AND dest_region IS NOT NULL
GROUP BY origin_country, dest_region ORDER BY total_volume DESC NULLS LAST, corridor_id LIMIT 20""",

    "channel_report": f"""WITH {_T}
SELECT channel_name, count(*) AS transaction_count,
       CAST(count(*) FILTER (WHERE status = 'completed') AS DOUBLE) / count(*) AS success_rate,
       CAST(round(avg(processing_time_ms)) AS INTEGER) AS avg_processing_time, 4.5 AS average_rating
FROM t WHERE {_span(7 * 86400)} AND channel_name IS NOT NULL
GROUP BY channel_name ORDER BY transaction_count DESC, channel_name""",

    "geographic_report": f"""WITH {_T}
SELECT dest_region, dest_city, count(*) AS transaction_count, CAST(sum(receive_amount) AS DOUBLE) AS total_received,
       CAST(avg(receive_amount) AS DOUBLE) AS avg_transaction, count(DISTINCT sender_id) AS unique_senders
FROM t WHERE {_span(30 * 86400)}
GROUP BY dest_region, dest_city ORDER BY total_received DESC NULLS LAST, dest_region, dest_city LIMIT 50""",

    "realtime_summary": f"""WITH {_T}
SELECT date_trunc('hour', "timestamp") AS hour, count(*) AS txn_count,
       CAST(sum(send_amount) AS DECIMAL(25,2)) AS total_volume_usd, CAST(avg(send_amount) AS DOUBLE) AS avg_transaction_usd,
       CAST(avg(fraud_score) AS DOUBLE) AS avg_fraud_score, count(*) FILTER (WHERE is_flagged) AS flagged_count,
       count(DISTINCT sender_id) AS unique_senders, count(DISTINCT channel_id) AS active_channels
FROM t WHERE {_span(86400)} GROUP BY 1 ORDER BY 1 DESC""",

    "corridor_summary": f"""WITH {_T}
SELECT origin_country, dest_region, count(*) AS txn_count, CAST(sum(send_amount) AS DECIMAL(25,2)) AS total_volume_usd,
       CAST(avg(send_amount) AS DOUBLE) AS avg_transaction_usd, count(DISTINCT sender_id) AS unique_senders
FROM t WHERE {_span(30 * 86400)} AND origin_country IS NOT NULL AND dest_region IS NOT NULL
GROUP BY origin_country, dest_region ORDER BY total_volume_usd DESC NULLS LAST, origin_country, dest_region LIMIT 20""",

    "channel_summary": f"""WITH {_T}
SELECT channel_id, channel_name, channel_type, count(*) AS txn_count,
       CAST(sum(send_amount) AS DECIMAL(25,2)) AS total_volume_usd,
       CAST(avg(processing_time_ms) AS DOUBLE) AS avg_processing_time,
       CAST(count(*) FILTER (WHERE status = 'completed') AS DOUBLE) / count(*) AS success_rate
FROM t WHERE {_span(7 * 86400)} GROUP BY channel_id, channel_name, channel_type
ORDER BY total_volume_usd DESC NULLS LAST, channel_id, channel_name, channel_type""",

    "latest_transactions": f"""WITH {_T}
SELECT transaction_id, "timestamp", sender_name, recipient_name, send_amount, send_currency, receive_amount,
       status, fraud_score, risk_level
FROM t ORDER BY "timestamp" DESC, transaction_id DESC LIMIT 50""",

    "list_alerts": f"""WITH {_A}
SELECT alert_id, "timestamp", transaction_id, alert_type, severity, description, sender_id, fraud_score,
       recommended_action, status
FROM a ORDER BY "timestamp" DESC, alert_id DESC LIMIT 50""",

    "sender_windows": f"""WITH {_T}
SELECT sender_id,
  count(*) FILTER (WHERE {_span(86400)}) AS txn_count_24h,
  count(*) FILTER (WHERE {_span(7 * 86400)}) AS txn_count_7d,
  count(*) FILTER (WHERE {_span(30 * 86400)}) AS txn_count_30d,
  CAST(coalesce(sum(send_amount) FILTER (WHERE {_span(86400)}), 0) AS DECIMAL(25,2)) AS txn_amount_24h,
  CAST(coalesce(sum(send_amount) FILTER (WHERE {_span(7 * 86400)}), 0) AS DECIMAL(25,2)) AS txn_amount_7d,
  CAST(coalesce(sum(send_amount) FILTER (WHERE {_span(30 * 86400)}), 0) AS DECIMAL(25,2)) AS txn_amount_30d
FROM t GROUP BY sender_id""",

    "sender_profiles": f"""WITH {_T},
s AS (SELECT *, {_USD} AS usd FROM t WHERE status IN ('completed', 'failed'))
SELECT sender_id,
  (list(sender_name ORDER BY "timestamp", transaction_id))[1] AS name,
  (list(sender_email ORDER BY "timestamp", transaction_id))[1] AS email,
  (list(sender_phone ORDER BY "timestamp", transaction_id))[1] AS phone,
  (list(sender_kyc_level ORDER BY "timestamp", transaction_id))[1] AS kyc_level,
  (list(sender_customer_since ORDER BY "timestamp", transaction_id))[1] AS registration_date,
  (list(origin_country ORDER BY "timestamp", transaction_id))[1] AS country_of_residence,
  count(*) AS total_transactions, CAST(sum(usd) AS DECIMAL(25,2)) AS total_sent_usd,
  {_mean_cents("sum(usd)", "count(*)")} AS average_transaction_usd,
  CAST(min("timestamp") AS DATE) AS first_transaction_date, CAST(max("timestamp") AS DATE) AS last_transaction_date
FROM s GROUP BY sender_id""",

    "corridor_daily": f"""WITH {_T},
s AS (SELECT *, {_USD} AS usd FROM t
      WHERE status IN ('completed', 'failed') AND origin_country IS NOT NULL AND dest_region IS NOT NULL)
SELECT origin_country || '_' || dest_region AS corridor_id, date_trunc('day', "timestamp") AS window_start,
  date_trunc('day', "timestamp") + INTERVAL 1 DAY AS window_end, 'daily' AS window_type, origin_country,
  (list(origin_city ORDER BY "timestamp", transaction_id))[1] AS origin_city,
  (list(dest_country ORDER BY "timestamp", transaction_id))[1] AS destination_country,
  dest_region AS destination_region, count(*) AS transaction_count,
  CAST(sum(usd) AS DECIMAL(25,2)) AS total_volume_usd,
  {_mean_cents("sum(usd)", "count(*)")} AS average_transaction_usd
FROM s GROUP BY origin_country, dest_region, date_trunc('day', "timestamp")""",

    "geo_monthly": f"""WITH {_T},
s AS (SELECT * FROM t WHERE status = 'completed' AND dest_country IS NOT NULL AND dest_region IS NOT NULL
      AND dest_city IS NOT NULL)
SELECT 'GEO_' || dest_country || '_' || dest_region || '_' || dest_city AS geo_id,
  date_trunc('month', "timestamp") AS window_start, date_trunc('month', "timestamp") + INTERVAL 1 MONTH AS window_end,
  dest_country AS country, dest_region AS region, (list(dest_province ORDER BY "timestamp", transaction_id))[1] AS province,
  dest_city AS city, CAST(sum(receive_amount) AS DECIMAL(25,2)) AS total_received_php, count(*) AS transaction_count,
  count(DISTINCT recipient_id) AS unique_recipients,
  {_mean_cents("sum(receive_amount)", "count(*)")} AS average_transaction_php
FROM s GROUP BY dest_country, dest_region, dest_city, date_trunc('month', "timestamp")""",
}

_SETTLED = "status IN ('completed', 'failed')"
_DAILY = f"""{_T},
s AS (SELECT *, {_USD} AS usd FROM t
      WHERE {_SETTLED} AND origin_country IS NOT NULL AND dest_region IS NOT NULL),
daily AS (
  SELECT origin_country || '_' || dest_region AS corridor_id, date_trunc('day', "timestamp") AS window_start,
    count(*) AS transaction_count, CAST(sum(usd) AS DECIMAL(25,2)) AS total_volume_usd,
    {_mean_cents("sum(usd)", "count(*)")} AS average_transaction_usd
  FROM s GROUP BY origin_country, dest_region, date_trunc('day', "timestamp"))"""

_GEO = f"""{_T},
gs AS (SELECT *, 'GEO_' || dest_country || '_' || dest_region || '_' || dest_city AS geo_id,
              date_trunc('month', "timestamp") AS window_start
       FROM t WHERE status = 'completed' AND dest_country IS NOT NULL AND dest_region IS NOT NULL
       AND dest_city IS NOT NULL),
geo AS (SELECT geo_id, window_start, CAST(sum(receive_amount) AS DECIMAL(25,2)) AS total_received_php,
               count(DISTINCT recipient_id) AS unique_recipients
        FROM gs GROUP BY geo_id, window_start)"""

QUERIES.update({
    "channel_daily": f"""WITH {_T},
s AS (SELECT *, {_USD} AS usd FROM t WHERE {_SETTLED} AND channel_id IS NOT NULL AND agent_id IS NOT NULL)
SELECT channel_id, agent_id, date_trunc('day', "timestamp") AS window_start,
  date_trunc('day', "timestamp") + INTERVAL 1 DAY AS window_end,
  (list(channel_name ORDER BY "timestamp", transaction_id))[1] AS channel_name,
  (list(agent_name ORDER BY "timestamp", transaction_id))[1] AS agent_name,
  (list(channel_type ORDER BY "timestamp", transaction_id))[1] AS channel_type,
  (list(dest_city || ', ' || dest_country ORDER BY "timestamp", transaction_id))[1] AS location,
  count(*) AS transaction_count, CAST(sum(usd) AS DECIMAL(25,2)) AS transaction_volume_usd,
  CAST(round(CAST(count(*) FILTER (WHERE status = 'completed') AS DECIMAL(20,0)) / count(*), 4) AS DECIMAL(10,4))
    AS success_rate,
  CAST(round(CAST(count(*) FILTER (WHERE status = 'failed') AS DECIMAL(20,0)) / count(*), 4) AS DECIMAL(10,4))
    AS failure_rate,
  CAST(trunc(sum(processing_time_ms) / count(processing_time_ms)) AS INTEGER) AS avg_processing_time_ms
FROM s GROUP BY channel_id, agent_id, date_trunc('day', "timestamp")""",

    "top_origins": f"""WITH {_GEO},
per AS (SELECT geo_id, window_start, origin_country, sum(receive_amount) AS v FROM gs
        GROUP BY geo_id, window_start, origin_country),
tot AS (SELECT geo_id, window_start, sum(v) AS total FROM per GROUP BY geo_id, window_start),
ranked AS (SELECT *, row_number() OVER (PARTITION BY geo_id, window_start
                                        ORDER BY v DESC NULLS LAST, origin_country) AS rank
           FROM per WHERE origin_country IS NOT NULL)
SELECT r.geo_id, r.window_start, CAST(rank AS INTEGER) AS rank, origin_country AS country,
       CAST(v AS DECIMAL(25,2)) AS volume_php,
       CAST(CASE WHEN total <> 0 THEN round(v / total, 4) END AS DECIMAL(10,4)) AS share
FROM ranked r JOIN tot USING (geo_id, window_start) WHERE rank <= 10""",

    "geo_growth": f"""WITH {_GEO}
SELECT g.geo_id, g.window_start, g.total_received_php,
  CAST(CASE WHEN m.total_received_php > 0 THEN round((g.total_received_php - m.total_received_php)
       / m.total_received_php, 4) END AS DECIMAL(20,4)) AS mom_growth,
  CAST(CASE WHEN y.total_received_php > 0 THEN round((g.total_received_php - y.total_received_php)
       / y.total_received_php, 4) END AS DECIMAL(20,4)) AS yoy_growth
FROM geo g
LEFT JOIN geo m ON m.geo_id = g.geo_id AND m.window_start = g.window_start - INTERVAL 1 MONTH
LEFT JOIN geo y ON y.geo_id = g.geo_id AND y.window_start = g.window_start - INTERVAL 12 MONTH""",

    "economic_impact": f"""WITH {_GEO},
e AS (SELECT geo_id, window_start, total_received_php, CAST(total_received_php * 100 AS HUGEINT) AS c,
             CASE WHEN coalesce(unique_recipients, 0) = 0 THEN 1 ELSE unique_recipients END * 45 AS h
      FROM geo)
SELECT geo_id, window_start,
  CAST(CAST(sign(c) * ((2 * abs(c * 10) + h) // (2 * h)) AS DECIMAL(38,0)) / 100 AS DECIMAL(25,2))
    AS per_capita_remittance,
  CAST(total_received_php * 0.0001 AS DECIMAL(25,8)) AS gdp_contribution_estimate,
  CAST(least(CAST(sign(c) * ((2 * abs(c * 10 * 10000) + h * 1500000) // (2 * h * 1500000)) AS DECIMAL(38,0))
       / 10000, 1) AS DECIMAL(10,4)) AS remittance_dependency_index
FROM e""",

    "geo_seasonality": f"""WITH {_GEO},
w AS (SELECT g.geo_id, g.window_start, g.total_received_php, count(h.total_received_php) AS n,
             count(*) AS months_used, sum(h.total_received_php) AS s
      FROM geo g JOIN geo h ON h.geo_id = g.geo_id AND h.window_start > g.window_start - INTERVAL 12 MONTH
                              AND h.window_start <= g.window_start
      GROUP BY g.geo_id, g.window_start, g.total_received_php)
SELECT geo_id, window_start, CAST(months_used AS INTEGER) AS months_used, CAST(s / n AS DOUBLE) AS trailing_mean,
       CAST(CASE WHEN s <> 0 THEN round(total_received_php * n / s, 4) END AS DECIMAL(20,4)) AS seasonality_index
FROM w""",

    "corridor_growth": f"""WITH {_DAILY},
a AS (SELECT corridor_id,
        sum(total_volume_usd) FILTER (WHERE window_start > TIMESTAMPTZ '2024-12-17 23:59:59+00'
                                      AND window_start <= TIMESTAMPTZ '2024-12-24 23:59:59+00') AS c,
        sum(total_volume_usd) FILTER (WHERE window_start > TIMESTAMPTZ '2024-12-10 23:59:59+00'
                                      AND window_start <= TIMESTAMPTZ '2024-12-17 23:59:59+00') AS p
      FROM daily GROUP BY corridor_id),
q AS (SELECT *, CAST(round((c - p) * 100 / p, 2) AS DECIMAL(20,2)) AS growth_percent FROM a
      WHERE c IS NOT NULL AND p IS NOT NULL AND p > 0)
SELECT CAST(row_number() OVER (ORDER BY growth_percent DESC, corridor_id) AS INTEGER) AS rank, corridor_id,
       CAST(c AS DECIMAL(25,2)) AS current_volume, CAST(p AS DECIMAL(25,2)) AS previous_volume, growth_percent,
       'high_growth_corridor' AS insight_type
FROM q ORDER BY growth_percent DESC, corridor_id LIMIT 5""",

    "corridor_period_growth": f"""WITH {_DAILY}
SELECT d.corridor_id, d.window_start, d.total_volume_usd,
  CAST(CASE WHEN p.total_volume_usd > 0 THEN round((d.total_volume_usd - p.total_volume_usd)
       / p.total_volume_usd, 4) END AS DECIMAL(20,4)) AS dod_growth,
  CAST(CASE WHEN y.total_volume_usd > 0 THEN round((d.total_volume_usd - y.total_volume_usd)
       / y.total_volume_usd, 4) END AS DECIMAL(20,4)) AS yoy_growth
FROM daily d
LEFT JOIN daily p ON p.corridor_id = d.corridor_id AND p.window_start = d.window_start - INTERVAL 1 DAY
LEFT JOIN daily y ON y.corridor_id = d.corridor_id AND y.window_start = d.window_start - INTERVAL 12 MONTH""",

    "corridor_rates": f"""WITH {_T}
SELECT origin_country || '_' || dest_region AS corridor_id, send_currency, date_trunc('day', "timestamp") AS window_start,
  CAST(avg(exchange_rate) AS DOUBLE) AS avg_rate, max(exchange_rate) AS max_rate, min(exchange_rate) AS min_rate,
  count(*) AS rate_count,
  CASE WHEN avg(exchange_rate) <> 0 THEN stddev_pop(CAST(exchange_rate AS DOUBLE)) / avg(exchange_rate) END
    AS volatility
FROM t WHERE exchange_rate IS NOT NULL AND send_currency IS NOT NULL AND origin_country IS NOT NULL
  AND dest_region IS NOT NULL
GROUP BY 1, 2, 3""",

    "channel_latency": f"""WITH {_T}
SELECT channel_id, agent_id, date_trunc('day', "timestamp") AS window_start,
  CAST(quantile_cont(processing_time_ms, 0.5) AS DOUBLE) AS p50_ms,
  CAST(quantile_cont(processing_time_ms, 0.95) AS DOUBLE) AS p95_ms,
  CAST(quantile_cont(processing_time_ms, 0.99) AS DOUBLE) AS p99_ms,
  CAST(count(*) FILTER (WHERE processing_time_ms <= 5000) AS DOUBLE) / count(*) AS within_sla_share
FROM t WHERE {_SETTLED} AND channel_id IS NOT NULL AND agent_id IS NOT NULL AND processing_time_ms IS NOT NULL
GROUP BY 1, 2, 3""",

    "corridor_population": f"""WITH {_T},
s AS (SELECT *, {_USD} AS usd, origin_country || '_' || dest_region AS corridor_id,
             date_trunc('day', "timestamp") AS window_start
      FROM t WHERE {_SETTLED} AND origin_country IS NOT NULL AND dest_region IS NOT NULL),
firsts AS (SELECT corridor_id, sender_id, min(window_start) AS window_start FROM s
           WHERE sender_id IS NOT NULL GROUP BY 1, 2),
news AS (SELECT corridor_id, window_start, count(*) AS new_senders FROM firsts GROUP BY 1, 2)
SELECT g.corridor_id, g.window_start, g.median_usd, g.unique_senders, g.unique_recipients,
       CAST(coalesce(n.new_senders, 0) AS BIGINT) AS new_senders
FROM (SELECT corridor_id, window_start, CAST(quantile_cont(CAST(usd AS DOUBLE), 0.5) AS DOUBLE) AS median_usd,
             count(DISTINCT sender_id) AS unique_senders, count(DISTINCT recipient_id) AS unique_recipients
      FROM s GROUP BY 1, 2) g LEFT JOIN news n USING (corridor_id, window_start)""",

    "derive_lifecycle": f"""WITH {_T}
SELECT transaction_id, "timestamp",
  CASE WHEN status = 'completed' THEN 'remittance_completed' ELSE 'remittance_initiated' END AS event_type,
  CASE WHEN status = 'completed' THEN "timestamp" + processing_time_ms * INTERVAL 1 MILLISECOND END
    AS completion_timestamp,
  CASE WHEN status = 'failed' THEN failure_reason END AS failure_reason
FROM t""",

    "derive_calendar": f"""WITH {_T}
SELECT transaction_id, "timestamp", CAST(hour("timestamp") AS INTEGER) AS hour_of_day,
  date_trunc('day', "timestamp") AS day_start, date_trunc('month', "timestamp") AS month_start,
  date_trunc('month', "timestamp") - INTERVAL 1 MONTH AS prev_month_start,
  date_trunc('month', "timestamp") - INTERVAL 12 MONTH AS last_year_month_start
FROM t""",

    "enrich_dimensions": f"""WITH {_T},
pl AS (SELECT city, region, min(city_code) AS city_code, arg_min(province, city_code) AS ref_province
       FROM dest_places GROUP BY city, region)
SELECT t.transaction_id, t."timestamp", t.channel_id, c.channel_name AS ref_channel_name,
  c.channel_type AS ref_channel_type, c.active AS channel_active, t.agent_id, a.agent_name AS ref_agent_name,
  a.home_country AS agent_home_country, pl.city_code, pl.ref_province
FROM t LEFT JOIN pay_channels c ON c.channel_id = t.channel_id
LEFT JOIN pay_agents a ON a.agent_id = t.agent_id
LEFT JOIN pl ON pl.city = t.dest_city AND pl.region = t.dest_region""",

    "channel_share": f"""WITH {_T},
g AS (SELECT channel_name, count(*) AS transaction_count FROM t
      WHERE {_span(7 * 86400)} AND channel_name IS NOT NULL GROUP BY channel_name)
SELECT channel_name, transaction_count, CAST(transaction_count AS DOUBLE) / sum(transaction_count) OVER () AS share
FROM g""",

    "channel_health": f"""WITH {_T},
g AS (SELECT channel_name, count(*) AS n, count(*) FILTER (WHERE status = 'completed') AS done FROM t
      WHERE {_span(7 * 86400)} AND channel_name IS NOT NULL GROUP BY channel_name)
SELECT channel_name, n AS transaction_count,
  CAST(round(CAST(done AS DECIMAL(20,0)) * 100 / n, 1) AS DOUBLE) AS success_percent,
  CASE WHEN CAST(done AS DECIMAL(20,0)) * 100 / n >= 95 THEN 'green'
       WHEN CAST(done AS DECIMAL(20,0)) * 100 / n >= 90 THEN 'orange' ELSE 'red' END AS health
FROM g""",
})

QUERIES.update({
    "sender_habits": f"""WITH {_T},
s AS (SELECT *, {_USD} AS usd FROM t WHERE {_SETTLED}),
g AS (SELECT sender_id,
        CASE WHEN count(*) >= 2 THEN (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 86400e6
             / (count(*) - 1) END AS avg_days_between,
        CAST(quantile_cont(CAST(usd AS DOUBLE), 0.25) AS DOUBLE) AS amount_p25,
        CAST(quantile_cont(CAST(usd AS DOUBLE), 0.75) AS DOUBLE) AS amount_p75
      FROM s GROUP BY sender_id),
wd AS (SELECT sender_id, isodow("timestamp") AS wd, count(*) AS c FROM s GROUP BY 1, 2),
top AS (SELECT sender_id, list(CAST(wd AS INTEGER) ORDER BY c DESC, wd) AS l FROM wd GROUP BY sender_id)
SELECT g.sender_id, avg_days_between, amount_p25, amount_p75, l[1:3] AS top_weekdays
FROM g LEFT JOIN top USING (sender_id)""",
})

# Rule hits of every transfer, in rule order, as (rule, severity, threshold, actual_value).
_HITS = f"""{_FEATURES},
hh AS (
  SELECT *, list_filter([
      CASE WHEN c24 >= 5 THEN {{'rule': 'velocity_check_24h', 'severity': 'medium',
           'threshold': CAST(5 AS DECIMAL(15,2)), 'actual_value': CAST(c24 AS DECIMAL(15,2))}} END,
      CASE WHEN c1 >= 3 THEN {{'rule': 'velocity_check_1h', 'severity': 'high',
           'threshold': CAST(3 AS DECIMAL(15,2)), 'actual_value': CAST(c1 AS DECIMAL(15,2))}} END,
      CASE WHEN prev_us IS NOT NULL AND us - prev_us < 300000000 THEN {{'rule': 'rapid_succession',
           'severity': 'medium', 'threshold': CAST(300 AS DECIMAL(15,2)),
           'actual_value': CAST((us - prev_us) // 1000000 AS DECIMAL(15,2))}} END,
      CASE WHEN send_amount > 3 * typical THEN {{'rule': 'amount_anomaly', 'severity': 'high',
           'threshold': CAST(3 * typical AS DECIMAL(15,2)), 'actual_value': CAST(send_amount AS DECIMAL(15,2))}} END,
      CASE WHEN send_amount >= 50000 THEN {{'rule': 'large_transaction', 'severity': 'medium',
           'threshold': CAST(50000 AS DECIMAL(15,2)), 'actual_value': CAST(send_amount AS DECIMAL(15,2))}} END
    ], lambda x: x IS NOT NULL) AS hits
  FROM g),
sc AS (
  SELECT *, CASE WHEN len(hits) > 0 THEN CAST(round(least(list_sum(list_transform(hits, lambda x: CASE x.severity
         WHEN 'high' THEN 0.6 WHEN 'medium' THEN 0.3 WHEN 'low' THEN 0.1 WHEN 'critical' THEN 1.0 ELSE 0.1 END))
         / 2, 1), 4) AS DECIMAL(5,4)) END AS score0
  FROM hh),
scored AS (SELECT *, coalesce(score0, CAST(0 AS DECIMAL(5,4))) AS score FROM sc)"""

QUERIES.update({
    "rule_hits": f"""WITH {_HITS}
SELECT transaction_id, "timestamp", sender_id, hits, CAST(len(hits) AS INTEGER) AS hit_count FROM scored""",

    "fraud_review_queue": f"""WITH {_HITS}
SELECT transaction_id, "timestamp", sender_id, send_amount, send_currency, score AS fraud_score,
  CASE WHEN score >= 0.8 THEN 'auto_block' ELSE 'manual_review' END AS recommended_action,
  list_transform(hits, lambda x: x.rule) AS rules
FROM scored WHERE score >= 0.5""",

    "fraud_alert_job": f"""WITH {_HITS}
SELECT 'ALERT_' || strftime("timestamp", '%Y%m%d_%H%M%S') || '_' || right(transaction_id, 6) AS alert_id,
  "timestamp", transaction_id, hits[1].rule AS alert_type,
  CASE WHEN list_contains(list_transform(hits, lambda x: x.severity), 'critical') THEN 'critical'
       WHEN list_contains(list_transform(hits, lambda x: x.severity), 'high') THEN 'high'
       WHEN list_contains(list_transform(hits, lambda x: x.severity), 'medium') THEN 'medium' ELSE 'low' END
    AS severity,
  hits[1].rule AS rule_triggered, hits[1].threshold AS threshold, hits[1].actual_value AS actual_value,
  len(hits) || ' fraud rules triggered' AS description, sender_id, score AS fraud_score,
  CASE WHEN score >= 0.8 THEN 'auto_block' ELSE 'manual_review' END AS recommended_action,
  CASE WHEN score >= 0.8 THEN 'blocked' ELSE 'flagged_for_review' END AS auto_action_taken,
  {{'average_transaction': CAST(typical AS DECIMAL(15,2)), 'frequency_days': 14,
    'risk_score': CAST(0.1 AS DECIMAL(5,4)), 'txn_count_24h': CAST(c24 AS INTEGER)}} AS context,
  'open' AS status
FROM scored WHERE score >= 0.5""",

    "geographic_anomaly": f"""WITH {_T},
f AS (SELECT *, lag(epoch_us("timestamp")) OVER w AS prev_us, lag(origin_country) OVER w AS prev_country
      FROM t WINDOW w AS (PARTITION BY sender_id ORDER BY epoch_us("timestamp"), transaction_id))
SELECT transaction_id, "timestamp", sender_id, prev_country AS previous_country, origin_country,
       'medium' AS severity
FROM f WHERE prev_us IS NOT NULL AND epoch_us("timestamp") - prev_us < 86400000000
  AND prev_country IS NOT NULL AND origin_country IS NOT NULL AND prev_country <> origin_country""",

    "sender_history": f"""WITH {_T},
h AS (SELECT a.transaction_id, a."timestamp", a.sender_id,
        list({{'transaction_id': b.transaction_id, 'timestamp': b."timestamp", 'send_amount': b.send_amount,
              'send_currency': b.send_currency}} ORDER BY b."timestamp", b.transaction_id)
          FILTER (WHERE b.transaction_id IS NOT NULL) AS history
      FROM t a LEFT JOIN t b ON b.sender_id = a.sender_id
        AND epoch_us(b."timestamp") > epoch_us(a."timestamp") - 86400000000
        AND (b."timestamp", b.transaction_id) < (a."timestamp", a.transaction_id)
      GROUP BY a.transaction_id, a."timestamp", a.sender_id)
SELECT transaction_id, "timestamp", sender_id, coalesce(history, []) AS history,
       CAST(len(coalesce(history, [])) AS INTEGER) AS history_count FROM h""",

    "transaction_detail": f"""WITH {_T}, {_A},
ids AS (SELECT DISTINCT transaction_id FROM a WHERE transaction_id IS NOT NULL),
al AS (SELECT transaction_id, list({{'alert_id': alert_id, 'timestamp': "timestamp", 'alert_type': alert_type,
              'severity': severity, 'fraud_score': fraud_score, 'status': status}} ORDER BY "timestamp", alert_id)
              AS alerts
       FROM a WHERE transaction_id IN (SELECT transaction_id FROM ids) GROUP BY transaction_id)
SELECT t.transaction_id, t."timestamp", t.sender_id, t.send_amount, t.send_currency, t.status, t.fraud_score,
       coalesce(al.alerts, []) AS alerts
FROM t JOIN ids USING (transaction_id) LEFT JOIN al USING (transaction_id)""",

    "corridor_baseline": f"""WITH {_DAILY},
d AS (SELECT corridor_id, CAST(window_start AS DATE) AS day, average_transaction_usd AS a FROM daily),
w AS (SELECT x.corridor_id, x.day, count(*) AS pts, count(CASE WHEN y.a <> 0 THEN y.a END) AS n,
             avg(CASE WHEN y.a <> 0 THEN y.a END) AS m,
             stddev_pop(CASE WHEN y.a <> 0 THEN CAST(y.a AS DOUBLE) END) AS sd
      FROM d x JOIN d y ON y.corridor_id = x.corridor_id AND y.day > x.day - 30 AND y.day <= x.day
      GROUP BY x.corridor_id, x.day)
SELECT corridor_id, day, CAST(pts AS INTEGER) AS point_count,
       CASE WHEN pts > 7 AND n > 0 THEN CAST(m AS DOUBLE) END AS baseline_mean,
       CASE WHEN pts > 7 AND n > 0 THEN sd END AS baseline_std
FROM w""",
})

_DETECTION = f"""{_HITS},
det AS (
  SELECT transaction_id, "timestamp", sender_id, list_transform(hits, lambda x: x.rule) AS rules,
    score AS fraud_score,
    CASE WHEN score >= 0.8 THEN 'auto_block' WHEN score >= 0.5 THEN 'manual_review'
         WHEN score >= 0.3 THEN 'enhanced_monitoring' ELSE 'none' END AS recommended_action,
    CASE WHEN score >= 0.8 THEN 'blocked' WHEN score >= 0.5 THEN 'flagged_for_review'
         WHEN score >= 0.3 THEN 'monitored' ELSE 'approved' END AS auto_action_taken,
    score >= 0.5 AS is_flagged, score >= 0.5 AS verification_required,
    CASE WHEN score >= 0.7 THEN 'high' WHEN score >= 0.4 THEN 'medium' ELSE 'low' END AS risk_level
  FROM scored)"""

# Hour-of-day counts of each sender's last activity session (a gap over 7 days restarts it).
_PATTERN = f"""{_T},
c AS (SELECT sender_id, transaction_id, "timestamp",
        lag(epoch_us("timestamp")) OVER (PARTITION BY sender_id ORDER BY epoch_us("timestamp"), transaction_id)
          AS prev_us
      FROM t WHERE status = 'completed'),
st AS (SELECT sender_id, max("timestamp") FILTER (WHERE prev_us IS NULL
              OR epoch_us("timestamp") - prev_us > 604800000000) AS session_start
       FROM c GROUP BY sender_id),
pat AS (SELECT c.sender_id,
          st.session_start, max(c."timestamp") AS last_seen
        FROM c JOIN st USING (sender_id) WHERE c."timestamp" >= st.session_start
        GROUP BY c.sender_id, st.session_start),
hc AS (SELECT c.sender_id, hour(c."timestamp") AS h, count(*) AS n
       FROM c JOIN st USING (sender_id) WHERE c."timestamp" >= st.session_start GROUP BY 1, 2),
pattern AS (
  SELECT p.sender_id,
    list_transform(range(24), lambda h: coalesce(
      list_extract(list_filter(m.l, lambda e: e.h = h), 1).n, 0)) AS hour_counts,
    p.session_start, p.last_seen,
    list_transform(list_slice(list_sort(list_filter(m.l, lambda e: e.n > 0)
      .list_transform(lambda e: {{'neg': -e.n, 'hour': e.h}})), 1, 3), lambda e: CAST(e.hour AS INTEGER))
      AS peak_hours
  FROM (SELECT sender_id, session_start, max(last_seen) AS last_seen FROM pat GROUP BY 1, 2) p
  JOIN (SELECT sender_id, list({{'h': h, 'n': n}}) AS l FROM hc GROUP BY sender_id) m USING (sender_id))"""

# Corridor anomalies: 29 previous daily averages plus today's earlier mean, decided exactly.
_ANOMALIES = f"""{_DAILY},
pts AS (SELECT corridor_id, CAST(window_start AS DATE) AS d,
               CAST(average_transaction_usd * 100 AS HUGEINT) AS a FROM daily),
r AS (SELECT origin_country || '_' || dest_region AS corridor_id, transaction_id, "timestamp", status, usd,
             CAST("timestamp" AS DATE) AS d,
             count(usd) OVER w AS tn, sum(CAST(usd * 100 AS HUGEINT)) OVER w AS tc
      FROM s WINDOW w AS (PARTITION BY origin_country || '_' || dest_region, CAST("timestamp" AS DATE)
                          ORDER BY "timestamp", transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
cur AS (SELECT *, CASE WHEN tn > 0 THEN sign(tc) * ((2 * abs(tc) + tn) // (2 * tn)) END AS today
        FROM r WHERE status = 'completed' AND usd IS NOT NULL),
base AS (SELECT c.transaction_id, count(p.d) AS pts, count(CASE WHEN p.a <> 0 THEN p.a END) AS n,
                coalesce(sum(CASE WHEN p.a <> 0 THEN p.a END), 0) AS sm,
                coalesce(sum(CASE WHEN p.a <> 0 THEN p.a * p.a END), 0) AS sq
         FROM cur c LEFT JOIN pts p ON p.corridor_id = c.corridor_id AND p.d >= c.d - 29 AND p.d < c.d
         GROUP BY c.transaction_id),
j AS (SELECT c.*, b.pts + CASE WHEN today IS NOT NULL THEN 1 ELSE 0 END AS pts2,
             b.n + CASE WHEN today <> 0 THEN 1 ELSE 0 END AS n2,
             b.sm + CASE WHEN today <> 0 THEN today ELSE 0 END AS s2,
             b.sq + CASE WHEN today <> 0 THEN today * today ELSE 0 END AS q2
      FROM cur c JOIN base b USING (transaction_id)),
k AS (SELECT *, CAST(usd * 100 AS HUGEINT) * n2 - s2 AS dev, q2 * n2 - s2 * s2 AS var FROM j
      WHERE pts2 > 7 AND n2 > 0),
anomalies AS (
  SELECT transaction_id, "timestamp", corridor_id, usd AS amount_usd,
         CAST(s2 AS DOUBLE) / n2 / 100 AS mean_amount, CAST(dev AS DOUBLE) / sqrt(CAST(var AS DOUBLE)) AS z_score
  FROM k WHERE var > 0 AND dev * dev > 9 * var)"""

QUERIES.update({
    "fraud_detection_job": f"WITH {_DETECTION} SELECT * FROM det",
    "corridor_daily_job": QUERIES["corridor_daily"],
    "channel_daily_job": QUERIES["channel_daily"],
    "hourly_pattern": f"""WITH {_PATTERN} SELECT sender_id, hour_counts, session_start, last_seen FROM pattern""",
    "peak_hours": f"""WITH {_PATTERN} SELECT sender_id, peak_hours FROM pattern""",
    "hourly_pattern_job": f"""WITH {_PATTERN}
SELECT sender_id, hour_counts, session_start, last_seen, peak_hours FROM pattern""",
    "corridor_anomalies": f"WITH {_ANOMALIES} SELECT * FROM anomalies",
    "corridor_anomaly_job": f"""WITH {_ANOMALIES}
SELECT *, "timestamp" + INTERVAL 3600 SECOND AS expires_at FROM anomalies""",
    "active_anomalies": f"""WITH {_ANOMALIES}
SELECT *, "timestamp" + INTERVAL 3600 SECOND AS expires_at FROM anomalies WHERE {_span(3600)}""",
    "sender_risk": f"""WITH {_DETECTION}
SELECT sender_id, CAST(round(sum(fraud_score) / count(*), 4) AS DECIMAL(5,4)) AS avg_fraud_score,
  CASE WHEN round(sum(fraud_score) / count(*), 4) >= 0.7 THEN 'high'
       WHEN round(sum(fraud_score) / count(*), 4) >= 0.4 THEN 'medium' ELSE 'low' END AS risk_level,
  count(*) FILTER (WHERE fraud_score >= 0.5) AS flagged_count, count(*) AS scored_count,
  max("timestamp") AS last_scored_at
FROM det GROUP BY sender_id""",
})

QUERIES.update({
    "apply_fraud_results": f"""WITH {_DETECTION}
SELECT t.* REPLACE (d.fraud_score AS fraud_score, d.is_flagged AS is_flagged,
                    d.verification_required AS verification_required, d.risk_level AS risk_level)
FROM t JOIN det d USING (transaction_id, "timestamp")""",

    "late_row_repair": f"""WITH {_T},
s AS (SELECT *, {_USD} AS usd FROM t
      WHERE {_SETTLED} AND origin_country IS NOT NULL AND dest_region IS NOT NULL),
late AS (SELECT DISTINCT origin_country || '_' || dest_region AS corridor_id,
                date_trunc('day', "timestamp") AS window_start
         FROM s WHERE epoch_us(created_at) - epoch_us("timestamp") > 600000000)
SELECT origin_country || '_' || dest_region AS corridor_id, date_trunc('day', "timestamp") AS window_start,
  date_trunc('day', "timestamp") + INTERVAL 1 DAY AS window_end, 'daily' AS window_type, origin_country,
  (list(origin_city ORDER BY "timestamp", transaction_id))[1] AS origin_city,
  (list(dest_country ORDER BY "timestamp", transaction_id))[1] AS destination_country,
  dest_region AS destination_region, count(*) AS transaction_count,
  CAST(sum(usd) AS DECIMAL(25,2)) AS total_volume_usd,
  {_mean_cents("sum(usd)", "count(*)")} AS average_transaction_usd
FROM s WHERE (origin_country || '_' || dest_region, date_trunc('day', "timestamp")) IN
  (SELECT (corridor_id, window_start) FROM late)
GROUP BY origin_country, dest_region, date_trunc('day', "timestamp")""",
})
