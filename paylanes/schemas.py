"""Explicit Spark schemas for every stored table and for the nested transfer event.

Nothing in the library infers a schema: tables are read with these types, and the JSON
transfer topic is decoded with ``TRANSFER_EVENT``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
FEE = T.DecimalType(10, 2)
RATE = T.DecimalType(10, 4)
SCORE = T.DecimalType(5, 4)
WIDE_MONEY = T.DecimalType(25, 2)
STR = T.StringType()
TS = T.TimestampType()


def _fields(spec: str) -> list[T.StructField]:
    """Parse ``name type, name type`` pairs into nullable fields (types from ``_TYPES``)."""
    out = []
    for part in spec.split(","):
        name, typ = part.split()
        out.append(T.StructField(name, _TYPES[typ], True))
    return out


_TYPES = {
    "string": STR,
    "timestamp": TS,
    "int": T.IntegerType(),
    "long": T.LongType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "money": MONEY,
    "fee": FEE,
    "rate": RATE,
    "score": SCORE,
    "strings": T.ArrayType(STR),
}

# The 52 columns of a flat transfer, in stored order (the stored table adds created_at).
TRANSFER_COLUMNS_SPEC = (
    "transaction_id string, timestamp timestamp, event_type string, status string, "
    "processing_time_ms int, completion_timestamp timestamp, failure_reason string, "
    "fraud_score score, fraud_flags strings, risk_level string, is_flagged boolean, "
    "verification_required boolean, session_id string, correlation_id string, source_system string, "
    "sender_id string, sender_name string, sender_phone string, sender_email string, "
    "sender_kyc_level string, sender_customer_since date, recipient_id string, recipient_name string, "
    "recipient_phone string, recipient_relationship string, recipient_account_number string, "
    "recipient_account_type string, send_amount money, receive_amount money, total_deducted money, "
    "send_currency string, receive_currency string, exchange_rate rate, fees fee, "
    "origin_country string, origin_city string, origin_region string, dest_country string, "
    "dest_province string, dest_city string, dest_barangay string, dest_region string, "
    "channel_id string, channel_name string, channel_type string, agent_id string, agent_name string, "
    "branch_code string, device_type string, device_id string, ip_address string, user_agent string"
)

FLAT_TRANSFER = T.StructType(_fields(TRANSFER_COLUMNS_SPEC))
TRANSFERS = T.StructType(FLAT_TRANSFER.fields + [T.StructField("created_at", TS, True)])
TRANSFER_COLUMNS = [f.name for f in TRANSFERS.fields]

TRANSFER_MESSAGES = T.StructType(_fields(
    "topic string, kafka_partition int, kafka_offset long, broker_time timestamp, "
    "message_key string, value string"))

# The topic as kept for a longer time; its partitions and offsets are both long.
TOPIC_HISTORY = T.StructType(_fields(
    "topic string, kafka_partition long, kafka_offset long, broker_time timestamp, "
    "message_key string, value string"))

SENDER_IDENTIFIERS = T.StructType(_fields(
    "registration_id long, sender_id string, kind string, value string, registered_at timestamp"))

ALERT_CONTEXT = T.StructType([
    T.StructField("average_transaction", MONEY, True),
    T.StructField("frequency_days", T.IntegerType(), True),
    T.StructField("risk_score", SCORE, True),
    T.StructField("txn_count_24h", T.IntegerType(), True),
])

ALERT_LOG = T.StructType(
    _fields("alert_id string, timestamp timestamp, transaction_id string, alert_type string, "
            "severity string, rule_triggered string, threshold money, actual_value money, "
            "description string, sender_id string, fraud_score score, recommended_action string, "
            "auto_action_taken string")
    + [T.StructField("context", ALERT_CONTEXT, True)]
    + _fields("status string, assigned_to string, resolution_notes string, created_at timestamp"))

FX_QUOTES = T.StructType(_fields(
    "rate_id string, timestamp timestamp, from_currency string, to_currency string, "
    "mid_market_rate rate, buy_rate rate, sell_rate rate, provider string, source string, "
    "created_at timestamp"))

PAY_CHANNELS = T.StructType(_fields(
    "channel_id string, channel_name string, channel_type string, active boolean"))
PAY_AGENTS = T.StructType(_fields("agent_id string, agent_name string, home_country string"))
DEST_PLACES = T.StructType(_fields(
    "city_code string, city string, province string, region string, country string"))

TABLES = {
    "transfers": TRANSFERS,
    "transfer_messages": TRANSFER_MESSAGES,
    "topic_history": TOPIC_HISTORY,
    "sender_identifiers": SENDER_IDENTIFIERS,
    "alert_log": ALERT_LOG,
    "fx_quotes": FX_QUOTES,
    "pay_channels": PAY_CHANNELS,
    "pay_agents": PAY_AGENTS,
    "dest_places": DEST_PLACES,
}

# Nested transfer event: (object name, [(field on the wire, flat column)]).
# Fields not listed here sit at the top level of the event under their flat name.
EVENT_OBJECTS = [
    ("sender", [("sender_id", "sender_id"), ("sender_name", "sender_name"),
                ("sender_phone", "sender_phone"), ("sender_email", "sender_email"),
                ("kyc_level", "sender_kyc_level"), ("customer_since", "sender_customer_since")]),
    ("recipient", [("recipient_id", "recipient_id"), ("recipient_name", "recipient_name"),
                   ("recipient_phone", "recipient_phone"),
                   ("relationship", "recipient_relationship"),
                   ("account_number", "recipient_account_number"),
                   ("account_type", "recipient_account_type")]),
    ("amount", [("send_amount", "send_amount"), ("receive_amount", "receive_amount"),
                ("total_deducted", "total_deducted"), ("send_currency", "send_currency"),
                ("receive_currency", "receive_currency"), ("exchange_rate", "exchange_rate"),
                ("fees", "fees")]),
    ("origin", [("country", "origin_country"), ("city", "origin_city"),
                ("region", "origin_region")]),
    ("destination", [("country", "dest_country"), ("province", "dest_province"),
                     ("city", "dest_city"), ("barangay", "dest_barangay"),
                     ("region", "dest_region")]),
    ("channel", [("channel_id", "channel_id"), ("channel_name", "channel_name"),
                 ("channel_type", "channel_type"), ("agent_id", "agent_id"),
                 ("agent_name", "agent_name"), ("branch_code", "branch_code")]),
    ("device_info", [("device_type", "device_type"), ("device_id", "device_id"),
                     ("ip_address", "ip_address"), ("user_agent", "user_agent")]),
]
NESTED_COLUMNS = {flat for _, fields in EVENT_OBJECTS for _, flat in fields}
TOP_LEVEL_COLUMNS = [c for c in FLAT_TRANSFER.fieldNames() if c not in NESTED_COLUMNS]


def is_strict(flat: str) -> bool:
    """Whether a message must give this column's value in the column's own JSON type."""
    return isinstance(FLAT_TRANSFER[flat].dataType, (T.StringType, T.BooleanType)) \
        and flat != "recipient_account_number"


def _raw_event_schema() -> T.StructType:
    """Wire schema used to decode the topic: every scalar leaf is read as raw JSON text.

    Reading leaves as strings lets the decoder accept numbers given as strings, account
    numbers given as JSON numbers, and either time-zone suffix, and then convert each value
    exactly with ``try_`` casts instead of losing it to a type mismatch.
    Text and booleans are read as variants, which still tell a number from its digits as text.
    """
    def leaf(wire: str, flat: str) -> T.StructField:
        if flat == "fraud_flags":
            return T.StructField(wire, T.ArrayType(STR))
        return T.StructField(wire, T.VariantType() if is_strict(flat) else STR)

    top = [leaf(c, c) for c in TOP_LEVEL_COLUMNS]
    objs = [T.StructField(name, T.StructType([leaf(wire, flat) for wire, flat in fields]))
            for name, fields in EVENT_OBJECTS]
    return T.StructType(top + objs)


RAW_EVENT = _raw_event_schema()
