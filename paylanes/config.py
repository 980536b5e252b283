"""Business constants and tunable parameters of the remittance engine.

Every value a job depends on lives here so a deployment can override it in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

# Conversion of a send amount to US dollars: currency code -> USD per unit.
# Any code not listed (including lower-case codes and null) takes DEFAULT_USD_RATE.
USD_RATES = {
    "USD": Decimal("1"),
    "AED": Decimal("0.27"),
    "SAR": Decimal("0.27"),
    "PHP": Decimal("0.018"),
    "SGD": Decimal("0.74"),
}
DEFAULT_USD_RATE = Decimal("0.27")

# Transfer statuses that count as finished ("settled") for the rollups.
SETTLED_STATUSES = ("completed", "failed")
COMPLETED = "completed"

# Fraud rule severities and their score weights; unknown severities weigh DEFAULT_WEIGHT.
SEVERITY_WEIGHTS = {
    "low": Decimal("0.1"),
    "medium": Decimal("0.3"),
    "high": Decimal("0.6"),
    "critical": Decimal("1.0"),
}
DEFAULT_WEIGHT = Decimal("0.1")
# Severity order, least to most severe.
SEVERITY_ORDER = ("low", "medium", "high", "critical")

# Rule order used for hit lists, alert types and descriptions.
RULE_ORDER = (
    "velocity_check_24h",
    "velocity_check_1h",
    "rapid_succession",
    "amount_anomaly",
    "large_transaction",
)

# Sender context defaults used when no profile exists yet.
DEFAULT_TYPICAL_AMOUNT = Decimal("500.00")
DEFAULT_FREQUENCY_DAYS = 14
DEFAULT_RISK_SCORE = Decimal("0.1")

# Default report clock; every report takes ``as_of`` explicitly.
DEFAULT_AS_OF = "2024-12-25 00:00:00"
DEFAULT_GROWTH_AS_OF = "2024-12-24 23:59:59"
DEFAULT_FORECAST_AS_OF = "2024-12-18 00:00:00"

# Spans accepted by the reports, in seconds.
SPANS = {"24h": 86400, "7d": 7 * 86400, "30d": 30 * 86400}

# Anomaly records and insights stay visible this long after their transfer.
RESULT_TTL_SECONDS = 3600


@dataclass(frozen=True)
class FraudRules:
    """Thresholds of the five scoring rules."""

    velocity_24h_count: int = 5
    velocity_24h_seconds: int = 86400
    velocity_1h_count: int = 3
    velocity_1h_seconds: int = 3600
    rapid_seconds: int = 300
    amount_multiplier: int = 3
    large_amount: Decimal = Decimal("50000")
    geo_window_seconds: int = 86400
    severities: dict = field(default_factory=lambda: {
        "velocity_check_24h": "medium",
        "velocity_check_1h": "high",
        "rapid_succession": "medium",
        "amount_anomaly": "high",
        "large_transaction": "medium",
        "geographic_anomaly": "medium",
    })


DEFAULT_RULES = FraudRules()
# Settings on trial, compared with the current ones on live events.
CANDIDATE_RULES = FraudRules(velocity_1h_seconds=7200, large_amount=Decimal("2000"))

# Score bands: (minimum score, recommended action, action taken), highest first.
ACTION_BANDS = (
    (Decimal("0.8"), "auto_block", "blocked"),
    (Decimal("0.5"), "manual_review", "flagged_for_review"),
    (Decimal("0.3"), "enhanced_monitoring", "monitored"),
)
NO_ACTION = ("none", "approved")
FLAG_SCORE = Decimal("0.5")
RISK_HIGH = Decimal("0.7")
RISK_MEDIUM = Decimal("0.4")

# Economic impact estimate of a receiving place.
HOUSEHOLD_SIZE = Decimal("4.5")
GDP_FACTOR = Decimal("0.0001")
DEPENDENCY_SCALE = Decimal("15000")

# Channel health bands on the completed percentage.
HEALTH_GREEN = 95
HEALTH_ORANGE = 90
CHANNEL_RATING = 4.5
