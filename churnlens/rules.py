"""Business thresholds of the lifecycle, risk and banding rules.

All operators take a ``Rules`` value, so a team can tune a threshold in one
place; the defaults are the standard rules of the churn reports.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Thresholds shared by the operators.

    expiring_days: a contract ending within this many days (0 included) is expiring.
    grace_days: a contract that ended 1 to this many days ago is lapsed, later inactive.
    urgent_days: a contract with at most this many days to expiry is high risk.
    new_customer_months: tenure (rounded) up to this many months is medium risk.
    days_per_month: length of a billing and tenure month in days.
    medium_band / high_band: churn probabilities from which a customer is
    banded medium and high.
    """

    expiring_days: int = 3
    grace_days: int = 5
    urgent_days: int = 7
    new_customer_months: float = 2.0
    days_per_month: int = 30
    medium_band: float = 0.30
    high_band: float = 0.60


DEFAULT_RULES = Rules()

# Lifecycle statuses, validity buckets and risk levels, as the columns hold them.
STATUSES = ("active", "expiring", "lapsed", "inactive")
VALIDITIES = ("current", "expiring", "not_current")
RISK_LEVELS = ("high", "medium", "low")
RISK_RANKS = {"high": 1, "medium": 2, "low": 3}

# Text of the product list for a customer without current products.
NO_CURRENT_PRODUCTS = "No tiene productos vigentes"
