"""Business constants and tunable thresholds.

Thresholds live in frozen dataclasses so a caller can pass a variant
(for example to back-test a stricter tier rule) without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

# The five transaction types an extract line may carry; matching is exact
# (case- and white-space-sensitive).
VALID_TYPES: tuple[str, ...] = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")

# Text tokens that mean "no value" in an extract field, besides SQL NULL.
MISSING_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# Types that can move money out to another customer and so carry tier risk.
OUTFLOW_TYPES: tuple[str, ...] = ("TRANSFER", "CASH_OUT")

# Column limits of the transactions table.
MAX_TYPE_CHARS = 20
MAX_ACCOUNT_CHARS = 50
MAX_MONEY_INTEGER_DIGITS = 16

# Extract field name -> transactions column name.
RENAMES: dict[str, str] = {
    "nameOrig": "name_orig",
    "oldbalanceOrg": "balance_orig_before",
    "newbalanceOrig": "balance_orig_after",
    "nameDest": "name_dest",
    "oldbalanceDest": "balance_dest_before",
    "newbalanceDest": "balance_dest_after",
    "isFraud": "is_fraud",
    "isFlaggedFraud": "is_flagged_fraud",
}

MONEY_FIELDS: tuple[str, ...] = (
    "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest",
)
INTEGER_FIELDS: tuple[str, ...] = ("step", "isFraud", "isFlaggedFraud")
TEXT_FIELDS: tuple[str, ...] = ("type", "nameOrig", "nameDest")
CSV_FIELDS: tuple[str, ...] = (
    "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
    "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud",
)

STEPS_PER_DAY = 24


@dataclass(frozen=True)
class TierRules:
    """Per-transaction risk tier thresholds, in currency units, all strict."""

    high_amount: Decimal = Decimal("200000")
    medium_outflow_amount: Decimal = Decimal("50000")
    medium_any_amount: Decimal = Decimal("100000")


@dataclass(frozen=True)
class ScoreRules:
    """Points and cut-offs of the per-account risk score."""

    fraud_points: int = 50
    drain_points: int = 30
    high_mean_amount: Decimal = Decimal("200000")
    high_mean_points: int = 15
    medium_mean_amount: Decimal = Decimal("50000")
    medium_mean_points: int = 5
    few_txns: int = 3
    few_txns_points: int = 10
    cap: int = 100
    high_level_from: int = 70
    medium_level_from: int = 40


DEFAULT_TIERS = TierRules()
DEFAULT_SCORE = ScoreRules()

# The hour that step 0 begins.
STEP_ZERO = "2026-03-01 00:00:00"
