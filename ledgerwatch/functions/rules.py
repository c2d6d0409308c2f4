"""Quality rules, derived columns and the transaction risk tier.

The three quality rules are applied in order and a line is charged to its
first failure. Schema checks then refuse lines the transactions table cannot
hold. Every builder is a plain Column so rules compose into one projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.config import (
    DEFAULT_TIERS,
    MAX_ACCOUNT_CHARS,
    OUTFLOW_TYPES,
    VALID_TYPES,
    TierRules,
)
from ledgerwatch.functions.parsing import MONEY

# Rule names, in the order the rules apply.
REJECT_AMOUNT = "amount"
REJECT_TYPE = "type"
REJECT_ACCOUNT = "account"

# Schema refusal names, in the order they are reported.
STEP_MISSING = "step_missing"
LABEL_MISSING = "label_missing"
NAME_ORIG_LENGTH = "name_orig_length"
NAME_DEST_LENGTH = "name_dest_length"
MONEY_OVERFLOW = "money_overflow"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def positive_amount(amount: Column | str = "amount") -> Column:
    """Rule 1: the amount is present and above zero. Never NULL."""
    return F.coalesce(_col(amount) > 0, F.lit(False))


def valid_type(type_: Column | str = "type", types: tuple[str, ...] = VALID_TYPES) -> Column:
    """Rule 2: the type is exactly one of the known types. Never NULL."""
    return F.coalesce(_col(type_).isin(*types), F.lit(False))


def accounts_present(name_orig: Column | str = "nameOrig",
                     name_dest: Column | str = "nameDest") -> Column:
    """Rule 3: both account names are present (already NULL when missing)."""
    return _col(name_orig).isNotNull() & _col(name_dest).isNotNull()


def reject_reason(amount: Column | str, type_: Column | str,
                  name_orig: Column | str, name_dest: Column | str) -> Column:
    """The first failed rule, or NULL for a valid line."""
    return (F.when(~positive_amount(amount), F.lit(REJECT_AMOUNT))
            .when(~valid_type(type_), F.lit(REJECT_TYPE))
            .when(~accounts_present(name_orig, name_dest), F.lit(REJECT_ACCOUNT)))


def schema_violations(step: Column, is_fraud: Column, is_flagged: Column,
                      name_orig: Column, name_dest: Column, overflow: Column) -> Column:
    """Array of the table constraints a valid line breaks; empty when none."""
    checks = [
        F.when(step.isNull(), F.lit(STEP_MISSING)),
        F.when(is_fraud.isNull() | is_flagged.isNull(), F.lit(LABEL_MISSING)),
        F.when(F.char_length(name_orig) > MAX_ACCOUNT_CHARS, F.lit(NAME_ORIG_LENGTH)),
        F.when(F.char_length(name_dest) > MAX_ACCOUNT_CHARS, F.lit(NAME_DEST_LENGTH)),
        F.when(overflow, F.lit(MONEY_OVERFLOW)),
    ]
    return F.filter(F.array(*checks), lambda v: v.isNotNull())


def balance_delta(before: Column | str = "balance_orig_before",
                  after: Column | str = "balance_orig_after") -> Column:
    """Origin balance before minus after; positive means money left the account."""
    return (_col(before) - _col(after)).try_cast(MONEY)


def as_flag(c: Column | str) -> Column:
    """Numeric label to boolean: non-zero is true, NULL stays NULL."""
    return _col(c) != 0


def is_drained(before: Column | str = "balance_orig_before",
               after: Column | str = "balance_orig_after") -> Column:
    """Balance goes from above zero to exactly zero, with SQL three-valued logic."""
    return (_col(before) > 0) & (_col(after) == 0)


def risk_tier(type_: Column | str = "type", amount: Column | str = "amount",
              before: Column | str = "balance_orig_before",
              after: Column | str = "balance_orig_after",
              rules: TierRules = DEFAULT_TIERS) -> Column:
    """HIGH, MEDIUM or LOW; the first matching rule wins and thresholds are strict.

    A missing balance means the drain rule does not apply. Never NULL.
    """
    outflow = F.coalesce(_col(type_).isin(*OUTFLOW_TYPES), F.lit(False))
    amount = _col(amount)
    drained = F.coalesce(is_drained(before, after), F.lit(False))
    return (F.when(outflow & (amount > F.lit(rules.high_amount)), F.lit("HIGH"))
            .when(outflow & drained, F.lit("HIGH"))
            .when(outflow & (amount > F.lit(rules.medium_outflow_amount)), F.lit("MEDIUM"))
            .when(amount > F.lit(rules.medium_any_amount), F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))
