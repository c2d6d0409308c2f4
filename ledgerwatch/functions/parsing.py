"""Typing of extract text fields.

Extract fields arrive as text. A field is missing when it is NULL or one of
the missing-value tokens. Money is a plain decimal rounded half away from zero
to cents; integers are plain digit strings. Anything else is unparsable and
treated as missing. Everything here is a built-in expression, so parsing runs
vectorised in whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

from ledgerwatch.config import MAX_MONEY_INTEGER_DIGITS, MISSING_TOKENS

MONEY = DecimalType(18, 2)
WIDE_MONEY = DecimalType(38, 2)

# Plain decimal text, optional sign, surrounding blanks allowed: 12, 12., 12.5, .5
_DECIMAL_TEXT = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *\z"
# Plain integer text.
_INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"

_MONEY_LIMIT = Decimal(10) ** MAX_MONEY_INTEGER_DIGITS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the field is NULL or a missing-value token; never NULL."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def text(c: Column | str) -> Column:
    """The field's text exactly as delivered, or NULL when missing."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def wide_cast(c: Column | str) -> Column:
    """Decimal text as wide money; a number too long even for that keeps its sign and is over the limit."""
    c = F.trim(_col(c))
    beyond = F.lit(_MONEY_LIMIT * 10).cast(WIDE_MONEY)
    return F.coalesce(c.try_cast(WIDE_MONEY), F.when(c.startswith("-"), -beyond).otherwise(beyond).cast(WIDE_MONEY))


def wide_money(c: Column | str) -> Column:
    """Money rounded half away from zero to cents, without the table's size limit.

    Used by the quality rules, so an oversized amount is still seen as present
    and positive, and is then refused by the overflow check rather than
    silently dropped.
    """
    c = _col(c)
    return F.when(~is_missing(c) & c.rlike(_DECIMAL_TEXT), wide_cast(c))


def money(c: Column | str) -> Column:
    """Money as decimal(18,2); NULL when missing, unparsable or too large."""
    w = wide_money(c)
    return F.when(F.abs(w) < F.lit(_MONEY_LIMIT), w.cast(MONEY))


def money_text(c: Column | str) -> Column:
    """True when the field is present and written as a plain decimal number."""
    c = _col(c)
    return ~is_missing(c) & c.rlike(_DECIMAL_TEXT)


def money_of(text_ok: Column, wide: Column) -> Column:
    """Money as decimal(18,2) from `money_text` and the field cast to wide money."""
    return F.when(text_ok & (F.abs(wide) < F.lit(_MONEY_LIMIT)), wide.cast(MONEY))


def overflow_of(text_ok: Column, wide: Column) -> Column:
    """Overflow test from `money_text` and the field cast to wide money."""
    return text_ok & (wide.isNull() | (F.abs(wide) >= F.lit(_MONEY_LIMIT)))


def integer(c: Column | str) -> Column:
    """A 32-bit integer from plain digit text; NULL when missing or unparsable."""
    c = _col(c)
    return F.when(~is_missing(c) & c.rlike(_INTEGER_TEXT), F.trim(c).try_cast(IntegerType()))


def integer_long(c: Column | str) -> Column:
    """A 64-bit integer from plain digit text; NULL when missing or unparsable."""
    c = _col(c)
    return F.when(~is_missing(c) & c.rlike(_INTEGER_TEXT), F.trim(c).try_cast(LongType()))
