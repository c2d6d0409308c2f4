"""Exact decimal ratios.

Spark's avg of a decimal keeps six places, and doubles cannot hold most
decimal fractions, so `round(avg(x), 2)` or `round(a / b * 100, 2)` may round
twice or land on the wrong side of a half. These helpers compute
round-half-away-from-zero of `factor * num / den` with integer arithmetic:
for n >= 0 and d > 0, n/d to k places is (2*n*10^k + d) div (2*d), scaled by
10^-k. The sign is taken out first, so negatives round away from zero too.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_INT38 = DecimalType(38, 0)


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (SQL `a div b`), exact on decimals."""
    return F.call_function("div", a, b)


def rounded_ratio(num: Column, den: Column, scale: int, precision: int,
                  factor: Decimal | int = 1) -> Column:
    """round_half_away(factor * num / den, scale) as decimal(precision, scale).

    `num` and `den` must hold whole numbers (counts, or money in cents).
    NULL when either is NULL or `den` is 0.
    """
    multiplier = Decimal(factor) * (Decimal(10) ** scale)
    if multiplier != multiplier.to_integral_value():
        raise ValueError("factor * 10^scale must be a whole number")
    n = num.cast(_INT38)
    d = F.nullif(den.cast(_INT38), F.lit(0).cast(_INT38))
    two_n = F.abs(n) * F.lit(int(2 * multiplier)).cast(_INT38)
    q = int_div((two_n + d).cast(_INT38), d * F.lit(2).cast(_INT38))
    signed = F.when(n < 0, -q).otherwise(q).cast(_INT38)
    unit = F.lit(Decimal(1).scaleb(-scale)) if scale > 0 else F.lit(1).cast(_INT38)
    return (signed * unit).cast(DecimalType(precision, scale))


def pct(part: Column, whole: Column, scale: int, precision: int) -> Column:
    """100 * part / whole, rounded half away from zero to `scale` places."""
    return rounded_ratio(part, whole, scale, precision, factor=100)


def exact_mean(total_money: Column, rows: Column, precision: int = 18) -> Column:
    """Mean of a money column, from its sum and count, to cents, rounded once."""
    cents = (total_money * F.lit(100)).cast(_INT38)
    return rounded_ratio(cents, rows, 2, precision, factor=Decimal("0.01"))
