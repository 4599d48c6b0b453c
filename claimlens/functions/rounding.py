"""Exact rounding of money and ratios.

Reports round money half away from zero after aggregating, and ratios are
computed from exact decimals with integer arithmetic, so a result never
depends on floating-point error or on the order rows were summed in.

For integers a and b (money in cents) and d decimals,

    round_half_up(m * a / b, d) = sign(a*b) * ((2*|a|*m*10^d + |b|) div (2*|b|)) / 10^d

which is exact: ``div`` is Spark's integral division of decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def round_money(col: Column, digits: int = 0) -> Column:
    """Round an exact decimal half away from zero, returned as a double."""
    return F.round(col, digits).cast("double")


def _integer(col: Column, scale: int) -> Column:
    """An exact number with at most ``scale`` decimals as a wide integer."""
    return (col * F.lit(10 ** scale)).cast(_WIDE)


def _int_div(a: Column, b: Column) -> Column:
    """Exact integral division (truncating) returning a long."""
    return F.call_function("div", a, b)


def _sign(a: Column, b: Column) -> Column:
    return F.when((a < 0) != (b < 0), F.lit(-1)).otherwise(F.lit(1))


def ratio_half_up(numerator: Column, denominator: Column, multiplier: int = 100,
                  digits: int = 1, scale: int = 2) -> Column:
    """``multiplier * numerator / denominator`` rounded half away from zero.

    Both inputs are exact numbers with at most ``scale`` decimals.  NULL when
    either is NULL or the denominator is 0.  Returned as a double.
    """
    a = _integer(numerator, scale)
    b = _integer(denominator, scale)
    top = F.abs(a) * F.lit(2 * multiplier * 10 ** digits) + F.abs(b)
    q = _int_div(top, F.abs(b) * F.lit(2))
    value = (q.cast("double") / F.lit(float(10 ** digits))) * _sign(a, b)
    return F.when(b != F.lit(0), value)


def ratio_half_even(numerator: Column, denominator: Column, multiplier: int = 100,
                    scale: int = 2) -> Column:
    """``multiplier * numerator / denominator`` rounded to a whole number with
    halves to even.  NULL when either is NULL or the denominator is 0."""
    a_signed = _integer(numerator, scale)
    b_signed = _integer(denominator, scale)
    a = F.abs(a_signed) * F.lit(multiplier)
    b = F.abs(b_signed)
    q = _int_div(a, b)
    twice_rest = (a - q.cast(_WIDE) * b) * F.lit(2)
    bump = (F.when(twice_rest > b, F.lit(1))
            .when((twice_rest == b) & (q % 2 == 1), F.lit(1))
            .otherwise(F.lit(0)))
    value = (q + bump).cast("double") * _sign(a_signed, b_signed)
    return F.when(b != F.lit(0), value)
