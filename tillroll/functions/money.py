"""Exact decimal money arithmetic.

All money stays in ``DecimalType``; rounding is half away from zero, which
is what ``round`` does on decimals.  Divisions that must round to a fixed
scale are done on scaled integers, so that no intermediate rounding can move
a result across a half-way point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BIG = T.DecimalType(38, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, scale: int, precision: int = 38) -> Column:
    """Round a decimal half away from zero and type it ``decimal(precision, scale)``."""
    return F.round(_col(c), scale).cast(T.DecimalType(precision, scale))


def to_money2(c: Column | str) -> Column:
    """Round to pence, typed ``decimal(38,2)``."""
    return round_half_up(c, 2)


def div_round(
    num: Column | str,
    den: Column | str,
    scale: int = 2,
    num_scale: int = 2,
    den_scale: int = 0,
    factor: int = 1,
) -> Column:
    """``num * factor / den`` rounded half away from zero to ``scale`` places.

    ``num`` holds at most ``num_scale`` decimal places and ``den`` at most
    ``den_scale``.  Both are turned into integers and the quotient is found
    by exact integer floor division, so the result is exact.  A zero or null
    denominator gives null.  The result is ``decimal(38, scale)``.
    """
    n = (_col(num) * F.lit(10**num_scale)).cast(_BIG)
    d = (_col(den) * F.lit(10**den_scale)).cast(_BIG)
    # units of 10^-scale: n * factor * 10^(den_scale + scale) / (d * 10^num_scale)
    top = F.abs(n) * F.lit(factor * 10 ** (den_scale + scale)).cast(_BIG)
    bottom = F.abs(d) * F.lit(10**num_scale).cast(_BIG)
    t2 = (top * 2 + bottom).cast(_BIG)
    b2 = (bottom * 2).cast(_BIG)
    q = ((t2 - F.pmod(t2, b2)) / b2).cast(_BIG)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = (signed / F.lit(10**scale)).cast(T.DecimalType(38, scale))
    return F.when(d == 0, F.lit(None).cast(T.DecimalType(38, scale))).otherwise(value)
