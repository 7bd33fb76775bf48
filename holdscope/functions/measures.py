"""Ratio, change and repair rules for concentration measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_of(part, whole) -> Column:
    """``part / whole * 100`` in doubles, divided first; null when ``whole`` is 0 or null."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * F.lit(100.0)


def percent_or_zero(part, whole) -> Column:
    """As ``percent_of``, but an undefined ratio (missing, null or zero total) is 0."""
    return F.coalesce(percent_of(part, whole), F.lit(0.0))


def point_change(curr, prev) -> Column:
    """Percentage-point change; null when either side is null."""
    return _col(curr) - _col(prev)


def cap_percent(c, upper: float = 100.0) -> Column:
    """Cap at ``upper``; no lower cap, and null stays null (``least`` would turn null into 100)."""
    v = _col(c)
    return F.when(v > upper, F.lit(upper)).otherwise(v)


def raise_to(c, floor_col) -> Column:
    """Raise ``c`` to ``floor_col`` where it is lower; nulls on either side leave ``c`` as is."""
    v, f = _col(c), _col(floor_col)
    return F.when(f.isNotNull() & v.isNotNull() & (v < f), f).otherwise(v)


def mid_tier(pct_400, pct_1000) -> Column:
    """Share held by the 400-1,000 lot group: over-400 minus over-1,000."""
    return _col(pct_400) - _col(pct_1000)


def floor_div(a, b) -> Column:
    """Exact floor of ``a / b`` for whole numbers; null when ``b`` is 0 or null.

    Works in decimal so products such as ``shares * 10000`` keep every digit.
    """
    x, y = _col(a).cast("decimal(38,0)"), _col(b).cast("decimal(38,0)")
    x = F.when(y < 0, -x).otherwise(x)
    y = F.abs(y)
    return F.when(y != 0, ((x - F.pmod(x, y)) / y).cast("bigint"))
