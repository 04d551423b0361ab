"""Numeric helpers: the two rounding rules and small derived measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int = 2) -> Column:
    """Round a double half to even on its scaled value: ``rint(x*10^d)/10^d``.

    This is the rounding of NumPy and pandas, which the study reports use.
    """
    scale = 10.0 ** digits
    return F.rint(_col(c) * scale) / scale


def round_half_up(c, digits: int = 2) -> Column:
    """Round half away from zero (the SQL ``ROUND``), as a double."""
    return F.round(_col(c), digits).cast("double")


def avg_half_up(c, digits: int = 2, scale: int = 6) -> Column:
    """Aggregate: the exact mean of ``c`` rounded half away from zero.

    Values are summed as exact integers of ``10^-scale`` units and the
    rounding is an integer division, so no intermediate rounding can move a
    mean across a half-way point, whatever the group size.  Null values are
    skipped; an empty group gives null.
    """
    units = (_col(c).cast(f"decimal(30,{scale})") * F.lit(10 ** scale)).cast("decimal(30,0)")
    total = F.sum(units)
    n = F.count(units).cast("decimal(20,0)")
    step = n * F.lit(10 ** (scale - digits)).cast("decimal(20,0)")
    num = F.abs(total) * 2 + step
    den = step * 2
    whole = (num - num % den) / den
    return F.when(n > 0, (F.signum(total) * whole.cast("double")) / (10.0 ** digits))


def cost_per_cuisine(cost, cuisine_count) -> Column:
    return _col(cost) / (_col(cuisine_count) + 1)


def line_revenue(units, price) -> Column:
    return _col(units) * _col(price)


def scale_values(c, factor: float = 1.05, digits: int = 2) -> Column:
    """Multiply by ``factor`` and round half to even to ``digits`` places."""
    return round_half_even(_col(c) * factor, digits)
