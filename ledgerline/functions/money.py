"""Exact money arithmetic.

Money columns are decimals with two places. Sums of decimals are exact in
Spark, but a decimal quotient is cut to a fixed number of places before a
later ``round`` sees it, which can round a value such as 0.004999 up to 0.01.
The helpers here divide in whole units of the last place and round half away
from zero on integers, so the rounded result is exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import col_of


#: A cent is counted in so many parts, a multiple of every usual quantity.
CENT_PARTS = math.lcm(*range(1, 31), 1000)


def _unscaled(c: Column, scale: int) -> Column:
    """The decimal's value times 10**scale as a 38-digit integer decimal."""
    return (c * F.lit(10 ** scale)).cast("decimal(38,0)")


def _half_up_quotient(num: Column, den: Column) -> Column:
    """round(num / den) half away from zero, for integral num and den (den may
    be negative); NULL when den is 0 or either side is NULL."""
    q = F.call_function("div", F.abs(num) * 2 + F.abs(den), F.abs(den) * 2)
    sign = F.signum(num) * F.signum(den)
    return F.when(den != 0, F.when(sign < 0, -q).otherwise(q))


def round_div(total: Column | str, n: Column | str, scale: int = 2, places: int = 2,
              out: str = "decimal(14,2)") -> Column:
    """total / n rounded half away from zero to ``places`` decimals, exactly.

    ``total`` is a decimal with ``scale`` places (for example a sum of money);
    ``n`` an integral count. NULL when n is 0 or NULL, or total is NULL.
    """
    total, n = col_of(total), col_of(n)
    if places > scale:
        raise ValueError("places must not exceed the scale of the total")
    unscaled = _unscaled(total, scale)
    den = n.cast("decimal(38,0)") * F.lit(10 ** (scale - places))
    q = _half_up_quotient(unscaled, den)
    return (q.cast("decimal(38,0)") / F.lit(10 ** places)).cast(out)


def round_ratio(num: Column | str, den: Column | str, num_scale: int = 2, den_scale: int = 2,
                factor: int = 1, places: int = 2, out: str = "decimal(14,2)") -> Column:
    """num / den * factor rounded half away from zero to ``places``, exactly.

    num and den are decimals (or integers, scale 0) with the given scales and
    factor is an integer such as 100 for percentages. NULL when den is 0.
    """
    num, den = col_of(num), col_of(den)
    n = _unscaled(num, num_scale) * F.lit(10 ** (den_scale + places) * factor)
    d = _unscaled(den, den_scale) * F.lit(10 ** num_scale)
    q = _half_up_quotient(n.cast("decimal(38,0)"), d.cast("decimal(38,0)"))
    return (q.cast("decimal(38,0)") / F.lit(10 ** places)).cast(out)


def round_money(c: Column | str, places: int = 2, out: str = "decimal(14,2)") -> Column:
    """Round an exact decimal half away from zero (Spark's decimal ``round``)."""
    return F.round(col_of(c), places).cast(out)


def mean_ratio(total: Column | str, n: Column | str, out: str = "decimal(14,2)") -> Column:
    """Aggregate: the mean of total / n over rows with n <> 0, rounded half away
    from zero to cents. Quotients are summed in whole parts of a cent, which is
    exact for every n that divides ``CENT_PARTS``; others are off by at most
    half a part."""
    total, n = col_of(total), col_of(n)
    parts = F.when(n != 0, (_unscaled(total, 2) * F.lit(CENT_PARTS) / n).cast("decimal(38,0)"))
    rows = F.count(parts).cast("decimal(18,0)") * F.lit(CENT_PARTS)
    cents = _half_up_quotient(F.sum(parts), rows.cast("decimal(38,0)"))
    return (cents.cast("decimal(38,0)") / F.lit(100)).cast(out)
