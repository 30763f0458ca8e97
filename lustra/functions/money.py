"""Money arithmetic that gives the same figure under any partitioning.

Prices are kept to four decimal places and line discounts to six, so a line's revenue is an exact
decimal with ten places. Sums are taken in decimal, which makes totals independent of the order
in which partial sums are combined, and turned into DOUBLE only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(14,4)"
RATE_TYPE = "decimal(7,6)"
EXACT_TYPE = "decimal(28,10)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(price="unit_price", quantity="quantity", discount="discount_pct") -> Column:
    """Exact revenue of an order line: price x quantity x (1 - discount); NULL if a factor is NULL."""
    return (
        _col(price).cast(PRICE_TYPE)
        * _col(quantity).cast("decimal(10,0)")
        * (F.lit(1).cast("decimal(1,0)") - _col(discount).cast(RATE_TYPE))
    )


def total(c) -> Column:
    """Exact sum of a decimal column as DOUBLE; NULL when no value is present."""
    return F.sum(_col(c)).cast("double")


def exact_mean(c, kind: str = EXACT_TYPE) -> Column:
    """Mean of the non-NULL values, summed exactly and divided once in double."""
    return F.try_divide(F.sum(_col(c).cast(kind)).cast("double"), F.count(_col(c)).cast("double"))


def round_half_away(c, places: int) -> Column:
    """Round a DOUBLE half away from zero to ``places`` decimals."""
    scale = float(10 ** places)
    x = _col(c)
    return F.signum(x) * F.floor(F.abs(x) * scale + 0.5) / scale
