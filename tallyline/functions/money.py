"""Money as text in, exact cents inside, doubles out.

Statement amounts arrive as text such as ``'1,200.50'``, ``''`` or ``'N/A'``.
Single amounts are published as the numbers they are. For sums and averages
they are parsed into ``decimal(18,2)`` and carried as ``bigint`` cents, so totals are exact to the cent whatever the
order Spark adds them in. Averages are rounded half away from zero with
integer arithmetic, which avoids the double-rounding of ``round(avg(x), 2)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
EXACT = DecimalType(27, 8)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_money(c: Column | str) -> Column:
    """Money text to ``decimal(18,2)``: trimmed, commas removed; blank or non-numeric is NULL."""
    return F.replace(F.trim(_col(c)), F.lit(","), F.lit("")).try_cast(MONEY)


def money_double(c: Column | str) -> Column:
    """Money text to the double it states, unrounded; blank or non-numeric is NULL."""
    text = F.replace(F.trim(_col(c)), F.lit(","), F.lit(""))
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))


def money_exact(c: Column | str) -> Column:
    """Money text to the decimal it states, with up to 8 places; what ``money_double`` cannot read is NULL."""
    return F.when(money_double(c).isNotNull(), F.replace(F.trim(_col(c)), F.lit(","), F.lit("")).try_cast(EXACT))


def money_cents(c: Column | str) -> Column:
    """Money text to signed ``bigint`` cents, NULL when unreadable."""
    return (parse_money(c) * F.lit(100)).cast("long")


def cents_to_double(c: Column | str) -> Column:
    """Cents to the nearest double of the exact decimal amount."""
    return (_col(c) / F.lit(100)).cast("double")


def half_away_div(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` rounded half away from zero to an integer.

    Both arguments are integral and ``denominator`` is positive; the result is
    NULL when either is NULL or the denominator is not positive. Works on exact
    integers only: ``sign(n) * ((2|n| + d) div 2d)``.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    a = F.lit(2) * F.abs(n) + d
    b = F.lit(2) * d
    quotient = ((a - a % b) / b).cast("long")
    return F.when(d > 0, F.signum(n).cast("long") * quotient)


def avg_cents(sum_cents: Column | str, count: Column | str) -> Column:
    """Mean in cents, rounded half away from zero; NULL when the count is 0."""
    return half_away_div(sum_cents, count)
