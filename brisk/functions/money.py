"""Parsing of money text such as ``$48951.58``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain, unsigned decimal number: digits, optionally a point and digits.
PLAIN_NUMBER = r"^[0-9]+(\.[0-9]+)?\z"
# A strict money amount: '$', digits, and at most two decimals.
STRICT_DOLLARS = r"^\$[0-9]+(\.[0-9]{1,2})?\z"

MONEY = "decimal(18,2)"
# Amounts before any rounding.
EXACT = "decimal(28,10)"


def amount_after_prefix(col: Column | str) -> Column:
    """The text after the first character as an exact decimal, else NULL.

    ``'$1,234.56'``, ``'N/A'``, ``'-$5.00'`` and ``''`` are not plain numbers and
    give NULL. Up to ten decimals are kept.
    """
    c = F.col(col) if isinstance(col, str) else col
    rest = F.substring(c, 2, 1 << 30)
    return F.when(rest.rlike(PLAIN_NUMBER), rest.try_cast(EXACT))


def strict_dollars(col: Column | str) -> Column:
    """``$`` followed by a plain number with at most two decimals, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(STRICT_DOLLARS), F.substring(c, 2, 1 << 30).try_cast(MONEY))


def rounded_mean_cents(total: Column, count: Column) -> Column:
    """Exact mean of non-negative amounts, rounded half up to cents, as money.

    ``total`` is the exact decimal sum and ``count`` the number of summed
    values. With both in units of 10**-10, the division is one of whole
    numbers, so nothing is rounded before: (2 * total + count) div (2 * count).
    """
    units = (total.cast("decimal(38,10)") * F.lit(10**10).cast("decimal(11,0)")).cast("decimal(38,0)")
    per_cent = count.cast("decimal(19,0)") * F.lit(10**8).cast("decimal(9,0)")
    mean_cents = F.when(count > 0, F.call_function("div", units * 2 + per_cent, per_cent * 2))
    return (mean_cents.cast("decimal(20,0)") / F.lit(100)).cast(MONEY)
