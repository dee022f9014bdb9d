"""Numeric bucketing and number-to-text rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def upper_bound_bucket(col: Column | str, width: int) -> Column:
    """Label of the ``width``-wide bucket holding the value: its exclusive upper
    bound, ``(floor(x / width) + 1) * width``. 0..9999.99 -> 10000 for 10000."""
    return ((F.floor(_c(col) / F.lit(width)) + 1) * F.lit(width)).cast("bigint")


def nearest_multiple(col: Column | str, scale: int = -1) -> Column:
    """Round to ``10 ** -scale`` with halves away from zero (25 -> 30, -25 -> -30)."""
    return F.round(_c(col), scale)


def plain_double_text(col: Column | str) -> Column:
    """Shortest decimal text that reads back as the same double, never in
    exponent form, with at least one digit after the point (25.0, 0.00001).

    Spark's cast already gives the shortest digits; only its exponent form
    (below 1e-3 or from 1e7) is rewritten by moving the decimal point.
    """
    s = _c(col).cast("string")
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    body = F.regexp_replace(s, "^-", "")
    parts = F.split(body, "E")
    mantissa = F.try_element_at(parts, F.lit(1))
    exponent = F.try_element_at(parts, F.lit(2)).try_cast("int")
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    point = exponent + 1  # digits before the decimal point
    n = F.length(digits)
    shifted = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .otherwise(
            F.concat(digits.substr(F.lit(1), point), F.lit("."), digits.substr(point + 1, n - point))
        )
    )
    return F.when(~body.contains("E"), s).otherwise(F.concat(sign, shifted))
