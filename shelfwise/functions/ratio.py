"""Exactly rounded ratios and exact differences of decimal sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio_sql(numerator: str, divisor: str, places: int = 2) -> str:
    """numerator / divisor, both SQL expressions over decimals, rounded half away
    from zero to `places` decimals from the exact quotient, as decimal(18, places).
    NULL when the divisor is 0 or NULL, when either side is NULL, and when the
    quotient has no place in the result type.

    A plain decimal division rounds to six places first and then rounds again, so
    1249996 / 10000000 would give 0.13.  Here the remainder splits off the whole
    part without any rounding, and an integral division rounds the rest once.  The
    operands may have up to 23 digits before the point (for two places): as many
    as leave room for every product in 38 digits."""
    scale = 10**places
    kind = f"DECIMAL({35 - places},10)"
    a, b = f"try_cast(({numerator}) AS {kind})", f"try_cast(({divisor}) AS {kind})"
    rest = f"abs({a} % nullif({b}, 0))"
    whole = f"try_divide(abs({a}) - {rest}, abs({b}))"
    part = f"(({2 * scale} * {rest} + abs({b})) div nullif(2 * abs({b}), 0)) * {1 / scale:.{places}f}BD"
    sign = f"CASE WHEN ({a} < 0) <> ({b} < 0) THEN -1 ELSE 1 END"
    return f"try_cast({sign} * (try_cast({whole} AS DECIMAL(18,0)) + {part}) AS DECIMAL(18,{places}))"


def rounded_ratio(numerator: str, divisor: str, places: int = 2) -> Column:
    """Column form of rounded_ratio_sql."""
    return F.expr(rounded_ratio_sql(numerator, divisor, places))


def exact_difference(a: Column | str, b: Column | str) -> Column:
    """a - b of two sums with ten decimals, as decimal(38,10).

    Subtracting decimals of 38 digits gives up the tenth decimal to make room for a carry; with
    37 digits there is room."""
    one, other = ((F.col(x) if isinstance(x, str) else x).cast("decimal(37,10)") for x in (a, b))
    return (one - other).cast("decimal(38,10)")
