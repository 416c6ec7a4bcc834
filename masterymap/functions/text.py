"""Text parsing and formatting expressions.

Stored keys and values are text. These helpers turn text into typed
values with exact rules (no silent trimming, no '+' sign, ASCII digits
only) and format numbers back the way the keyed tables store them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign followed by ASCII digits, nothing else. `\z`
# anchors at the very end, so a trailing line break does not match.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Plain decimal notation: digits with an optional fractional part.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_text(c: Column | str) -> Column:
    """Text to int when it is an optional '-' and ASCII digits in range, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def long_text(c: Column | str) -> Column:
    """Text to bigint when it is an optional '-' and ASCII digits in range, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def decimal_text_to_double(c: Column | str, allow_nan: bool = True) -> Column:
    """Plain decimal text to double; 'NaN' to NaN when allowed; anything else null."""
    c = _col(c)
    parsed = F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
    if allow_nan:
        parsed = F.when(c == F.lit("NaN"), F.lit(float("nan"))).otherwise(parsed)
    return parsed


def double_text(c: Column | str) -> Column:
    """A double as the shortest decimal that reads back as the same value.

    Plain notation with at least one digit after the point (0.55, 1.0).
    Spark prints doubles outside [1e-3, 1e7) in scientific notation; the point
    of those is moved within their digits, so none is lost.
    """
    c = _col(c)
    shortest = c.cast("string")
    parts = F.split(F.ltrim(shortest, F.lit("-")), r"[.E]")
    power = F.get(parts, 2).try_cast("int")
    digits = F.regexp_replace(F.concat(F.get(parts, 0), F.get(parts, 1)), r"(?<=.)0+\z", "")
    whole = power + 1  # digits before the point
    large = F.concat(
        F.rpad(F.substring(digits, F.lit(1), whole), whole, F.lit("0")),
        F.lit("."),
        F.when(F.length(digits) > whole, F.substring(digits, whole + 1, F.length(digits)))
        .otherwise(F.lit("0")),
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -whole), digits)
    moved = F.concat(
        F.when(shortest.startswith("-"), F.lit("-")).otherwise(F.lit("")),
        F.when(power < 0, small).otherwise(large),
    )
    return F.when(shortest.contains("E"), moved).otherwise(shortest)


def compose_key(*parts: Column | str) -> Column:
    """Join key parts with ':'. Parts must be non-null, or key fields shift."""
    return F.concat_ws(":", *[_col(p).cast("string") for p in parts])
