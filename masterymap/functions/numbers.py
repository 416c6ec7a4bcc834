"""Numeric conversions of the double-form catalog."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles strictly inside these bounds truncate toward zero into the int range.
_TRUNCATE_LOW = -2147483649.0
_TRUNCATE_HIGH = 2147483648.0


def truncate_to_int(c: Column | str) -> Column:
    """Double to int, truncating toward zero; null, NaN and out-of-range give null."""
    c = F.col(c) if isinstance(c, str) else c
    # Spark orders NaN above every number, so it is excluded explicitly.
    in_range = (~F.isnan(c)) & (c > F.lit(_TRUNCATE_LOW)) & (c < F.lit(_TRUNCATE_HIGH))
    return F.when(in_range, c.cast("int"))


def truncate_path(c: Column | str) -> Column:
    """Truncate every path element; a null, NaN or out-of-range element becomes 0."""
    c = F.col(c) if isinstance(c, str) else c
    return F.transform(c, lambda x: F.coalesce(truncate_to_int(x), F.lit(0)))
