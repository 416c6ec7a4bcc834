"""Join helpers with a checked broadcast."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A lookup side of this many rows may always be broadcast; a few int columns
# per row keep it well under the executors' broadcast budget.
DEFAULT_BROADCAST_ROWS = 2_000_000
_CONF_KEY = "masterymap.broadcast.maxRows"
# A lookup of numbers may fill this share of the memory of a machine that holds it.
_LOOKUP_SHARE = 1 / 5
_UNITS = {"b": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}


def _broadcast_rows(
    dim: DataFrame, max_rows: int | None, default: int = DEFAULT_BROADCAST_ROWS
) -> int:
    if max_rows is None:
        max_rows = int(dim.sparkSession.conf.get(_CONF_KEY, None) or default)
    return max_rows


def _memory(spark: SparkSession) -> int:
    """Bytes of memory of the driver or an executor, whichever has less."""
    alone = re.match(r"local(\[|$)", spark.sparkContext.master)
    sizes = []
    for part in ("driver",) if alone else ("driver", "executor"):
        size = spark.conf.get(f"spark.{part}.memory", "1g").lower()
        number, unit = re.match(r"(\d+)([bkmgt]?)", size).groups()
        sizes.append(int(number) * _UNITS[unit or "m"])
    return min(sizes)


def lookup_rows(dim: DataFrame) -> int:
    """How many rows of ``dim`` may be broadcast as a lookup, given the memory there is.

    A row of numbers takes 8 bytes a column and up to 48 for finding it. Any
    session takes ``DEFAULT_BROADCAST_ROWS``, as do columns of other types.
    """
    if not all(isinstance(f.dataType, T.NumericType) for f in dim.schema):
        return DEFAULT_BROADCAST_ROWS
    row = 48 + 8 * len(dim.columns)
    return max(DEFAULT_BROADCAST_ROWS, int(_memory(dim.sparkSession) * _LOOKUP_SHARE / row))


def bounded_broadcast(dim: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``dim`` for broadcast if it holds at most ``max_rows`` rows.

    The row count is measured (one small job over the lookup side) rather
    than guessed from file sizes. Above the bound the frame is returned
    unchanged, so the join falls back to a shuffle join, which adaptive
    execution can still split where keys are skewed.
    """
    return F.broadcast(dim) if dim.count() <= _broadcast_rows(dim, max_rows) else dim


def sized_lookup(
    dim: DataFrame, key: str, max_rows: int | None = None
) -> tuple[DataFrame, bool]:
    """``dim`` with one row for each ``key``, and whether it is small enough to broadcast.

    Of rows that share a key the smallest counts, so a repeated key never
    multiplies the rows that look it up. Keys are only grouped where some repeat.
    Without ``max_rows`` or the setting, memory decides what is small enough:
    beyond that, every row that looks something up has to travel.
    """
    rows, keys = dim.agg(F.count(key), F.count_distinct(key)).first()
    if keys < rows:
        rest = F.struct(*(c for c in dim.columns if c != key))
        dim = dim.groupBy(key).agg(F.min(rest).alias("least")).select(key, "least.*")
    small = keys <= _broadcast_rows(dim, max_rows, lookup_rows(dim))
    return (F.broadcast(dim) if small else dim), small


def bounded_lookup(dim: DataFrame, key: str, max_rows: int | None = None) -> DataFrame:
    """The lookup of :func:`sized_lookup`, marked for broadcast if it is small enough."""
    return sized_lookup(dim, key, max_rows)[0]
