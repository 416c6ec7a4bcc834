"""Positions in a knowledge-point path (root first)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def leaf_point(points: Column | str) -> Column:
    """Last element of the path; null for a null or empty path."""
    points = F.col(points) if isinstance(points, str) else points
    return F.try_element_at(points, F.lit(-1))


def level_point(points: Column | str, level: int = 3) -> Column:
    """Element number ``level`` of the path counting from 1 (the root)."""
    if level < 1:
        raise ValueError("level counts from 1")
    points = F.col(points) if isinstance(points, str) else points
    return F.get(points, level - 1)
