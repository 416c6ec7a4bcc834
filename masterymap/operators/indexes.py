"""Inverted indexes of the double-form catalog.

The point-to-questions index lists, per (subject, area, third-level
point), the ids of its questions in ascending order with repeats kept;
the subject-to-points index lists, per (subject, area), its distinct
third-level points. The grouping columns are a parameter, so the same
operators build the index by subject and year, by subject alone, or by
subject, year and area.

An index row holds a whole id list; lists are bounded by the catalog (a
dimension), not by activity. The ungrouped pairs are available too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterymap.functions import level_point
from masterymap.operators.catalog import INDEX_LEVEL, indexable_questions

DEFAULT_BY = ("subject", "area")


def point_question_pairs(
    docs: DataFrame, by: Sequence[str] = DEFAULT_BY, level: int = INDEX_LEVEL
) -> DataFrame:
    """One row per indexable question: grouping columns, point_id, question_id."""
    return indexable_questions(docs).select(
        *by, level_point("points", level).alias("point_id"), "question_id"
    )


def id_lists(pairs: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per key, the values as an ascending numeric list with repeats kept."""
    return pairs.groupBy(*keys).agg(
        F.sort_array(F.collect_list(value)).alias(f"{value}s")
    )


def distinct_points(pairs: DataFrame, by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """Distinct (group, point) pairs."""
    return pairs.select(*by, "point_id").distinct()


def question_index(
    docs: DataFrame, by: Sequence[str] = DEFAULT_BY, level: int = INDEX_LEVEL
) -> DataFrame:
    """Per group and point: question ids joined by ',' and their number."""
    pairs = point_question_pairs(docs, by, level)
    lists = id_lists(pairs, [*by, "point_id"], "question_id")
    return lists.select(
        *by,
        "point_id",
        F.array_join("question_ids", ",").alias("questions"),
        F.size("question_ids").cast("bigint").alias("n_questions"),
    )


def point_index(
    docs: DataFrame, by: Sequence[str] = DEFAULT_BY, level: int = INDEX_LEVEL
) -> DataFrame:
    """Per group: its distinct points ascending, joined by ',', and their number.

    Distinct-then-group fuses into one ``collect_set`` aggregation.
    """
    pairs = point_question_pairs(docs, by, level)
    grouped = pairs.groupBy(*by).agg(
        F.sort_array(F.collect_set("point_id")).alias("point_ids")
    )
    return grouped.select(
        *by,
        F.array_join("point_ids", ",").alias("points"),
        F.size("point_ids").cast("bigint").alias("n_points"),
    )
