"""Question catalog operators: projection, normalisation, eligibility, points.

The weak-points job uses the integer-form catalog and keys a question on
its leaf point (last path element) within subject, year and area. The
index jobs use the older double-form catalog, normalised to ints, and key
on the third path element within subject and area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterymap.functions import (
    compose_key,
    leaf_point,
    level_point,
    truncate_path,
    truncate_to_int,
)

QUESTION_COLUMNS = ("question_id", "subject", "year", "area", "points")
INDEX_LEVEL = 3


def project_questions(docs: DataFrame) -> DataFrame:
    """The catalog fields the jobs use from the double-form catalog, values unchanged."""
    return docs.select(
        F.col("_id").alias("question_id"), "points", "subject", "year", "area"
    )


def normalize_questions(docs: DataFrame) -> DataFrame:
    """Double-form catalog to integer form.

    Numbers truncate toward zero; NaN and values outside the int range
    become null. A null path stays null; a null, NaN or out-of-range path
    element becomes 0. No row is dropped.
    """
    projected = project_questions(docs) if "_id" in docs.columns else docs
    return projected.select(
        truncate_to_int("question_id").alias("question_id"),
        truncate_to_int("subject").alias("subject"),
        truncate_to_int("year").alias("year"),
        truncate_to_int("area").alias("area"),
        truncate_path("points").alias("points"),
    )


def _long_path() -> F.Column:
    return F.size("points") > 2


def scorable_questions(questions: DataFrame) -> DataFrame:
    """Questions the weak-points job can score: all five fields and 3+ points."""
    return questions.where(
        F.col("question_id").isNotNull()
        & F.col("points").isNotNull()
        & F.col("subject").isNotNull()
        & F.col("year").isNotNull()
        & F.col("area").isNotNull()
        & _long_path()
    ).select(*QUESTION_COLUMNS)


def indexable_questions(docs: DataFrame) -> DataFrame:
    """Questions the index jobs can use; a missing subject counts as subject 0.

    Year is required although no index groups on it.
    """
    q = normalize_questions(docs)
    return q.where(
        F.col("question_id").isNotNull()
        & F.col("points").isNotNull()
        & F.col("year").isNotNull()
        & F.col("area").isNotNull()
        & _long_path()
    ).select(
        "question_id",
        F.coalesce("subject", F.lit(0)).alias("subject"),
        "year",
        "area",
        "points",
    )


def question_points(questions: DataFrame) -> DataFrame:
    """Lookup from each scorable question to its leaf point and context."""
    return scorable_questions(questions).select(
        "question_id",
        "subject",
        "year",
        "area",
        leaf_point("points").alias("point_id"),
    )


def question_level_points(questions: DataFrame, level: int = INDEX_LEVEL) -> DataFrame:
    """Lookup from each scorable question to the point at ``level`` of its path."""
    return scorable_questions(questions).select(
        "question_id",
        "subject",
        "year",
        "area",
        level_point("points", level).alias("point_id"),
    )


def leaf_points(questions: DataFrame) -> DataFrame:
    """Last path element of every question, null for a null or empty path."""
    return questions.select("question_id", leaf_point("points").alias("point_id"))


def level_points(questions: DataFrame, level: int = INDEX_LEVEL) -> DataFrame:
    """Element ``level`` (from 1) of every question's path, null when too short."""
    return questions.select(
        "question_id", level_point("points", level).alias("point_id")
    )


def point_keys(questions: DataFrame) -> DataFrame:
    """Composite key subject:year:area:point of every scorable question."""
    return question_points(questions).select(
        "question_id",
        compose_key("subject", "year", "area", "point_id").alias("point_key"),
    )


def _first_failure(tests: list[tuple[str, F.Column]]) -> F.Column:
    out = None
    for reason, failed in tests:
        out = F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason))
    return out.otherwise(F.lit("ok"))


def catalog_audit(questions: DataFrame, docs: DataFrame) -> DataFrame:
    """Per catalog form, how many questions each job can use and why others are out.

    The reason is the first failing test in the order points_null,
    points_short, subject_null (integer form only), year_null, area_null.
    """
    int_reason = _first_failure(
        [
            ("points_null", F.col("points").isNull()),
            ("points_short", F.size("points") <= 2),
            ("subject_null", F.col("subject").isNull()),
            ("year_null", F.col("year").isNull()),
            ("area_null", F.col("area").isNull()),
        ]
    )
    double_reason = _first_failure(
        [
            ("points_null", F.col("points").isNull()),
            ("points_short", F.size("points") <= 2),
            ("year_null", F.col("year").isNull()),
            ("area_null", F.col("area").isNull()),
        ]
    )
    judged = questions.select(
        F.lit("int").alias("form"), int_reason.alias("reason")
    ).unionByName(
        normalize_questions(docs).select(
            F.lit("double").alias("form"), double_reason.alias("reason")
        )
    )
    return judged.groupBy("form", "reason").agg(F.count(F.lit(1)).alias("n"))
