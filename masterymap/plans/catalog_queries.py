"""Reports on the two question catalog forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from masterymap.operators import catalog
from masterymap.plans import sql_parts as S
from masterymap.plans import tables

_SCORABLE_WHERE = """question_id IS NOT NULL AND points IS NOT NULL AND subject IS NOT NULL
      AND year IS NOT NULL AND area IS NOT NULL AND len(points) > 2"""


def catalog_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The integer-form catalog with its fixed schema, registered as view ``questions``."""
    tables.questions(spark, tables_dir)
    return spark.table("questions")


CATALOG_VIEW_SQL = (
    "SELECT question_id, subject, year, area, points FROM question_catalog"
)


def projected_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields the jobs use from the double-form catalog, values unchanged."""
    return catalog.project_questions(tables.question_docs(spark, tables_dir))


PROJECTED_DOCS_SQL = (
    "SELECT _id AS question_id, points, subject, year, area FROM question_docs"
)


def normalized_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The double-form catalog in integer form."""
    return catalog.normalize_questions(tables.question_docs(spark, tables_dir))


NORMALIZED_DOCS_SQL = (
    S.with_ctes(S.INDEXABLE_CTE)
    + " SELECT question_id, subject, year, area, points FROM normalized"
)


def scorable_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows the weak-points job can score."""
    return catalog.scorable_questions(tables.questions(spark, tables_dir))


SCORABLE_CATALOG_SQL = (
    "SELECT question_id, subject, year, area, points FROM question_catalog WHERE "
    + _SCORABLE_WHERE
)


def indexable_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Double-form catalog rows the index jobs can use, null subject as 0."""
    return catalog.indexable_questions(tables.question_docs(spark, tables_dir))


INDEXABLE_DOCS_SQL = (
    S.with_ctes(S.INDEXABLE_CTE)
    + """ SELECT question_id, coalesce(subject, 0) AS subject, year, area, points
    FROM normalized
    WHERE question_id IS NOT NULL AND points IS NOT NULL AND year IS NOT NULL
      AND area IS NOT NULL AND len(points) > 2"""
)


def question_point_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorable question -> subject, year, area and leaf point."""
    return catalog.question_points(tables.questions(spark, tables_dir))


QUESTION_POINT_LOOKUP_SQL = (
    S.with_ctes(S.QUESTION_POINTS_CTE) + " SELECT * FROM qp"
)


def leaf_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last path element of every catalog question."""
    return catalog.leaf_points(tables.questions(spark, tables_dir))


LEAF_POINTS_SQL = (
    "SELECT question_id, CASE WHEN len(points) > 0 THEN points[-1] END AS point_id "
    "FROM question_catalog"
)


def third_level_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Third path element (counting the root as 1) of every catalog question."""
    return catalog.level_points(tables.questions(spark, tables_dir), 3)


THIRD_LEVEL_POINTS_SQL = (
    "SELECT question_id, CASE WHEN len(points) >= 3 THEN points[3] END AS point_id "
    "FROM question_catalog"
)


def stored_point_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Composite key subject:year:area:point of every scorable question."""
    return catalog.point_keys(tables.questions(spark, tables_dir))


STORED_POINT_KEYS_SQL = (
    S.with_ctes(S.QUESTION_POINTS_CTE)
    + " SELECT question_id, concat_ws(':', subject, year, area, point_id) AS point_key"
    " FROM qp"
)


def catalog_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog form and reason, how many questions are usable or excluded."""
    return catalog.catalog_audit(
        tables.questions(spark, tables_dir), tables.question_docs(spark, tables_dir)
    )


CATALOG_AUDIT_SQL = (
    S.with_ctes(S.INDEXABLE_CTE)
    + """,
judged AS (
    SELECT 'int' AS form,
           CASE WHEN points IS NULL THEN 'points_null'
                WHEN len(points) <= 2 THEN 'points_short'
                WHEN subject IS NULL THEN 'subject_null'
                WHEN year IS NULL THEN 'year_null'
                WHEN area IS NULL THEN 'area_null'
                ELSE 'ok' END AS reason
    FROM question_catalog
    UNION ALL
    SELECT 'double',
           CASE WHEN points IS NULL THEN 'points_null'
                WHEN len(points) <= 2 THEN 'points_short'
                WHEN year IS NULL THEN 'year_null'
                WHEN area IS NULL THEN 'area_null'
                ELSE 'ok' END
    FROM normalized
)
SELECT form, reason, CAST(count(*) AS BIGINT) AS n FROM judged GROUP BY ALL"""
)
