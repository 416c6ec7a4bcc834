"""Reports on the inverted indexes of the double-form catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from masterymap.operators import cells, indexes
from masterymap.plans import sql_parts as S
from masterymap.plans import jobs, tables

# Version stamped on the cells a report encodes (milliseconds since epoch).
REPORT_VERSION = 1800000000000


def question_index_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per indexable question with its (subject, area, third-level point)."""
    return indexes.point_question_pairs(tables.question_docs(spark, tables_dir))


QUESTION_INDEX_PAIRS_SQL = (
    S.with_ctes(S.INDEXABLE_CTE)
    + " SELECT subject, area, point_id, question_id FROM pairs"
)


def question_id_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (subject, area, point), the question ids ascending with repeats kept."""
    pairs = indexes.point_question_pairs(tables.question_docs(spark, tables_dir))
    return indexes.id_lists(pairs, ["subject", "area", "point_id"], "question_id")


QUESTION_ID_LISTS_SQL = (
    S.with_ctes(S.INDEXABLE_CTE)
    + """ SELECT subject, area, point_id, list_sort(list(question_id)) AS question_ids
    FROM pairs GROUP BY ALL"""
)


def distinct_index_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (subject, area, third-level point) of the indexable questions."""
    pairs = indexes.point_question_pairs(tables.question_docs(spark, tables_dir))
    return indexes.distinct_points(pairs)


DISTINCT_INDEX_POINTS_SQL = (
    S.with_ctes(S.INDEXABLE_CTE) + " SELECT DISTINCT subject, area, point_id FROM pairs"
)


def _question_index_sql(by: list[str]) -> str:
    cols = ", ".join(by)
    return (
        S.with_ctes(S.INDEXABLE_CTE)
        + f""" SELECT {cols}, point_id,
       string_agg(CAST(question_id AS VARCHAR), ',' ORDER BY question_id) AS questions,
       CAST(count(*) AS BIGINT) AS n_questions
    FROM pairs GROUP BY {cols}, point_id"""
    )


def _point_index_sql(by: list[str]) -> str:
    cols = ", ".join(by)
    return (
        S.with_ctes(S.INDEXABLE_CTE)
        + f""" SELECT {cols},
       array_to_string(list_sort(list(DISTINCT point_id)), ',') AS points,
       CAST(count(DISTINCT point_id) AS BIGINT) AS n_points
    FROM pairs GROUP BY {cols}"""
    )


def question_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions of each (subject, area, third-level point), ids joined by ','."""
    return indexes.question_index(tables.question_docs(spark, tables_dir))


QUESTION_INDEX_SQL = _question_index_sql(["subject", "area"])


def point_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct third-level points of each (subject, area), joined by ','."""
    return indexes.point_index(tables.question_docs(spark, tables_dir))


POINT_INDEX_SQL = _point_index_sql(["subject", "area"])


def question_index_by_subject_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The question index grouped by subject, year and point."""
    return indexes.question_index(
        tables.question_docs(spark, tables_dir), ("subject", "year")
    )


QUESTION_INDEX_BY_SUBJECT_YEAR_SQL = _question_index_sql(["subject", "year"])


def question_index_by_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The question index grouped by subject and point."""
    return indexes.question_index(tables.question_docs(spark, tables_dir), ("subject",))


QUESTION_INDEX_BY_SUBJECT_SQL = _question_index_sql(["subject"])


def question_index_by_subject_year_area(
    spark: SparkSession, tables_dir: str
) -> DataFrame:
    """The question index grouped by subject, year, area and point."""
    return indexes.question_index(
        tables.question_docs(spark, tables_dir), ("subject", "year", "area")
    )


QUESTION_INDEX_BY_SUBJECT_YEAR_AREA_SQL = _question_index_sql(
    ["subject", "year", "area"]
)


def point_index_by_subject_year_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The point index grouped by subject, year and area."""
    return indexes.point_index(
        tables.question_docs(spark, tables_dir), ("subject", "year", "area")
    )


POINT_INDEX_BY_SUBJECT_YEAR_AREA_SQL = _point_index_sql(["subject", "year", "area"])


def point_index_by_subject_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The point index grouped by subject and year."""
    return indexes.point_index(
        tables.question_docs(spark, tables_dir), ("subject", "year")
    )


POINT_INDEX_BY_SUBJECT_YEAR_SQL = _point_index_sql(["subject", "year"])


def point_index_by_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The point index grouped by subject."""
    return indexes.point_index(tables.question_docs(spark, tables_dir), ("subject",))


POINT_INDEX_BY_SUBJECT_SQL = _point_index_sql(["subject"])


def question_index_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The question index as cells of its keyed table."""
    return _question_index_cells(spark, tables_dir).drop("table_name")


def _question_index_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    index = indexes.question_index(tables.question_docs(spark, tables_dir))
    return jobs.point_question_cells(index, REPORT_VERSION)


QUESTION_INDEX_CELLS_SQL = (
    S.with_ctes(S.INDEXABLE_CTE)
    + f""" SELECT concat_ws(':', subject, area, point_id) AS row_key,
       'question_info' AS family, 'questions' AS qualifier,
       string_agg(CAST(question_id AS VARCHAR), ',' ORDER BY question_id) AS value,
       CAST({REPORT_VERSION} AS BIGINT) AS version
    FROM pairs GROUP BY subject, area, point_id"""
)


def point_index_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The point index as cells of its keyed table."""
    return _point_index_cells(spark, tables_dir).drop("table_name")


def _point_index_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    index = indexes.point_index(tables.question_docs(spark, tables_dir))
    return jobs.subject_point_cells(index, REPORT_VERSION)


POINT_INDEX_CELLS_SQL = (
    S.with_ctes(S.INDEXABLE_CTE)
    + f""" SELECT concat_ws(':', subject, area) AS row_key,
       'point_info' AS family, 'points' AS qualifier,
       array_to_string(list_sort(list(DISTINCT point_id)), ',') AS value,
       CAST({REPORT_VERSION} AS BIGINT) AS version
    FROM pairs GROUP BY subject, area"""
)


def index_refresh_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index rows that a refresh would add, change, remove or keep."""
    fresh = _question_index_cells(spark, tables_dir).unionByName(
        _point_index_cells(spark, tables_dir)
    )
    return cells.index_changes(fresh, tables.store_cells(spark, tables_dir))


INDEX_REFRESH_CHANGES_SQL = (
    S.with_ctes(S.INDEXABLE_CTE, S.LATEST_CTE)
    + f""",
fresh AS (
    SELECT 'ztk_point_question' AS table_name,
           concat_ws(':', subject, area, point_id) AS row_key,
           'question_info' AS family, 'questions' AS qualifier,
           string_agg(CAST(question_id AS VARCHAR), ',' ORDER BY question_id) AS value
    FROM pairs GROUP BY subject, area, point_id
    UNION ALL
    SELECT 'ztk_subject_point', concat_ws(':', subject, area), 'point_info', 'points',
           array_to_string(list_sort(list(DISTINCT point_id)), ',')
    FROM pairs GROUP BY subject, area
),
stored AS (
    SELECT * FROM latest WHERE table_name IN ('ztk_point_question', 'ztk_subject_point')
)
SELECT coalesce(s.table_name, f.table_name) AS table_name,
       coalesce(s.row_key, f.row_key) AS row_key,
       CASE WHEN s.value IS NULL THEN 'new' WHEN f.value IS NULL THEN 'gone'
            WHEN s.value <> f.value THEN 'changed' ELSE 'same' END AS change,
       s.value AS old_value, f.value AS new_value
FROM stored s FULL OUTER JOIN fresh f
  ON s.table_name = f.table_name AND s.row_key = f.row_key
 AND s.family = f.family AND s.qualifier = f.qualifier"""
)
