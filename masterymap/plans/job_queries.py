"""The jobs run over a folder of input tables, publishing below the shared folder.

Each call publishes into a new store location below the shared folder
(``spark.checkpoint.dir``), so runs never write over their inputs or over
one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from masterymap.operators import cells
from masterymap.plans import jobs, tables
from masterymap.plans.mastery_queries import WEAK_POINTS_SQL
from masterymap.plans.index_queries import POINT_INDEX_SQL, QUESTION_INDEX_SQL
from masterymap.plans import sql_parts as S
from masterymap.session import new_work_path
from masterymap.sources.store import read_cells, write_cells

# Version stamped on the cells the jobs write here (milliseconds since epoch).
RUN_VERSION = 1800000000000


def _run_weak_points(spark: SparkSession, tables_dir: str, store: str, mode: str):
    return jobs.weak_points_job(
        spark,
        tables.table_path(tables_dir, "question_catalog"),
        tables.export_paths(tables_dir),
        store,
        new_work_path(spark, "quarantine"),
        RUN_VERSION,
        mode,
        results_path=new_work_path(spark, "weak-points"),
    )


def weak_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the weak-points job into a new store and return the weak points."""
    return _run_weak_points(spark, tables_dir, new_work_path(spark, "store"), "overwrite")


WEAK_POINTS_JOB_SQL = WEAK_POINTS_SQL


def point_questions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the point-to-questions index into a new store and return the index."""
    docs_path = tables.table_path(tables_dir, "question_docs")
    return jobs.point_questions_job(
        spark, docs_path, new_work_path(spark, "store"), RUN_VERSION,
        results_path=new_work_path(spark, "index"),
    )


POINT_QUESTIONS_JOB_SQL = QUESTION_INDEX_SQL


def subject_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the subject-to-points index into a new store and return the index."""
    docs_path = tables.table_path(tables_dir, "question_docs")
    return jobs.subject_points_job(
        spark, docs_path, new_work_path(spark, "store"), RUN_VERSION,
        results_path=new_work_path(spark, "index"),
    )


SUBJECT_POINTS_JOB_SQL = POINT_INDEX_SQL


def _seeded_store(spark: SparkSession, tables_dir: str) -> str:
    store = new_work_path(spark, "store")
    write_cells(tables.store_cells(spark, tables_dir), store, "overwrite")
    return store


def weak_points_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append this run's weak points to a copy of the store; read grasp at its newest."""
    store = _seeded_store(spark, tables_dir)
    _run_weak_points(spark, tables_dir, store, "append")
    grasp = read_cells(spark, store, cells.GRASP_TABLE)
    return cells.latest_versions(grasp, 1).select(
        "row_key", "family", "qualifier", "value", "version"
    )


WEAK_POINTS_APPEND_SQL = (
    S.with_ctes(S.WEAK_CTE)
    + f""",
merged AS (
    SELECT row_key, family, qualifier, value, version FROM store_cells
    WHERE table_name = 'grasp'
    UNION ALL
    SELECT CAST(user_id AS VARCHAR), 'base_info',
           concat_ws(':', subject, year, area, point_id),
           CAST(wrong_rate AS VARCHAR), CAST({RUN_VERSION} AS BIGINT)
    FROM weak
)
SELECT row_key, family, qualifier,
       arg_max(value, (version, value)) AS value, max(version) AS version
FROM merged GROUP BY row_key, family, qualifier"""
)


def weak_points_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace grasp in a copy of the store with this run only; read grasp back."""
    store = _seeded_store(spark, tables_dir)
    _run_weak_points(spark, tables_dir, store, "overwrite")
    return read_cells(spark, store, cells.GRASP_TABLE).select(
        "row_key", "family", "qualifier", "value", "version"
    )


WEAK_POINTS_OVERWRITE_SQL = (
    S.with_ctes(S.WEAK_CTE)
    + f""" SELECT CAST(user_id AS VARCHAR) AS row_key, 'base_info' AS family,
       concat_ws(':', subject, year, area, point_id) AS qualifier,
       CAST(wrong_rate AS VARCHAR) AS value, CAST({RUN_VERSION} AS BIGINT) AS version
    FROM weak"""
)


def nightly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all three jobs into a new store; per written table, row keys and cells."""
    report = jobs.nightly_refresh(
        spark,
        tables.table_path(tables_dir, "question_catalog"),
        tables.table_path(tables_dir, "question_docs"),
        tables.export_paths(tables_dir),
        new_work_path(spark, "store"),
        new_work_path(spark, "quarantine"),
        RUN_VERSION,
        "overwrite",
    )
    return report.tables


NIGHTLY_REFRESH_SQL = (
    S.with_ctes(S.WEAK_CTE, S.INDEXABLE_CTE)
    + """
SELECT 'grasp' AS table_name, CAST(count(DISTINCT user_id) AS BIGINT) AS n_rows,
       CAST(count(*) AS BIGINT) AS n_cells FROM weak
UNION ALL
SELECT 'ztk_point_question', CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT subject, area, point_id FROM pairs)
UNION ALL
SELECT 'ztk_subject_point', CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT subject, area FROM pairs)"""
)
