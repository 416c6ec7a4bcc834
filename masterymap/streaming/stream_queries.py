"""The streaming jobs run over a folder of input tables until it is drained.

The export tables are read as file streams; each run keeps its progress
and results in a new location below the shared folder, processes all
available input and returns the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterymap.operators import cells
from masterymap.plans import sql_parts as S
from masterymap.plans import tables
from masterymap.plans.mastery_queries import WEAK_POINTS_SQL
from masterymap.session import new_work_path
from masterymap.sources.store import read_cells
from masterymap.streaming import activity_streams


def _stream_paths(tables_dir: str) -> dict[str, str]:
    # A file stream watches a folder or a glob; the glob also matches a
    # table stored as a single file.
    return {k: f"{p}*" for k, p in tables.export_paths(tables_dir).items()}


def _drained(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Results folder and store of the weak-points stream after all input."""
    results, store = new_work_path(spark, "weak-points-stream"), new_work_path(spark, "store")
    queries = activity_streams.start_weak_points_stream(
        spark,
        tables.questions(spark, tables_dir),
        _stream_paths(tables_dir),
        results,
        new_work_path(spark, "quarantine-stream"),
        new_work_path(spark, "checkpoint"),
        store_path=store,
    )
    for q in queries:
        q.awaitTermination()
    return results, store


def weak_points_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weak points kept current by a stream over the exports, after draining them."""
    return activity_streams.current_weak_points(spark, _drained(spark, tables_dir)[0])


def weak_points_stream_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grasp table that the stream keeps, read at its newest, after draining the exports."""
    grasp = read_cells(spark, _drained(spark, tables_dir)[1], cells.GRASP_TABLE)
    return cells.current_cells(grasp).select(
        "row_key", "family", "qualifier", F.col("value").cast("double").alias("wrong_rate")
    )


WEAK_POINTS_STREAM_CELLS_SQL = (
    S.with_ctes(S.WEAK_CTE)
    + """ SELECT CAST(user_id AS VARCHAR) AS row_key, 'base_info' AS family,
       concat_ws(':', subject, year, area, point_id) AS qualifier, wrong_rate
    FROM weak"""
)
WEAK_POINTS_STREAM_SQL = WEAK_POINTS_SQL


def export_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, rejected lines and answers per export and day, kept by a stream."""
    results = new_work_path(spark, "totals-stream")
    query = activity_streams.start_export_totals_stream(
        spark,
        _stream_paths(tables_dir),
        results,
        new_work_path(spark, "checkpoint"),
    )
    query.awaitTermination()
    return activity_streams.current_export_totals(spark, results)


EXPORT_TOTALS_STREAM_SQL = (
    S.with_ctes(S.PARSED_CTE)
    + """,
j AS (SELECT *, reason IS NOT NULL AS bad FROM parsed)
SELECT kind, CAST(dumped_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS n_rejected,
       CAST(coalesce(sum(len(tokens)) FILTER (WHERE NOT bad), 0) AS BIGINT) AS n_answers
FROM j GROUP BY ALL"""
)
