"""End-to-end jobs: from input files to published keyed tables.

* :func:`weak_points_job` reads the catalog and the three activity
  exports, quarantines malformed lines, computes every learner's weak
  points and writes them to the ``grasp`` table of the store.
* :func:`point_questions_job` and :func:`subject_points_job` build the two
  indexes of the double-form catalog and write ``ztk_point_question`` and
  ``ztk_subject_point``.
* :func:`nightly_refresh` runs all three and reports what was written.

Locations, write mode and cell version are arguments. Writes go through
Spark's commit protocol: a job that fails leaves the tables published
before it readable and unchanged. ``mode='append'`` adds this run's cells
(a read at the newest version shows them over older ones, and cells this
run does not rewrite stay); ``mode='overwrite'`` replaces the job's own
table with a clean snapshot and leaves the store's other tables alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterymap.operators import activity, cells, indexes, mastery
from masterymap.sources.activity import read_activity
from masterymap.sources.catalog import read_question_docs, read_questions
from masterymap.sources.store import read_cells, write_cells

JOB_MODES = {"append": "append", "overwrite": "replace_tables"}


def _store_mode(mode: str) -> str:
    if mode not in JOB_MODES:
        raise ValueError("mode must be 'append' or 'overwrite'")
    return JOB_MODES[mode]


def write_quarantine(lines: DataFrame, path: str, mode: str = "append") -> None:
    """Write the rejected lines, with kind, export time and reason, to ``path``."""
    activity.quarantine(lines).write.mode(mode).parquet(path)


def compute_weak_points(
    questions: DataFrame, lines: DataFrame, threshold: float = mastery.DEFAULT_THRESHOLD
) -> DataFrame:
    """Weak points of every learner from a catalog and raw activity lines."""
    return activity.by_learner(
        lines, lambda answers: mastery.weak_points(activity.scored_sums(answers, questions), threshold)
    )


def weak_points_job(
    spark: SparkSession,
    catalog_path: str,
    export_paths: Mapping[str, str],
    store_path: str,
    quarantine_path: str,
    version: int,
    mode: str = "append",
    threshold: float = mastery.DEFAULT_THRESHOLD,
    export_format: str = "parquet",
    results_path: str | None = None,
    quarantine_mode: str = "append",
) -> DataFrame:
    """Compute weak points and publish them as the ``grasp`` table.

    Returns the weak points (learner, point, counts, rate). With
    ``results_path`` they are first written there as a table; the cells
    are then encoded from that table and the table is returned, so the
    aggregation runs once and later reads do not replay it.
    """
    questions = read_questions(spark, catalog_path)
    lines = read_activity(
        spark, export_paths, export_format, spark.sparkContext.defaultParallelism
    )
    write_quarantine(lines, quarantine_path, quarantine_mode)
    weak = compute_weak_points(questions, lines, threshold)
    if results_path:
        weak.write.mode("overwrite").parquet(results_path)
        weak = spark.read.schema(weak.schema).parquet(results_path)
    write_cells(
        cells.rate_cells_by_row(weak, version), store_path, _store_mode(mode), cells.GRASP_TABLE,
        [catalog_path, *export_paths.values()], spread=True,
    )
    return weak


def point_question_cells(index: DataFrame, version: int) -> DataFrame:
    """Cells of the point-to-questions index."""
    return cells.index_cells(
        index, ["subject", "area", "point_id"], "questions",
        *cells.INDEX_COLUMNS[cells.POINT_QUESTION_TABLE], version, cells.POINT_QUESTION_TABLE,
    )


def subject_point_cells(index: DataFrame, version: int) -> DataFrame:
    """Cells of the subject-to-points index."""
    return cells.index_cells(
        index, ["subject", "area"], "points",
        *cells.INDEX_COLUMNS[cells.SUBJECT_POINT_TABLE], version, cells.SUBJECT_POINT_TABLE,
    )


def _publish_index(
    index: DataFrame, encode, table: str, docs_path: str, store_path: str, version: int,
    mode: str, results_path: str | None,
) -> DataFrame:
    if results_path:
        index.write.mode("overwrite").parquet(results_path)
        index = index.sparkSession.read.schema(index.schema).parquet(results_path)
    write_cells(encode(index, version), store_path, _store_mode(mode), table, [docs_path])
    return index


def point_questions_job(
    spark: SparkSession, docs_path: str, store_path: str, version: int,
    mode: str = "overwrite", results_path: str | None = None,
) -> DataFrame:
    """Build the point-to-questions index and publish ``ztk_point_question``.

    Returns the index; with ``results_path`` it is written there first, and
    both the cells and later reads come from that table.
    """
    index = indexes.question_index(read_question_docs(spark, docs_path))
    return _publish_index(
        index, point_question_cells, cells.POINT_QUESTION_TABLE, docs_path, store_path,
        version, mode, results_path,
    )


def subject_points_job(
    spark: SparkSession, docs_path: str, store_path: str, version: int,
    mode: str = "overwrite", results_path: str | None = None,
) -> DataFrame:
    """Build the subject-to-points index and publish ``ztk_subject_point``.

    Returns the index, as :func:`point_questions_job` does.
    """
    index = indexes.point_index(read_question_docs(spark, docs_path))
    return _publish_index(
        index, subject_point_cells, cells.SUBJECT_POINT_TABLE, docs_path, store_path,
        version, mode, results_path,
    )


@dataclass
class RefreshReport:
    """What a refresh wrote: per table row keys and cells, per export rejected lines."""

    tables: DataFrame
    rejected: DataFrame


def nightly_refresh(
    spark: SparkSession,
    catalog_path: str,
    docs_path: str,
    export_paths: Mapping[str, str],
    store_path: str,
    quarantine_path: str,
    version: int,
    mode: str = "overwrite",
    export_format: str = "parquet",
) -> RefreshReport:
    """Run the weak-points job and both index jobs, then report what they published.

    The index tables are published first; if the weak-points job fails
    afterwards, the new indexes and the previous ``grasp`` table stay
    readable. The report counts, for each of the three tables, the distinct
    row keys and cells stamped with this run's version, and for each export
    the rejected lines, zeros included. Running a version again replaces its
    quarantine, so the numbers stay the same.
    """
    point_questions_job(spark, docs_path, store_path, version, mode)
    subject_points_job(spark, docs_path, store_path, version, mode)
    run_quarantine = f"{quarantine_path.rstrip('/')}/version={version}"
    weak_points_job(
        spark, catalog_path, export_paths, store_path, run_quarantine, version, mode,
        export_format=export_format, quarantine_mode="overwrite",
    )
    names = [cells.GRASP_TABLE, cells.POINT_QUESTION_TABLE, cells.SUBJECT_POINT_TABLE]
    written = (
        read_cells(spark, store_path)
        .where((F.col("version") == F.lit(version)) & F.col("table_name").isin(names))
        .groupBy("table_name")
        .agg(F.count_distinct("row_key").alias("n_rows"), F.count(F.lit(1)).alias("n_cells"))
    )
    rejected = (
        spark.read.parquet(run_quarantine)
        .groupBy("kind")
        .agg(F.count(F.lit(1)).alias("n_rejected"))
    )

    def every(column: str, values: Iterable[str], found: DataFrame) -> DataFrame:
        all_values = spark.createDataFrame([(v,) for v in values], f"{column} string")
        return all_values.join(found, column, "left").na.fill(0)

    return RefreshReport(every("table_name", names, written), every("kind", export_paths, rejected))
