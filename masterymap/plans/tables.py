"""Input tables of a folder, read with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterymap.sources.activity import KINDS, read_activity
from masterymap.sources.catalog import read_question_docs, read_questions
from masterymap.sources.store import read_cells, read_delete_requests, read_records

# The export table of each activity kind.
EXPORT_TABLES = {"finish": "log_finish", "wrong": "log_wrong", "collect": "log_collect"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def export_paths(tables_dir: str, kinds: tuple[str, ...] = KINDS) -> dict[str, str]:
    return {k: table_path(tables_dir, EXPORT_TABLES[k]) for k in kinds}


def questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_questions(spark, table_path(tables_dir, "question_catalog"))


def question_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_question_docs(spark, table_path(tables_dir, "question_docs"))


def activity_lines(
    spark: SparkSession, tables_dir: str, kinds: tuple[str, ...] = KINDS
) -> DataFrame:
    return read_activity(
        spark,
        export_paths(tables_dir, kinds),
        min_partitions=spark.sparkContext.defaultParallelism,
    )


def delivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity lines with the file that brought them: file_name, kind, line, dumped_at."""
    lines = spark.read.parquet(table_path(tables_dir, "activity_lines"))
    return lines.select("file_name", "kind", F.col("value").alias("line"), "dumped_at")


def store_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_cells(spark, table_path(tables_dir, "store_cells"))


def record_puts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_records(spark, table_path(tables_dir, "record_puts"))


def cell_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_delete_requests(spark, table_path(tables_dir, "cell_deletes"))
