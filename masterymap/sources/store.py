"""The keyed store as a Parquet table of cells.

A keyed (wide-column) table maps row key -> family -> qualifier -> value,
with several timestamped versions per cell. Here every stored cell
version is one row of ``(table_name, row_key, family, qualifier, value,
version)``. The store is partitioned by table name, and within each
table range-partitioned and sorted by row key, so a row-key range read
touches only the files and row groups whose statistics overlap it.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELL_COLUMNS = ("table_name", "row_key", "family", "qualifier", "value", "version")

CELL_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("version", T.LongType()),
    ]
)

WRITE_MODES = ("append", "overwrite", "replace_tables")


def read_cells(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """Read a store (or a plain cells table) with the fixed cell schema.

    ``table`` keeps one table; on a store written by :func:`write_cells`
    the filter prunes the other tables' folders.
    """
    df = spark.read.schema(CELL_SCHEMA).parquet(path).select(*CELL_COLUMNS)
    if table is not None:
        df = df.where(F.col("table_name") == F.lit(table))
    return df


# Names of the same object store.
_SCHEMES = {"s3": "s3a", "s3n": "s3a"}


def location(spark: SparkSession, path: str) -> tuple[str, str, str]:
    """File system, host or bucket, and absolute path that Spark finds ``path`` at.

    A path without a scheme lies in Spark's default file system, a relative one
    below its working folder; links of the local file system are followed.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    default = hadoop.FileSystem.getDefaultUri(conf)
    home = hadoop.FileSystem.get(conf).getWorkingDirectory()
    uri = hadoop.Path(path).makeQualified(default, home).toUri()
    scheme, place = uri.getScheme().lower(), uri.getPath() or "/"
    if scheme == "file":
        place = os.path.realpath(place)
    return _SCHEMES.get(scheme, scheme), uri.getAuthority() or "", place


def overlap(one: tuple[str, str, str], other: tuple[str, str, str]) -> bool:
    """Whether one of two locations holds the other."""
    paths = [one[2], other[2]]
    return one[:2] == other[:2] and os.path.commonpath(paths) in paths


def write_cells(
    cells: DataFrame,
    path: str,
    mode: str = "append",
    table: str | None = None,
    inputs: Iterable[str] | None = None,
    spread: bool = False,
) -> None:
    """Write cells as a store laid out by row key.

    Modes: ``append`` adds cells and keeps every earlier one (a read at the
    newest version then sees new values over old ones); ``overwrite``
    replaces the whole store; ``replace_tables`` replaces only the tables
    present in ``cells`` and leaves the other tables untouched. With ``table``
    that table is emptied if there are no cells for it. Writing over a
    location that ``cells`` reads from is refused, since the overwrite would
    delete its own input; ``inputs`` names the locations read, which spares
    listing their files. ``spread`` tells that the cells are those of one table
    and spread by ranges of their row key already.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}")
    if mode != "append":
        spark = cells.sparkSession
        target = location(spark, path)
        read = inputs if inputs is not None else map(unquote, cells.inputFiles())
        if any(overlap(location(spark, p), target) for p in read):
            raise ValueError("refusing to overwrite a location the cells are read from")
    written = Observation()
    by_row = cells.select(*CELL_COLUMNS)
    if not spread:
        by_row = by_row.repartitionByRange("table_name", "row_key")
    laid_out = (
        by_row.sortWithinPartitions("table_name", "row_key", "family", "qualifier", "version")
        .observe(written, F.count(F.lit(1)).alias("cells"))
    )
    # Appended runs overlap in row keys; a filter in each file tells which keys it holds.
    writer = (
        laid_out.write.partitionBy("table_name")
        .option("parquet.bloom.filter.enabled#row_key", "true")
        .option("parquet.bloom.filter.adaptive.enabled", "true")
    )
    if mode == "replace_tables":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode).option("partitionOverwriteMode", "static")
    writer.parquet(path)
    if mode == "replace_tables" and table and not written.get["cells"]:
        # A dynamic overwrite leaves tables alone that get no cells.
        empty = cells.sparkSession.createDataFrame([], CELL_SCHEMA).drop("table_name")
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/table_name={table}")


# Accuracy records to put into the store, one per (row key, version).
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("correct", T.LongType()),
        T.StructField("error", T.LongType()),
        T.StructField("sum", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("submit_time", T.StringType()),
        T.StructField("evaluation_answer_time", T.LongType()),
        T.StructField("version", T.LongType()),
    ]
)

# Delete requests: a null family deletes the row, a null qualifier the family.
# Deletions with a version reach up to it, others all versions.
DELETE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
    ]
)


def read_records(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Read accuracy records to put, with their fixed schema."""
    return spark.read.format(format).schema(RECORD_SCHEMA).load(path)


def read_delete_requests(
    spark: SparkSession, path: str, format: str = "parquet", versioned: bool = False
) -> DataFrame:
    """Read delete requests, with their fixed schema; ``versioned`` ones name a version."""
    version = [T.StructField("version", T.LongType())] if versioned else []
    schema = T.StructType([*DELETE_SCHEMA.fields, *version])
    return spark.read.format(format).schema(schema).load(path)
