"""Activity export readers.

Each export (finished, wrong or bookmarked questions) is a set of text
lines ``USER_SLOT_Q1,Q2,...``. The exports are read into one table of raw
lines tagged with their kind, so that parsing, counting and rating run as
one plan over all three.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("finish", "wrong", "collect")

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("dumped_at", T.TimestampNTZType()),
    ]
)


def _tag(df: DataFrame, kind: str) -> DataFrame:
    return df.select(
        F.lit(kind).alias("kind"),
        F.col("value").alias("line"),
        F.col("dumped_at"),
    )


def _with_file_time(lines: DataFrame) -> DataFrame:
    """Text lines with the modification time of their file as export time."""
    time = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return lines.select("value", time.alias("dumped_at"))


def read_activity(
    spark: SparkSession,
    paths_by_kind: Mapping[str, str],
    format: str = "parquet",
    min_partitions: int | None = None,
) -> DataFrame:
    """Read every export into ``(kind string, line string, dumped_at timestamp_ntz)``.

    ``format='parquet'`` expects columns value and dumped_at. ``format='text'``
    reads plain text files, one line per row, and takes dumped_at from the
    modification time of the file holding the line.

    Each line later explodes into one row per listed id. When the exports
    come as so few unsplittable files that the scan has fewer than
    ``min_partitions`` partitions, the raw lines are spread evenly first so
    that the explode runs on every core; a scan with enough splits (the
    normal case for large exports) is left as it is, with no shuffle.
    """
    parts = []
    for kind, path in paths_by_kind.items():
        if format == "text":
            raw = _with_file_time(spark.read.text(path))
        else:
            raw = spark.read.format(format).schema(EXPORT_SCHEMA).load(path)
        parts.append(_tag(raw, kind))
    lines = reduce(DataFrame.unionByName, parts)
    if min_partitions and lines.rdd.getNumPartitions() < min_partitions:
        lines = lines.repartition(min_partitions)
    return lines


def read_activity_stream(
    spark: SparkSession,
    paths_by_kind: Mapping[str, str],
    format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The exports as one stream of raw lines; new files are picked up as they land.

    Formats are those of :func:`read_activity`.
    """
    parts = []
    for kind, path in paths_by_kind.items():
        reader = spark.readStream.format(format)
        if format != "text":
            reader = reader.schema(EXPORT_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        raw = reader.load(path)
        parts.append(_tag(_with_file_time(raw) if format == "text" else raw, kind))
    return reduce(DataFrame.unionByName, parts)
