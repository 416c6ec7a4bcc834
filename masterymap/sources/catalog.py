"""Question catalog readers.

Two catalog forms exist: the current one stores ids and fields as ints,
an older collection stores every number as a double and carries display
names of the path elements. Both are read with a fixed schema and by
column name, never by position or with schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

QUESTION_SCHEMA = T.StructType(
    [
        T.StructField("question_id", T.IntegerType()),
        T.StructField("points", T.ArrayType(T.IntegerType())),
        T.StructField("subject", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("area", T.IntegerType()),
    ]
)

QUESTION_DOC_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.DoubleType()),
        T.StructField("points", T.ArrayType(T.DoubleType())),
        T.StructField("points_name", T.ArrayType(T.StringType())),
        T.StructField("subject", T.DoubleType()),
        T.StructField("year", T.DoubleType()),
        T.StructField("area", T.DoubleType()),
    ]
)


def read_questions(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    view_name: str | None = "questions",
    **options: str,
) -> DataFrame:
    """Scan the integer-form catalog and register it as a SQL view.

    Columns come out as question_id, subject, year, area, points; nothing
    is filtered or changed.
    """
    df = (
        spark.read.format(format)
        .schema(QUESTION_SCHEMA)
        .options(**options)
        .load(path)
        .select("question_id", "subject", "year", "area", "points")
    )
    if view_name:
        df.createOrReplaceTempView(view_name)
    return df


def read_question_docs(
    spark: SparkSession, path: str, format: str = "parquet", **options: str
) -> DataFrame:
    """Scan the double-form catalog with its fixed schema."""
    return (
        spark.read.format(format)
        .schema(QUESTION_DOC_SCHEMA)
        .options(**options)
        .load(path)
    )
