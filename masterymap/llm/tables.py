"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masterymap.session import new_work_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Cuts the lineage: what follows recomputes from files that every
    executor can reach, not from the work that made them.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(column: str, folds: int) -> Column:
    """Remainder of the CRC-32 of the column as text; a null counts as empty text."""
    text = F.coalesce(F.col(column).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % folds


def packed_numbers(numbers: np.ndarray) -> bytes:
    """Compressed 32-bit numbers, all low bytes first, then the next ones."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def packed_counts(counts: np.ndarray) -> bytes:
    """Compressed 64-bit numbers, all low bytes first, then the next ones."""
    return zstandard.compress(counts.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked_counts(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def packed_ascending(numbers: np.ndarray) -> bytes:
    """Compressed ascending 64-bit numbers, as the steps between them."""
    return packed_counts(np.diff(numbers, prepend=np.zeros(1, np.uint64)))


def unpacked_ascending(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked_counts(data).view(np.uint64), dtype=np.uint64)


def unpacked_numbers(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()
