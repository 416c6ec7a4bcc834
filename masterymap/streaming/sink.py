"""An idempotent upsert sink for streaming aggregates.

In update mode each micro-batch carries the current value of every key
that changed. The sink writes a batch into its own folder
``batch_id=<n>``, replacing that folder if the batch is replayed after a
restart, so no batch is ever counted twice. The current table is the
newest row per key over all batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(
    path: str, publish: Callable[[DataFrame, int], None] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to its own folder.

    ``publish`` then gets the written batch, read back from there.
    """
    root = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{root}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        if publish:
            publish(batch.sparkSession.read.schema(batch.schema).parquet(folder), batch_id)

    return write


def prepare_results(path: str, rows: DataFrame) -> None:
    """Make the results readable before the first batch arrives."""
    empty = rows.sparkSession.createDataFrame([], rows.schema)
    empty.write.mode("ignore").parquet(f"{path.rstrip('/')}/batch_id=-1")


def read_current(
    spark: SparkSession, path: str, keys: Sequence[str], before: int | None = None
) -> DataFrame:
    """The newest row of every key over all written batches, or those ``before`` one."""
    rows = spark.read.parquet(path)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    newest = rows.groupBy(*keys).agg(
        F.max(F.struct("batch_id", *values)).alias("newest")
    )
    return newest.select(*keys, *[F.col(f"newest.{c}").alias(c) for c in values])
