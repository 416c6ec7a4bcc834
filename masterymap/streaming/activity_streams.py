"""Streaming jobs over activity exports that keep receiving files.

Progress (source offsets and the state of the export totals) lives in the
checkpoint folder, counts per learner-point in the results folder, so a restart after a stop resumes where the last committed batch
ended: no line is lost or counted twice. Late lines need no watermark:
counts are kept per learner-point or per export day for as long as the
job runs, so a line counts wherever it belongs, however late it arrives.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from masterymap.operators import activity, mastery
from masterymap.operators.activity import POINT_KEY
from masterymap.operators.catalog import question_points
from masterymap.operators.cells import CELL, GRASP_TABLE, latest_versions, rate_cells, rate_cells_by_row
from masterymap.operators.joins import bounded_lookup
from masterymap.sources.activity import KINDS, read_activity_stream
from masterymap.sources.store import CELL_SCHEMA, read_cells, write_cells
from masterymap.streaming.sink import batch_writer, prepare_results, read_current

TOTALS_KEY = ("kind", "day")
RATED_SCHEMA = (
    "user_id int, subject int, year int, area int, point_id int, n_finish bigint,"
    " n_wrong bigint, n_collect bigint, wrong_rate double, is_weak boolean"
)


def _start(df: DataFrame, name: str, checkpoint: str, trigger: str, sink) -> StreamingQuery:
    writer = (
        df.writeStream.queryName(name)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def _counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy(*POINT_KEY).agg(
        *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in KINDS)
    )


def _added(counts: DataFrame, earlier: DataFrame) -> DataFrame:
    """``counts`` with what the same learner-points counted before."""
    before = earlier.select(*POINT_KEY, F.struct(*(f"n_{kind}" for kind in KINDS)).alias("before"))
    return counts.join(before, list(POINT_KEY), "left").select(
        *POINT_KEY,
        *(
            (F.col(f"n_{k}") + F.coalesce(F.col(f"before.n_{k}"), F.lit(0))).alias(f"n_{k}")
            for k in KINDS
        ),
    )


def _rated(counts: DataFrame, threshold: float) -> DataFrame:
    rate = mastery.wrong_rate(F.col("n_finish"), F.col("n_wrong"), F.col("n_collect"))
    return counts.withColumn("wrong_rate", rate).withColumn(
        "is_weak",
        ((F.col("n_finish") + F.col("n_wrong")) > 0)
        & F.coalesce(F.col("wrong_rate") > F.lit(float(threshold)), F.lit(False)),
    )


def start_weak_points_stream(
    spark: SparkSession,
    questions: DataFrame,
    export_paths: Mapping[str, str],
    results_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    threshold: float = mastery.DEFAULT_THRESHOLD,
    trigger: str = "available_now",
    max_files_per_trigger: int | None = None,
    export_format: str = "parquet",
    store_path: str | None = None,
) -> list[StreamingQuery]:
    """Start the streams that keep weak points and the quarantine current.

    Two queries share the source: one appends malformed lines to the
    quarantine as they arrive (Spark's file sink commits each batch once);
    the other adds each batch's counts to those in the results of earlier batches
    and upserts the changed learner-points with their rate and weak flag. A point whose
    rate falls to the threshold or below is written with ``is_weak`` false,
    which removes it from :func:`current_weak_points`.

    With ``store_path`` every batch also goes into the store's ``grasp`` table,
    which batch jobs may have filled before: only what differs from the table is
    written (see :func:`point_changes`), so a replayed batch changes nothing.
    """
    root = checkpoint_path.rstrip("/")
    lines = read_activity_stream(spark, export_paths, export_format, max_files_per_trigger)
    quarantine = (
        activity.quarantine(lines)
        .writeStream.queryName("activity_quarantine_stream")
        .format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{root}/quarantine")
    )
    quarantine = (
        quarantine.trigger(availableNow=True)
        if trigger == "available_now"
        else quarantine.trigger(processingTime=trigger)
    ).start()

    lookup = bounded_lookup(question_points(questions), "question_id")
    prepare_results(results_path, spark.createDataFrame([], RATED_SCHEMA))
    publish = None
    if store_path:
        write_cells(spark.createDataFrame([], CELL_SCHEMA), store_path)  # readable from the start

        def publish(batch: DataFrame, batch_id: int) -> None:
            grasp = read_cells(batch.sparkSession, store_path, GRASP_TABLE)
            now = time.time_ns() // 1_000_000
            if grasp.isEmpty():
                write_cells(rate_cells_by_row(batch.where("is_weak"), now), store_path, spread=True)
            else:
                write_cells(point_changes(batch, grasp, now), store_path)

    write = batch_writer(results_path, publish)

    def update(batch: DataFrame, batch_id: int) -> None:
        counts = activity.by_learner(
            batch, lambda answers: _counts(answers.join(lookup, "question_id"))
        )
        if batch_id > 0:
            earlier = read_current(batch.sparkSession, results_path, POINT_KEY, batch_id)
            counts = _added(counts, earlier)
        write(_rated(counts, threshold), batch_id)

    rates = _start(lines, "weak_points_stream", f"{root}/rates", trigger, update)
    return [quarantine, rates]


def point_changes(rated: DataFrame, grasp: DataFrame, now: int) -> DataFrame:
    """Cells that make the stored ``grasp`` table agree with the rated learner-points.

    Points that became weak or whose rate changed are put, stored ones that are
    no longer weak deleted (by a null value); the others give no cells. Versions
    are ``now`` in milliseconds, or follow the stored version where that is
    newer, so that a change always hides what it changes.
    """
    rate = F.when(F.col("is_weak"), F.col("wrong_rate"))
    fresh = rate_cells(rated.withColumn("wrong_rate", rate), now).drop("version")
    learners = fresh.select("table_name", "row_key").distinct()
    stored = latest_versions(grasp.join(learners, ["table_name", "row_key"], "left_semi"), 1).select(
        *CELL, F.col("value").alias("stored"), F.col("version").alias("stored_version")
    )
    return (
        fresh.join(stored, list(CELL), "left")
        .where(~F.col("value").eqNullSafe(F.col("stored")))
        .select(*CELL, "value", F.greatest(F.lit(now), F.col("stored_version") + 1).alias("version"))
    )


def current_weak_points(spark: SparkSession, results_path: str) -> DataFrame:
    """The weak points as of the last committed batch."""
    current = read_current(spark, results_path, POINT_KEY)
    return current.where(F.col("is_weak")).drop("is_weak")


def start_export_totals_stream(
    spark: SparkSession,
    export_paths: Mapping[str, str],
    results_path: str,
    checkpoint_path: str,
    trigger: str = "available_now",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep lines, rejected lines and answers per export and day of export current.

    The day is the calendar date of the export time; a late line counts
    toward its own day.
    """
    lines = read_activity_stream(
        spark, export_paths, max_files_per_trigger=max_files_per_trigger
    )
    parsed = activity.parse_lines(lines)
    totals = parsed.groupBy(
        "kind", F.to_date("dumped_at").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejected"),
        F.coalesce(
            F.sum(F.when(F.col("reason").isNull(), F.size("question_ids"))), F.lit(0)
        )
        .cast("bigint")
        .alias("n_answers"),
    )
    prepare_results(results_path, totals)
    return _start(
        totals,
        "activity_totals_stream",
        checkpoint_path,
        trigger,
        batch_writer(results_path),
    )


def current_export_totals(spark: SparkSession, results_path: str) -> DataFrame:
    """Export totals per kind and day as of the last committed batch."""
    return read_current(spark, results_path, TOTALS_KEY)


def publish_weak_points(
    spark: SparkSession, results_path: str, store_path: str, version: int
) -> None:
    """Replace the store's ``grasp`` table with the stream's current weak points.

    Changed weak points get this version; points that are no longer weak
    are gone from the table afterwards. The store's other tables stay as
    they are, and a failed publish leaves the previous ``grasp`` readable.
    """
    current = current_weak_points(spark, results_path)
    write_cells(
        rate_cells_by_row(current, version), store_path, "replace_tables", GRASP_TABLE,
        [results_path], spread=True,
    )
