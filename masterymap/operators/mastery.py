"""Mastery rates and weak points.

Per learner and knowledge point the wrong rate is
``n_wrong / (n_finish + n_wrong + n_collect)``, counted over all lines of
each export; points above a threshold (0.3 by default, strictly) are the
learner's weak points. Rates exist only where the learner finished or got
wrong at least one question of the point: bookmark-only points have none.

All three counts come from one grouped aggregation over the answers of
all exports, partially aggregated on the map side, instead of a join per
export. The step-by-step operators (finish/wrong pairing, bookmark
attachment) are kept for callers that need those intermediate tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterymap.functions import compose_key
from masterymap.operators.activity import POINT_KEY

DEFAULT_THRESHOLD = 0.3


def _count_kind(kind: str, n: str | None) -> F.Column:
    of_kind = F.col("kind") == F.lit(kind)
    return F.coalesce(F.sum(F.when(of_kind, F.col(n))), F.lit(0)) if n else F.count_if(of_kind)


def wrong_rate(n_finish: F.Column, n_wrong: F.Column, n_collect: F.Column) -> F.Column:
    """Unrounded double division; null when there is nothing to divide by."""
    return F.try_divide(n_wrong.cast("double"), n_finish + n_wrong + n_collect)


def point_rates(scored: DataFrame, key: tuple[str, ...] = POINT_KEY) -> DataFrame:
    """Counts per export and the wrong rate for every scored learner-point.

    ``scored`` holds one row per answer with its kind and key columns, or one
    for ``n`` answers. Keys with no finished or wrong answer are left out.
    """
    n = "n" if "n" in scored.columns else None
    counts = scored.groupBy(*key).agg(
        *(_count_kind(kind, n).alias(f"n_{kind}") for kind in ("finish", "wrong", "collect"))
    )
    return counts.where((F.col("n_finish") + F.col("n_wrong")) > 0).select(
        *key,
        "n_finish",
        "n_wrong",
        "n_collect",
        wrong_rate(F.col("n_finish"), F.col("n_wrong"), F.col("n_collect")).alias(
            "wrong_rate"
        ),
    )


def above_threshold(rates: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Rates strictly above the threshold; a rate equal to it is not weak."""
    return rates.where(F.col("wrong_rate") > F.lit(float(threshold)))


def classify_points(rates: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Every rate with ``is_weak`` telling weak from mastered points."""
    return rates.withColumn("is_weak", F.col("wrong_rate") > F.lit(float(threshold)))


def weak_points(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Weak learner-points with their counts and rate."""
    return above_threshold(point_rates(scored), threshold)


def join_finish_wrong(point_counts: DataFrame) -> DataFrame:
    """Finish and wrong counts per learner-point, a missing side as 0.

    Takes the per-kind counts of :func:`point_counts` and pivots the two
    kinds within one aggregation, which equals a full outer join of the
    two count tables without a second shuffle.
    """
    fw = point_counts.where(F.col("kind").isin("finish", "wrong"))
    return fw.groupBy(*POINT_KEY).agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "finish", F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("n_finish"),
        F.coalesce(F.sum(F.when(F.col("kind") == "wrong", F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("n_wrong"),
    )


def attach_collect(finish_wrong: DataFrame, point_counts: DataFrame) -> DataFrame:
    """Add bookmark counts (0 when none); bookmark-only keys do not appear.

    Both tables have one row per key. One grouping brings them together: a join
    would send both again, even where each learner's counts are in one place.
    """
    none = F.lit(None).cast("bigint")
    collect = point_counts.where(F.col("kind") == "collect").select(
        *POINT_KEY, none.alias("n_finish"), none.alias("n_wrong"), F.col("n").alias("n_collect")
    )
    counts = finish_wrong.select(*POINT_KEY, "n_finish", "n_wrong", none.alias("n_collect"))
    return (
        counts.unionByName(collect)
        .groupBy(*POINT_KEY)
        .agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("n_finish", "n_wrong", "n_collect")))
        .where((F.col("n_finish") + F.col("n_wrong")) > 0)
    )


def with_point_key(weak: DataFrame) -> DataFrame:
    """Add the stored key text 'subject:year:area:point'."""
    return weak.withColumn(
        "point_key", compose_key("subject", "year", "area", "point_id")
    )


def user_profiles(weak: DataFrame) -> DataFrame:
    """One row per learner with a weak point: point key -> rate, and the count.

    A learner's map is bounded by the number of knowledge points.
    """
    keyed = with_point_key(weak)
    return keyed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_weak"),
        F.map_from_entries(
            F.collect_list(F.struct("point_key", "wrong_rate"))
        ).alias("weak_points"),
    )


def sorted_profiles(weak: DataFrame) -> DataFrame:
    """Each learner's weak points ordered by rate, then point key, ascending."""
    keyed = with_point_key(weak)
    return keyed.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("wrong_rate", "point_key"))).alias(
            "profile"
        )
    )


def preview_pairs(finish_wrong: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` learner-points in key order with both finish and wrong answers.

    A top-n report: Spark plans it as a per-partition top-n and a final
    merge, so no partition is sorted in full.
    """
    both = finish_wrong.where((F.col("n_finish") > 0) & (F.col("n_wrong") > 0))
    return both.orderBy(*POINT_KEY).limit(n)


def mastery_summary(classified: DataFrame) -> DataFrame:
    """Per point: learners scored, learners weak and the weak share."""
    return (
        classified.groupBy("subject", "year", "area", "point_id")
        .agg(
            F.count(F.lit(1)).alias("n_scored"),
            F.count_if("is_weak").alias("n_weak"),
        )
        .withColumn(
            "weak_share", F.col("n_weak").cast("double") / F.col("n_scored")
        )
    )


def per_line_counts(scored_lines: DataFrame) -> DataFrame:
    """Learner-points where lines of an export are never summed.

    Every finish line stands against every wrong line of a learner-point, and
    the point is weak if any such pair is above the threshold. The rate rises
    with the wrong count and falls with the finish count, so the greatest
    wrong line and the least finish line decide for all pairs. Bookmarks count
    by their latest line, the longest of several with that export time.
    ``scored_lines`` has one row per answer with kind, the key columns,
    dumped_at and line_id, a number that only tells lines apart.
    """
    per_line = scored_lines.groupBy("kind", *POINT_KEY, "line_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("dumped_at").alias("dumped_at")
    )

    def lines(kind: str, *columns: str) -> F.Column:
        value = F.struct(*columns) if columns else F.col("n")
        return F.when(F.col("kind") == F.lit(kind), value)

    latest = F.max(lines("collect", "dumped_at", "n"))
    counts = per_line.groupBy(*POINT_KEY).agg(
        F.coalesce(F.min(lines("finish")), F.lit(0)).cast("bigint").alias("n_finish"),
        F.coalesce(F.max(lines("wrong")), F.lit(0)).cast("bigint").alias("n_wrong"),
        F.coalesce(latest["n"], F.lit(0)).cast("bigint").alias("n_collect"),
    )
    return counts.where((F.col("n_finish") + F.col("n_wrong")) > 0).select(
        *POINT_KEY,
        "n_finish",
        "n_wrong",
        "n_collect",
        wrong_rate(F.col("n_finish"), F.col("n_wrong"), F.col("n_collect")).alias(
            "wrong_rate"
        ),
    )

