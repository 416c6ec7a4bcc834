"""Weak-point rules on hand-built answers, and the step-wise path against the fused one."""

import datetime

import pytest

from masterymap.operators import activity, mastery

T0 = datetime.datetime(2026, 3, 1)
SCHEMA = "kind string, line string, dumped_at timestamp_ntz"
CATALOG = "question_id int, points array<int>, subject int, year int, area int"


@pytest.fixture(scope="module")
def questions(spark):
    rows = [
        (1, [1, 10, 100], 1, 2018, 5),
        (2, [1, 10, 100], 1, 2018, 5),
        (3, [1, 10, 101, 1001], 1, 2018, 5),
        (4, [1, 10], 1, 2018, 5),
        (5, [1, 10, 102], None, 2018, 5),
        (6, [2, 20, 200], -2, 2019, -9),
    ]
    return spark.createDataFrame(rows, CATALOG)


def _lines(spark, rows):
    return spark.createDataFrame([(k, v, T0) for k, v in rows], SCHEMA)


def _rates(spark, questions, rows):
    answers = activity.parse_activity(_lines(spark, rows))
    return mastery.point_rates(activity.scored_answers(answers, questions))


def test_threshold_is_strict(spark, questions):
    # 3 wrong of 10 answers on point 100: exactly 0.3 is not weak.
    rows = [("wrong", "7_a_1,1,2"), ("finish", "7_a_1,1,1,2,2,2,2")]
    rates = _rates(spark, questions, rows)
    (r,) = rates.collect()
    assert r["wrong_rate"] == pytest.approx(0.3)
    assert mastery.above_threshold(rates).count() == 0
    assert mastery.classify_points(rates).collect()[0]["is_weak"] is False


def test_counts_sum_over_lines_and_bookmarks_enter_denominator(spark, questions):
    rows = [
        ("wrong", "7_a_3"),
        ("wrong", "7_b_3,3"),
        ("finish", "7_c_3"),
        ("collect", "7_d_3"),
        ("collect", "8_d_3"),
    ]
    got = {r["user_id"]: r for r in _rates(spark, questions, rows).collect()}
    assert got[7]["point_id"] == 1001
    assert (got[7]["n_finish"], got[7]["n_wrong"], got[7]["n_collect"]) == (1, 3, 1)
    assert got[7]["wrong_rate"] == pytest.approx(3 / 5)
    assert 8 not in got


def test_unscorable_questions_and_negative_keys(spark, questions):
    rows = [("wrong", "-5_a_4,5,99,6")]
    (r,) = _rates(spark, questions, rows).collect()
    assert (r["user_id"], r["subject"], r["area"], r["point_id"]) == (-5, -2, -9, 200)
    profiles = mastery.user_profiles(mastery.above_threshold(_rates(spark, questions, rows)))
    (p,) = profiles.collect()
    assert p["weak_points"] == {"-2:2019:-9:200": 1.0}


def test_stepwise_equals_fused(spark, questions):
    rows = [
        ("wrong", "7_a_1,2,3"),
        ("finish", "7_a_1,6"),
        ("collect", "7_a_1,3,6"),
        ("finish", "8_a_2,2"),
        ("collect", "9_a_6"),
        ("wrong", "9_a_6"),
    ]
    answers = activity.parse_activity(_lines(spark, rows))
    scored = activity.scored_answers(answers, questions)
    counts = activity.point_counts(scored)
    stepwise = mastery.attach_collect(mastery.join_finish_wrong(counts), counts)
    fused = mastery.point_rates(scored).drop("wrong_rate")
    assert sorted(stepwise.collect()) == sorted(fused.collect())


def test_sorted_profiles_order(spark, questions):
    rows = [("wrong", "7_a_1,3,6"), ("finish", "7_a_3,6,6")]
    weak = mastery.above_threshold(_rates(spark, questions, rows))
    (p,) = mastery.sorted_profiles(weak).collect()
    rates = [e["wrong_rate"] for e in p["profile"]]
    assert rates == sorted(rates)
    assert [e["point_key"] for e in p["profile"]][0] == "-2:2019:-9:200"


def test_per_line_counts_against_brute_force(spark, questions):
    # All pairs: finish 4 with wrong 2 or 1, one bookmark; the best is 2 of 7.
    rows = [
        ("wrong", "7_a_1,1", datetime.datetime(2026, 3, 1)),
        ("wrong", "7_b_2", datetime.datetime(2026, 3, 2)),
        ("finish", "7_c_1,2,2,2", datetime.datetime(2026, 3, 1)),
        ("collect", "7_d_1", datetime.datetime(2026, 2, 1)),
    ]
    lines = spark.createDataFrame(rows, SCHEMA).withColumn("line_id", __import__(
        "pyspark.sql.functions", fromlist=["lit"]).monotonically_increasing_id())
    answers = activity.explode_ids(
        activity.parse_lines(lines, keep=("line_id",)),
        ("kind", "user_id", "dumped_at", "line_id"),
    )
    scored = activity.scored_answers(answers, questions)
    (r,) = mastery.per_line_counts(scored).collect()
    assert (r["n_finish"], r["n_wrong"], r["n_collect"]) == (4, 2, 1)
    assert r["wrong_rate"] == pytest.approx(2 / 7)


def test_learners_are_reported_on_alike_together_or_spread(spark, questions):
    # Made-up export lines: learner 7 has more lines than a task may hold.
    lines = [("wrong", f"7_{i}_1,2", None) for i in range(5)] + [
        ("finish", "7_a_1,1", None), ("wrong", "8_a_1", None), ("collect", "8_b_1,1", None),
        ("wrong", "x_a_1", None), ("wrong", "9_a_1,,2", None),
    ]
    lines = spark.createDataFrame(lines, "kind string, line string, dumped_at timestamp_ntz")

    def rates(answers):
        return mastery.point_rates(activity.scored_answers(answers, questions))

    expected = sorted(rates(activity.parse_activity(lines)).collect())
    assert {r["user_id"] for r in expected} == {7, 8}
    together = activity.by_learner(lines, rates)
    assert sorted(together.collect()) == expected
    assert sorted(activity.by_learner(lines, rates, task_lines=3).collect()) == expected
    # Only the lines travel, not the answers or their counts.
    plan = together._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[0].count("Exchange hashpartitioning") == 1


def test_bookmark_counts_join_without_travelling_again(spark, questions):
    # Made-up export lines.
    rows = [("wrong", "7_a_1,2"), ("finish", "7_a_1"), ("collect", "7_a_1,1,6"), ("collect", "9_a_6")]

    def with_bookmarks(answers):
        counts = activity.point_counts(activity.scored_answers(answers, questions))
        return mastery.attach_collect(mastery.join_finish_wrong(counts), counts)

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counts = activity.by_learner(_lines(spark, rows), with_bookmarks)
        plan = counts._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        found = {(r["user_id"], r["n_finish"], r["n_wrong"], r["n_collect"]) for r in counts.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found == {(7, 1, 2, 2)}
    # Only the lines travel, when learners are brought together.
    sent = [x for x in plan.splitlines() if "Exchange hashpartitioning" in x]
    assert sent and all("REPARTITION_BY_NUM" in x for x in sent)
