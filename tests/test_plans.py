"""Plan checks: the weak-points plan stays on the JVM, needs one shuffle, no product."""

import os

from pyspark.sql import functions as F

from masterymap.operators import activity, joins, mastery
from masterymap.sources.activity import read_activity
from masterymap.sources.catalog import read_questions
from masterymap.sources.store import read_cells, write_cells
from masterymap.operators import cells


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _weak(spark, folder):
    paths = {k: os.path.join(folder, f"log_{k}.parquet") for k in ("finish", "wrong", "collect")}
    lines = read_activity(spark, paths)
    questions = read_questions(spark, os.path.join(folder, "question_catalog.parquet"))
    scored = activity.scored_answers(activity.parse_activity(lines), questions)
    return mastery.weak_points(scored)


def test_weak_points_plan(spark, data_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(_weak(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan
    for slow in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin", "SortMergeJoin"):
        assert slow not in plan


def test_scan_pushes_range_to_parquet(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    store = read_cells(spark, os.path.join(data_root, "sf0.001", "store_cells.parquet"))
    df = cells.scan_cells(store, "accuracy", "rk0000000010", "rk0000000020", "accuracy_result")
    plan = _plan(df)
    assert "GreaterThanOrEqual(row_key,rk0000000010)" in plan
    assert "LessThan(row_key,rk0000000020)" in plan


def test_parse_stays_in_codegen(spark, data_root):
    paths = {"wrong": os.path.join(data_root, "sf0.001", "log_wrong.parquet")}
    plan = _plan(activity.parse_activity(read_activity(spark, paths)))
    # Whole-stage codegen marks its operators with '*(n)'; the parse
    # projection and the explode must both be inside a generated stage.
    lines = [x for x in plan.splitlines() if "Project [" in x or "Generate " in x]
    assert lines and all("*(" in x for x in lines)


def test_a_large_catalog_meets_sums_instead_of_answers(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    paths = {k: os.path.join(folder, f"log_{k}.parquet") for k in ("finish", "wrong", "collect")}
    answers = activity.parse_activity(read_activity(spark, paths))
    questions = read_questions(spark, os.path.join(folder, "question_catalog.parquet"))
    few, many = (
        mastery.weak_points(activity.scored_sums(answers, questions, limit)) for limit in (None, 10)
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [_plan(df) for df in (few, many)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plans[0].count("Exchange hashpartitioning") == 1 and "BroadcastHashJoin" in plans[0]
    below = plans[1].split("SortMergeJoin")[1]  # what the join reads
    assert "HashAggregate(keys=[kind" in below and "BroadcastHashJoin" not in plans[1]
    assert sorted(few.collect()) == sorted(many.collect())


def test_memory_decides_how_large_a_lookup_is_broadcast(spark):
    catalog = spark.range(2_100_000).selectExpr("int(id) question_id", "int(id % 7) point_id")
    lookup, small = joins.sized_lookup(catalog, "question_id")
    assert small and "strategy=broadcast" in lookup._jdf.queryExecution().analyzed().toString()
    assert not joins.sized_lookup(catalog, "question_id", 2_000_000)[1]
    named = catalog.withColumn("name", F.lit("x"))
    assert joins.lookup_rows(catalog) > joins.lookup_rows(named) == joins.DEFAULT_BROADCAST_ROWS


def test_lines_are_parsed_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    lines = read_activity(spark, {"wrong": os.path.join(folder, "log_wrong.parquet")})
    for report in (activity.quarantine(lines), activity.by_learner(lines, lambda answers: answers)):
        plan = report._jdf.queryExecution().optimizedPlan().toString()
        assert not [x for x in plan.splitlines() if "Filter " in x and "split(" in x]


def test_rates_become_text_after_they_are_spread(spark, tmp_path):
    weak = spark.range(1_000).selectExpr(
        "int(id % 300) user_id", "1 subject", "2018 year", "int(id) area", "7 point_id",
        "1 / (id + 1) wrong_rate",
    )
    by_row = cells.rate_cells_by_row(weak, 5)
    above, below = _plan(by_row).split("Exchange rangepartitioning")
    assert "concat_ws" in above and "concat_ws" not in below
    write_cells(by_row, str(tmp_path / "spread"), spread=True)
    stored = read_cells(spark, str(tmp_path / "spread"))
    assert sorted(stored.collect()) == sorted(cells.rate_cells(weak, 5).collect())
