"""Streaming jobs: restart neither loses nor double counts lines; equals the batch job."""

import datetime

from masterymap.operators import activity, mastery
from masterymap.operators.cells import current_cells, rate_cells
from masterymap.sources.store import read_cells, write_cells
from masterymap.streaming import activity_streams

CATALOG = "question_id int, points array<int>, subject int, year int, area int"
EXPORT = "value string, dumped_at timestamp_ntz"


def _write(spark, path, rows):
    spark.createDataFrame(rows, EXPORT).coalesce(1).write.mode("append").parquet(path)


def test_restart_resumes_without_loss_or_double_count(spark, tmp_path):
    questions = spark.createDataFrame(
        [(1, [1, 10, 100], 1, 2018, 5), (2, [1, 10, 101], 1, 2018, 5)], CATALOG
    )
    day = datetime.datetime(2026, 3, 5)
    late = datetime.datetime(2026, 2, 20)
    # Made-up export lines for the test, one malformed.
    first = {
        "wrong": [("7_a_1,1", day), ("8_a_2", day), ("9_a_1", day)],
        "finish": [("7_a_2", day), ("bad_line", day)],
        "collect": [("7_a_1", day)],
    }
    second = {
        "wrong": [("8_b_2", late)],
        "finish": [("7_b_1,1,1,1,1,1", day), ("8_b_2,2,2,2,2,2,2,2", day)],
        "collect": [],
    }
    paths = {k: str(tmp_path / k) for k in first}
    results, quarantine, checkpoint = (str(tmp_path / n) for n in ("res", "q", "cp"))
    totals_res, totals_cp = str(tmp_path / "tres"), str(tmp_path / "tcp")

    def run():
        for q in activity_streams.start_weak_points_stream(
            spark, questions, paths, results, quarantine, checkpoint
        ):
            q.awaitTermination()
        activity_streams.start_export_totals_stream(
            spark, paths, totals_res, totals_cp
        ).awaitTermination()

    for kind, rows in first.items():
        _write(spark, paths[kind], rows)
    run()
    mid = {(r["user_id"], r["point_id"]) for r in
           activity_streams.current_weak_points(spark, results).collect()}
    assert (7, 100) in mid
    for kind, rows in second.items():
        if rows:
            _write(spark, paths[kind], rows)
    run()
    run()  # a restart with nothing new changes nothing

    lines = spark.createDataFrame(
        [(k, v, t) for src in (first, second) for k, rows in src.items() for v, t in rows],
        "kind string, line string, dumped_at timestamp_ntz",
    )
    batch = mastery.weak_points(
        activity.scored_answers(activity.parse_activity(lines), questions)
    )
    stream = activity_streams.current_weak_points(spark, results)
    assert sorted(stream.collect()) == sorted(batch.select(*stream.columns).collect())
    # The point of learner 7 fell to 2/9 after the second files: no longer weak.
    assert (7, 100) not in {(r["user_id"], r["point_id"]) for r in stream.collect()}
    assert spark.read.parquet(quarantine).count() == 1
    # Counts live in the results; the stream holds no learner-points in its state.
    assert not (tmp_path / "cp" / "rates" / "state").exists()

    store = str(tmp_path / "store")
    activity_streams.publish_weak_points(spark, results, store, 5)
    published = read_cells(spark, store, "grasp").collect()
    assert len(published) == stream.count() == 1
    assert (7, 100) not in {(int(r["row_key"]), int(r["qualifier"].split(":")[3]))
                            for r in published}

    totals = {(r["kind"], str(r["day"])): r for r in
              activity_streams.current_export_totals(spark, totals_res).collect()}
    assert totals[("finish", "2026-03-05")]["n_lines"] == 4
    assert totals[("finish", "2026-03-05")]["n_rejected"] == 1
    assert totals[("wrong", "2026-02-20")]["n_answers"] == 1


def test_text_exports_keep_grasp_current(spark, tmp_path):
    questions = spark.createDataFrame([(1, [1, 10, 100], 1, 2018, 5)], CATALOG)
    paths = {k: str(tmp_path / k) for k in ("finish", "wrong", "collect")}
    for path in paths.values():
        (tmp_path / path).mkdir()
    where = [str(tmp_path / n) for n in ("res", "q", "cp")]
    store = str(tmp_path / "store")

    def current():
        for q in activity_streams.start_weak_points_stream(
            spark, questions, paths, *where, export_format="text", store_path=store
        ):
            q.awaitTermination()
        return {r.row_key: r.value for r in current_cells(read_cells(spark, store, "grasp")).collect()}

    assert current() == {}  # no answers yet
    # Made-up export lines.
    (tmp_path / "wrong" / "1.txt").write_text("7_a_1,1\n8_a_1\n")
    assert current() == {"7": "1.0", "8": "1.0"}
    (tmp_path / "finish" / "1.txt").write_text("7_b_1,1,1,1,1,1\n")
    assert current() == {"8": "1.0"}


def test_stream_changes_only_what_differs_from_a_table_that_a_batch_job_filled(spark, tmp_path):
    questions = spark.createDataFrame(
        [(1, [1, 10, 100], 1, 2018, 5), (2, [1, 10, 101], 1, 2018, 5)], CATALOG
    )
    # Made-up weak points of a batch job whose version lies in the future.
    weak = spark.createDataFrame(
        [(7, 1, 2018, 5, 100, 1.0), (8, 1, 2018, 5, 100, 1.0), (9, 1, 2018, 5, 101, 0.75)],
        "user_id int, subject int, year int, area int, point_id int, wrong_rate double",
    )
    store, far = str(tmp_path / "store"), 9_000_000_000_000
    write_cells(rate_cells(weak, far), store)
    paths = {k: str(tmp_path / k) for k in ("finish", "wrong", "collect")}
    day = datetime.datetime(2026, 3, 5)
    # Learner 7 recovered, 8 is as before, 9 changed, 5 was never weak.
    _write(spark, paths["wrong"], [("7_a_1", day), ("8_a_1", day), ("9_a_2", day)])
    _write(spark, paths["finish"], [("7_b_1,1,1,1,1", day), ("9_b_2", day), ("5_b_1", day)])
    _write(spark, paths["collect"], [])

    def run(checkpoint):
        for q in activity_streams.start_weak_points_stream(
            spark, questions, paths, *(str(tmp_path / f"{n}{checkpoint}") for n in ("res", "q", "cp")),
            store_path=store,
        ):
            q.awaitTermination()
        return read_cells(spark, store, "grasp")

    written = {(r.row_key, r.value, r.version) for r in run(1).where(f"version > {far}").collect()}
    assert written == {("7", None, far + 1), ("9", "0.5", far + 1)}
    assert {r.row_key: r.value for r in current_cells(run(1)).collect()} == {"8": "1.0", "9": "0.5"}
    before = run(1).count()
    assert run(2).count() == before  # every line again, as after a lost checkpoint
