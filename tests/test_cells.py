"""Keyed-store operators on hand-built cells."""

import pytest

from masterymap.operators import cells
from masterymap.sources.store import CELL_SCHEMA, location, overlap, read_cells, write_cells

ROWS = [
    ("t", "r1", "f", "q", "a", 1),
    ("t", "r1", "f", "q", "b", 3),
    ("t", "r1", "f", "q", "c", 3),
    ("t", "r1", "f", "q", "c", 3),
    ("t", "r1", "g", "q", "z", 9),
    ("t", "r2", "f", "q", "x", 5),
    ("u", "r1", "f", "q", "y", 1),
]


@pytest.fixture(scope="module")
def store(spark):
    return spark.createDataFrame(ROWS, CELL_SCHEMA)


def test_latest_version_breaks_ties_by_value(store):
    got = {(r["table_name"], r["row_key"], r["family"]): (r["value"], r["version"])
           for r in cells.latest_versions(store).collect()}
    assert got[("t", "r1", "f")] == ("c", 3)
    assert len(got) == 4


def test_latest_n_ranks_distinct_versions(store):
    got = sorted(
        (r["version"], r["value"], r["rank"])
        for r in cells.latest_versions(store, 2).collect()
        if r["row_key"] == "r1" and r["family"] == "f" and r["table_name"] == "t"
    )
    assert got == [(1, "a", 2), (3, "c", 1)]


def test_scan_is_half_open_in_byte_order(spark):
    rows = [("t", k, "f", "q", "v", 1) for k in ["1", "10", "2", "9", "rk1"]]
    df = spark.createDataFrame(rows, CELL_SCHEMA)
    keys = sorted(r["row_key"] for r in cells.scan_cells(df, "t", "1", "2", "f").collect())
    assert keys == ["1", "10"]


def test_get_records_family_clash_and_missing_fields(spark):
    rows = [
        ("accuracy", "k", "accuracy_result", "accuracy", "0.5", 1),
        ("accuracy", "k", "info", "accuracy", "NaN", 1),
        ("accuracy", "k", "accuracy_result", "correct", "12", 1),
        ("accuracy", "k", "accuracy_result", "correct", "x", 2),
        ("accuracy", "m", "info", "name", "Ann", 1),
    ]
    df = spark.createDataFrame(rows, CELL_SCHEMA)
    got = {r["row_key"]: r for r in cells.get_records(df).collect()}
    assert got["k"]["accuracy"] != got["k"]["accuracy"]  # NaN from family 'info'
    assert got["k"]["correct"] is None
    assert got["m"]["name"] == "Ann" and got["m"]["sum"] is None


def test_upsert_is_idempotent_and_skips_nulls(spark):
    stored = spark.createDataFrame(
        [("accuracy", "k", "accuracy_result", "sum", "5", 10)], CELL_SCHEMA
    )
    records = spark.createDataFrame(
        [("k", 1, None, 3, 0.55, "2018-06-13", 483, 20), ("k", 1, None, 3, 1.0, None, None, 5)],
        "row_key string, correct bigint, error bigint, sum bigint, accuracy double, "
        "submit_time string, evaluation_answer_time bigint, version bigint",
    )
    once = cells.upsert_records(stored, records)
    twice = cells.upsert_records(
        once.selectExpr("'accuracy' AS table_name", "*"), records
    )
    assert sorted(once.collect()) == sorted(twice.collect())
    got = {r["qualifier"]: (r["value"], r["version"]) for r in once.collect()}
    assert got["accuracy"] == ("0.55", 20)
    assert got["sum"] == ("3", 20)
    assert "error" not in got


def test_delete_cells_levels(spark, store):
    requests = spark.createDataFrame(
        [("t", "r2", None, "ignored"), ("t", "r1", "g", None), ("u", "r1", "f", "q"),
         ("t", "absent", None, None)],
        "table_name string, row_key string, family string, qualifier string",
    )
    left = cells.delete_cells(store, requests).collect()
    assert sorted({(r["table_name"], r["row_key"], r["family"]) for r in left}) == [
        ("t", "r1", "f")
    ]
    assert len(left) == 4
    # The row form ignores family and qualifier: every named row goes.
    assert cells.delete_rows(store, requests).count() == 0
    one_row = requests.where("row_key = 'r2'")
    rows_only = cells.delete_rows(store, one_row).collect()
    assert {(r["table_name"], r["row_key"]) for r in rows_only} == {("t", "r1"), ("u", "r1")}


def test_write_modes_round_trip(spark, store, tmp_path):
    path = str(tmp_path / "store")
    write_cells(store, path, "overwrite")
    assert sorted(read_cells(spark, path).collect()) == sorted(store.collect())
    write_cells(store.where("table_name = 't'"), path, "append")
    assert read_cells(spark, path).count() == len(ROWS) + 6
    write_cells(store.where("table_name = 'u'"), path, "replace_tables")
    assert read_cells(spark, path, "u").count() == 1
    assert read_cells(spark, path, "t").count() == 12
    with pytest.raises(ValueError):
        write_cells(read_cells(spark, path), path, "overwrite")


@pytest.mark.parametrize(
    "one,other,same",
    [
        ("s3://in/store", "s3://out/store", False),
        ("s3://in/store", "s3a://in/store/table_name=t", True),
        ("s3://b/x", "s3://b", True),
        ("s3://b", "s3://b/", True),
        ("hdfs://one:8020/store", "hdfs://two:8020/store", False),
        ("/data/store", "file:/data/store", True),
        ("/data/store", "file:///data/store-2", False),
        ("/data/store", "hdfs://one/data/store", False),
        ("store", "./store/part", True),
        ("/data/a b", "file:/data/a b/c", True),
    ],
)
def test_locations_compare_with_their_file_system(spark, one, other, same):
    places = location(spark, one), location(spark, other)
    assert overlap(*places) == overlap(*reversed(places)) == same


def test_an_input_in_another_spelling_is_not_overwritten(spark, store, tmp_path):
    path = str(tmp_path / "my store")
    write_cells(store, path, "overwrite")
    for inputs in (None, [f"file:{path}"], [f"{path}/table_name=t"]):
        with pytest.raises(ValueError):
            write_cells(read_cells(spark, path), path, "overwrite", inputs=inputs)
    write_cells(read_cells(spark, path), f"{path} 2", "overwrite")
    assert read_cells(spark, f"{path} 2").count() == len(ROWS)


def _rows_scanned(spark, df):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df.collect()
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().get("numOutputRows").get().value()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_a_read_by_key_skips_files_without_it(spark, tmp_path):
    path = str(tmp_path / "store")
    for run in range(5):  # runs hold every fifth key, so their ranges overlap
        rows = spark.range(run, 10_000, 5).selectExpr(
            "'accuracy' table_name", "lpad(id, 6, '0') row_key", "'accuracy_result' family",
            "'sum' qualifier", "string(id) value", f"{run}L version",
        )
        write_cells(rows, path, "append")
    stored = read_cells(spark, path, "accuracy")
    found = cells.get_records(stored, keys=["000123", "007003", "absent"])
    assert [(r.row_key, r["sum"]) for r in found.orderBy("row_key").collect()] == [("000123", 123), ("007003", 7003)]
    assert _rows_scanned(spark, found) <= 2_000 < _rows_scanned(spark, cells.get_records(stored))
    frame = spark.createDataFrame([("000123",), ("absent",)], "row_key string")
    assert [r["sum"] for r in cells.get_records(stored, keys=frame).collect()] == [123]


def test_deleted_weak_points_are_neither_stored_nor_stale(spark):
    rows = [
        ("grasp", "1", "base_info", "1:2018:3:4", "0.5", 1),
        ("grasp", "1", "base_info", "1:2018:3:4", None, 2),
        ("grasp", "2", "base_info", "1:2018:3:4", "0.5", 1),
    ]
    grasp = spark.createDataFrame(rows, CELL_SCHEMA)
    assert [r.row_key for r in cells.stored_profiles(grasp).collect()] == ["2"]
    assert [r.row_key for r in cells.stale_weak_points(grasp, grasp.where("false")).collect()] == ["2"]


def test_an_index_row_with_a_second_column_is_listed_once(spark):
    table, (family, qualifier) = next(iter(cells.INDEX_COLUMNS.items()))
    fresh = spark.createDataFrame([(table, "1:2:3", family, qualifier, "7,8", 5)], CELL_SCHEMA)
    note = spark.createDataFrame([(table, "1:2:3", "zz", "note", "x", 9)], CELL_SCHEMA)
    (row,) = cells.index_changes(fresh, fresh.unionByName(note)).collect()
    assert tuple(row) == (table, "1:2:3", "same", "7,8", "7,8")


def test_compaction_keeps_ten_versions_that_no_deletion_reaches(spark):
    def versions(row, family, qualifier, numbers):
        return [("t", row, family, qualifier, f"v{n}", n) for n in numbers]

    rows = versions("many", "f", "q", range(1, 15)) + versions("many", "f", "p", (1, 2, 2))
    rows += versions("row", "f", "q", (1, 5, 9)) + versions("row", "g", "q", (5, 6))
    rows += versions("family", "f", "q", (1, 5)) + versions("family", "g", "q", (1, 5))
    rows += versions("marked", "f", "q", (1, 2, 4)) + [("t", "marked", "f", "q", None, 3)]
    rows += [("t", "tie", "f", "q", "", 1), ("t", "tie", "f", "q", "b ", 1), ("t", "gone", "f", "q", "x", 1)]
    history = spark.createDataFrame(rows, CELL_SCHEMA)
    deletions = spark.createDataFrame(
        [("t", "many", "f", "q", 3), ("t", "many", "f", "q", 1), ("t", "row", None, "ignored", 5),
         ("t", "row", "g", None, 2), ("t", "family", "g", None, 4), ("t", "gone", None, None, 9),
         ("t", "absent", "f", "q", 9)],
        "table_name string, row_key string, family string, qualifier string, version bigint",
    )
    once = cells.compact_store(history, deletions)
    got = {}
    for r in once.collect():
        got.setdefault((r.row_key, r.family, r.qualifier), []).append((r.version, r.value))
    assert {k: sorted(v for v, _ in x) for k, x in got.items()} == {
        ("many", "f", "q"): list(range(5, 15)), ("many", "f", "p"): [1, 2],
        ("row", "f", "q"): [9], ("row", "g", "q"): [6],
        ("family", "f", "q"): [1, 5], ("family", "g", "q"): [5],
        ("marked", "f", "q"): [4], ("tie", "f", "q"): [1],
    }
    assert got[("tie", "f", "q")] == [(1, "b ")]
    assert sorted(cells.compact_store(once, deletions).collect()) == sorted(once.collect())


def test_split_point_keys(spark):
    rows = [("grasp", "1", "base_info", q, "0.5", 1)
            for q in ["1:2018:3:44", "1:2018:", "-1:2:3:4", "1:2:3:4:5", "1:2:3:x"]]
    got = {r["qualifier"]: r for r in cells.split_point_keys(
        spark.createDataFrame(rows, CELL_SCHEMA)).collect()}
    assert got["1:2018:3:44"]["valid"] and got["1:2018:3:44"]["point_id"] == 44
    assert got["-1:2:3:4"]["subject"] == -1
    assert not any(got[q]["valid"] for q in ["1:2018:", "1:2:3:4:5", "1:2:3:x"])
