"""End-to-end jobs from files to the store: modes, other tables, report."""

import os

import pytest
from pyspark.sql import functions as F

from masterymap.cli import main
from masterymap.functions import double_text
from masterymap.operators import cells
from masterymap.plans import jobs
from masterymap.sources.store import CELL_SCHEMA, read_cells, write_cells


def _paths(folder):
    return {k: os.path.join(folder, f"log_{k}.parquet") for k in ("finish", "wrong", "collect")}


def test_refresh_then_append_keeps_other_tables(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    store, quarantine = str(tmp_path / "store"), str(tmp_path / "q")
    seed = read_cells(spark, os.path.join(folder, "store_cells.parquet"))
    write_cells(seed, store, "overwrite")
    accuracy_before = read_cells(spark, store, "accuracy").count()
    report = jobs.nightly_refresh(
        spark, os.path.join(folder, "question_catalog.parquet"),
        os.path.join(folder, "question_docs.parquet"), _paths(folder),
        store, quarantine, 1800000000000, "overwrite",
    )
    tables = {r["table_name"]: r for r in report.tables.collect()}
    assert set(tables) == {"grasp", "ztk_point_question", "ztk_subject_point"}
    assert read_cells(spark, store, "accuracy").count() == accuracy_before
    grasp = read_cells(spark, store, "grasp")
    assert grasp.where(F.col("version") != 1800000000000).count() == 0
    assert tables["grasp"]["n_cells"] == grasp.count()
    assert sum(r["n_rejected"] for r in report.rejected.collect()) > 0

    jobs.weak_points_job(
        spark, os.path.join(folder, "question_catalog.parquet"), _paths(folder),
        store, quarantine, 1800000000001, "append",
    )
    newest = cells.latest_versions(read_cells(spark, store, "grasp"))
    assert newest.where(F.col("version") == 1800000000001).count() == tables["grasp"]["n_cells"]


def test_cli_runs_a_job(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    store = str(tmp_path / "store")
    main(["subject-points", "--docs", os.path.join(folder, "question_docs.parquet"),
          "--store", store, "--version", "7"])
    assert read_cells(spark, store, "ztk_subject_point").count() > 0


def test_double_text_reads_back(spark):
    values = [1e-25, 1.2345678901234568e-05, -3.5e-7, 1e7, 1.5e22, 12345678.9, 0.55, 1.0, 0.0, 5e-324]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", double_text("v").alias("t"))
    for r in rows.collect():
        assert float(r.t) == r.v and "E" not in r.t and "." in r.t


def test_overwrite_with_nothing_empties_only_its_table(spark, tmp_path):
    cells = spark.createDataFrame(
        [("grasp", "1", "f", "q", "v", 1), ("other", "1", "f", "q", "v", 1)], CELL_SCHEMA
    )
    store = str(tmp_path / "a store")
    write_cells(cells, store, "overwrite")
    write_cells(cells.where("false"), store, "replace_tables", "grasp")
    assert [r.table_name for r in read_cells(spark, store).collect()] == ["other"]
    with pytest.raises(ValueError):
        write_cells(read_cells(spark, store), os.path.relpath(store), "replace_tables")
