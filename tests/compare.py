"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over views named like the tables."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", round(v, 9))
    if isinstance(v, bool):
        return ("2num", int(v))
    if isinstance(v, int):
        return ("2num", v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dict):
        return ("4map", tuple(sorted((str(k), _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("5list", tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return ("3text", str(v))


def spark_rows(df) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def sql_rows(names: list[str], rows: list[tuple], columns: list[str]) -> list[tuple]:
    pos = [names.index(c) for c in columns]
    return sorted(tuple(_norm(r[i]) for i in pos) for r in rows)


def assert_same_rows(df, tables_dir: str, sql: str, ignore: tuple[str, ...] = ()):
    """Multiset equality of the Spark rows and the SQL rows, doubles to 1e-9."""
    columns = [c for c in df.columns if c not in ignore]
    got = spark_rows(df.select(*columns))
    names, rows = duckdb_rows(tables_dir, sql)
    want = sql_rows(names, rows, columns)
    assert len(got) == len(want), f"{len(got)} rows, SQL gives {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i} differs: {g} != {w}"
