"""Keyed-store operators over a whole table of cells.

A store read at one version sees, per cell (table, row key, family,
qualifier), the newest version; among rows of equal version the greatest
value in byte order wins, and exact repeats count once. Scans, record
reads, upserts and deletes are all expressed over that rule as grouped
aggregations and joins, never row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from masterymap.functions import (
    compose_key,
    decimal_text_to_double,
    double_text,
    int_text,
    long_text,
)

CELL = ("table_name", "row_key", "family", "qualifier")

GRASP_TABLE = "grasp"
GRASP_FAMILY = "base_info"
POINT_QUESTION_TABLE = "ztk_point_question"
SUBJECT_POINT_TABLE = "ztk_subject_point"
# Family and qualifier that hold each index.
INDEX_COLUMNS = {
    POINT_QUESTION_TABLE: ("question_info", "questions"),
    SUBJECT_POINT_TABLE: ("point_info", "points"),
}
ACCURACY_TABLE = "accuracy"
ACCURACY_FAMILY = "accuracy_result"

# Accuracy records: stored qualifier, output column and type.
ACCURACY_FIELDS = (
    ("correct", "correct", "bigint"),
    ("error", "error", "bigint"),
    ("sum", "sum", "bigint"),
    ("accuracy", "accuracy", "double"),
    ("submitTime", "submit_time", "string"),
    ("evaluationAnswerTime", "evaluation_answer_time", "bigint"),
    ("name", "name", "string"),
)
# The record columns an accuracy put writes, with their stored qualifiers.
ACCURACY_PUT_COLUMNS = (
    ("correct", "correct"),
    ("error", "error"),
    ("sum", "sum"),
    ("accuracy", "accuracy"),
    ("submit_time", "submitTime"),
    ("evaluation_answer_time", "evaluationAnswerTime"),
)


def latest_versions(
    cells: DataFrame, n: int = 1, keys: Sequence[str] = CELL
) -> DataFrame:
    """The newest ``n`` versions of every cell.

    ``n=1`` is one grouped aggregation: the maximum of (version, value),
    partially aggregated before the shuffle, so a cell with very many
    versions costs no more than any other. For ``n>1`` the distinct
    versions are ranked per cell; Spark limits each cell to its top ``n``
    on the map side before the shuffle. ``rank`` numbers the kept versions
    from 1 for the newest.
    """
    keys = list(keys)
    if n < 1:
        raise ValueError("n must be at least 1")
    if n == 1:
        newest = cells.groupBy(*keys).agg(
            F.max(F.struct("version", "value")).alias("newest")
        )
        return newest.select(
            *keys,
            F.col("newest.value").alias("value"),
            F.col("newest.version").alias("version"),
        )
    order = Window.partitionBy(*keys).orderBy(F.col("version").desc())
    kept = cells.withColumn("rank", F.dense_rank().over(order)).where(
        F.col("rank") <= n
    )
    return kept.groupBy(*keys, "version").agg(
        F.max("value").alias("value"), F.first("rank").cast("int").alias("rank")
    )


def scan_cells(
    cells: DataFrame,
    table: str,
    start: str,
    stop: str,
    family: str,
    qualifier: str | None = None,
) -> DataFrame:
    """Newest cells of one family for ``start <= row_key < stop`` in byte order.

    The range and equality filters reach the Parquet scan, so a store laid
    out by row key reads only the overlapping row groups.
    """
    rows = cells.where(
        (F.col("table_name") == F.lit(table))
        & (F.col("family") == F.lit(family))
        & (F.col("row_key") >= F.lit(start))
        & (F.col("row_key") < F.lit(stop))
    )
    if qualifier is not None:
        rows = rows.where(F.col("qualifier") == F.lit(qualifier))
    return latest_versions(rows, 1, ("row_key", "qualifier")).select(
        "row_key", "qualifier", "value", "version"
    )


def _decode(value: F.Column, kind: str) -> F.Column:
    if kind == "bigint":
        return long_text(value)
    if kind == "int":
        return int_text(value)
    if kind == "double":
        return decimal_text_to_double(value)
    return value


def get_records(
    cells: DataFrame,
    table: str = ACCURACY_TABLE,
    fields: Sequence[tuple[str, str, str]] = ACCURACY_FIELDS,
    keys: DataFrame | Sequence[str] | None = None,
) -> DataFrame:
    """Typed records, one per row key with any cell of the table.

    Fields ignore the family: when a qualifier lives in several families
    of a row, the family greatest in byte order wins, and within it the
    newest version. That is one maximum over (family, version, value) per
    qualifier, all taken in a single grouped aggregation per row key.
    ``keys`` restricts the read to those rows; a key without cells gives no
    record. A few keys given as texts reach the Parquet scan, which then skips
    files and row groups without them; many keys come as a frame with
    ``row_key``. Unparsable text gives null.
    """
    rows = cells.where(F.col("table_name") == F.lit(table))
    if keys is not None and not isinstance(keys, DataFrame):
        rows = rows.where(F.col("row_key").isin(*keys))
    elif keys is not None:
        rows = rows.join(keys.select("row_key"), "row_key", "left_semi")
    winner = F.struct("family", "version", "value")
    aggs = [
        F.max(F.when(F.col("qualifier") == F.lit(q), winner)).alias(name)
        for q, name, _ in fields
    ]
    grouped = rows.groupBy("row_key").agg(*aggs)
    return grouped.select(
        "row_key",
        *[
            _decode(F.col(f"{name}.value"), kind).alias(name)
            for _, name, kind in fields
        ],
    )


def record_cells(
    records: DataFrame,
    table: str = ACCURACY_TABLE,
    family: str = ACCURACY_FAMILY,
    columns: Sequence[tuple[str, str]] = ACCURACY_PUT_COLUMNS,
) -> DataFrame:
    """Encode records as cells at each record's version; null columns write nothing.

    Integers become plain decimals, doubles the shortest text that reads
    back as the same value, strings stay unchanged.
    """
    types = dict(records.dtypes)

    def text(c: str) -> F.Column:
        if types[c] in ("double", "float"):
            return double_text(F.col(c))
        return F.col(c).cast("string")

    entries = F.array(
        *[
            F.struct(F.lit(q).alias("qualifier"), text(c).alias("value"))
            for c, q in columns
        ]
    )
    exploded = records.select(
        "row_key", "version", F.explode(entries).alias("cell")
    ).where(F.col("cell.value").isNotNull())
    return exploded.select(
        F.lit(table).alias("table_name"),
        "row_key",
        F.lit(family).alias("family"),
        F.col("cell.qualifier").alias("qualifier"),
        F.col("cell.value").alias("value"),
        "version",
    )


def current_cells(cells: DataFrame) -> DataFrame:
    """The newest version of every cell, without cells whose newest value is null.

    A null value marks a cell as deleted from that version on.
    """
    return latest_versions(cells, 1).where(F.col("value").isNotNull())


def compact(cells: DataFrame, current: DataFrame, family: str = "base_info") -> DataFrame:
    """The newest cells of a table; those of ``family`` only if ``current`` lists them.

    ``current`` holds (row_key, qualifier). Compacting the result again changes
    nothing.
    """
    key = ["row_key", "family", "qualifier"]
    newest = latest_versions(cells, 1, key)
    listed = current.select("row_key", "qualifier", F.lit(family).alias("family")).distinct()
    return newest.where(F.col("family").eqNullSafe(F.lit(family))).join(
        listed, key, "left_semi"
    ).unionByName(newest.where(~F.col("family").eqNullSafe(F.lit(family)))).select(
        *key, "value", "version"
    )


def without_deletions(cells: DataFrame, deletions: DataFrame) -> DataFrame:
    """Cell versions greater than every deletion that reaches them.

    A deletion holds up to and including its version: in the whole row if its
    family is null, in that family if only its qualifier is null, otherwise in
    one cell. A stored null value deletes its cell's earlier versions. Deletions
    are summed up before they meet the cells: for rows and families together,
    then for single cells.
    """
    row, until = ["table_name", "row_key"], F.max("version").alias("until")
    family = F.col("family")
    wide = deletions.where("family is null or qualifier is null").groupBy(*row, "family").agg(until)
    of_rows = wide.groupBy(*row).agg(
        F.max(F.when(family.isNull(), F.col("until"))).alias("row_until"),
        F.map_from_entries(
            F.collect_list(F.when(family.isNotNull(), F.struct("family", "until")))
        ).alias("family_until"),
    )
    marks = cells.where("value is null").select(*CELL, (F.col("version") - 1).alias("version"))
    single = deletions.where("family is not null and qualifier is not null").select(*CELL, "version")
    of_cells = single.unionByName(marks).groupBy(*CELL).agg(until)
    gone = F.greatest("row_until", F.element_at("family_until", family), "until")
    return (
        cells.where("value is not null")
        .join(of_rows, row, "left")
        .join(of_cells, list(CELL), "left")
        .where(gone.isNull() | (F.col("version") > gone))
        .select(*cells.columns)
    )


def compact_store(cells: DataFrame, deletions: DataFrame, versions: int = 10) -> DataFrame:
    """The newest ``versions`` versions of every cell that deletions leave, one row each.

    Deleted versions don't count among them, nor do exact repeats. Reads at the
    newest version stay the same, and compacting again changes nothing.
    """
    kept = latest_versions(without_deletions(cells, deletions), versions)
    return kept.select(*CELL, "value", "version")


def upsert_records(
    cells: DataFrame,
    records: DataFrame,
    table: str = ACCURACY_TABLE,
    family: str = ACCURACY_FAMILY,
) -> DataFrame:
    """The table's newest cells after putting ``records``.

    Newer versions hide older ones; equal versions resolve to the greatest
    value; applying the same batch twice gives the same result.
    """
    stored = cells.where(F.col("table_name") == F.lit(table))
    merged = stored.unionByName(record_cells(records, table, family))
    return latest_versions(merged, 1).select(
        "row_key", "family", "qualifier", "value", "version"
    )


def delete_rows(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Remove every cell of each requested (table, row key), any family."""
    targets = requests.select("table_name", "row_key")
    return cells.join(targets, ["table_name", "row_key"], "left_anti")


def delete_cells(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Remove rows, families or single columns as each request specifies.

    A null family deletes the whole row (its qualifier is ignored); a
    family with a null qualifier deletes that family; both delete every
    version of one column. Requests are first folded to one row per
    (table, row key), so the store meets them in a single join.
    """
    fam = F.col("family")
    qual = F.col("qualifier")
    folded = requests.groupBy("table_name", "row_key").agg(
        F.bool_or(fam.isNull()).alias("whole_row"),
        F.collect_set(F.when(fam.isNotNull() & qual.isNull(), fam)).alias(
            "families"
        ),
        F.collect_set(
            F.when(
                fam.isNotNull() & qual.isNotNull(),
                F.struct(fam.alias("f"), qual.alias("q")),
            )
        ).alias("columns"),
    )
    joined = cells.join(folded, ["table_name", "row_key"], "left")
    covered = (
        F.coalesce(F.col("whole_row"), F.lit(False))
        | F.coalesce(F.array_contains("families", fam), F.lit(False))
        | F.coalesce(
            F.array_contains(
                "columns", F.struct(fam.alias("f"), qual.alias("q"))
            ),
            F.lit(False),
        )
    )
    return joined.where(~covered).select(*cells.columns)


def rate_cells(
    weak: DataFrame,
    version: int,
    family: str = GRASP_FAMILY,
    table: str = GRASP_TABLE,
) -> DataFrame:
    """Weak points as cells: row key user id, qualifier point key, value rate text."""
    return weak.select(
        F.lit(table).alias("table_name"),
        F.col("user_id").cast("string").alias("row_key"),
        F.lit(family).alias("family"),
        compose_key("subject", "year", "area", "point_id").alias("qualifier"),
        double_text(F.col("wrong_rate")).alias("value"),
        F.lit(version).cast("bigint").alias("version"),
    )


def rate_cells_by_row(weak: DataFrame, version: int) -> DataFrame:
    """The cells of :func:`rate_cells`, spread by ranges of their row key.

    Learner-points travel as numbers and become text where they are written,
    once; :func:`write_cells` takes them as they lie with ``spread=True``.
    """
    return rate_cells(weak.repartitionByRange(F.col("user_id").cast("string")), version)


def index_cells(
    index: DataFrame,
    key_columns: Sequence[str],
    value: str,
    family: str,
    qualifier: str,
    version: int,
    table: str,
) -> DataFrame:
    """One fixed-name cell per index key; the row key joins the key columns by ':'."""
    return index.select(
        F.lit(table).alias("table_name"),
        compose_key(*key_columns).alias("row_key"),
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        F.col(value).alias("value"),
        F.lit(version).cast("bigint").alias("version"),
    )


def split_point_keys(cells: DataFrame, table: str = GRASP_TABLE) -> DataFrame:
    """Typed subject, year, area and point of each distinct stored point key.

    A key that is not exactly four int-range integers joined by ':' (for
    example a truncated '1:2018:') gives nulls and ``valid = false``.
    """
    qualifiers = (
        cells.where(F.col("table_name") == F.lit(table)).select("qualifier").distinct()
    )
    parts = F.split("qualifier", ":", -1)
    typed = [int_text(F.get(parts, i)) for i in range(4)]
    valid = (F.size(parts) == 4) & typed[0].isNotNull() & typed[1].isNotNull() & (
        typed[2].isNotNull() & typed[3].isNotNull()
    )
    names = ("subject", "year", "area", "point_id")
    return qualifiers.select(
        "qualifier",
        *[F.when(valid, t).alias(n) for t, n in zip(typed, names)],
        valid.alias("valid"),
    )


def stored_weak_points(cells: DataFrame) -> DataFrame:
    """Newest grasp cells of the weak-point family that aren't deleted.

    Columns: row_key, qualifier, value, version.
    """
    grasp = cells.where(
        (F.col("table_name") == F.lit(GRASP_TABLE))
        & (F.col("family") == F.lit(GRASP_FAMILY))
    )
    return latest_versions(grasp, 1, ("row_key", "qualifier")).where("value is not null")


def stored_profiles(cells: DataFrame) -> DataFrame:
    """Each learner's stored weak points as point key -> rate, and their number."""
    stored = stored_weak_points(cells)
    return stored.groupBy("row_key").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    "qualifier",
                    decimal_text_to_double(F.col("value"), allow_nan=False),
                )
            )
        ).alias("weak_points"),
    )


def stale_weak_points(cells: DataFrame, current_cells: DataFrame) -> DataFrame:
    """Stored weak points that the current run no longer lists.

    ``current_cells`` are this run's grasp cells (see :func:`rate_cells`).
    Malformed stored keys are never current, so they are listed too.
    """
    current = current_cells.select("row_key", "qualifier")
    return stored_weak_points(cells).join(
        current, ["row_key", "qualifier"], "left_anti"
    ).select("row_key", "qualifier", "value", "version")


def index_changes(fresh: DataFrame, cells: DataFrame) -> DataFrame:
    """Index rows that are new, changed, gone or the same as the newest stored ones.

    ``fresh`` holds freshly built cells of the index tables; the stored
    side is the newest cells of the same tables. Of a stored row with several
    columns, the one that holds the index counts.
    """
    row = ["table_name", "row_key"]
    stored = current_cells(cells.where(F.col("table_name").isin(*INDEX_COLUMNS)))
    column = F.struct("table_name", "family", "qualifier")
    own = column.isin(*(F.struct(*map(F.lit, (t, *c))) for t, c in INDEX_COLUMNS.items()))
    old = stored.groupBy(*row).agg(F.max_by("value", F.coalesce(own, F.lit(False))).alias("old_value"))
    new = fresh.select(*row, F.col("value").alias("new_value"))
    both = old.join(new, row, "full")
    change = (
        F.when(F.col("old_value").isNull(), F.lit("new"))
        .when(F.col("new_value").isNull(), F.lit("gone"))
        .when(F.col("old_value") != F.col("new_value"), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return both.select(
        "table_name", "row_key", change.alias("change"), "old_value", "new_value"
    )
