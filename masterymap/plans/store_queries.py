"""Reports on the keyed store: versioned reads, scans, records, upserts, deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterymap.operators import activity, cells, mastery
from masterymap.plans import sql_parts as S
from masterymap.plans import tables
from masterymap.session import new_work_path
from masterymap.sources.store import (
    CELL_COLUMNS,
    read_cells,
    read_delete_requests,
    write_cells,
)

# Version stamped on the cells a report writes (milliseconds since epoch).
REPORT_VERSION = 1800000000000


def newest_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest stored value of every cell, as a read at one version sees it."""
    return cells.latest_versions(tables.store_cells(spark, tables_dir), 1).select(
        *CELL_COLUMNS
    )


NEWEST_CELLS_SQL = S.with_ctes(S.LATEST_CTE) + " SELECT * FROM latest"


def newest_ten_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest ten versions of every cell, the store's retention."""
    return cells.latest_versions(tables.store_cells(spark, tables_dir), 10).select(
        *cells.CELL, "version", "value", "rank"
    )


NEWEST_TEN_VERSIONS_SQL = """
WITH per_version AS (
    SELECT table_name, row_key, family, qualifier, version, max(value) AS value
    FROM store_cells GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY table_name, row_key, family, qualifier ORDER BY version DESC)
        AS INTEGER) AS rank
    FROM per_version
)
SELECT * FROM ranked WHERE rank <= 10"""


def accuracy_range_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest accuracy results for row keys from rk0000000010 up to rk0000000020."""
    return cells.scan_cells(
        tables.store_cells(spark, tables_dir),
        table=cells.ACCURACY_TABLE,
        start="rk0000000010",
        stop="rk0000000020",
        family=cells.ACCURACY_FAMILY,
    )


ACCURACY_RANGE_SCAN_SQL = """
SELECT row_key, qualifier, arg_max(value, (version, value)) AS value,
       max(version) AS version
FROM store_cells
WHERE table_name = 'accuracy' AND family = 'accuracy_result'
  AND row_key >= 'rk0000000010' AND row_key < 'rk0000000020'
GROUP BY row_key, qualifier"""


def accuracy_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy records read back from the store as typed rows."""
    return cells.get_records(tables.store_cells(spark, tables_dir))


def _pick(q: str) -> str:
    return (
        f"arg_max(value, (family, version, value)) FILTER (WHERE qualifier = '{q}')"
    )


ACCURACY_RECORDS_SQL = f"""
SELECT row_key,
       {S.long_text(_pick('correct'))} AS correct,
       {S.long_text(_pick('error'))} AS error,
       {S.long_text(_pick('sum'))} AS sum,
       CASE WHEN {_pick('accuracy')} = 'NaN' THEN CAST('NaN' AS DOUBLE)
            WHEN regexp_full_match({_pick('accuracy')}, '-?[0-9]+(\\.[0-9]+)?')
            THEN CAST({_pick('accuracy')} AS DOUBLE) END AS accuracy,
       {_pick('submitTime')} AS submit_time,
       {S.long_text(_pick('evaluationAnswerTime'))} AS evaluation_answer_time,
       {_pick('name')} AS name
FROM store_cells WHERE table_name = 'accuracy' GROUP BY row_key"""


def upserted_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accuracy table after putting the record batch, written to a new location.

    The merged table is written below the shared folder and read back,
    never over the store it was computed from.
    """
    merged = cells.upsert_records(
        tables.store_cells(spark, tables_dir), tables.record_puts(spark, tables_dir)
    )
    target = new_work_path(spark, "accuracy-upsert")
    write_cells(
        merged.withColumn("table_name", F.lit(cells.ACCURACY_TABLE)), target, "overwrite"
    )
    return read_cells(spark, target).select(
        "row_key", "family", "qualifier", "value", "version"
    )


UPSERTED_ACCURACY_SQL = """
WITH puts AS (
    SELECT row_key, 'accuracy_result' AS family, q AS qualifier, v AS value, version
    FROM (
        SELECT row_key, version, unnest([
            struct_pack(q := 'correct', v := CAST(correct AS VARCHAR)),
            struct_pack(q := 'error', v := CAST(error AS VARCHAR)),
            struct_pack(q := 'sum', v := CAST(sum AS VARCHAR)),
            struct_pack(q := 'accuracy', v := CAST(accuracy AS VARCHAR)),
            struct_pack(q := 'submitTime', v := submit_time),
            struct_pack(q := 'evaluationAnswerTime',
                        v := CAST(evaluation_answer_time AS VARCHAR))
        ], recursive := true)
        FROM record_puts
    ) WHERE v IS NOT NULL
),
merged AS (
    SELECT row_key, family, qualifier, value, version FROM store_cells
    WHERE table_name = 'accuracy'
    UNION ALL SELECT * FROM puts
)
SELECT row_key, family, qualifier, arg_max(value, (version, value)) AS value,
       max(version) AS version
FROM merged GROUP BY row_key, family, qualifier"""


def store_without_deleted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after deleting every requested row whatever family it names."""
    return cells.delete_rows(
        tables.store_cells(spark, tables_dir), tables.cell_deletes(spark, tables_dir)
    )


STORE_WITHOUT_DELETED_ROWS_SQL = """
SELECT * FROM store_cells s
WHERE NOT EXISTS (
    SELECT 1 FROM cell_deletes d
    WHERE d.table_name = s.table_name AND d.row_key = s.row_key)"""


def store_without_deleted_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after deleting rows, families or columns as each request says."""
    return cells.delete_cells(
        tables.store_cells(spark, tables_dir), tables.cell_deletes(spark, tables_dir)
    )


STORE_WITHOUT_DELETED_CELLS_SQL = """
SELECT * FROM store_cells s
WHERE NOT EXISTS (
    SELECT 1 FROM cell_deletes d
    WHERE d.table_name = s.table_name AND d.row_key = s.row_key
      AND (d.family IS NULL
           OR (d.family = s.family AND (d.qualifier IS NULL OR d.qualifier = s.qualifier))))"""


def rewritten_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store written as a keyed table laid out by row key, then read back."""
    target = new_work_path(spark, "store-copy")
    write_cells(tables.store_cells(spark, tables_dir), target, "overwrite")
    return read_cells(spark, target)


REWRITTEN_STORE_SQL = "SELECT * FROM store_cells"


def point_key_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields of every distinct point key stored in the weak-points table."""
    return cells.split_point_keys(tables.store_cells(spark, tables_dir))


POINT_KEY_FIELDS_SQL = f"""
WITH k AS (
    SELECT DISTINCT qualifier, string_split(qualifier, ':') AS p
    FROM store_cells WHERE table_name = 'grasp'
),
t AS (
    SELECT qualifier, len(p) = 4 AS four,
           {S.int_text('p[1]')} AS a, {S.int_text('p[2]')} AS b,
           {S.int_text('p[3]')} AS c, {S.int_text('p[4]')} AS d
    FROM k
),
v AS (
    SELECT *, coalesce(four AND a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL
                       AND d IS NOT NULL, false) AS valid FROM t
)
SELECT qualifier, CASE WHEN valid THEN a END AS subject, CASE WHEN valid THEN b END AS year,
       CASE WHEN valid THEN c END AS area, CASE WHEN valid THEN d END AS point_id, valid
FROM v"""


def stored_learner_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each learner's weak-point profile read back from the stored table."""
    return cells.stored_profiles(tables.store_cells(spark, tables_dir))


_GRASP_LATEST = """
g AS (
    SELECT row_key, qualifier, arg_max(value, (version, value)) AS value,
           max(version) AS version
    FROM store_cells WHERE table_name = 'grasp' AND family = 'base_info'
    GROUP BY row_key, qualifier
)"""

STORED_LEARNER_PROFILES_SQL = (
    S.with_ctes(_GRASP_LATEST)
    + """ SELECT row_key, CAST(count(*) AS BIGINT) AS n_points,
       map_from_entries(list(struct_pack(k := qualifier,
           v := CASE WHEN regexp_full_match(value, '-?[0-9]+(\\.[0-9]+)?')
                     THEN CAST(value AS DOUBLE) END))) AS weak_points
    FROM g GROUP BY row_key"""
)


def _current_weak_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    answers = activity.parse_activity(tables.activity_lines(spark, tables_dir))
    scored = activity.scored_sums(answers, tables.questions(spark, tables_dir))
    return cells.rate_cells(mastery.weak_points(scored), REPORT_VERSION)


def stale_weak_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored weak points that the current activity no longer makes weak."""
    return cells.stale_weak_points(
        tables.store_cells(spark, tables_dir), _current_weak_cells(spark, tables_dir)
    )


STALE_WEAK_POINTS_SQL = (
    S.with_ctes(S.WEAK_CTE, _GRASP_LATEST)
    + """ SELECT row_key, qualifier, value, version FROM g
    WHERE NOT EXISTS (
        SELECT 1 FROM weak w
        WHERE CAST(w.user_id AS VARCHAR) = g.row_key
          AND concat_ws(':', w.subject, w.year, w.area, w.point_id) = g.qualifier)"""
)


def compacted_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table of the store with its newest ten versions per cell, without deleted ones.

    The compacted store is written to a new location and read from there.
    """
    history = read_cells(spark, tables.table_path(tables_dir, "store_history"))
    deletions = read_delete_requests(
        spark, tables.table_path(tables_dir, "store_history_deletes"), versioned=True
    )
    path = new_work_path(spark, "store")
    write_cells(cells.compact_store(history, deletions), path, "overwrite")
    return read_cells(spark, path)


COMPACTED_STORE_SQL = """
WITH gone AS (
    SELECT table_name, row_key, family AS f, CASE WHEN family IS NOT NULL THEN qualifier END AS q,
           version AS until
    FROM store_history_deletes
),
kept AS (
    SELECT table_name, row_key, family, qualifier, version, max(value) AS value
    FROM store_history h
    WHERE NOT EXISTS (
        SELECT 1 FROM gone g
        WHERE g.table_name = h.table_name AND g.row_key = h.row_key
          AND coalesce(g.f = h.family, true) AND coalesce(g.q = h.qualifier, true)
          AND g.until >= h.version)
    GROUP BY ALL
)
SELECT * FROM kept
QUALIFY row_number() OVER (
    PARTITION BY table_name, row_key, family, qualifier ORDER BY version DESC) <= 10"""
