"""Reports on accounts and export files that repeat others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from masterymap.operators import activity, likeness
from masterymap.plans import sql_parts as S
from masterymap.plans import tables


def like_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of learner accounts with nearly the same answers, which may be shared or copied."""
    return likeness.like_accounts(
        activity.parse_activity(tables.delivered_lines(spark, tables_dir))
    )


# Compares all pairs; the report may miss one in twenty.
ALL_LIKE_ACCOUNTS_SQL = (
    S.with_ctes(S.ANSWERS_CTE.replace(S.LINES_CTE, """
lines AS (SELECT kind, value AS line, dumped_at FROM activity_lines)"""))
    + """,
items AS (SELECT DISTINCT user_id, kind, question_id FROM answers WHERE kind IN ('finish', 'wrong')),
sizes AS (SELECT user_id, count(*) AS n FROM items GROUP BY user_id HAVING count(*) >= 20),
pairs AS (
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_shared
    FROM items a JOIN items b USING (kind, question_id) WHERE a.user_id < b.user_id GROUP BY ALL
)
SELECT user_a, user_b, a.n AS n_a, b.n AS n_b, n_shared, n_shared / (a.n + b.n - n_shared) AS similarity
FROM pairs JOIN sizes a ON a.user_id = user_a JOIN sizes b ON b.user_id = user_b
WHERE n_shared / (a.n + b.n - n_shared) >= 0.5"""
)


def repeated_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files that were delivered again under another name, whole or in part."""
    return likeness.repeated_files(tables.delivered_lines(spark, tables_dir))


REPEATED_FILES_SQL = """
WITH n AS (SELECT file_name, value, count(*) AS n FROM activity_lines GROUP BY ALL),
sizes AS (SELECT file_name, sum(n) AS n FROM n GROUP BY ALL),
shared AS (
    SELECT a.file_name AS file_a, b.file_name AS file_b, sum(least(a.n, b.n)) AS n_shared
    FROM n a JOIN n b USING (value) WHERE a.file_name < b.file_name GROUP BY ALL
)
SELECT file_a, file_b, a.n AS n_a, b.n AS n_b, n_shared
FROM shared JOIN sizes a ON a.file_name = file_a JOIN sizes b ON b.file_name = file_b
WHERE 2 * n_shared >= least(a.n, b.n)"""
