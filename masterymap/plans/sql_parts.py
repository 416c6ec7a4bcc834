"""DuckDB SQL building blocks shared by the test SQL of the reports.

Each report module assembles its SQL from these common table expressions:
the activity lines of the three exports, their parse, the answers and the
scorable-question lookup. They restate the rules in plain SQL, separately
from the Spark operators.
"""

from __future__ import annotations


def trunc_int(x: str) -> str:
    """Double to int truncating toward zero; NaN or out of range gives NULL."""
    return (
        f"CASE WHEN {x} IS NULL OR isnan({x}) OR {x} <= -2147483649 "
        f"OR {x} >= 2147483648 THEN NULL ELSE CAST(trunc({x}) AS INTEGER) END"
    )


def int_text(x: str) -> str:
    """Text that is an optional '-' and ASCII digits in the int range, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({x}, '-?[0-9]+') "
        f"THEN try_cast({x} AS INTEGER) END"
    )


def long_text(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '-?[0-9]+') "
        f"THEN try_cast({x} AS BIGINT) END"
    )


LINES_CTE = """
lines AS (
    SELECT 'finish' AS kind, value AS line, dumped_at FROM log_finish
    UNION ALL SELECT 'wrong', value, dumped_at FROM log_wrong
    UNION ALL SELECT 'collect', value, dumped_at FROM log_collect
)"""

_TOKEN_OK = (
    "coalesce(regexp_full_match(trim(t, ' '), '-?[0-9]+') "
    "AND try_cast(trim(t, ' ') AS INTEGER) IS NOT NULL, false)"
)

PARSED_CTE = (
    LINES_CTE
    + """,
fielded AS (
    SELECT kind, line, dumped_at, string_split(line, '_') AS f FROM lines
),
listed AS (
    SELECT kind, line, dumped_at, len(f) AS n_fields, f[1] AS user_text,
           f[2] AS slot, f[3] AS id_field,
           regexp_replace(f[3], ',+$', '') AS id_list
    FROM fielded
),
tokened AS (
    SELECT *, CASE WHEN id_list = '' THEN []::VARCHAR[]
                   ELSE string_split(id_list, ',') END AS tokens
    FROM listed
),
parsed AS (
    SELECT kind, line, dumped_at, slot, tokens,
           """
    + int_text("user_text")
    + """ AS user_id,
           CASE WHEN n_fields < 3 THEN 'fewer than three fields'
                WHEN id_field = '' THEN 'empty id field'
                WHEN ("""
    + int_text("user_text")
    + """) IS NULL THEN 'user is not an int'
                WHEN id_list <> '' AND regexp_matches(id_list, '(^|,) *(,|$)')
                    THEN 'empty id in list'
                WHEN len(list_filter(tokens, lambda t: NOT """
    + _TOKEN_OK
    + """)) > 0 THEN 'id is not an int'
           END AS reason
    FROM tokened
),
judged AS (SELECT *, reason IS NOT NULL AS bad FROM parsed)"""
)

ANSWERS_CTE = (
    PARSED_CTE
    + """,
answers AS (
    SELECT kind, user_id, slot, CAST(trim(t, ' ') AS INTEGER) AS question_id
    FROM (SELECT kind, user_id, slot, unnest(tokens) AS t FROM judged WHERE NOT bad)
)"""
)

QUESTION_POINTS_CTE = """
qp AS (
    SELECT question_id, subject, year, area, points[-1] AS point_id
    FROM question_catalog
    WHERE question_id IS NOT NULL AND points IS NOT NULL AND subject IS NOT NULL
      AND year IS NOT NULL AND area IS NOT NULL AND len(points) > 2
)"""

SCORED_CTE = (
    ANSWERS_CTE
    + ","
    + QUESTION_POINTS_CTE
    + """,
scored AS (
    SELECT a.kind, a.user_id, q.subject, q.year, q.area, q.point_id
    FROM answers a JOIN qp q USING (question_id)
)"""
)

RATES_CTE = (
    SCORED_CTE
    + """,
counts AS (
    SELECT user_id, subject, year, area, point_id,
           CAST(count(*) FILTER (WHERE kind = 'finish') AS BIGINT) AS n_finish,
           CAST(count(*) FILTER (WHERE kind = 'wrong') AS BIGINT) AS n_wrong,
           CAST(count(*) FILTER (WHERE kind = 'collect') AS BIGINT) AS n_collect
    FROM scored GROUP BY ALL
),
rates AS (
    SELECT *, CAST(n_wrong AS DOUBLE) / (n_finish + n_wrong + n_collect) AS wrong_rate
    FROM counts WHERE n_finish + n_wrong > 0
)"""
)

WEAK_CTE = (
    RATES_CTE
    + """,
weak AS (SELECT * FROM rates WHERE wrong_rate > 0.3)"""
)

INDEXABLE_CTE = f"""
normalized AS (
    SELECT {trunc_int('_id')} AS question_id,
           {trunc_int('subject')} AS subject,
           {trunc_int('year')} AS year,
           {trunc_int('area')} AS area,
           CASE WHEN points IS NULL THEN NULL
                ELSE list_transform(points, lambda x: coalesce({trunc_int('x')}, 0)) END
               AS points
    FROM question_docs
),
pairs AS (
    SELECT coalesce(subject, 0) AS subject, year, area, points[3] AS point_id,
           question_id
    FROM normalized
    WHERE question_id IS NOT NULL AND points IS NOT NULL AND year IS NOT NULL
      AND area IS NOT NULL AND len(points) > 2
)"""

LATEST_CTE = """
latest AS (
    SELECT table_name, row_key, family, qualifier,
           arg_max(value, (version, value)) AS value, max(version) AS version
    FROM store_cells GROUP BY table_name, row_key, family, qualifier
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)
