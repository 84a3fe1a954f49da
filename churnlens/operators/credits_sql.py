"""Reference SQL (DuckDB dialect) for :mod:`churnlens.operators.credits`."""

_CREDITS = "COALESCE(elapsed_ms / 3600000.0 * CAST(credits_per_hour AS DOUBLE), 0)"

CREDIT_USAGE_DAILY_SQL = f"""
SELECT CAST(start_ts AS DATE) AS query_date, COUNT(*) AS queries, SUM({_CREDITS}) AS credits,
       SUM(elapsed_ms / 3600000.0) AS elapsed_hours, COUNT(DISTINCT user_name) AS users
FROM query_log GROUP BY 1
"""

CREDIT_TOP_USERS_SQL = f"""
WITH per_user AS (
    SELECT CAST(start_ts AS DATE) AS query_date, user_name, SUM({_CREDITS}) AS credits, COUNT(*) AS queries
    FROM query_log GROUP BY 1, 2
),
ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY query_date ORDER BY credits DESC, user_name ASC NULLS FIRST)
                   AS INTEGER) AS rank,
           SUM(credits) OVER (PARTITION BY query_date) AS day_credits
    FROM per_user
)
SELECT query_date, rank, user_name, credits,
       CASE WHEN day_credits <> 0 THEN credits / day_credits END AS share, queries
FROM ranked WHERE rank <= 3
"""

CREDIT_BY_QUERY_TYPE_SQL = f"""
SELECT CAST(date_trunc('month', start_ts) AS DATE) AS query_month, query_type, warehouse_name,
       COUNT(*) AS queries, SUM({_CREDITS}) AS credits,
       CAST(MEDIAN(elapsed_ms) AS DOUBLE) AS median_elapsed_ms
FROM query_log GROUP BY 1, 2, 3
"""

CREDIT_USAGE_HOURLY_STREAM_SQL = f"""
SELECT CAST(date_trunc('hour', start_ts) AS TIMESTAMP) AS window_start, warehouse_name,
       COUNT(*) AS queries, SUM({_CREDITS}) AS credits,
       COUNT(*) FILTER (WHERE elapsed_ms IS NULL) AS running
FROM query_log GROUP BY 1, 2
"""

CREDIT_BY_QUERY_PATTERN_SQL = r"""
WITH plain AS (
    SELECT user_name, elapsed_ms, credits_per_hour,
           regexp_replace(regexp_replace(regexp_replace(query_text,
               '/\*(.|\n)*?\*/', ' ', 'g'), '--[^\r\n]*', ' ', 'g'), '''[^'']*''', '?', 'g') AS t
    FROM query_log
),
patterns AS (
    SELECT *, lower(trim(regexp_replace(regexp_replace(regexp_replace(t,
               '\b[0-9]+\b', '?', 'g'), '\?(\s*,\s*\?)+', '?', 'g'), '\s+', ' ', 'g'))) AS pattern
    FROM plain
)
SELECT pattern, COUNT(*) AS queries, COUNT(DISTINCT user_name) AS users,
       SUM(COALESCE(elapsed_ms / 3600000.0 * CAST(credits_per_hour AS DOUBLE), 0)) AS credits
FROM patterns GROUP BY 1
"""
