"""Reference SQL (DuckDB dialect) for peak load: at each start or midnight, count the queries that run."""

WAREHOUSE_PEAK_LOAD_SQL = """
WITH q AS (
    SELECT warehouse_name, start_ts AS s, start_ts + to_milliseconds(elapsed_ms) AS e FROM query_log WHERE elapsed_ms > 0
),
days AS (
    SELECT warehouse_name, unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d, s, e FROM q
),
parts AS (SELECT warehouse_name, CAST(d AS DATE) AS run_date, greatest(s, d) AS s, least(e, d + INTERVAL 1 DAY) AS e FROM days),
loads AS (
    SELECT a.warehouse_name, a.run_date, a.s AS moment, count(*) AS n
    FROM (SELECT DISTINCT warehouse_name, run_date, s FROM parts) a
    JOIN parts b ON b.warehouse_name = a.warehouse_name AND b.run_date = a.run_date AND b.s <= a.s AND b.e > a.s GROUP BY ALL
),
reached AS (SELECT *, max(e) OVER (PARTITION BY warehouse_name, run_date ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS upto FROM parts),
busy AS (
    SELECT warehouse_name, run_date, SUM(greatest(0, epoch_us(e) - epoch_us(greatest(s, coalesce(upto, s))))) / 3.6e9 AS busy_hours
    FROM reached GROUP BY ALL
)
SELECT warehouse_name, run_date, max(n) AS peak_queries, arg_min(moment, (-n, moment)) AS peak_at, any_value(busy_hours) AS busy_hours
FROM loads JOIN busy USING (warehouse_name, run_date) GROUP BY ALL
"""
