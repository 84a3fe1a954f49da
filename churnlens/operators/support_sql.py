"""Reference SQL (DuckDB dialect) for :mod:`churnlens.operators.support`."""

from churnlens.operators.revenue_sql import _iso


def _ts(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
            f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN TRY_CAST({col} AS TIMESTAMP) END")


TICKETS_CTE = f"""
t AS (
    SELECT ticket_id, account_id, CAST({_ts('submitted_at')} AS DATE) AS submitted_at,
           {_ts('closed_at')} AS closed_at, resolution_time_hours, priority,
           first_response_time_minutes, satisfaction_score, escalation_flag
    FROM support_tickets
)"""

SUPPORT_TICKET_SLA_SQL = f"""
WITH {TICKETS_CTE}
SELECT CAST(date_trunc('month', submitted_at) AS DATE) AS submitted_month, lower(trim(priority)) AS priority,
       COUNT(*) AS tickets, COUNT(closed_at) AS closed,
       CAST(MEDIAN(resolution_time_hours) AS DOUBLE) AS median_resolution_hours,
       CAST(MEDIAN(first_response_time_minutes) AS DOUBLE) AS median_first_response_minutes,
       AVG(satisfaction_score) AS avg_satisfaction,
       COUNT(*) FILTER (WHERE escalation_flag) AS escalated
FROM t GROUP BY 1, 2
"""

TICKET_BACKLOG_DAILY_SQL = f"""
WITH {TICKETS_CTE},
tt AS (SELECT submitted_at AS s, CAST(closed_at AS DATE) AS c FROM t WHERE submitted_at IS NOT NULL)
SELECT cal.cl_date,
       (SELECT COUNT(*) FROM tt WHERE tt.s <= cal.cl_date AND (tt.c IS NULL OR tt.c > cal.cl_date))
           AS open_tickets,
       (SELECT COUNT(*) FROM tt WHERE tt.s = cal.cl_date) AS opened,
       (SELECT COUNT(*) FROM tt WHERE tt.c = cal.cl_date) AS closed
FROM (SELECT DISTINCT cl_date FROM calendar) cal
"""

TICKETS_BEFORE_CHURN_SQL = f"""
WITH {TICKETS_CTE},
ev AS (SELECT DISTINCT churn_event_id, account_id, {_iso('churn_date')} AS churn_date FROM churn_events),
e AS (SELECT * FROM ev WHERE churn_date IS NOT NULL)
SELECT e.churn_event_id, e.account_id, e.churn_date,
       COUNT(t.ticket_id) AS tickets,
       COUNT(t.ticket_id) FILTER (WHERE t.escalation_flag) AS escalated,
       AVG(t.satisfaction_score) AS avg_satisfaction,
       COUNT(t.ticket_id) FILTER (WHERE t.closed_at IS NULL OR CAST(t.closed_at AS DATE) > e.churn_date)
           AS open_at_churn
FROM e LEFT JOIN t ON t.account_id = e.account_id
                  AND t.submitted_at BETWEEN e.churn_date - INTERVAL 90 DAY AND e.churn_date
GROUP BY 1, 2, 3
"""
