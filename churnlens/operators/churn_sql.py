"""Reference SQL (DuckDB dialect) for :mod:`churnlens.operators.churn`."""

from churnlens.operators.revenue_sql import _iso

_REASON = ("CASE WHEN reason_code IS NULL OR trim(reason_code) = '' THEN 'unknown' "
           "ELSE lower(trim(reason_code)) END")

CHURN_REASON_SUMMARY_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM churn_events)
SELECT CAST(date_trunc('month', {_iso('churn_date')}) AS DATE) AS churn_month, {_REASON} AS reason,
       COUNT(DISTINCT churn_event_id) AS events, COUNT(DISTINCT account_id) AS accounts,
       CAST(SUM(COALESCE(refund_amount_usd, 0)) AS DECIMAL(38,2)) AS refund_usd
FROM c GROUP BY 1, 2
"""

CHURN_FEEDBACK_TERMS_SQL = f"""
WITH c AS (SELECT DISTINCT churn_event_id, reason_code, feedback_text FROM churn_events
           WHERE feedback_text IS NOT NULL),
terms AS (
    SELECT churn_event_id, {_REASON} AS reason,
           unnest(regexp_split_to_array(lower(feedback_text), '[^\\p{{L}}]+')) AS term
    FROM c
),
per_event AS (SELECT reason, term, churn_event_id, COUNT(*) AS n FROM terms
              WHERE length(term) >= 3 GROUP BY 1, 2, 3)
SELECT reason, term, COUNT(*) AS events, SUM(n) AS occurrences FROM per_event GROUP BY 1, 2
"""
