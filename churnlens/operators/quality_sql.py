"""Reference SQL (DuckDB dialect) for the checks in :mod:`churnlens.operators.quality`."""

from churnlens.operators.revenue_sql import _iso

DUPLICATE_ID_VALUES_SQL = """
WITH ids AS (
    SELECT 'accounts' AS table_name, account_id AS id_value, md5(CAST(a AS VARCHAR)) AS h FROM accounts a
    UNION ALL SELECT 'subscriptions', subscription_id, md5(CAST(s AS VARCHAR)) FROM subscriptions s
    UNION ALL SELECT 'churn_events', churn_event_id, md5(CAST(c AS VARCHAR)) FROM churn_events c
    UNION ALL SELECT 'support_tickets', ticket_id, md5(CAST(t AS VARCHAR)) FROM support_tickets t
)
SELECT table_name, id_value, COUNT(*) AS occurrences, COUNT(DISTINCT h) AS distinct_rows
FROM ids WHERE id_value IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

DUPLICATE_USAGE_KEYS_SQL = """
SELECT usage_id, subscription_id, COUNT(*) AS occurrences, COUNT(DISTINCT loaded_at) AS versions
FROM feature_usage GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

ORPHAN_CHURN_ACCOUNTS_SQL = """
SELECT churn_event_id, account_id, churn_date, refund_amount_usd
FROM churn_events c
WHERE account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.account_id = c.account_id)
"""


def _rel(ct: str, cc: str, pt: str, pc: str) -> str:
    return f"""
SELECT '{ct}' AS child_table, '{cc}' AS child_column, '{pt}' AS parent_table, '{pc}' AS parent_column,
       COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE ch.{cc} IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE ch.{cc} IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       COUNT(DISTINCT ch.{cc}) FILTER (WHERE ch.{cc} IS NOT NULL AND p.k IS NULL) AS orphan_values
FROM {ct} ch LEFT JOIN (SELECT DISTINCT {pc} AS k FROM {pt} WHERE {pc} IS NOT NULL) p ON p.k = ch.{cc}"""


REFERENTIAL_INTEGRITY_REPORT_SQL = " UNION ALL ".join([
    _rel("feature_usage", "subscription_id", "subscriptions", "subscription_id"),
    _rel("subscriptions", "account_id", "accounts", "account_id"),
    _rel("churn_events", "account_id", "accounts", "account_id"),
    _rel("churn_events", "account_id", "subscriptions", "account_id"),
    _rel("support_tickets", "account_id", "accounts", "account_id"),
])

CONTRACT_DATE_ANOMALIES_SQL = f"""
WITH s AS (
    SELECT subscription_id, start_date AS start_text, end_date AS end_text,
           {_iso('start_date')} AS sd, {_iso('end_date')} AS ed
    FROM subscriptions
)
SELECT subscription_id, 'missing_start' AS anomaly, start_text, end_text FROM s
WHERE start_text IS NULL OR trim(start_text) = ''
UNION ALL
SELECT subscription_id, 'bad_start', start_text, end_text FROM s
WHERE start_text IS NOT NULL AND trim(start_text) <> '' AND sd IS NULL
UNION ALL
SELECT subscription_id, 'bad_end', start_text, end_text FROM s
WHERE end_text IS NOT NULL AND trim(end_text) <> '' AND ed IS NULL
UNION ALL
SELECT subscription_id, 'end_before_start', start_text, end_text FROM s
WHERE sd IS NOT NULL AND ed IS NOT NULL AND ed < sd
"""

_CATS = [("accounts", "plan_tier"), ("accounts", "industry"), ("accounts", "country"),
         ("accounts", "referral_source"), ("subscriptions", "plan_tier"),
         ("subscriptions", "billing_frequency"), ("feature_usage", "feature_name"),
         ("churn_events", "reason_code"), ("support_tickets", "priority")]

CATEGORY_VALUE_AUDIT_SQL = f"""
WITH v AS ({" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS raw_value FROM {t} WHERE {c} IS NOT NULL"
    for t, c in _CATS)}),
counts AS (SELECT table_name, column_name, raw_value, COUNT(*) AS rows FROM v GROUP BY 1, 2, 3),
ranked AS (
    SELECT *, FIRST_VALUE(raw_value) OVER (
        PARTITION BY table_name, column_name, lower(trim(raw_value))
        ORDER BY rows DESC, raw_value ASC) AS canonical
    FROM counts
)
SELECT table_name, column_name, raw_value, canonical, rows FROM ranked
WHERE trim(raw_value) <> trim(canonical) OR raw_value <> trim(raw_value)
"""

CHURN_DAY_REPEATS_SQL = f"""
WITH c AS (SELECT churn_event_id, account_id, {_iso('churn_date')} AS churn_date, refund_amount_usd
           FROM churn_events)
SELECT account_id, churn_date, COUNT(*) AS churn_rows, COUNT(DISTINCT churn_event_id) AS distinct_ids,
       CAST(COALESCE(SUM(refund_amount_usd), 0) AS DECIMAL(38,2)) AS refund_total
FROM c WHERE account_id IS NOT NULL AND churn_date IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""
