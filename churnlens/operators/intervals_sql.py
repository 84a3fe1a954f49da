"""Reference SQL (DuckDB dialect) for :mod:`churnlens.operators.intervals`.

Renewal chains (a transitive closure) are checked by a brute-force test instead.
"""

from churnlens.operators.revenue_sql import _iso

_PERIODS = f"""
p AS (
    SELECT subscription_id, account_id, {_iso('start_date')} AS s, {_iso('end_date')} AS e, plan_tier
    FROM subscriptions
)"""

OVERLAPPING_SUBSCRIPTIONS_SQL = f"""
WITH {_PERIODS},
q AS (SELECT * FROM p WHERE account_id IS NOT NULL AND s IS NOT NULL AND (e IS NULL OR e >= s))
SELECT a.account_id, a.subscription_id AS subscription_a, b.subscription_id AS subscription_b,
       greatest(a.s, b.s) AS overlap_start,
       CASE WHEN a.e IS NULL THEN b.e WHEN b.e IS NULL THEN a.e ELSE least(a.e, b.e) END AS overlap_end,
       CAST(CASE WHEN a.e IS NULL AND b.e IS NULL THEN NULL
                 ELSE (CASE WHEN a.e IS NULL THEN b.e WHEN b.e IS NULL THEN a.e ELSE least(a.e, b.e) END)
                      - greatest(a.s, b.s) + 1 END AS INTEGER) AS overlap_days
FROM q a JOIN q b ON a.account_id = b.account_id AND a.subscription_id < b.subscription_id
WHERE (a.e IS NULL OR a.e >= b.s) AND (b.e IS NULL OR b.e >= a.s)
"""

SUBSCRIPTION_SURVIVAL_CURVE_SQL = f"""
WITH {_PERIODS},
q AS (
    SELECT lower(trim(plan_tier)) AS tier,
           (e IS NOT NULL AND e <= DATE '2025-12-31') AS event,
           CASE WHEN e IS NOT NULL AND e <= DATE '2025-12-31' THEN e - s + 1
                ELSE DATE '2025-12-31' - s + 1 END AS age
    FROM p WHERE s IS NOT NULL AND s <= DATE '2025-12-31' AND NOT (e IS NOT NULL AND e < s)
),
ev AS (
    SELECT tier, age, COUNT(*) FILTER (WHERE event) AS d,
           (SELECT COUNT(*) FROM q q2 WHERE q2.tier IS NOT DISTINCT FROM q.tier AND q2.age >= q.age) AS n
    FROM q GROUP BY tier, age
),
grid AS (SELECT DISTINCT tier, a.age_days FROM q,
         (SELECT unnest([30, 90, 180, 365, 730]) AS age_days) a)
SELECT g.tier, CAST(g.age_days AS INTEGER) AS age_days,
       COALESCE((SELECT product(1 - CAST(ev.d AS DOUBLE) / ev.n) FROM ev
                 WHERE ev.tier IS NOT DISTINCT FROM g.tier AND ev.age <= g.age_days AND ev.d > 0), 1.0)
           AS survival,
       (SELECT COUNT(*) FROM q WHERE q.tier IS NOT DISTINCT FROM g.tier AND q.age >= g.age_days) AS at_risk
FROM grid g
"""
