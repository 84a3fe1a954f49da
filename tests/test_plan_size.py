"""Reports over time lines move small rows between tasks, not the days and months that a subscription becomes."""

import datetime as dt

from pyspark.sql import functions as F

from churnlens.operators import audit, leakage, reports


def inputs(spark):
    subs = spark.createDataFrame([(f"S{i}", f"A{i % 3}", "pro", dt.date(2024, 1, 5), dt.date(2024, 3, 9), 50) for i in range(9)],
                                 "subscription_id string, account_id string, plan_tier string, start_date date, end_date date, mrr_amount int")
    used = spark.createDataFrame([("S1", dt.date(2024, 5, 6), 1), ("S1", dt.date(2024, 5, 7), 1), ("S2", dt.date(2024, 2, 6), 1)],
                                 "subscription_id string, usage_date date, usage_count long")
    left = spark.createDataFrame([("A2", dt.date(2024, 2, 1), 0), ("A2", dt.date(2024, 2, 1), 0)], "account_id string, churn_date date, refund_amount_usd int")
    return subs.withColumn("mrr_amount", F.col("mrr_amount").cast("decimal(18,2)")), used, left, spark.sql("SELECT explode(sequence(DATE'2023-12-01', DATE'2024-06-30')) AS cl_date")


def below(plan: str, node: str) -> list[str]:
    """The text of the plan below each of its nodes of that name."""
    lines, found = plan.splitlines(), []
    for i, line in enumerate(lines):
        if node in line:
            depth = line.index(node)
            rest = lines[i + 1:]
            end = next((k for k, x in enumerate(rest) if len(x) - len(x.lstrip(" :+-*")) <= depth), len(rest))
            found.append("\n".join(rest[:end]))
    return found


def run_plan(df) -> tuple[list, str]:
    """The rows, and the plan as it was carried out."""
    plan = df._jdf.queryExecution().executedPlan()
    rows = plan.executeCollectPublic()
    return list(rows), plan.toString().split("Initial Plan")[0]


def test_leakage_sends_no_subscription_months_to_every_task(spark):
    found = leakage.revenue_leakage(*inputs(spark))
    assert [(r.subscription_id, r.month, r.misuse_days) for r in found.collect()] == [("S1", dt.date(2024, 5, 1), 2)]
    _, plan = run_plan(found)
    assert "explode(filter(" in plan and not any("explode(filter(" in x for x in below(plan, "BroadcastExchange"))


def test_daily_counts_shuffle_sets_of_days(spark):
    daily = audit.daily_usage_audit(*inputs(spark), mark_copies=True)
    found = reports.usage_status_daily_counts(daily)
    want = daily.groupBy("cl_date", "usage_status").agg(F.count("*"), F.countDistinct("subscription_id"), F.countDistinct("account_id"))
    assert sorted(found.collect()) == sorted(want.collect())
    assert found.where("audit_rows > subscriptions").count() == 1
    _, plan = run_plan(found)
    assert "account_id" in plan and "Expand" not in plan
