"""Revenue as it is invoiced and as it is earned: annual contracts are paid in advance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.text import norm_category
from churnlens.operators.timeline import calendar_day_list, date_array, month_of, spread_for_fan_out

MONEY = "decimal(38,2)"
YEAR = 12


def deferred_revenue(subs: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per account (NULL is one account) and calendar month what is invoiced and earned, and what is deferred by its end.

    A contract earns its monthly amount in each month from its start to its end. An annual one invoices up to twelve
    months together at its start and every twelfth month after it, any other one each month. So what a subscription has
    deferred at a month's end is its amount times the invoiced months that are still to come, and follows from the
    month alone, also where the contract began before the calendar. Months in which all three are 0 are left out.
    """
    months = date_array(sorted({month_of(d) for d in calendar_day_list(calendar)}))
    start, end, amount = F.trunc("start_date", "month"), F.trunc("end_date", "month"), F.coalesce("mrr_amount", F.lit(0)).cast(MONEY)

    def number(month: Column) -> Column:
        return F.year(month) * 12 + F.month(month)

    annual = F.coalesce(norm_category("billing_frequency") == "annual", F.lit(False))
    terms = (subs.where("start_date is not null").select("subscription_id", "account_id", start.alias("first"), annual.alias("annual"), amount.alias("amount"),
                                                        (number(end) - number(start) + 1).alias("length"))
             .where("amount != 0 and (length is null or length > 0)"))
    lines = (spread_for_fan_out(terms, "subscription_id").withColumn("month_trunc", F.explode(F.filter(months, lambda m: m >= F.col("first"))))
             .withColumn("at", number(F.col("month_trunc")) - number(F.col("first"))).where("length is null or at < length"))
    into_year = F.col("at") % YEAR
    together = F.when(F.col("annual"), F.least(F.lit(YEAR), F.col("length") - F.col("at") + into_year)).otherwise(1)
    invoiced = F.when(~F.col("annual") | (into_year == 0), together).otherwise(0)
    to_come = F.when(F.col("annual"), together - into_year - 1).otherwise(0)
    sums = lines.groupBy("account_id", "month_trunc").agg(*(F.sum(F.col("amount") * n).cast(MONEY).alias(name) for n, name in (
        (invoiced, "invoiced_usd"), (F.lit(1), "earned_usd"), (to_come, "deferred_usd"))))
    return sums.where("invoiced_usd != 0 or earned_usd != 0 or deferred_usd != 0")
