"""churnlens: subscription revenue and usage-audit analytics on Apache Spark.

From raw tables of accounts, subscriptions, daily feature usage, churn events,
support tickets and warehouse query history, the library computes expected and
imputed actual recurring revenue per account and month, labels each month's
revenue movement, audits daily product use against contract and churn dates,
and provides data-quality checks, reports, streaming feeds and models.

Every operator is a function from DataFrames to a lazy DataFrame; Catalyst plans
and runs the work on the cluster.
"""

__version__ = "0.1.0"
