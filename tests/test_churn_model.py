"""Churn model: held-out test accounts, probabilities in range, quality bar."""

from pyspark.sql import functions as F
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from churnlens.plans import jobs


def test_scores_every_account_and_meets_auc(spark, data_dir):
    src = f"{data_dir}/sf0.1"
    scores = jobs.churn_risk_model(spark, src)
    accounts = jobs.read_table(spark, src, "accounts")
    assert scores.count() == accounts.select("account_id").distinct().count()
    assert scores.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    flagged = scores.where(F.col("is_test") != F.substring("account_id", -1, 1).isin("0", "1", "2", "3"))
    assert flagged.count() == 0
    labels = accounts.groupBy("account_id").agg(F.max("churn_flag").cast("double").alias("label"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(
        scores.where("is_test").join(labels, "account_id"))
    assert auc >= 0.70
