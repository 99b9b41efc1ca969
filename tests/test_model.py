"""The charge-off model scores every labelled loan and separates the classes on held-out loans."""

from pyspark.sql import functions as F

from tidemark.plans.model import train_charge_off_model
from tidemark.sources.store import TableStore


def test_model_scores_and_held_out_auc(spark, sf001):
    scores = train_charge_off_model(spark, sf001)
    rows = scores.agg(F.count(F.lit(1)).alias("n"), F.min("p_charged_off").alias("lo"),
                      F.max("p_charged_off").alias("hi"), F.count_if("is_training").alias("train")).first()
    assert rows.n > 0 and 0.0 <= rows.lo and rows.hi <= 1.0 and 0 < rows.train < rows.n
    assert scores.select("loan_id", "customer_id").distinct().count() == rows.n
    metrics = spark.read.parquet(TableStore(spark).path("models", "charge_off_metrics")).first()
    assert metrics.eval_auc >= 0.62
