"""Charge-off model: a logistic regression trained on the loan feature table with Spark ML."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.scalar import timestamp_ntz_literal
from tidemark.plans.loans import loan_features, stage_bank_loans
from tidemark.sources.store import TableStore

# Loans loaded before this time train the model; later ones evaluate it.
TRAIN_BEFORE = "2024-10-01 00:00:00"
# Imputation groups for the model: the loan status is the label, so it must not shape the
# imputed values of the features.
MODEL_IMPUTATION_GROUPS = ["term", "home_ownership", "purpose"]
LABEL_POSITIVE, LABEL_NEGATIVE = "Charged Off", "Fully Paid"
KEY_COLUMNS = ["loan_id", "customer_id"]


def charge_off_dataset(staged: DataFrame) -> tuple[DataFrame, list[str]]:
    """Feature rows of loans that are charged off (label 1) or fully paid (label 0), with the
    key and load time, and the names of the feature columns (status indicators excluded).

    Filled values and categories come from the training loans alone, so the status of a later loan
    changes no feature."""
    is_training = F.col("loaded_at") < timestamp_ntz_literal(TRAIN_BEFORE)
    known = staged.where(F.col("loan_status").isin(LABEL_POSITIVE, LABEL_NEGATIVE))
    labelled = loan_features(known.withColumn("label", (F.col("loan_status") == LABEL_POSITIVE).cast("double")),
                             group_by=MODEL_IMPUTATION_GROUPS, keep_columns=KEY_COLUMNS + ["loaded_at", "label"],
                             learn_from=is_training)
    if labelled.where(is_training).select("label").distinct().count() < 2:
        raise ValueError("the loans hold no charged-off or no fully paid loans to learn from")
    feature_cols = [c for c in labelled.columns
                    if c not in KEY_COLUMNS + ["loaded_at", "label"] and not c.startswith("loan_status_")]
    return labelled, feature_cols


def train_charge_off_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on loans loaded before 2024-10-01, score every labelled loan, save the model and
    its evaluation area under the ROC curve; return the scores."""
    store = TableStore(spark)
    staged = stage_bank_loans(spark, data_dir)
    data, feature_cols = charge_off_dataset(staged)
    data = data.withColumn("is_training", F.col("loaded_at") < timestamp_ntz_literal(TRAIN_BEFORE))
    data = data.select(*[F.col(c).cast("double").alias(c) if c in feature_cols else F.col(c) for c in data.columns])
    data = store.publish(data, "models", "charge_off_dataset")
    train = data.where("is_training")
    # Values still missing after the table's own imputation take the training mean.
    filled = [f"{c}__filled" for c in feature_cols]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=feature_cols, outputCols=filled, strategy="mean"),
        VectorAssembler(inputCols=filled, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.001),
    ])
    model = pipeline.fit(train)
    model.write().overwrite().save(store.path("models", "charge_off_model"))
    scored = model.transform(data)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored.where(~F.col("is_training")))
    spark.createDataFrame([(float(auc), len(feature_cols))], "eval_auc double, n_features int") \
        .write.mode("overwrite").parquet(store.path("models", "charge_off_metrics"))
    return scored.select(*KEY_COLUMNS, "is_training",
                         vector_to_array("probability")[1].alias("p_charged_off"))
