"""Overdue-loan scoring from order features.

A logistic regression on the standardised numeric features of
``order_feature_table``, trained with Spark ML on the labelled orders.
The fitted pipeline is saved so new orders can be scored with the same
model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unravel.plans import analytics as A
from unravel.plans import exports
from unravel.session import work_dir

# Loan statuses with a known outcome; OVERDUE is the positive class.
KNOWN_STATUSES = ("PASS", "REJECT", "OVERDUE", "SETTLED", "PENDING")


def labelled_orders(features: DataFrame) -> DataFrame:
    """Orders whose trimmed, upper-cased status is known, with ``overdue`` as the label."""
    status = F.upper(F.trim(F.col("loan_status")))
    return features.filter(status.isin(*KNOWN_STATUSES)).withColumn("overdue", status == F.lit("OVERDUE"))


def fit(labelled: DataFrame) -> PipelineModel:
    assembler = VectorAssembler(inputCols=A.FEATURE_COLUMNS, outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    data = labelled.withColumn("label", F.col("overdue").cast("double"))
    return Pipeline(stages=[assembler, scaler, lr]).fit(data)


def score(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    scored = model.transform(labelled.withColumn("label", F.col("overdue").cast("double")))
    return scored.select("order_no", "overdue", vector_to_array("probability")[1].alias("score"))


def loan_status_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled orders, save the model, and score every labelled order."""
    labelled = labelled_orders(exports.order_feature_table(spark, data_dir)).na.fill(0.0, subset=A.FEATURE_COLUMNS).persist()
    model = fit(labelled)
    path = work_dir(spark, "loan-status-model")
    model.write().save(path)
    out = score(PipelineModel.load(path), labelled)
    labelled.unpersist()
    return out
