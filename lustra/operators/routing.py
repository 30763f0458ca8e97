"""A learned question router: a text classifier trained on reviewer-labelled runs.

The pipeline is Spark ML end to end: word tokens, hashed term frequencies with IDF weights, and
multinomial logistic regression. Training aggregates gradients across partitions, so it scales
with the labelled set; prediction is a per-row transform.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUTES = ["data", "documents", "both", "general"]


def route_pipeline(text: str = "text", label: str = "route") -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol=label, outputCol="label", stringOrderType="alphabetAsc", handleInvalid="skip"),
        RegexTokenizer(inputCol=text, outputCol="words", pattern=r"[^\p{L}\p{Nd}]+", toLowercase=True, minTokenLength=1),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01, family="multinomial"),
    ])


def train_router(labelled: DataFrame, text: str = "text", label: str = "route") -> PipelineModel:
    return route_pipeline(text, label).fit(labelled)


def predict_routes(model: PipelineModel, df: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``predicted_route``; never NULL."""
    labels = model.stages[0].labels
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_route", labels=labels)
    scored = model.transform(df.withColumn(text, F.coalesce(F.col(text), F.lit(""))).withColumn("route", F.lit(labels[0])))
    return to_label.transform(scored)


def route_classifier(runs: DataFrame, model_path: str | None = None) -> tuple[DataFrame, float]:
    """Train on labelled runs outside the hold-out (``run_id % 5 = 0``), predict every run.

    Returns ``(predictions, holdout_agreement)`` with one row per distinct run:
    ``run_id, predicted_route, holdout``.
    """
    distinct = runs.dropDuplicates(["run_id"]).select(
        "run_id", F.coalesce(F.col("query"), F.lit("")).alias("text"), "route",
        (F.col("run_id") % 5 == 0).alias("holdout"),
    )
    train = distinct.filter(F.col("route").isNotNull() & ~F.col("holdout"))
    model = train_router(train)
    if model_path:
        model.write().save(model_path)
    predicted = predict_routes(model, distinct.withColumnRenamed("route", "reviewer_route"))
    held = predicted.filter(F.col("holdout") & F.col("reviewer_route").isNotNull())
    row = held.agg(F.avg((F.col("predicted_route") == F.col("reviewer_route")).cast("double")).alias("a")).collect()[0]
    return predicted.select("run_id", "predicted_route", "holdout"), float(row.a or 0.0)
