"""The learned router job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lustra.operators import routing
from lustra.session import fresh_folder
from lustra.sources.feeds import Feeds


def route_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted route of every logged question; the model and its held-out agreement are stored."""
    out = fresh_folder(spark, "router")
    predictions, agreement = routing.route_classifier(Feeds(spark, folder).answer_runs, f"{out}/model")
    spark.createDataFrame([(agreement,)], "holdout_agreement double").write.parquet(f"{out}/metrics")
    predictions.write.parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")
