"""Answers to logged requests from a saved feature file, without rebuilding features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.operators.model import predict
from loanscope.plans.requests import valid_requests
from loanscope.plans.training import KEY, default_model_path, feature_file, filled, train_from_feature_file
from loanscope.schema import FEATURE_COLUMNS
from loanscope.sources.sinks import load_model, model_exists


def file_vectors(rows: DataFrame) -> DataFrame:
    """Each borrower's filled features in a feature file: those with most previous loans, the first on a tie."""
    values = rows.where("id is not null").select("id", KEY, *[filled(c) for c in FEATURE_COLUMNS])
    order = F.struct(-F.col("nb_previous_loans"), KEY)
    return values.groupBy("id").agg(F.min_by(F.struct(*FEATURE_COLUMNS), order).alias("v")).select("id", "v.*")


def answered(elements: DataFrame, scored: DataFrame) -> DataFrame:
    """One answer per request from its ``elements`` and the ``scored`` vectors of borrowers.

    Lookups get ``features`` by id (empty if unknown); predictions get classes
    by id and the unknown ids in request order. A request is grouped as a
    whole, which its body's length bounds.
    """
    vector = F.array(*[F.col(c) for c in FEATURE_COLUMNS])
    known = elements.join(scored.select("id", vector.alias("vector"), "prediction"), "id", "left")
    one = F.when(F.col("pos").isNotNull(), F.struct("pos", "id", "vector", "prediction"))
    asked = known.groupBy("request_id", "endpoint").agg(F.array_sort(F.collect_list(one)).alias("asked"))
    lookup, scoring = F.col("endpoint") == "get_features", F.col("endpoint") == "predict"

    def by_id(items, value):
        return F.map_from_entries(F.array_distinct(F.transform(items, lambda e: F.struct(e["id"], value(e)))))

    empty = F.array().cast("array<double>")
    hits = F.filter("asked", lambda e: e["vector"].isNotNull())
    misses = F.filter("asked", lambda e: e["vector"].isNull())
    return asked.select(
        "request_id", "endpoint",
        F.when(lookup, by_id(F.col("asked"), lambda e: F.coalesce(e["vector"], empty))).alias("features"),
        F.when(scoring, by_id(hits, lambda e: e["prediction"])).alias("predictions"),
        F.when(scoring, F.transform(misses, lambda e: e["id"])).alias("invalid_user_ids"))


def serve_feature_file(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Answer every valid logged request from the feature file and the model trained on it.

    A ``model_path`` without a model raises FileNotFoundError; only the model at
    the default path is trained when it is missing.
    """
    path = model_path or default_model_path(spark, data_dir, "feature_rows")
    if not model_path and not model_exists(spark, path):
        train_from_feature_file(spark, data_dir, path).collect()
    model = load_model(path, spark)
    elements = valid_requests(spark, data_dir, None)
    vectors = file_vectors(feature_file(spark, data_dir).join(elements.select("id").distinct(), "id", "left_semi"))
    return answered(elements, predict(model, vectors))
