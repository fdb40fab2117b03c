"""The pipeline stages over CSV files instead of tables.

These take paths of CSV files (a raw loan export, a feature training file,
a feature file to score) and write CSV outputs, so exports from spreadsheet
or pandas tooling can go straight through the same Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.operators.features import loan_features
from loanscope.operators.model import predict
from loanscope.plans.scoring import publish_scores
from loanscope.plans.training import KEY, LABEL, complete_rows, train_evaluate
from loanscope.schema import DEFAULT_AS_OF, FEATURE_COLUMNS
from loanscope.sources.csv_files import read_feature_csv, read_loan_csv
from loanscope.sources.sinks import load_model, read_table, write_table


def features_from_loan_csv(spark: SparkSession, raw_csv: str, features_csv: str,
                           profile: str = "default", as_of: str | None = DEFAULT_AS_OF,
                           force: bool = False, by_name: bool = False) -> DataFrame:
    """Build the per-loan features of a raw loan CSV and write the training CSV.

    Columns bind by position unless ``by_name``; an existing output is kept
    unless ``force``.
    """
    feats = loan_features(read_loan_csv(spark, raw_csv, by_name=by_name), profile, as_of)
    out = feats.select("id", *FEATURE_COLUMNS, "status")
    write_table(out, features_csv, force=force, fmt="csv", header="true")
    return read_table(spark, features_csv, "csv", out.schema, header="true")


def train_from_feature_csv(spark: SparkSession, features_csv: str, model_path: str,
                           force: bool = False, split_first: bool = False) -> DataFrame:
    """The training job on a feature CSV; returns the one-row metrics report.

    Rows are keyed by a row id of the read for the seeded draws; the rows
    are checkpointed by the training job before any draw, so the keys stay
    fixed for the whole job.
    """
    raw = read_feature_csv(spark, features_csv)
    keyed = raw.withColumn(KEY, F.monotonically_increasing_id())
    rows = keyed.select(KEY, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in FEATURE_COLUMNS],
                        F.coalesce(F.col(LABEL), F.lit(0)).cast("int").alias(LABEL))
    return train_evaluate(spark, rows, model_path, split_first=split_first, force=force)


def score_feature_csv(spark: SparkSession, input_csv: str, output_csv: str,
                      model_path: str) -> DataFrame:
    """Score the rows of a feature CSV that lack none of its columns; write them with ``row_index``."""
    model = load_model(model_path, spark)
    rows = read_feature_csv(spark, input_csv, own_columns=True)
    rows = complete_rows(rows, rows.columns)
    scored = predict(model, rows, "predictions")
    return publish_scores(spark, scored, output_csv)
