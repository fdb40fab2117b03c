"""Checks around the model: drift of a file to be scored, and out-of-time backtests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanscope.functions.dates import parse_iso_date, within_timestamp_range
from loanscope.operators.drift import distribution_distances
from loanscope.operators.metrics import classification_report
from loanscope.operators.model import fit_forest, predict
from loanscope.operators.smote import smote
from loanscope.operators.split import class_counts
from loanscope.plans.features import feature_table, training_rows
from loanscope.plans.training import K, KEY, LABEL, SEED
from loanscope.schema import DEFAULT_AS_OF, FEATURE_COLUMNS
from loanscope.session import ensure_checkpoint_dir
from loanscope.sources.tables import read_feature_file, read_loan_history, table_path


def feature_drift(spark: SparkSession, data_dir: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """How far each feature of the feature file lies from the features the model is trained on."""
    return distribution_distances(feature_table(spark, data_dir, as_of=as_of),
                                  read_feature_file(spark, table_path(data_dir, "feature_rows"), row_index=False),
                                  FEATURE_COLUMNS)


def unseen_predictions(spark: SparkSession, loans: DataFrame, year: int, keep: tuple[str, ...] = (), k: int = K,
                       seed: int = SEED) -> tuple[DataFrame, int]:
    """A year's loans with the class from a forest fitted on all loans before it, and the number of those.

    Features are valued on 1 January. Only training rows are oversampled;
    undated loans take no part. Without training rows every loan counts as good.
    """
    rows = training_rows(loans, f"{year}-01-01", keep=[KEY, "loan_date", *keep])
    day = within_timestamp_range(parse_iso_date(F.col("loan_date")))
    rows = (rows.select(KEY, *keep, *FEATURE_COLUMNS, LABEL, F.year(day).alias("year"))
            .where(F.col("year") <= year).checkpoint())
    train, test = rows.where(F.col("year") < year).drop("year", *keep), rows.where(F.col("year") == year)
    counts = class_counts(train, LABEL)
    if not counts:
        return test.withColumn("prediction", F.lit(0)), 0
    balanced = smote(spark, train, KEY, LABEL, FEATURE_COLUMNS, k=k, seed=seed, counts=counts)
    # The forest draws its samples by a row's place, so fixed places give the same forest to every job.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    balanced = balanced.repartition(parts, KEY).sortWithinPartitions(KEY).checkpoint()
    return predict(fit_forest(balanced, FEATURE_COLUMNS, LABEL, seed), test), sum(counts.values())


def backtest_year(spark: SparkSession, loans: DataFrame, year: int, k: int = K, seed: int = SEED) -> DataFrame:
    """Fit on all loans before a year, measure on the loans of that year; one row."""
    scored, n_train = unseen_predictions(spark, loans, year, k=k, seed=seed)
    return classification_report(scored, LABEL, "prediction").select(
        F.lit(year).alias("test_year"), F.lit(n_train).cast("bigint").alias("n_train"),
        F.col("n").alias("n_test"), "accuracy", "precision", "recall", "tn", "fp", "fn", "tp")


def backtest_by_year(spark: SparkSession, data_dir: str, years: tuple[int, ...] = (2019, 2020, 2021)) -> DataFrame:
    """Out-of-time validation: one row per year, from a forest that saw only earlier loans."""
    ensure_checkpoint_dir(spark)
    loans = read_loan_history(spark, table_path(data_dir, "loan_history"), row_index=True)
    return reduce(DataFrame.unionByName, [backtest_year(spark, loans, year) for year in years])


def group_error_rates(scored: DataFrame, attributes: tuple[str, ...]) -> DataFrame:
    """How often each group of borrowers is refused (class 1), and how often wrongly.

    One row per attribute and value, null being a value too. ``wrongly_refused`` is the share of
    good loans refused, ``missed`` that of bad loans approved (null without such loans), and
    ``approval_ratio`` the group's share of approvals over that of all rows (null if none is approved).
    """
    bad, refused = F.col(LABEL) == 1, F.col("prediction") == 1
    groups = scored.select(bad.alias("bad"), refused.alias("refused"), F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes])).alias("g"))
    counts = groups.groupBy("g.attribute", "g.value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("bad").alias("n_bad"), F.count_if("refused").alias("n_refused"),
        F.count_if(~F.col("bad") & F.col("refused")).alias("fp"), F.count_if(F.col("bad") & ~F.col("refused")).alias("fn"))
    every = Window.partitionBy("attribute")
    approved = F.col("n") - F.col("n_refused")
    return counts.select(
        "attribute", "value", "n", "n_bad", "n_refused",
        F.try_divide("fp", F.col("n") - F.col("n_bad")).alias("wrongly_refused"),
        F.try_divide("fn", "n_bad").alias("missed"),
        F.try_divide(approved / F.col("n"), F.sum(approved).over(every) / F.sum("n").over(every)).alias("approval_ratio"))


def error_rates_by_group(spark: SparkSession, data_dir: str, year: int = 2021, attributes: tuple[str, ...] = (
        "code_gender", "name_family_status", "name_income_type")) -> DataFrame:
    """Fair-lending audit: refusals and errors by group, on a year's loans that the forest never saw."""
    ensure_checkpoint_dir(spark)
    loans = read_loan_history(spark, table_path(data_dir, "loan_history"), row_index=True)
    return group_error_rates(unseen_predictions(spark, loans, year, attributes)[0], attributes)
