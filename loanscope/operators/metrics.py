"""Classification metrics for class 1 as the positive class, in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row with tn, fp, fn, tp; every count is combined map-side."""
    y, p = F.col(label), F.col(prediction)
    return df.agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count(F.lit(1)).alias("n"))


def report(counts: DataFrame) -> DataFrame:
    """Accuracy, precision and recall from confusion counts; 0 where undefined."""
    tn, fp, fn, tp, n = (F.col(c) for c in ("tn", "fp", "fn", "tp", "n"))

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    return counts.select(
        "n", ratio(tn + tp, n).alias("accuracy"), ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        *[F.col(c).cast("bigint").alias(c) for c in ("tn", "fp", "fn", "tp")])


def classification_report(df: DataFrame, label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    return report(confusion_counts(df, label, prediction))


def confusion_grid(spark: SparkSession, df: DataFrame, label: str = "label",
                   prediction: str = "prediction", classes=(0, 1)) -> DataFrame:
    """Counts for every (label, prediction) pair of the classes, zero cells included."""
    counts = df.groupBy(F.col(label).cast("int").alias("label"),
                        F.col(prediction).cast("int").alias("prediction")).count()
    grid = spark.createDataFrame([(a, b) for a in classes for b in classes],
                                 "label int, prediction int")
    return (grid.join(counts, ["label", "prediction"], "left")
            .select("label", "prediction", F.coalesce("count", F.lit(0)).cast("bigint").alias("n")))
