"""How far the distributions of two tables' columns lie apart.

The distance is the largest difference between the shares of values up to any
number (Kolmogorov-Smirnov). Equal values are counted before the shuffle. The
distinct ones are sorted into ranges, and each range continues from the totals
of those before it, so no task needs all values of a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanscope.session import ensure_checkpoint_dir


def _values(df: DataFrame, columns: list[str], first: bool) -> DataFrame:
    """``feature``, ``value`` (NaN as null) and a one under the table's own name."""
    pairs = [F.struct(F.lit(c).alias("feature"), F.nanvl(F.col(c).cast("double"), F.lit(None)).alias("value"))
             for c in columns]
    return df.select(F.inline(F.array(*pairs))).select(
        "feature", "value", F.lit(int(first)).alias("a"), F.lit(int(not first)).alias("b"))


def distribution_distances(trained: DataFrame, other: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: values and missing values of both tables, and their distance.

    Null and NaN are missing. The distance is null if a table has no value.
    """
    spark = trained.sparkSession
    ensure_checkpoint_dir(spark)
    counted = (_values(trained, columns, True).unionByName(_values(other, columns, False))
               .groupBy("feature", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b")))
    # Kept once: the ranges must stay as they are for the totals to fit.
    ranges = (counted.repartitionByRange("feature", "value")
              .withColumn("range", F.spark_partition_id()).checkpoint())
    present = ranges.where("value is not null")
    before = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("feature")
    totals = present.groupBy("feature", "range").agg(F.sum("a").alias("in_a"), F.sum("b").alias("in_b")).select(
        "feature", "range", *[F.coalesce(F.sum(f"in_{t}").over(before), F.lit(0)).alias(f"before_{t}") for t in "ab"],
        *[F.sum(f"in_{t}").over(every).alias(f"all_{t}") for t in "ab"])
    upto = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = {t: F.try_divide(F.col(f"before_{t}") + F.col(f"upto_{t}"), F.col(f"all_{t}")) for t in "ab"}
    distances = (present.select("feature", "range", *[F.sum(t).over(upto).alias(f"upto_{t}") for t in "ab"])
                 .join(totals, ["feature", "range"])
                 .groupBy("feature").agg(F.max(F.abs(share["a"] - share["b"])).alias("distance")))
    has = F.col("value").isNotNull()
    sizes = ranges.groupBy("feature").agg(
        F.sum(F.when(has, F.col("a"))).alias("n_trained"), F.sum(F.when(has, F.col("b"))).alias("n_file"),
        F.sum(F.when(~has, F.col("a"))).alias("missing_trained"), F.sum(F.when(~has, F.col("b"))).alias("missing_file"))
    return (spark.createDataFrame([(c,) for c in columns], "feature string")
            .join(sizes, "feature", "left").join(distances, "feature", "left")
            .select("feature", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                 ("n_trained", "n_file", "missing_trained", "missing_file")], "distance"))
