"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.session import fresh_path

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of a few megabytes, unless the session sets a size of its own.

    By default a batch holds 10,000 rows however long they are; executors then keep buffers
    of that size outside their heap.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def saved(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared working folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = fresh_path(df.sparkSession, f"llm/{kind}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
