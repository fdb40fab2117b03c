"""Readers of the Parquet tables, with an optional file-order row index."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.schema import (CSV_LINES_SCHEMA, FEATURE_FILE_SCHEMA,
                              LOAN_HISTORY_SCHEMA, REQUEST_LOG_SCHEMA)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def file_order(path: str) -> list:
    """Sort key under which part-99999 comes before part-100000."""
    return [int(p) if p.isdigit() else p for p in re.split(r"([0-9]+)", path)]


def _conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def with_file_row_index(df: DataFrame, name: str = "row_index") -> DataFrame:
    """Add the 0-based position of each row in file order.

    ``df`` must come straight from a Parquet scan. Files are taken in path
    order; the position inside a file comes from the reader's row-index
    metadata, so no step needs the rows in one task. One count per file
    reaches the driver, which lists the files anyway; the offsets are joined
    back. Numbers in file names count as numbers.
    """
    tagged = df.select("*", F.col("_metadata.file_path").alias("__file"),
                       F.col("_metadata.row_index").alias("__pos"))
    if len(df.inputFiles()) <= 1:
        return tagged.withColumn(name, F.col("__pos")).drop("__file", "__pos")
    counts = sorted(((r["__file"], r["n"]) for r in
                    tagged.groupBy("__file").agg(F.count(F.lit(1)).alias("n")).collect()), key=lambda x: file_order(x[0]))
    starts, total = [], 0
    for path, n in counts:
        starts.append((path, total))
        total += n
    offsets = df.sparkSession.createDataFrame(starts, "__file string, __start long")
    return (tagged.join(offsets, "__file")
            .withColumn(name, F.col("__start") + F.col("__pos"))
            .drop("__file", "__pos", "__start"))


def read_loan_history(spark: SparkSession, path: str, row_index: bool = False) -> DataFrame:
    """The loan history under its declared 24-column layout."""
    raw = spark.read.parquet(path)
    if row_index:
        raw = with_file_row_index(raw)
        return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                            for f in LOAN_HISTORY_SCHEMA.fields], "row_index")
    return _conform(raw, LOAN_HISTORY_SCHEMA)


def read_feature_file(spark: SparkSession, path: str, row_index: bool = True) -> DataFrame:
    """An imported feature file; ``row_index`` is each row's file position."""
    raw = spark.read.parquet(path)
    if row_index:
        raw = with_file_row_index(raw)
        return raw.select("row_index", *[F.col(f.name).cast(f.dataType).alias(f.name)
                                         for f in FEATURE_FILE_SCHEMA.fields])
    return _conform(raw, FEATURE_FILE_SCHEMA)


def read_request_log(spark: SparkSession, path: str) -> DataFrame:
    return _conform(spark.read.parquet(path), REQUEST_LOG_SCHEMA)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    return _conform(spark.read.parquet(path), CSV_LINES_SCHEMA)
