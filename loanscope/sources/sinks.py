"""Writers of job outputs: versioned tables, CSV exports and saved models.

Nothing here deletes a path. Every write of a table or model goes to a new
version folder ``<path>/v=N`` and readers take the highest version, so
replacing an output never removes the previous one; keeping an existing
output (``force=False``) simply skips the write.
"""

from __future__ import annotations

import re

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from loanscope.operators.model import GrownForest

_VERSION = re.compile(r"v=(\d+)")
# Written into a model's folder after all of its parts.
COMPLETE = "complete"
# In a large forest's folder, the table of the trees below the first levels.
BELOW = "below"


def _versions(spark: SparkSession, path: str, complete: bool) -> list[int]:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    found = []
    for entry in files.listStatus(folder):
        m = _VERSION.fullmatch(entry.getPath().getName())
        marks = [spark._jvm.org.apache.hadoop.fs.Path(entry.getPath(), name)
                 for name in ("_SUCCESS", f"{COMPLETE}/_SUCCESS")]
        if m and (not complete or any(files.exists(mark) for mark in marks)):
            found.append(int(m.group(1)))
    return sorted(found)


def versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the versions written under ``path`` to the end."""
    return _versions(spark, path, complete=True)


def next_version(spark: SparkSession, path: str) -> str:
    """The folder of a new version, after any that was begun."""
    found = _versions(spark, path, complete=False)
    return f"{path.rstrip('/')}/v={(found[-1] if found else 0) + 1}"


def latest_path(spark: SparkSession, path: str) -> str | None:
    found = versions(spark, path)
    return f"{path.rstrip('/')}/v={found[-1]}" if found else None


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a versioned output has been written at ``path``."""
    return bool(versions(spark, path))


def write_table(df: DataFrame, path: str, force: bool = True, fmt: str = "parquet",
                partition_by: list[str] | None = None, **options: str) -> str:
    """Write ``df`` as the next version of the output at ``path``; return its folder.

    An existing output is kept unless ``force``; the previous version stays
    on disk either way.
    """
    spark = df.sparkSession
    found = versions(spark, path)
    if found and not force:
        return f"{path.rstrip('/')}/v={found[-1]}"
    target = next_version(spark, path)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(target)
    return target


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None,
               **options: str) -> DataFrame:
    """The latest version of the output at ``path``."""
    target = latest_path(spark, path)
    if target is None:
        raise FileNotFoundError(f"No output has been written at {path}.")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(target)


def save_model(model: PipelineModel | GrownForest, path: str) -> str:
    """Save ``model`` as the next version under ``path``; return its folder."""
    spark = SparkSession.getActiveSession()
    target = next_version(spark, path)
    grown = isinstance(model, GrownForest)
    (model.top if grown else model).write().save(target)
    if grown:
        model.below.write.parquet(f"{target}/{BELOW}")
    spark.createDataFrame([("saved",)], "value string").coalesce(1).write.text(f"{target}/{COMPLETE}")
    return target


def model_exists(spark: SparkSession, path: str) -> bool:
    """Whether a model has been saved under ``path``, with all of its parts."""
    return bool(versions(spark, path))


def load_model(path: str, spark: SparkSession | None = None) -> PipelineModel | GrownForest:
    """Load the latest saved model; a missing one raises FileNotFoundError."""
    spark = spark or SparkSession.getActiveSession()
    if spark is None or not model_exists(spark, path):
        raise FileNotFoundError(f"Model {path} does not exist.")
    folder = latest_path(spark, path)
    model = PipelineModel.load(folder)
    return GrownForest(model, spark.read.parquet(f"{folder}/{BELOW}")) if model.stages[-1].getLeafCol() else model
