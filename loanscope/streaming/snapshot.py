"""Keeping the per-borrower snapshot current as loan rows stream in.

The state is Spark's streaming aggregation of the mergeable per-borrower
partials (dated-loan count and amount sums, last dated loan, first undated
loan). Partial aggregation happens before the shuffle, so a borrower with
a huge history costs one small state row. In update mode each batch emits
only the borrowers that received loans; their new vectors are compared
with the current table and only changed ones are upserted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanscope.operators.snapshot import SNAPSHOT_COLUMNS, borrower_partials, snapshot_from_partials
from loanscope.schema import LOAN_HISTORY_SCHEMA
from loanscope.streaming.tables import has_batches, latest_by_key, write_batch


def loan_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LOAN_HISTORY_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def current_snapshot(spark: SparkSession, output: str) -> DataFrame:
    return latest_by_key(spark, output, ["id"]).select(*SNAPSHOT_COLUMNS)


def start_snapshot_stream(spark: SparkSession, loans: DataFrame, output: str, checkpoint: str,
                          as_of: str | None = None, available_now: bool = True) -> StreamingQuery:
    partials = borrower_partials(loans, as_of)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        vectors = snapshot_from_partials(batch).select(*SNAPSHOT_COLUMNS)
        if has_batches(spark, output):
            unchanged = current_snapshot(spark, output)
            vectors = vectors.exceptAll(unchanged.join(vectors.select("id"), "id", "left_semi"))
        write_batch(vectors, output, batch_id, keys=["id"])

    writer = (partials.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
