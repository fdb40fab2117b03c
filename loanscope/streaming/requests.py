"""Answering feature-lookup and scoring requests as they arrive.

Requests stream in from files of request-log rows. Each batch keeps the
first received row of every request and leaves out requests that an earlier
batch answered or recorded as invalid, so a retry is never answered twice,
however late it arrives, and no state grows in executor memory. Bodies that
cannot be read are recorded whole. The requested ids are joined to a snapshot
pinned when the stream first starts, and one response row is written per
request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanscope.functions.requests import body_ids
from loanscope.operators import lookup as L
from loanscope.operators.model import predict
from loanscope.schema import REQUEST_LOG_SCHEMA
from loanscope.sources.sinks import read_table
from loanscope.streaming.tables import has_batches, read_batches, write_batch


def request_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REQUEST_LOG_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _new_requests(batch: DataFrame, batch_id: int, endpoint: str, outputs: list[str]) -> DataFrame:
    """The first received row of each request that no earlier batch has answered or recorded.

    Clients number their requests, so a batch holds a narrow range of numbers. Earlier
    answers are merged in order of them, and only files with that range are read.
    """
    first = L.first_received(batch.where(F.col("endpoint") == endpoint))
    low, high = first.agg(F.min("request_id"), F.max("request_id")).first()
    for root in outputs:
        if low is not None and has_batches(batch.sparkSession, root):
            done = read_batches(batch.sparkSession, root, before=batch_id).where(F.col("request_id").between(low, high))
            first = first.join(done.select("request_id"), "request_id", "left_anti")
    return first


def _split_batch(batch: DataFrame):
    invalid = batch.where(body_ids(F.col("body")).isNull())
    return L.parse_request_rows(batch).where("valid"), invalid


def start_lookup_stream(spark: SparkSession, stream: DataFrame, snapshot_path: str,
                        output: str, invalid_output: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Answer 'get_features' requests from the snapshot table at ``snapshot_path``."""
    snapshot = read_table(spark, snapshot_path)

    def answer(batch: DataFrame, batch_id: int) -> None:
        valid, invalid = _split_batch(_new_requests(batch, batch_id, "get_features", [output, invalid_output]))
        write_batch(invalid, invalid_output, batch_id, sort_by="request_id")
        requests = valid.select("request_id").distinct()
        looked_up = L.lookup_elements(valid.where(F.col("pos").isNotNull()), snapshot)
        write_batch(L.feature_responses(requests, looked_up), output, batch_id, sort_by="request_id")

    writer = (stream.writeStream.foreachBatch(answer)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_score_stream(spark: SparkSession, stream: DataFrame, snapshot_path: str, model,
                       output: str, invalid_output: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Answer 'predict' requests with ``model`` (loaded once) on the pinned snapshot."""
    snapshot = read_table(spark, snapshot_path)

    def answer(batch: DataFrame, batch_id: int) -> None:
        valid, invalid = _split_batch(_new_requests(batch, batch_id, "predict", [output, invalid_output]))
        write_batch(invalid, invalid_output, batch_id, sort_by="request_id")
        requests = valid.select("request_id").distinct()
        elements = valid.where(F.col("pos").isNotNull())
        wanted = snapshot.join(elements.select("id").distinct(), "id", "left_semi")
        scores = predict(model, wanted).select("id", "prediction")
        scored = elements.join(scores, "id", "left").select(
            "request_id", "pos", "id", F.col("prediction").isNotNull().alias("is_known"),
            "prediction")
        write_batch(L.prediction_responses(requests, scored), output, batch_id, sort_by="request_id")

    writer = (stream.writeStream.foreachBatch(answer)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
