"""Maintaining the per-loan feature table as loan rows stream in.

Loan rows are kept, batch by batch, in a history store, and a per-borrower
*tail state* records the totals of the borrower's stored loans (dated
count, amount count and sum) and the sort key of its last loan.

* A borrower whose new rows all sort after its last stored loan (the usual
  case: loans arrive in date order) needs no history at all: its new rows'
  counts and running means continue from the tail state.
* A borrower that receives a late, earlier-dated loan changes every stored
  row at or after that loan, so only such borrowers are recomputed from
  their stored history, and revised rows are written for the rows at or
  after the earliest new one.
* In the first batch nobody has stored loans, so its rows are computed from it alone.

The feature table is the latest revision of every row. Rows without a
borrower id depend on nothing else and are written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanscope.functions.flags import missing_amount
from loanscope.operators.features import (FEATURE_TABLE_COLUMNS, history_order_keys,
                                          loan_features, parsed_date)
from loanscope.schema import LOAN_COLUMN_NAMES
from loanscope.streaming.tables import BATCH_COL, has_batches, latest_by_key, latest_of_distinct, read_batches, write_batch


def _key():
    return F.struct("__day", "__loan")


def _order_keys(df: DataFrame) -> DataFrame:
    """Add the history sort key, and for raw loan rows the dated flag and amount."""
    day = parsed_date(df, "loan_date", "default")
    keys = history_order_keys(day, F.col("loan_id"), "default")
    cols = {"__day": keys["__day"], "__loan": keys["__loan"]}
    if "loan_amount" in df.columns:
        cols.update({"__dated": day.isNotNull(),
                     "__amount": missing_amount(F.col("loan_amount"))})
    return df.withColumns(cols)


def _totals(rows: DataFrame) -> DataFrame:
    """Per id: dated count, amount count and sum, last sort key of keyed rows."""
    return rows.groupBy("id").agg(
        F.sum(F.col("__dated").cast("bigint")).alias("n_dated"),
        F.count("__amount").alias("n_amount"),
        F.coalesce(F.sum("__amount"), F.lit(0.0)).alias("sum_amount"),
        F.max(_key()).alias("last_key"))


def _add_totals(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b).groupBy("id").agg(
        F.sum("n_dated").alias("n_dated"), F.sum("n_amount").alias("n_amount"),
        F.sum("sum_amount").alias("sum_amount"), F.max("last_key").alias("last_key"))


def start_feature_stream(spark: SparkSession, loans: DataFrame, history_store: str,
                         revisions: str, tails: str, checkpoint: str,
                         as_of: str | None = None, available_now: bool = True) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.select(*LOAN_COLUMN_NAMES).withColumn(
            "row_key", F.struct(F.lit(batch_id).alias("b"),
                                F.monotonically_increasing_id().alias("r")))
        write_batch(keyed, history_store, batch_id)
        stored = read_batches(spark, history_store)
        new_rows = stored.where(F.col(BATCH_COL) == batch_id).drop(BATCH_COL)
        new_keyed = _order_keys(new_rows).where(F.col("id").isNotNull())
        if not has_batches(spark, tails):
            first = loan_features(new_rows, "default", as_of, keep=["row_key"])
            write_batch(first.select("row_key", *FEATURE_TABLE_COLUMNS), revisions, batch_id, keys=["row_key"])
            write_batch(_totals(new_keyed), tails, batch_id, keys=["id"])
            return
        starts = new_keyed.groupBy("id").agg(F.min(_key()).alias("__from"))
        state = latest_by_key(spark, tails, ["id"], before=batch_id).join(starts.select("id"), "id", "left_semi")
        plan = starts.join(state, "id", "left").withColumn(
            "__late", F.col("last_key").isNotNull() & (F.col("__from") < F.col("last_key")))
        in_order = plan.where(~F.col("__late"))
        late = plan.where(F.col("__late")).select("id", "__from")

        fresh = new_rows.join(in_order.select("id"), "id", "left_semi")
        appended = loan_features(fresh, "default", as_of, keep=["row_key"],
                                 history_totals=in_order.select(
                                     "id", "n_dated", "n_amount", "sum_amount"))
        touched = stored.join(late.select("id"), "id", "left_semi")
        recomputed = loan_features(touched, "default", as_of, keep=["row_key", "loan_date"])
        revised = (_order_keys(recomputed).join(late, "id")
                   .where(_key() >= F.col("__from")))
        orphans = loan_features(new_rows.where(F.col("id").isNull()), "default", as_of,
                                keep=["row_key"])
        out = (appended.select("row_key", *FEATURE_TABLE_COLUMNS)
               .unionByName(revised.select("row_key", *FEATURE_TABLE_COLUMNS))
               .unionByName(orphans.select("row_key", *FEATURE_TABLE_COLUMNS)))
        write_batch(out, revisions, batch_id, keys=["row_key"])
        write_batch(_add_totals(state.select("id", "n_dated", "n_amount", "sum_amount",
                                             "last_key"), _totals(new_keyed)),
                    tails, batch_id, keys=["id"])

    writer = loans.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_features(spark: SparkSession, revisions: str) -> DataFrame:
    """The latest revision of every loan row."""
    return latest_of_distinct(spark, revisions, ["row_key"]).select(*FEATURE_TABLE_COLUMNS)
