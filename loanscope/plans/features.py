"""Feature jobs over the loan history.

Every job takes the folder holding the input tables, reads what it needs
and returns its result lazily. Jobs that publish a table write it first
and return the written table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.functions.dates import as_date, parse_iso_date
from loanscope.functions.flags import encode_car_flag
from loanscope.operators.features import (FEATURE_TABLE_COLUMNS, age_and_tenure_columns,
                                          loan_features, parsed_date, zero_filled)
from loanscope.operators.snapshot import latest_snapshot
from loanscope.schema import DEFAULT_AS_OF, FEATURE_COLUMNS
from loanscope.session import fresh_path, scoped_path
from loanscope.sources.provenance import digest_of, note_source, source_of
from loanscope.sources.sinks import latest_path, read_table, write_table
from loanscope.sources.tables import read_loan_history, table_path


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_loan_history(spark, table_path(data_dir, "loan_history"))


def feature_table(spark: SparkSession, data_dir: str, profile: str = "default",
                  as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Per-loan features of the loan history under a profile (not written)."""
    return loan_features(loans(spark, data_dir), profile=profile, as_of=as_of)


def publish_features(spark: SparkSession, features: DataFrame, output: str | None,
                     force: bool) -> DataFrame:
    """Write the feature table (kept if present unless forced) and read it back."""
    output = output or fresh_path(spark, "features")
    write_table(features.select(*FEATURE_TABLE_COLUMNS), output, force=force)
    return read_table(spark, output).select(*FEATURE_TABLE_COLUMNS)


def build_features(spark: SparkSession, data_dir: str, as_of: str | None = DEFAULT_AS_OF,
                   output: str | None = None, force: bool = False) -> DataFrame:
    """Per-loan feature table under the default profile, written to ``output``."""
    return publish_features(spark, feature_table(spark, data_dir, "default", as_of),
                            output, force)


def build_features_clamped(spark: SparkSession, data_dir: str,
                           as_of: str | None = DEFAULT_AS_OF,
                           output: str | None = None, force: bool = False) -> DataFrame:
    """Per-loan feature table under the clamped profile, written to ``output``."""
    return publish_features(spark, feature_table(spark, data_dir, "clamped", as_of),
                            output, force)


def _distinct_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    # Rows sharing a loan_id are copies, so one per loan_id is enough.
    return loans(spark, data_dir).dropDuplicates(["loan_id"])


def parse_loan_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three date texts of each loan as dates; unreadable text is null."""
    return _distinct_loans(spark, data_dir).select(
        "loan_id", *[parse_iso_date(F.col(c)).alias(c)
                     for c in ("birthday", "job_start_date", "loan_date")])


def previous_loan_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default-profile count of each loan's earlier dated loans."""
    return feature_table(spark, data_dir).select("loan_id", "id", "nb_previous_loans")


def loan_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamped-profile 0-based position of each loan in its borrower's history."""
    return feature_table(spark, data_dir, "clamped").select(
        "loan_id", "id", F.col("nb_previous_loans").alias("loan_seq"))


def running_avg_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean amount per borrower, up to and including each loan."""
    return feature_table(spark, data_dir).select("loan_id", "id", "avg_amount_loans_previous")


def age_and_tenure(spark: SparkSession, data_dir: str,
                   as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Whole years of age and job tenure under both profiles."""
    df = _distinct_loans(spark, data_dir)
    as_of_col = as_date(as_of)
    cols = []
    for profile in ("default", "clamped"):
        age, years = age_and_tenure_columns(parsed_date(df, "birthday", profile),
                                            parsed_date(df, "job_start_date", profile),
                                            as_of_col, profile)
        cols += [age.alias(f"age_{profile}"), years.alias(f"years_{profile}")]
    return df.select("loan_id", *cols)


def encode_car_flag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The car-ownership text and its 0/1 encoding per loan."""
    return _distinct_loans(spark, data_dir).select(
        "loan_id", F.col("flag_own_car").alias("raw_flag"),
        encode_car_flag(F.col("flag_own_car")).alias("flag_own_car"))


def _differs(a, b):
    both = a.isNotNull() & b.isNotNull()
    far = F.abs(a - b) > F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))
    return (a.isNull() != b.isNull()) | (both & far)


def profile_differences(spark: SparkSession, data_dir: str,
                        as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """One row per loan and feature where the two profiles disagree."""
    distinct = _distinct_loans(spark, data_dir)
    d = loan_features(distinct, "default", as_of).alias("d")
    c = loan_features(distinct, "clamped", as_of).alias("c")
    pairs = d.join(c, F.col("d.loan_id") == F.col("c.loan_id"))
    stacked = pairs.select(
        F.col("d.loan_id").alias("loan_id"),
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"),
                     F.col(f"d.{f}").cast("double").alias("default_value"),
                     F.col(f"c.{f}").cast("double").alias("clamped_value"))
            for f in FEATURE_COLUMNS])).alias("x"))
    return (stacked.select("loan_id", "x.*")
            .where(_differs(F.col("default_value"), F.col("clamped_value"))))


QUALITY_CHECKS = ["rows", "repeated_rows", "null_id", "missing_loan_date", "bad_birthday",
                  "future_birthday", "future_job_start", "missing_amount", "odd_car_flag",
                  "null_status"]


def loan_history_quality(spark: SparkSession, data_dir: str,
                         as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """How many raw loan rows carry each kind of defect the feature job absorbs."""
    df = loans(spark, data_dir)
    as_of_col = as_date(as_of)
    birthday = parse_iso_date(F.col("birthday"))
    job_start = parse_iso_date(F.col("job_start_date"))
    loan_day = parse_iso_date(F.col("loan_date"))

    def n(cond):
        return F.count_if(cond)

    totals = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("loan_id").alias("distinct_loans"),
        n(F.col("id").isNull()).alias("null_id"),
        n(loan_day.isNull()).alias("missing_loan_date"),
        n(F.col("birthday").isNotNull() & birthday.isNull()).alias("bad_birthday"),
        n(birthday > as_of_col).alias("future_birthday"),
        n(job_start > as_of_col).alias("future_job_start"),
        n(F.col("loan_amount").isNull() | F.isnan("loan_amount")).alias("missing_amount"),
        n(~F.coalesce(F.col("flag_own_car").isin("Y", "N"), F.lit(False))).alias("odd_car_flag"),
        n(F.col("status").isNull()).alias("null_status"),
    ).withColumn("repeated_rows", F.col("rows") - F.col("distinct_loans"))
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(name).cast("bigint").alias("n"))
        for name in QUALITY_CHECKS])).alias("c")).select("c.*")


def export_features_csv(spark: SparkSession, data_dir: str, as_of: str | None = DEFAULT_AS_OF,
                        output: str | None = None, force: bool = True) -> DataFrame:
    """Write the default feature table as the CSV training file and read it back.

    Rows are sorted by borrower (null last), loan date (missing last),
    loan_id and previous-loan count. Part files are gzip-compressed so each
    one is read whole, which lets the read-back number lines in file order.
    """
    from loanscope.sources.csv_export import read_back_numbered, write_sorted_csv

    df = loans(spark, data_dir)
    feats = loan_features(df, "default", as_of, keep=["loan_date"])
    ordered = feats.orderBy(F.col("id").asc_nulls_last(),
                            parse_iso_date(F.col("loan_date")).asc_nulls_last(),
                            F.col("loan_id").asc_nulls_last(),
                            F.col("nb_previous_loans").asc_nulls_last())
    cols = ["id", *FEATURE_COLUMNS, "status"]
    output = output or fresh_path(spark, "exports")
    written = write_sorted_csv(ordered.select(*cols), output, force=force)
    return read_back_numbered(spark, written, feats.select(*cols).schema)


def borrower_feature_rows(spark: SparkSession, data_dir: str, user_id: int = 4200000017,
                          as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """All zero-filled feature rows of one borrower.

    A borrower's features depend only on its own loans, so the id filter is
    applied before the history scan and reaches the Parquet reader.
    """
    mine = loans(spark, data_dir).where(F.col("id") == F.lit(user_id).cast("bigint"))
    feats = zero_filled(loan_features(mine, "default", as_of), FEATURE_COLUMNS)
    return feats.select("loan_id", *FEATURE_COLUMNS)


def training_input(spark: SparkSession, data_dir: str,
                   as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Default features with nulls as 0 and the label as an integer."""
    return training_rows(loans(spark, data_dir), as_of).select(
        "loan_id", "id", *FEATURE_COLUMNS, "status")


def training_rows(loan_rows: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                  keep: list[str] | None = None) -> DataFrame:
    feats = loan_features(loan_rows, "default", as_of, keep=keep)
    return zero_filled(feats, FEATURE_COLUMNS).withColumn(
        "status", F.coalesce(F.col("status"), F.lit(0)).cast("int"))


def latest_features_snapshot(spark: SparkSession, data_dir: str,
                             as_of: str | None = DEFAULT_AS_OF,
                             output: str | None = None, force: bool = True) -> DataFrame:
    """Each borrower's current zero-filled feature vector, written keyed by id."""
    snap = latest_snapshot(loans(spark, data_dir), as_of)
    output = output or fresh_path(spark, "snapshots")
    write_snapshot(snap, output, force=force)
    return read_table(spark, output)


def write_snapshot(snapshot: DataFrame, output: str, force: bool = True) -> str:
    """Write a snapshot clustered and sorted by id, so id lookups prune files; return its folder."""
    clustered = snapshot.repartitionByRange("id").sortWithinPartitions("id")
    return write_table(clustered, output, force=force)


def saved_snapshot(spark: SparkSession, data_dir: str, as_of: str | None = DEFAULT_AS_OF) -> str:
    """Folder of the snapshot that lookups are served from, built anew only when the loan history has changed.

    Beside it, ``ids-N`` holds each file's smallest id.
    """
    path = scoped_path(spark, "snapshots", data_dir, str(as_of))
    history = table_path(data_dir, "loan_history")
    made_from = digest_of(spark, [history], as_of or str(date.today()))
    if source_of(spark, path) != made_from:
        written = write_snapshot(latest_snapshot(read_loan_history(spark, history), as_of), path)
        (spark.read.parquet(written).groupBy(F.col("_metadata.file_path").alias("file")).agg(F.min("id").alias("first_id"))
         .coalesce(1).write.parquet(written.replace("/v=", "/ids-")))
        note_source(spark, written, made_from)
    return latest_path(spark, path)


def snapshot_of(spark: SparkSession, written: str, ids: DataFrame) -> DataFrame:
    """The saved snapshot's rows from only those files that can hold one of ``ids`` (column ``id``)."""
    files = spark.read.parquet(written.replace("/v=", "/ids-")).orderBy("first_id").collect()
    whole = spark.read.parquet(written)
    if not files:
        return whole
    # How many files begin at or before an id tells the file that can hold it; one number a file reaches the driver.
    place = F.size(F.filter(F.array(*[F.lit(f["first_id"]).cast("long") for f in files]), lambda first: first <= F.col("id")))
    wanted = {r[0] for r in ids.where("id is not null").select(place).distinct().collect()} - {0}
    return spark.read.schema(whole.schema).parquet(*[files[i - 1]["file"] for i in sorted(wanted)]) if wanted else whole.limit(0)
