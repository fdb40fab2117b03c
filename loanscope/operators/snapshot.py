"""The per-borrower feature snapshot served by lookups and scoring.

A borrower's current vector is the zero-filled features of the loan with
the largest filled ``nb_previous_loans``; on a tie the loan that comes first
in history order wins. Under the default profile that is the borrower's last
dated loan, or, for a borrower without dated loans, its first undated loan.
Its running mean is then the mean amount of all dated loans (or that loan's
own amount). So the snapshot is a plain aggregation per borrower, combined
map-side before the shuffle: a borrower with a huge history costs no more
than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanscope.functions.dates import as_date, day_number
from loanscope.functions.flags import encode_car_flag, missing_amount
from loanscope.operators.features import age_and_tenure_columns, parsed_date
from loanscope.schema import FEATURE_COLUMNS

SNAPSHOT_COLUMNS = ["id", "loan_id", *FEATURE_COLUMNS]


def borrower_partials(loans: DataFrame, as_of: str | Column | None = None) -> DataFrame:
    """Mergeable per-borrower partial aggregates of the default profile.

    One row per non-null id: the number of dated loans, the sum and count
    of their amounts, the last dated loan and the first undated loan. Each
    is an associative aggregate, so Spark combines them map-side, and a
    streaming aggregation can keep them as per-borrower state.
    """
    as_of_col = as_date(as_of)
    ld = parsed_date(loans, "loan_date", "default")
    age, years = age_and_tenure_columns(parsed_date(loans, "birthday", "default"),
                                        parsed_date(loans, "job_start_date", "default"),
                                        as_of_col, "default")
    rows = loans.where(F.col("id").isNotNull()).select(
        F.col("id").cast("bigint").alias("id"),
        F.col("loan_id").cast("bigint").alias("loan_id"),
        age.alias("age"), years.alias("years"),
        encode_car_flag(F.col("flag_own_car")).alias("flag"),
        ld.alias("day"), missing_amount(F.col("loan_amount")).alias("amount"))
    dated = F.col("day").isNotNull()
    loan = F.struct("loan_id", "age", "years", "flag", "amount")
    return rows.groupBy("id").agg(
        F.sum(dated.cast("bigint")).alias("n_dated"),
        F.sum(F.when(dated, F.col("amount"))).alias("sum_dated"),
        F.count(F.when(dated, F.col("amount"))).alias("n_amount_dated"),
        F.max_by(F.when(dated, loan), F.when(dated, F.struct(day_number(F.col("day")), "loan_id")))
        .alias("last_dated"),
        F.min_by(F.when(~dated, loan), F.when(~dated, F.col("loan_id"))).alias("first_undated"),
    )


def snapshot_from_partials(partials: DataFrame) -> DataFrame:
    """The zero-filled current vector of each borrower from its partials."""
    has_dated = F.col("n_dated") > 0
    chosen = F.when(has_dated, F.col("last_dated")).otherwise(F.col("first_undated"))
    nb = F.when(has_dated, F.col("n_dated") - 1).otherwise(F.lit(0))
    avg = F.when(has_dated, F.col("sum_dated") / F.col("n_amount_dated")) \
        .otherwise(F.col("first_undated.amount"))

    def filled(c: Column) -> Column:
        return F.coalesce(c.cast("double"), F.lit(0.0))

    return partials.select(
        "id", chosen["loan_id"].alias("loan_id"),
        filled(chosen["age"]).alias("age"),
        filled(chosen["years"]).alias("years_on_the_job"),
        filled(nb).alias("nb_previous_loans"),
        filled(avg).alias("avg_amount_loans_previous"),
        filled(chosen["flag"]).alias("flag_own_car"))


def latest_snapshot(loans: DataFrame, as_of: str | Column | None = None) -> DataFrame:
    """One row per borrower with its current zero-filled feature vector."""
    return snapshot_from_partials(borrower_partials(loans, as_of))


def month_end_snapshots(loans: DataFrame, first: str, last: str) -> DataFrame:
    """Each borrower's vector as it stood at every month end from ``first`` to ``last``.

    Equals ``latest_snapshot`` of the loans dated up to each month end, valued on that day; undated
    loans are left out. Loans are added up by borrower and month in one pass, so a borrower
    has at most one row a month when the months are put in order.
    """
    day = parsed_date(loans, "loan_date", "default")
    first, last = F.last_day(F.lit(first).cast("date")), F.last_day(F.lit(last).cast("date"))
    dated = loans.where(F.col("id").isNotNull() & (day <= last)).select(
        F.col("id").cast("bigint").alias("id"), F.greatest(F.last_day(day), first).alias("month"),
        missing_amount(F.col("loan_amount")).alias("amount"), F.struct(day_number(day), F.col("loan_id")).alias("place"),
        F.struct(F.col("loan_id").cast("bigint").alias("loan_id"),
                 parsed_date(loans, "birthday", "default").alias("birthday"),
                 parsed_date(loans, "job_start_date", "default").alias("job_start"),
                 encode_car_flag(F.col("flag_own_car")).alias("flag")).alias("loan"))
    months = dated.groupBy("id", "month").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"),
                                              F.count("amount").alias("n_amounts"), F.max_by("loan", "place").alias("loan"))
    order = Window.partitionBy("id").orderBy("month")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.add_months(F.trunc(F.lead("month").over(order), "month"), -1), F.trunc(last, "month"))
    held = months.select(
        "id", "loan", F.sum("n").over(so_far).alias("n"),
        F.try_divide(F.sum("total").over(so_far), F.sum("n_amounts").over(so_far)).alias("average"),
        F.sequence(F.trunc("month", "month"), until, F.expr("interval 1 month")).alias("months"))
    rows = held.withColumn("month", F.explode("months")).withColumn("month_end", F.last_day("month"))
    age, years = age_and_tenure_columns(F.col("loan.birthday"), F.col("loan.job_start"), F.col("month_end"), "default")
    values = [age, years, F.col("n") - 1, F.col("average"), F.col("loan.flag")]
    return rows.select("month_end", "id", "loan.loan_id", *[
        F.coalesce(v.cast("double"), F.lit(0.0)).alias(name) for name, v in zip(FEATURE_COLUMNS, values)])
