"""Per-loan borrower features under the two feature profiles.

Five features describe a loan at the time of the borrower's history:

* ``age`` and ``years_on_the_job``: whole years from the birthday and the
  job start to the valuation date (``as_of``), floor(days / 365);
* ``nb_previous_loans``: where the loan stands in the borrower's history;
* ``avg_amount_loans_previous``: mean amount of the borrower's loans up to
  and including this one (the current loan is part of the mean);
* ``flag_own_car``: 0 only for the exact text 'N', else 1.

Profiles:

``default``
    Dates must fall in 1677-09-22..2262-04-11, else they are missing.
    History is ordered by loan date with undated loans last, ties by
    loan_id. ``nb_previous_loans`` counts the borrower's earlier dated
    loans and is null for an undated loan. Rows without a borrower id get
    null window features. Negative ages and tenures are kept.
``clamped``
    Any real YYYY-MM-DD date counts. Undated loans sort first.
    ``nb_previous_loans`` is the 0-based position counting every loan.
    Rows without a borrower id form one borrower of their own. Negative
    ages and tenures become null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanscope.functions.dates import (as_date, day_number, parse_iso_date,
                                       whole_years, within_timestamp_range)
from loanscope.functions.flags import encode_car_flag, missing_amount
from loanscope.operators.scan import running_totals
from loanscope.schema import DATE_COLUMNS

PROFILES = ("default", "clamped")

# Loans per chunk of the history scan are bounded by 2**CHUNK_SHIFT distinct
# loan ids, so a day of a very active borrower is still split across tasks.
CHUNK_SHIFT = 16

_LAST_DAY_KEY = 2 ** 31 - 1
_FIRST_DAY_KEY = -(2 ** 31)
_LAST_LOAN_KEY = 2 ** 63 - 1


def _check_profile(profile: str) -> None:
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}, got {profile!r}")


def parsed_date(df: DataFrame, column: str, profile: str = "default") -> Column:
    """The column as a date under the profile's rules (text or date input)."""
    _check_profile(profile)
    field = df.schema[column]
    if isinstance(field.dataType, T.DateType):
        day = F.col(column)
    else:
        day = parse_iso_date(F.col(column))
    if profile == "default":
        day = within_timestamp_range(day)
    return day


def age_and_tenure_columns(birthday: Column, job_start: Column, as_of: Column,
                           profile: str) -> tuple[Column, Column]:
    age = whole_years(as_of, birthday)
    years = whole_years(as_of, job_start)
    if profile == "clamped":
        age = F.when(age >= 0, age)
        years = F.when(years >= 0, years)
    return age, years


def history_order_keys(loan_date: Column, loan_id: Column, profile: str) -> dict[str, Column]:
    """Non-null sort keys of the borrower history: day, then loan id."""
    missing_day = _LAST_DAY_KEY if profile == "default" else _FIRST_DAY_KEY
    day_key = F.coalesce(day_number(loan_date), F.lit(missing_day))
    loan_key = F.coalesce(loan_id, F.lit(_LAST_LOAN_KEY).cast("bigint"))
    return {"__day": day_key, "__loan": loan_key,
            "__chunk": F.shiftright(loan_key, CHUNK_SHIFT)}


def loan_features(loans: DataFrame, profile: str = "default",
                  as_of: str | Column | None = None,
                  keep: list[str] | None = None,
                  tie_cols: list[str] | None = None,
                  history_totals: DataFrame | None = None) -> DataFrame:
    """Derive the five features of every loan row; one output row per input row.

    ``loans`` needs loan_id, id, flag_own_car, status, the three date columns
    (text or date) and loan_amount. ``keep`` names extra input columns to
    carry through; ``tie_cols`` breaks ties beyond loan_id (for example the
    source line of a CSV row) so the order is total.

    ``history_totals`` (default profile) continues earlier histories: one
    row per id with ``n_dated``, ``n_amount`` and ``sum_amount`` of loans
    that all sort before the given rows; the running features then count
    those loans too.
    """
    _check_profile(profile)
    keep = list(keep or [])
    tie_cols = list(tie_cols or [])
    as_of_col = as_date(as_of)

    ld = parsed_date(loans, "loan_date", profile)
    age, years = age_and_tenure_columns(parsed_date(loans, "birthday", profile),
                                        parsed_date(loans, "job_start_date", profile),
                                        as_of_col, profile)
    base = loans.select(
        *keep, F.col("loan_id").cast("bigint").alias("loan_id"),
        F.col("id").cast("bigint").alias("id"),
        age.alias("age"), years.alias("years_on_the_job"),
        encode_car_flag(F.col("flag_own_car")).alias("flag_own_car"),
        F.col("status").cast("int").alias("status"),
        ld.alias("__date"), missing_amount(F.col("loan_amount")).alias("__amount"),
        *[F.col(c).alias(f"__tie{i}") for i, c in enumerate(tie_cols)],
    )
    keys = history_order_keys(F.col("__date"), F.col("loan_id"), profile)
    base = base.withColumns(keys)
    measures = {
        "__n_dated": F.col("__date").isNotNull().cast("bigint"),
        "__n_rows": F.lit(1).cast("bigint"),
        "__n_amount": F.col("__amount").isNotNull().cast("bigint"),
        "__sum_amount": F.coalesce(F.col("__amount"), F.lit(0.0)),
    }
    order = ["__loan", *[f"__tie{i}" for i in range(len(tie_cols))]]

    if profile == "default":
        grouped = base.where(F.col("id").isNotNull()).withColumn("__g", F.col("id"))
        scanned = running_totals(grouped, ["__g"], ["__day", "__chunk"], order, measures)
        if history_totals is not None:
            prior = history_totals.select(F.col("id").alias("__g"), *[
                F.col(c).alias(f"__base_{c}") for c in ("n_dated", "n_amount", "sum_amount")])
            scanned = scanned.join(prior, "__g", "left").withColumns({
                "__n_dated": F.col("__n_dated") + F.coalesce("__base_n_dated", F.lit(0)),
                "__n_amount": F.col("__n_amount") + F.coalesce("__base_n_amount", F.lit(0)),
                "__sum_amount": F.col("__sum_amount")
                + F.coalesce("__base_sum_amount", F.lit(0.0)),
            }).drop("__base_n_dated", "__base_n_amount", "__base_sum_amount")
        nb = F.when(F.col("__date").isNotNull(), F.col("__n_dated") - 1)
        orphans = base.where(F.col("id").isNull()).select(
            *base.columns, *[F.lit(None).cast("bigint" if n != "__sum_amount" else "double")
                             .alias(n) for n in measures])
        scanned = scanned.drop("__g").unionByName(orphans)
    else:
        grouped = base.withColumns({"__g": F.coalesce(F.col("id"), F.lit(0).cast("bigint")),
                                    "__g_null": F.col("id").isNull()})
        scanned = running_totals(grouped, ["__g", "__g_null"], ["__day", "__chunk"],
                                 order, measures).drop("__g", "__g_null")
        nb = F.col("__n_rows") - 1

    avg = F.when(F.col("__n_amount") > 0, F.col("__sum_amount") / F.col("__n_amount"))
    return scanned.select(
        *keep, "loan_id", "id", "age", "years_on_the_job",
        nb.cast("bigint").alias("nb_previous_loans"),
        avg.cast("double").alias("avg_amount_loans_previous"),
        "flag_own_car", "status")


FEATURE_TABLE_COLUMNS = ["loan_id", "id", "age", "years_on_the_job", "nb_previous_loans",
                         "avg_amount_loans_previous", "flag_own_car", "status"]


def zero_filled(features: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Features as doubles with missing values replaced by 0 (keys untouched)."""
    return features.withColumns(
        {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in feature_cols})
