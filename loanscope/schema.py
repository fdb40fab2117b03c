"""Declared layouts of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 loan-history columns in declared order, with their types.
LOAN_COLUMNS: list[tuple[str, T.DataType]] = [
    ("loan_id", T.LongType()),
    ("id", T.LongType()),
    ("code_gender", T.StringType()),
    ("flag_own_car", T.StringType()),
    ("flag_own_realty", T.StringType()),
    ("cnt_children", T.IntegerType()),
    ("amt_income_total", T.DoubleType()),
    ("name_income_type", T.StringType()),
    ("name_education_type", T.StringType()),
    ("name_family_status", T.StringType()),
    ("name_housing_type", T.StringType()),
    ("days_birth", T.IntegerType()),
    ("days_employed", T.IntegerType()),
    ("flag_mobil", T.IntegerType()),
    ("flag_work_phone", T.IntegerType()),
    ("flag_phone", T.IntegerType()),
    ("flag_email", T.IntegerType()),
    ("occupation_type", T.StringType()),
    ("cnt_fam_members", T.IntegerType()),
    ("status", T.IntegerType()),
    ("birthday", T.StringType()),
    ("job_start_date", T.StringType()),
    ("loan_date", T.StringType()),
    ("loan_amount", T.DoubleType()),
]
LOAN_COLUMN_NAMES = [name for name, _ in LOAN_COLUMNS]
DATE_COLUMNS = ["birthday", "job_start_date", "loan_date"]

# Loan history as stored: dates are kept as the text that was delivered.
LOAN_HISTORY_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in LOAN_COLUMNS])

# Loans read from CSV drops: the same columns with the dates parsed.
LOAN_TYPED_SCHEMA = T.StructType(
    [T.StructField(name, T.DateType() if name in DATE_COLUMNS else dtype, True)
     for name, dtype in LOAN_COLUMNS])

# The model's inputs, in vector order, and its label.
FEATURE_COLUMNS = ["age", "years_on_the_job", "nb_previous_loans",
                   "avg_amount_loans_previous", "flag_own_car"]
LABEL_COLUMN = "status"

FEATURE_FILE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("years_on_the_job", T.DoubleType()),
    T.StructField("nb_previous_loans", T.DoubleType()),
    T.StructField("avg_amount_loans_previous", T.DoubleType()),
    T.StructField("flag_own_car", T.DoubleType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("branch_code", T.StringType()),
])

REQUEST_LOG_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Default valuation date of the book: the day the loan data was cut.
DEFAULT_AS_OF = "2022-01-01"
