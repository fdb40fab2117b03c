"""Readers of CSV files on disk: loan exports and feature files.

Spark's CSV reader splits the files in parallel and handles quoting; every
field is read as text and then typed by the same strict rules as the drop
lines, so a value that does not read cleanly is null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanscope.functions.csv import typed_value
from loanscope.schema import FEATURE_FILE_SCHEMA, LOAN_TYPED_SCHEMA
from loanscope.sources.csv_export import with_line_numbers

# Texts read as missing in feature files, as spreadsheet and pandas exports write them.
MISSING_TOKENS = ["", "NA", "N/A", "NaN", "nan", "null", "NULL", "None", "#N/A", "-NaN", "-nan"]

_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
                 "nullValue": "\u0000", "emptyValue": ""}


def _text(value):
    return F.when(value != F.lit(""), value)


def read_loan_csv(spark: SparkSession, path: str, by_name: bool = False) -> DataFrame:
    """Loan CSV files with a header, under the declared 24-column schema.

    By default fields bind by position whatever the header says, as a
    fixed-schema CSV read does; with ``by_name`` each column is taken from
    the field its header names, and columns a file does not name are null.
    """
    reader = spark.read.options(**_READ_OPTIONS)
    if by_name:
        raw = reader.option("inferSchema", "false").csv(path)
        present = set(raw.columns)
        cols = [typed_value(_text(F.col(f"`{f.name}`")), f.dataType).alias(f.name)
                if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
                for f in LOAN_TYPED_SCHEMA.fields]
        return raw.select(*cols)
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in
                                LOAN_TYPED_SCHEMA.fields])
    raw = reader.schema(text_schema).option("enforceSchema", "true").csv(path)
    return raw.select(*[typed_value(_text(F.col(f.name)), f.dataType).alias(f.name)
                        for f in LOAN_TYPED_SCHEMA.fields])


def read_feature_csv(spark: SparkSession, path: str,
                     schema: T.StructType = FEATURE_FILE_SCHEMA, own_columns: bool = False) -> DataFrame:
    """A feature CSV bound by header names; missing-value tokens become null.

    Numeric columns accept any number Spark can read; other text is null.
    Columns the header does not name are null. With ``own_columns`` the result
    has just the file's columns instead, further ones as text, led by each
    row's 0-based ``row_index`` in file order.
    """
    raw = spark.read.options(**_READ_OPTIONS).option("inferSchema", "false").csv(path)
    present = set(raw.columns)
    cols = []
    if own_columns:
        declared = {f.name: f for f in schema.fields}
        schema = T.StructType([declared.get(c, T.StructField(c, T.StringType())) for c in raw.columns])
        raw = with_line_numbers(raw, "row_index", first=0)
        cols.append(F.col("row_index"))
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        text = F.col(f"`{f.name}`")
        value = F.when(~text.isin(MISSING_TOKENS), text)
        if isinstance(f.dataType, T.StringType):
            cols.append(value.alias(f.name))
        else:
            cols.append(value.try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)
