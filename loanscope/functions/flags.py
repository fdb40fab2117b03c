"""Encoding of the car-ownership flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_car_flag(text: Column) -> Column:
    """0 only for the exact text 'N'; anything else, null included, is 1.

    Case and blanks matter: 'n', 'N ' and 'NO' all give 1, as the model
    was trained that way.
    """
    return F.when(text == F.lit("N"), F.lit(0)).otherwise(F.lit(1)).cast("int")


def missing_amount(value: Column) -> Column:
    """Null for a missing or NaN amount, else the amount."""
    return F.when(~F.isnan(value), value)
