"""Date parsing and whole-year differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dates that a nanosecond timestamp can hold; the default profile treats
# anything outside this range as missing.
TIMESTAMP_SAFE_FIRST_DAY = "1677-09-22"
TIMESTAMP_SAFE_LAST_DAY = "2262-04-11"

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: Column) -> Column:
    """A date if the trimmed text is a real calendar date written YYYY-MM-DD.

    Anything else (empty, 'NA', '19900517', '31/12/1980', '2019-02-30')
    becomes null; no error is raised. Once the form is checked, a cast reads the
    same dates as a parser with a pattern, in a fraction of its time.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_ISO_DATE), trimmed.try_cast("date"))


def within_timestamp_range(day: Column) -> Column:
    """Keep a date only inside the range a nanosecond timestamp can hold."""
    return F.when(
        (day >= F.lit(TIMESTAMP_SAFE_FIRST_DAY).cast("date"))
        & (day <= F.lit(TIMESTAMP_SAFE_LAST_DAY).cast("date")), day)


def as_date(value: str | Column | None) -> Column:
    """The valuation date as a column; None means today's date."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("date")


def whole_years(as_of: Column, day: Column) -> Column:
    """floor(days between day and as_of / 365) as bigint; leap days ignored.

    Negative spans round down, so one day in the future gives -1.
    """
    return F.floor(F.datediff(as_of, day) / F.lit(365.0)).cast("bigint")


def day_number(day: Column) -> Column:
    """Days since 1970-01-01 as an integer sort key."""
    return F.datediff(day, F.lit("1970-01-01").cast("date"))
