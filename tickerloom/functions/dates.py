"""Conversions between feed strings, dates and the store's `yyyyMMdd` integer date keys.

Invalid dates become null instead of raising an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    dayofmonth,
    expr,
    floor,
    least,
    lit,
    make_date,
    substring_index,
    unix_date,
    when,
)

# Provider formats for dates and UTC publication timestamps.
FEED_DATE_PATTERN = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"
UTC_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z\z"
)

# Partition column of date-partitioned tables, and the range of date keys that map to a monthly partition.
MONTH_COLUMN = "month"
_FIRST_KEY, _LAST_KEY = 19000101, 21001231

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Days from Monday, 1 January of year 1, to 1 January 1970.
_FIRST_MONDAY_TO_EPOCH_DAYS = 719_162


def key_to_date(key: Column, first_year: int = 1000) -> Column:
    """Convert a `yyyyMMdd` key to a date. By default the key must have all eight digits."""
    year = (key / 10_000).cast("int")
    month = (key / 100).cast("int") % 100
    day = key % 100
    month_start = when(
        year.between(first_year, 9999) & month.between(1, 12),
        make_date(year, month, lit(1)),
    )
    date = date_add(month_start, day - 1)
    return when(dayofmonth(date) == day, date)


def bar_date_key(moment: Column) -> Column:
    """Convert a date or an exchange-local timestamp to the `yyyyMMdd` key of its local date."""
    date = moment.cast("date")
    return F.year(date) * 10_000 + F.month(date) * 100 + dayofmonth(date)


def to_month_partition(key: Column) -> Column:
    """Return the `yyyyMM` partition value of a `yyyyMMdd` key, or 0 if the key is null or out of range."""
    return when(key.between(_FIRST_KEY, _LAST_KEY), (key / 100).cast("int")).otherwise(
        0
    )


def filter_date_range(df: DataFrame, start_key: Column, end_key: Column) -> DataFrame:
    """Keep rows whose `date` is between two constant keys, pruning partitions if there is a `month` column."""
    if MONTH_COLUMN in df.columns:
        exceeds_partition_range = (start_key < _FIRST_KEY) | (end_key > _LAST_KEY)
        in_month_range = col(MONTH_COLUMN).between(
            (start_key / 100).cast("int"), (end_key / 100).cast("int")
        )
        df = df.filter(
            in_month_range | exceeds_partition_range & (col(MONTH_COLUMN) == 0)
        )
    return df.filter(col("date").between(start_key, end_key))


def to_micros(moment: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch microseconds, regardless of the session time zone."""
    return ((moment - expr(_EPOCH)).cast("decimal(19,6)") * 1_000_000).cast("bigint")


def from_micros(micros: Column) -> Column:
    return expr(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * micros


def iso_date_key(text: Column) -> Column:
    """Parse a year-month-day string into a `yyyyMMdd` key; zero-padding of month and day is optional."""
    return when(text.rlike(FEED_DATE_PATTERN), bar_date_key(text.try_cast("date")))


def utc_day(text: Column) -> Column:
    """Extract the UTC date from a string like `2025-06-03T14:05:09.000000Z`, regardless of the session time zone."""
    return when(
        text.rlike(UTC_TIMESTAMP_PATTERN),
        substring_index(text, "T", 1).try_cast("date"),
    )


def weekdays_between(start: Column, end: Column) -> Column:
    """Count the weekdays (Monday to Friday) from `start` (exclusive) to `end` (inclusive)."""

    def count_weekdays_through(date: Column) -> Column:
        days = unix_date(date) + _FIRST_MONDAY_TO_EPOCH_DAYS
        return floor(days / 7) * 5 + least(days % 7 + 1, lit(5))

    return count_weekdays_through(end) - count_weekdays_through(start)
