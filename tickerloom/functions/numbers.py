"""Column expressions for prices and monetary amounts, with checks that keep NaN and infinity out of results."""

from __future__ import annotations

from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, coalesce, lit, when, zeroifnull

DECIMAL_NUMBER_PATTERN = r"^[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?\z"


def is_finite(value: Column) -> Column:
    """Check whether a double is finite; null input returns null. Spark sorts NaN above infinity."""
    return (value > -inf) & (value < inf)


def is_positive(value: Column) -> Column:
    """Check whether a double is finite and greater than zero; null input returns null."""
    return (value > 0) & (value < inf)


def finite(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), value)


def log_dampen(value: Column, scale: float) -> Column:
    """Apply an asinh transform: roughly linear up to `scale` and logarithmic beyond. Preserves order and sign."""
    return scale * asinh(value / scale)


def to_cents(amount: Column) -> Column:
    """Convert a dollar amount string to integer cents; return null if it is not numeric or overflows 64 bits.

    The store's convention is to multiply as a double and truncate toward zero, so 0.29 gives 28.
    """
    return when(
        amount.rlike(DECIMAL_NUMBER_PATTERN),
        (amount.try_cast("double") * 100).try_cast("bigint"),
    )


def to_exact_cents(amount: Column) -> Column:
    """Convert a dollar amount to integer cents using decimal arithmetic, rounding half away from zero."""
    return (amount.try_cast("decimal(20,2)") * 100).try_cast("bigint")


def to_dollars(cents: Column) -> Column:
    """Convert cents to dollars rounded to two decimal places; null becomes 0."""
    return coalesce(F.round(cents / 100, 2), lit(0.0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return zeroifnull(F.sum(value))
