"""As-of joins and sessionization.

Both sort all rows for a key in a single task. Callers pre-aggregate their input to one row per key and day, so
each window partition is bounded by the number of days, regardless of the raw row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, last, struct, when


def as_of_join(
    events: DataFrame,
    series: DataFrame,
    key: str,
    latest: str | None = None,
    following: str | None = None,
) -> DataFrame:
    """Attach the nearest series rows with the same key to each event as structs, or null if there is no match.

    Both inputs need a `date` column. The column named by `latest` holds the last series row on or before the event
    date, and the one named by `following` holds the first row after it. Uses a union and sort to avoid a range join.
    """
    series_struct = struct(*(column for column in series.columns if column != key))
    combined = events.unionByName(
        series.select(key, "date", series_struct.alias("_row")),
        allowMissingColumns=True,
    )
    is_event = col("_row").isNull()

    def last_series_row(*order_by: Column) -> Column:
        window = (
            Window.partitionBy(key)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return last("_row", ignorenulls=True).over(window)

    if latest:
        combined = combined.withColumn(
            latest, last_series_row(asc("date"), is_event.asc())
        )
    if following:
        combined = combined.withColumn(
            following, last_series_row(desc("date"), is_event.desc())
        )
    return combined.filter(is_event).drop("_row")


def with_sessions(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap: Column | int,
) -> DataFrame:
    """Add a `session` number that groups each key's intervals when they overlap or are at most `max_gap` apart."""
    window = Window.partitionBy(*keys).orderBy(start, end)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = intervals.withColumn(
        "session", when(col(start) <= prev_max_end + max_gap, 0).otherwise(1)
    )
    return flagged.withColumn("session", F.sum("session").over(window))
