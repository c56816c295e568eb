"""Convert price bars with UTC timestamps to the local time of each symbol's exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, convert_timezone, lit, try_make_timestamp, when

from tickerloom.session import materialize


def to_exchange_time(bars: DataFrame, zones: DataFrame) -> DataFrame:
    """Convert `ts` to exchange-local time, as all price jobs expect, and add `zone` and `utc_ts` columns.

    `zones` (symbol, zone) holds region IDs such as 'Asia/Tokyo', so daylight saving time is handled. The session and
    system time zones have no effect. If a symbol's zone is missing, invalid or conflicting, its `zone` and `ts` are
    null, and downstream loads reject those bars instead of guessing their date.
    """
    sample_ts_parts = map(lit, (2000, 1, 1, 0, 0, 0))
    valid_zones = (
        zones.groupBy("symbol")
        .agg(when(F.min("zone") == F.max("zone"), F.min("zone")).alias("zone"))
        .filter(try_make_timestamp(*sample_ts_parts, col("zone")).isNotNull())
    )
    local_ts = convert_timezone(lit("UTC"), col("zone"), "ts")
    return bars.join(materialize(valid_zones), "symbol", "left").withColumns(
        {"utc_ts": col("ts"), "ts": local_ts}
    )
