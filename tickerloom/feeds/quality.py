"""Data quality metrics for the feeds: failures, schema drift, invalid bars and cent truncation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode_outer,
    schema_of_variant,
    when,
    zeroifnull,
)

from tickerloom.feeds.prices import (
    has_all_prices,
    is_out_of_range,
    to_quarantine_rows,
    get_stored_days,
    in_trailing_period,
)
from tickerloom.feeds.responses import (
    union_feeds,
    open_responses,
    scan_records,
    filter_by_watchlist,
)
from tickerloom.functions.dates import bar_date_key
from tickerloom.functions.json_fields import is_object, json_field, to_json_type
from tickerloom.functions.numbers import to_cents, to_exact_cents, total
from tickerloom.operators.day_sets import day_bit, day_word, with_membership
from tickerloom.operators.dimension import with_ticker
from tickerloom.session import checkpoint, materialize
from tickerloom.sources.schemas import PRICE_COLUMNS

# The field that holds a dollar amount, for the feeds that have one.
AMOUNT_FIELDS = {"dividends": "dividend", "insider": "transactionPrice"}

_JSON_TYPES = ["null", "string", "number", "boolean", "nested"]


def summarize_feed_health(responses: Mapping[str, DataFrame]) -> DataFrame:
    """Count failed, malformed, empty and non-empty responses per feed and fetch date."""
    failure = col("failure")
    records = col("records")
    metrics = {
        "responses": count("*"),
        "http_failed": count_if(failure == "http_failed"),
        "malformed": count_if(failure == "malformed"),
        "without_records": count_if(failure.isNull() & (records == 0)),
        "with_records": count_if(records > 0),
        "records": F.sum(records),
    }
    return (
        union_feeds(responses, open_responses)
        .withColumn("records", zeroifnull(array_size(records)))
        .groupBy("feed", col("fetched_at").cast("date").alias("fetch_day"))
        .agg(
            *(metric.alias(name) for name, metric in metrics.items()),
            count_distinct("symbol").alias("symbols"),
        )
    )


def profile_feed_fields(responses: Mapping[str, DataFrame]) -> DataFrame:
    """For each feed and field, count the records where the field is absent, null or of each JSON type."""
    fields = col("record").try_cast("map<string,variant>")
    exploded_fields = (
        union_feeds(responses, scan_records)
        .filter(is_object(col("record")))
        .select(
            "feed", posexplode_outer(fields).alias("position", "field_name", "value")
        )
        .withColumn("type_name", schema_of_variant("value"))
    )
    # Every record has exactly one first exploded row, even if it has no keys, so the same pass also counts records.
    type_counts = checkpoint(
        exploded_fields.groupBy(
            "feed", "field_name", to_json_type(col("type_name")).alias("kind")
        ).agg(
            count("*").alias("cells"),
            count_if(zeroifnull("position") == 0).alias("first_cells"),
        )
    )
    records_per_feed = type_counts.groupBy("feed").agg(
        F.sum("first_cells").alias("records")
    )
    return (
        type_counts.filter(isnotnull("field_name"))
        .join(broadcast(records_per_feed), "feed")
        .groupBy("feed", "field_name")
        .agg(
            (F.max("records") - F.sum("cells")).alias("absent_count"),
            *(
                total(when(col("kind") == json_type, col("cells"))).alias(
                    f"{json_type}_count"
                )
                for json_type in _JSON_TYPES
            ),
        )
    )


def audit_cent_truncation(responses: Mapping[str, DataFrame]) -> DataFrame:
    """Compare the truncated cents that the loaders store with the provider's exact amounts, per feed and symbol."""

    def extract_amounts(df: DataFrame, feed: str) -> DataFrame:
        amount = json_field(col("record"), AMOUNT_FIELDS[feed], "string")
        return scan_records(df, feed).select("symbol", amount.alias("amount"))

    stored_cents = col("stored")
    exact_cents = col("written")
    return (
        union_feeds(responses, extract_amounts)
        .withColumn("stored", to_cents(col("amount")))
        .withColumn(
            "written", when(stored_cents.isNotNull(), to_exact_cents(col("amount")))
        )
        .groupBy("feed", "symbol")
        .agg(
            count(stored_cents).alias("amounts"),
            count_if(stored_cents != exact_cents).alias("differing"),
            F.sum(stored_cents).alias("loader_cents"),
            F.sum(exact_cents).alias("true_cents"),
        )
        .filter(col("amounts") > 0)
    )


def _bar_reject_reason(as_of: dt.date) -> Column:
    """Return the reason for the first row-level check that a bar fails, or null if it passes them all."""
    return (
        when(isnull("ts"), "no_ts")
        .when(~in_trailing_period(as_of), "out_of_period")
        .when(~has_all_prices(), "missing_price")
        .when(least(*PRICE_COLUMNS) <= 0, "not_positive")
        .when(is_out_of_range(), "bad_range")
    )


def get_invalid_bar_rejects(
    bars: DataFrame, watchlist: DataFrame, as_of: dt.date
) -> DataFrame:
    """Return quarantine rows for bars of watchlist symbols with a missing timestamp or invalid prices."""
    rejects = to_quarantine_rows(bars, _bar_reject_reason(as_of)).filter(
        col("reason") != "out_of_period"
    )
    return filter_by_watchlist(rejects, watchlist)


def count_price_feed_outcomes(
    bars: DataFrame,
    watchlist: DataFrame,
    prices: DataFrame,
    stocks: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Count each symbol's bars across all fetches by outcome: new, already stored, or a reject reason."""
    daily_counts = (
        bars.withColumns(
            {"date": bar_date_key(col("ts")), "fault": _bar_reject_reason(as_of)}
        )
        .groupBy("symbol", "date", "fault")
        .count()
    )
    stored_days = with_ticker(get_stored_days(prices, as_of), stocks).select(
        col("ticker").alias("symbol"), "word", "days"
    )
    load_status = when(col("stored"), "already_stored").otherwise("new")
    watchlist_symbols = (
        watchlist.select("symbol").distinct().withColumn("watched", lit(True))
    )
    outcome = when(isnull("watched"), "not_watched").otherwise(
        coalesce("fault", load_status)
    )
    return (
        with_membership(
            daily_counts, materialize(stored_days), "stored", stock="symbol"
        )
        .join(watchlist_symbols, "symbol", "left")
        .groupBy("symbol", outcome.alias("outcome"), day_word())
        .agg(F.sum("count").alias("bars"), bit_count(bit_or(day_bit())).alias("days"))
        .groupBy("symbol", "outcome")
        .agg(F.sum("bars").alias("bars"), total("days").alias("distinct_days"))
    )
