"""Shared parsing and validation helpers for the three JSON feeds.

A response is *valid* if its status is below 400 and its body is one well-formed JSON object. Its *records* are
the elements of one array in that object. Every feed is exploded into *entries*: one row per record, or a
single row with a null `pos` for a response that has none. An entry's `outcome` is 'ok' or a reason code.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    lit,
    posexplode_outer,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    zeroifnull,
)

from tickerloom.operators.top_rows import top_n_per_key
from tickerloom.session import DUPLICATE_KEYS_SETTING, checkpoint

# Each feed's raw response table and the JSON key that holds its record array.
RESPONSE_TABLES = {
    "dividends": "dividend_responses",
    "insider": "insider_responses",
    "news": "news_responses",
}
RECORD_ARRAYS = {"dividends": "historical", "insider": "data", "news": "data"}

RESPONSE_METADATA_COLUMNS = ["response_id", "symbol", "fetched_at", "page"]
REJECT_COLUMNS = ["symbol", "fetched_at", "response_id", "pos", "reason", "raw"]

_END_OF_BODY = "tickerloom: end of body"


class FieldNormalizer(NamedTuple):
    """Functions that normalize date and amount strings before validation."""

    date: Callable[[Column], Column]
    amount: Callable[[Column], Column]


NO_NORMALIZATION = FieldNormalizer(lambda text: text, lambda text: text)


def open_responses(responses: DataFrame, feed: str) -> DataFrame:
    """Parse each body once, adding `failure` ('http_failed', 'malformed' or null) and the array of `records`.

    Duplicate JSON keys must resolve to the last value. Spark only supports this through a session setting, which must
    be enabled.
    """
    if responses.sparkSession.conf.get(DUPLICATE_KEYS_SETTING).lower() != "true":
        raise RuntimeError(
            f"Set {DUPLICATE_KEYS_SETTING} to true, or bodies with a repeated key count as malformed."
        )
    is_http_ok = coalesce(col("status") < 400, lit(False))
    # Spark's parser ignores content after the first value. Wrap the body in an array with a sentinel to parse it all.
    wrapped_body = concat(lit("["), "body", lit(f',"{_END_OF_BODY}"]'))
    document = when(
        is_http_ok & col("body").rlike(r"^\s*\{"), try_parse_json(wrapped_body)
    )
    is_well_formed = try_variant_get("document", "$[1]", "string").eqNullSafe(
        _END_OF_BODY
    )
    records = try_variant_get(
        "document", f"$[0].{RECORD_ARRAYS[feed]}", "array<variant>"
    )
    return responses.withColumn("document", document).select(
        *RESPONSE_METADATA_COLUMNS,
        "body",
        when(~is_http_ok, "http_failed")
        .when(~is_well_formed, "malformed")
        .alias("failure"),
        when(is_well_formed, records).alias("records"),
    )


def scan_records(responses: DataFrame, feed: str) -> DataFrame:
    """Explode a feed's responses into entries, leaving each `record` as a VARIANT.

    At this stage only responses without records have an `outcome` ('http_failed', 'malformed' or 'empty') and their
    body in `raw`.
    """
    outcome = coalesce("failure", when(zeroifnull(array_size("records")) == 0, "empty"))
    return (
        open_responses(responses, feed)
        .withColumn("outcome", outcome)
        .withColumn("raw", when(col("outcome").isNotNull(), col("body")))
        .select(
            *RESPONSE_METADATA_COLUMNS,
            "outcome",
            "raw",
            posexplode_outer("records").alias("pos", "record"),
        )
    )


def union_feeds(
    responses: Mapping[str, DataFrame], parse: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Apply `parse(df, feed)` to each feed's responses and union the results, adding the feed name as `feed`."""
    feed_dfs = (
        parse(df, feed).withColumn("feed", lit(feed)) for feed, df in responses.items()
    )
    return reduce(DataFrame.unionByName, feed_dfs)


def with_outcome(
    entries: DataFrame, reject_reason: Column, value_cols: list[str]
) -> DataFrame:
    """Fill in each entry's unset `outcome` with `reject_reason`, or 'ok' if that is null.

    Only accepted records keep their `value_cols`. All keep their JSON as `raw`, since a later rule may reject them.
    """
    is_accepted = col("outcome") == "ok"
    return entries.withColumn(
        "outcome", coalesce("outcome", reject_reason, lit("ok"))
    ).select(
        *RESPONSE_METADATA_COLUMNS,
        "pos",
        "outcome",
        *(when(is_accepted, col(name)).alias(name) for name in value_cols),
        coalesce("raw", to_json("record")).alias("raw"),
    )


def checkpoint_entries(entries: DataFrame) -> DataFrame:
    """Checkpoint entries whose outcome is final, nulling out `raw` for accepted records."""
    return checkpoint(
        entries.withColumn("raw", when(col("outcome") != "ok", col("raw")))
    )


def get_accepted_records(entries: DataFrame) -> DataFrame:
    return entries.filter(col("outcome") == "ok").drop("outcome", "raw")


def get_rejected_records(entries: DataFrame) -> DataFrame:
    """Return quarantine rows for failed responses and rejected records. An empty response is not an error."""
    rejects = entries.filter(~col("outcome").isin("ok", "empty"))
    return rejects.withColumnRenamed("outcome", "reason").select(*REJECT_COLUMNS)


def with_after_error(entries: DataFrame) -> DataFrame:
    """Add `after_error`: whether an earlier record in the same response was invalid ('bad_*'), not just incomplete."""
    preceding_window = (
        Window.partitionBy("symbol", "response_id")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return entries.withColumn(
        "after_error",
        count_if(col("outcome").startswith("bad_")).over(preceding_window) > 0,
    )


def reject_after_first_error(entries: DataFrame) -> DataFrame:
    """Set the outcome to 'after_error' for valid records that follow an invalid record in the same response."""
    should_reject = col("after_error") & (col("outcome") == "ok")
    outcome = when(should_reject, "after_error").otherwise(col("outcome"))
    return with_after_error(entries).withColumn("outcome", outcome).drop("after_error")


def filter_by_watchlist(feed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep feed rows whose exact symbol is on the watchlist."""
    return feed.join(watchlist, "symbol", "left_semi")


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return each symbol's latest response by fetch time, then arrival order, whether or not it is valid.

    Only the metadata is ranked, to avoid sorting response bodies.
    """
    latest = top_n_per_key(
        responses.select(*RESPONSE_METADATA_COLUMNS),
        ["symbol"],
        [desc("fetched_at"), desc("response_id")],
    )
    return responses.join(latest.select("response_id"), "response_id", "left_semi")
