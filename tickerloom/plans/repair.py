"""Reprocess quarantined records that were rejected only because of their date or amount format."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    try_parse_json,
    when,
)

from tickerloom.feeds.dividends import check_dividend_records
from tickerloom.feeds.insider import check_insider_records
from tickerloom.feeds.responses import FieldNormalizer
from tickerloom.operators.numbering import number_rows
from tickerloom.plans.appends import FEED_TABLES
from tickerloom.plans.watchlist import RegisteredWatchlist
from tickerloom.session import checkpoint, materialize, run_concurrently
from tickerloom.sources import Store
from tickerloom.sources.schemas import STORE_COLUMNS, STORE_KEYS

# Per feed: the validation function, the date column and the amount column (in cents).
_FEEDS = {
    "dividends": (check_dividend_records, "date", "dividend"),
    "insider": (check_insider_records, "transaction_date", "transaction_price"),
}


def mend_date(text: Column) -> Column:
    """Normalize MM/DD/YYYY and 'YYYY-MM-DD hh:mm:ss' to YYYY-MM-DD, leaving other values unchanged."""
    reordered = regexp_replace(text, r"^(\d\d)/(\d\d)/(\d{4})\z", "$3-$1-$2")
    return regexp_replace(reordered, r"^(\d{4}-\d\d-\d\d) \d\d:\d\d:\d\d\z", "$1")


def mend_amount(text: Column) -> Column:
    """Replace a decimal comma with a point. A comma before three digits may be a thousands separator and is kept."""
    return regexp_replace(text, r"^(\d++),(\d\d?)\z", "$1.$2")


def _repair_records(store: Store, feed: str) -> DataFrame:
    """Deduplicate a feed's invalid quarantined records across loads, then normalize and revalidate them."""
    is_invalid = (
        (col("source") == feed) & isnotnull("pos") & (col("reason") != "after_error")
    )
    rejected = (
        store.quarantine.read()
        .filter(is_invalid)
        .drop("batch", "source", "reason")
        .distinct()
    )
    input_columns = {
        "record": try_parse_json("raw"),
        "page": lit(1),
        "outcome": lit(None).cast("string"),
    }
    validate, *_ = _FEEDS[feed]
    return validate(
        rejected.withColumns(input_columns), FieldNormalizer(mend_date, mend_amount)
    )


def _repair_feed(
    store: Store, watched: RegisteredWatchlist, load_id: str, feed: str
) -> DataFrame:
    table, (_, date_col, cents_col) = FEED_TABLES[feed], _FEEDS[feed]
    fact = struct(*STORE_COLUMNS[table][1:]).alias("fact")
    position = struct("response_id", "pos")
    reject_reason = when(col("outcome") != "ok", "unusable").when(
        isnull("stock_id"), "not_watched"
    )
    repaired = _repair_records(store, feed).join(watched.symbols, "symbol", "left")
    records = checkpoint(
        repaired.select(
            "response_id", "pos", "symbol", fact, reject_reason.alias("fate")
        )
    )
    valid = records.filter(isnull("fate"))

    candidates = materialize(valid.groupBy("fact").agg(F.min(position).alias("first")))
    existing = (
        store.read(table).select(fact).join(candidates, "fact", "left_semi").distinct()
    )
    inserts = number_rows(
        candidates.join(existing, "fact", "left_anti").select(
            "fact", "first", "fact.*"
        ),
        ["first"],
    )
    store.append_rows(table, inserts, load_id)

    row = struct(
        col(STORE_KEYS[table]).alias("row_id"),
        col(date_col).alias("date"),
        col(cents_col).alias("cents"),
    )
    written = store.table(table).read_batch(load_id).select(fact, row.alias("row"))
    loaded = materialize(written.join(inserts.rows.select("fact", "first"), "fact"))
    status = (
        when(isnull("first"), "stored")
        .when(col("first") == position, "loaded")
        .otherwise("repeat")
    )
    return (
        valid.join(loaded, "fact", "left")
        .withColumn("fate", status)
        .unionByName(records.filter(isnotnull("fate")), allowMissingColumns=True)
        .withColumn("row", when(col("fate") == "loaded", col("row")))
        .select(
            lit(feed).alias("feed"), "response_id", "pos", "symbol", "fate", "row.*"
        )
    )


def repair_rejected_records(
    store: Store, watched: RegisteredWatchlist, load_id: str
) -> DataFrame:
    """Repair quarantined dividends and filings and append those missing from the store, without rereading responses.

    Returns each record's status in `fate`: 'unusable', 'not_watched', 'stored' (already present), 'repeat' (duplicate
    of an earlier record) or 'loaded' (with the `row_id`, `date` and `cents` of its new row). Comparisons are
    null-safe. The quarantine is not modified, and a rerun appends nothing.
    """
    results = run_concurrently(
        store.spark,
        *(partial(_repair_feed, store, watched, load_id, feed) for feed in _FEEDS),
    )
    return reduce(DataFrame.union, results)
