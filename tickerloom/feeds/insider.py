"""Parse and validate the insider feed: filings of trades by a company's own officers and owners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from tickerloom.feeds.responses import (
    NO_NORMALIZATION,
    FieldNormalizer,
    scan_records,
    with_outcome,
)
from tickerloom.functions.dates import iso_date_key
from tickerloom.functions.json_fields import (
    as_integer,
    default_if_absent,
    is_object,
    json_field,
)
from tickerloom.functions.numbers import to_cents
from tickerloom.functions.text import is_blank
from tickerloom.sources.schemas import FILING_COLUMNS


def apply_insider_defaults(
    records: DataFrame, spelling: FieldNormalizer = NO_NORMALIZATION
) -> DataFrame:
    """Convert the price to cents and share counts to integers. Absent values default to 0; invalid ones become null."""
    price = col("transaction_price")
    share = col("share")
    change = col("change")
    return records.withColumns(
        {
            "transaction_price": default_if_absent(
                price, to_cents(spelling.amount(price.cast("string"))), 0
            ),
            "share": default_if_absent(share, as_integer(share), 0),
            "change": default_if_absent(change, as_integer(change), 0),
        }
    )


def validate_insider_records(records: DataFrame) -> DataFrame:
    """Accept filings with a valid filing date, transaction date and price; tag the rest with a reject reason."""
    reject_reason = (
        when(~is_object(col("record")), "bad_record")
        .when(is_blank(col("filed")) | is_blank(col("traded")), "missing_date")
        .when(isnull("filing_date") | isnull("transaction_date"), "bad_date")
        .when(isnull("transaction_price"), "bad_price")
    )
    return with_outcome(records, reject_reason, FILING_COLUMNS)


def check_insider_records(
    entries: DataFrame, spelling: FieldNormalizer = NO_NORMALIZATION
) -> DataFrame:
    """Parse and validate each entry's `record`, converting both dates to date keys and the price to cents."""
    record = col("record")
    extracted_cols = {
        "filed": spelling.date(json_field(record, "filingDate", "string")),
        "traded": spelling.date(json_field(record, "transactionDate", "string")),
        "transaction_price": json_field(record, "transactionPrice"),
        "share": json_field(record, "share"),
        "change": json_field(record, "change"),
    }
    date_cols = {
        "filing_date": iso_date_key(col("filed")),
        "transaction_date": iso_date_key(col("traded")),
    }
    return validate_insider_records(
        apply_insider_defaults(
            entries.withColumns(extracted_cols).withColumns(date_cols), spelling
        )
    )


def scan_insider_feed(responses: DataFrame) -> DataFrame:
    """Parse insider responses into entries with a validation outcome."""
    return check_insider_records(scan_records(responses, "insider"))
