"""Parse and validate the dividend feed: records with an ex-dividend `date` and a `dividend` in dollars per share."""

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
from tickerloom.functions.json_fields import is_object, json_field
from tickerloom.functions.numbers import to_cents
from tickerloom.functions.text import is_blank
from tickerloom.sources.schemas import DIVIDEND_COLUMNS


def validate_dividend_records(records: DataFrame) -> DataFrame:
    """Accept records with a valid date and a numeric amount (including zero); tag the rest with a reject reason."""
    reject_reason = (
        when(~is_object(col("record")), "bad_record")
        .when(is_blank(col("date_text")), "missing_date")
        .when(isnull("amount"), "missing_amount")
        .when(isnull("date"), "bad_date")
        .when(isnull("dividend"), "bad_amount")
    )
    return with_outcome(records, reject_reason, DIVIDEND_COLUMNS)


def check_dividend_records(
    entries: DataFrame, spelling: FieldNormalizer = NO_NORMALIZATION
) -> DataFrame:
    """Parse and validate each entry's `record`, converting `date` to a date key and `dividend` to cents."""
    date, amount = (
        json_field(col("record"), key, "string") for key in ("date", "dividend")
    )
    extracted_cols = {
        "date_text": spelling.date(date),
        "amount": spelling.amount(amount),
    }
    typed_cols = {
        "date": iso_date_key(col("date_text")),
        "dividend": to_cents(col("amount")),
    }
    return validate_dividend_records(
        entries.withColumns(extracted_cols).withColumns(typed_cols)
    )


def scan_dividend_feed(responses: DataFrame) -> DataFrame:
    """Parse dividend responses into entries with a validation outcome."""
    return check_dividend_records(scan_records(responses, "dividends"))
