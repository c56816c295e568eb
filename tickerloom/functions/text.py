"""String expressions for normalizing tickers, formatting report values and parsing publisher URLs."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_string,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    translate,
    trim,
    when,
)


def is_blank(text: Column) -> Column:
    """Check whether a string is null or empty."""
    return text.isNull() | (text == "")


def normalize_ticker(ticker: Column) -> Column:
    """Normalize a ticker by trimming spaces and uppercasing ASCII letters."""
    return translate(trim(ticker), ascii_lowercase, ascii_uppercase)


def plain_decimal(value: Column) -> Column:
    """Format a double as the shortest decimal string that round-trips, without an exponent or negative zero.

    Spark's cast does this from 0.001 to ten million but uses scientific notation outside that range. For those values,
    a fixed-point format wide enough for any double produces the same digits, and the trailing zeros are stripped.
    """
    magnitude = F.abs(value)
    fixed_point = regexp_replace(format_string("%.340f", value), r"(\.\d+?)0*$", "$1")
    use_cast = (magnitude >= 1e-3) & (magnitude < 1e7)
    return (
        when(magnitude == 0, "0.0")
        .when(use_cast, value.cast("string"))
        .when(value.isNotNull(), fixed_point)
    )


def url_host(url: Column) -> Column:
    """Extract a URL's host, lowercasing ASCII letters and stripping a leading 'www.'; null if there is no host."""
    host = regexp_extract(url, r"://([^/:?#]*)", 1)
    lowercase_host = translate(host, ascii_uppercase, ascii_lowercase)
    return nullif(regexp_replace(lowercase_host, r"^www\.", ""), lit(""))


def normalize_url(url: Column) -> Column:
    """Normalize an HTTP(S) URL so that links to the same page compare equal; return null for other text.

    Strips surrounding spaces, the scheme, the fragment and trailing slashes, and lowercases the host's ASCII letters.
    """
    matched = get(regexp_extract_all(trim(url), lit(r"^https?://([^#]*)"), 1), 0)
    address = rtrim(matched, lit("/"))
    host = regexp_extract(address, r"^[^/?]*", 0)
    path_and_query = regexp_replace(address, r"^[^/?]*", "")
    return concat(translate(host, ascii_uppercase, ascii_lowercase), path_and_query)
