import datetime as dt
from math import inf, nan

import numpy as np
from pyspark.sql.functions import col, parse_json

from tests.support import create_df, key, collect_rows
from tickerloom.functions import dates, json_fields, numbers, text


def assert_column_results(spark, column_fn, data_type: str, cases: dict) -> None:
    input_df = create_df(spark, f"position INT, value {data_type}", enumerate(cases))
    results = dict(collect_rows(input_df.select("position", column_fn(col("value")))))
    assert {value: results[position] for position, value in enumerate(cases)} == cases


def test_key_to_date_matches_datetime_for_leap_and_non_leap_years(spark):
    def parse_date_key(value: int) -> dt.date | None:
        try:
            return dt.date(value // 10_000, value // 100 % 100, value % 100)
        except ValueError:
            return None

    cases = {
        value: parse_date_key(value)
        for year in (1000, 1900, 2000, 2025, 9999)
        for value in range(year * 10_000, year * 10_000 + 1400)
    }
    cases.update(
        dict.fromkeys([None, 0, -20250101, 9990101, 100000101, 2**31 - 1, -(2**31)])
    )
    assert_column_results(spark, dates.key_to_date, "INT", cases)


def test_iso_date_key_allows_unpadded_dates_and_rejects_other_formats(spark):
    valid = {"2024-06-05": 20240605, "2024-2-9": 20240209, "2024-02-29": 20240229}
    invalid = [
        None,
        "",
        "2025-02-29",
        "2024/06/05",
        "24-06-05",
        "2024-06",
        "2024-06-05 10:00:00",
        "2024-06-05\n",
        "0000-01-01",
    ]
    assert_column_results(
        spark, dates.iso_date_key, "STRING", {**valid, **dict.fromkeys(invalid)}
    )


def test_date_functions_ignore_session_time_zone(spark, configure):
    # Samoa skipped 30 December 2011.
    configure("spark.sql.session.timeZone", "Pacific/Apia")
    skipped_ts = dt.datetime(2011, 12, 30, 23, 30)
    assert_column_results(
        spark,
        dates.bar_date_key,
        "TIMESTAMP_NTZ",
        {skipped_ts: key(skipped_ts), None: None},
    )
    assert_column_results(spark, dates.iso_date_key, "STRING", {"2011-12-30": 20111230})
    valid = {
        "2011-12-30T23:30:00.000000Z": skipped_ts.date(),
        "2011-12-30T23:30:00Z": skipped_ts.date(),
    }
    invalid = [
        "2011-12-30T24:00:00Z",
        "2011-02-30T10:00:00Z",
        "2011-12-30",
        "last week",
        None,
    ]
    assert_column_results(
        spark, dates.utc_day, "STRING", {**valid, **dict.fromkeys(invalid)}
    )


def test_weekdays_between_matches_numpy_busday_count(spark):
    start_dates = [
        base_date + dt.timedelta(days)
        for base_date in (dt.date(1969, 12, 26), dt.date(2025, 2, 24))
        for days in range(7)
    ]
    date_ranges = [
        (start, start + dt.timedelta(days))
        for start in start_dates
        for days in range(17)
    ]
    counts_df = create_df(spark, "start DATE, end DATE", date_ranges).select(
        "*", dates.weekdays_between(col("start"), col("end"))
    )
    for start, end, count in collect_rows(counts_df):
        assert count == np.busday_count(start + dt.timedelta(1), end + dt.timedelta(1))


def test_to_cents_truncates_in_floating_point(spark):
    valid = {
        "0.29": 28,
        "19.99": 1998,
        "0.205": 20,
        "-0.295": -29,
        "0": 0,
        "1.0E-5": 0,
        "2e2": 20_000,
    }
    invalid = [
        None,
        "",
        "n/a",
        "1,25",
        "1.5d",
        "0x10",
        "NaN",
        "Infinity",
        "true",
        "1e17",
        "1\n",
    ]
    assert_column_results(
        spark, numbers.to_cents, "STRING", {**valid, **dict.fromkeys(invalid)}
    )


def test_to_exact_cents_rounds_half_up_without_floating_point_error(spark):
    cases = {
        "0.29": 29,
        "0.205": 21,
        "-0.205": -21,
        "1.0E-5": 0,
        "0.00499999999999999999999999": 0,
    }
    assert_column_results(spark, numbers.to_exact_cents, "STRING", cases)


def test_finite_replaces_nan_and_infinity_with_null(spark):
    assert_column_results(
        spark,
        numbers.finite,
        "DOUBLE",
        {1.5: 1.5, -2.0: -2.0, nan: None, inf: None, -inf: None, None: None},
    )


def test_json_fields_distinguish_missing_from_null_and_wrong_type(spark):
    def parse_share(json_col):
        value = json_fields.json_field(parse_json(json_col), "share")
        return json_fields.default_if_absent(value, json_fields.as_integer(value), 0)

    invalid = [
        '{"share": null}',
        '{"share": "5"}',
        '{"share": 5.5}',
        '{"share": true}',
        f'{{"share": {2**63}}}',
    ]
    assert_column_results(
        spark,
        parse_share,
        "STRING",
        {'{"share": 5}': 5, "{}": 0, '{"Share": 5}': 0, **dict.fromkeys(invalid)},
    )


def test_doubles_are_formatted_as_shortest_plain_decimal(spark):
    magnitudes = 10 ** np.random.default_rng(0).uniform(-12, 15, 2000)
    values = [
        *magnitudes.tolist(),
        *(-magnitudes).astype("float32").tolist(),
        5.4,
        1e7,
        1e-3,
        5e-4,
        1e22,
    ]
    cases = {value: np.format_float_positional(value, trim="0") for value in values}
    assert_column_results(
        spark, text.plain_decimal, "DOUBLE", {**cases, -0.0: "0.0", None: None}
    )


def test_url_host_lowercases_and_strips_port_and_one_www_prefix(spark):
    cases = {
        "https://WWW.News.example:8080/a?b": "news.example",
        "x://www.www.Ü.example#top": "www.Ü.example",
        "http://a.example?next=http://b.example": "a.example",
        **dict.fromkeys(["No URL", "https:///path", "://www.", "", None]),
    }
    assert_column_results(spark, text.url_host, "STRING", cases)
