"""Tests for feed validation. All response bodies, including the malformed ones, are synthetic."""

import datetime as dt
import json

import pytest

from tests.support import (
    FETCHED_AT,
    article,
    assert_rows_equal,
    make_bar,
    create_df,
    make_response,
    collect_rows,
    write_data_dir,
)
from tickerloom.feeds import queries
from tickerloom.feeds.dividends import scan_dividend_feed
from tickerloom.feeds.insider import scan_insider_feed
from tickerloom.feeds.news import scan_news_feed, scan_news_pages
from tickerloom.feeds.prices import build_price_version_history
from tickerloom.feeds.responses import get_rejected_records, reject_after_first_error
from tickerloom.session import DUPLICATE_KEYS_SETTING
from tickerloom.sources import Store, read_table


def responses(spark, *rows):
    return create_df(spark, "news_responses", rows)


def test_valid_response_requires_single_json_object_and_non_error_status(spark):
    valid_body = '{"historical": [{"date": "2025-01-02", "dividend": 1}]}'
    malformed = [
        None,
        "",
        "[]",
        "null",
        "<html>",
        valid_body[:-1],
        valid_body + " x",
        valid_body * 2,
        valid_body + "]",
        f"{valid_body},{valid_body}",
    ]
    malformed += ['{"historical": [],}', "{'historical': []}", '{"historical": [NaN]}']
    cases = [
        *((body, 200, "malformed") for body in malformed),
        *((valid_body, status, "http_failed") for status in (None, 400, 500)),
        *(
            (body, 200, "empty")
            for body in (
                "{}",
                '{"historical": null}',
                '{"historical": "[1]"}',
                '{"historical": []}',
            )
        ),
        (f"\n {valid_body}\r\n", 399, "ok"),
    ]
    responses_df = responses(
        spark,
        *(
            make_response(n, "A", body, status=status)
            for n, (body, status, _) in enumerate(cases)
        ),
    )
    assert_rows_equal(
        scan_dividend_feed(responses_df).select("response_id", "outcome"),
        [(n, case[2]) for n, case in enumerate(cases)],
    )


def test_duplicate_json_keys_use_last_value(spark):
    body = '{"historical": [], "historical": [{"date": "x", "dividend": 1, "date": "2025-1-2", "dividend": 2}]}'
    records_df = scan_dividend_feed(responses(spark, make_response(1, "A", body)))
    assert_rows_equal(
        records_df.select("outcome", "date", "dividend"), [("ok", 20250102, 200)]
    )


def test_dividends_skip_incomplete_records_and_keep_zero_amounts(spark):
    records = [
        {"date": "2024-08-12", "dividend": 0.29},
        {"date": "", "dividend": 0.5},
        {"date": "2024-13-10", "dividend": None},
        {"date": "2024-2-9", "dividend": 0},
        {"date": "2023-11-10", "dividend": "0.205"},
        {"date": "2023-02-30", "dividend": "n/a"},
        {"date": "2023-02-03", "dividend": "1,25"},
        None,
    ]
    assert_rows_equal(
        scan_dividend_feed(responses(spark, make_response(1, "A", records))).select(
            "pos", "outcome", "date", "dividend"
        ),
        [
            (0, "ok", 20240812, 28),
            (1, "missing_date", None, None),
            (2, "missing_amount", None, None),
            (3, "ok", 20240209, 0),
            (4, "ok", 20231110, 20),
            (5, "bad_date", None, None),
            (6, "bad_amount", None, None),
            (7, "bad_record", None, None),
        ],
    )


def test_filings_default_missing_fields_and_isolate_errors_per_response(spark):
    dates = {"filingDate": "2024-10-04", "transactionDate": "2024-10-02"}
    valid_filing = {**dates, "transactionPrice": 19.99, "share": 100, "change": -5}
    records = [
        valid_filing,
        {"transactionDate": "2024-10-02", "transactionPrice": None},
        {**dates, "share": None},
        {**dates, "transactionPrice": None},
        valid_filing,
    ]
    records_df = reject_after_first_error(
        scan_insider_feed(
            responses(
                spark,
                make_response(1, "A", records),
                make_response(2, "A", [valid_filing]),
            )
        )
    )
    assert_rows_equal(
        records_df.select(
            "response_id", "pos", "outcome", "transaction_price", "share", "change"
        ),
        [
            (1, 0, "ok", 1998, 100, -5),
            (1, 1, "missing_date", None, None, None),
            (1, 2, "ok", 0, None, 0),
            (1, 3, "bad_price", None, None, None),
            (1, 4, "after_error", 1998, 100, -5),
            (2, 0, "ok", 1998, 100, -5),
        ],
    )


def test_articles_default_missing_fields_and_use_requested_symbol_score(spark):
    cases = [
        (
            article("u", ("A", 0.5), (None, 1.0), ("B", -1.0), ("B", None)),
            ("ok", "u", "About u", 2, 0.75),
        ),
        ({"entities": [{}], "language": None}, ("ok", "No URL", "No Title", 0, 0.0)),
        ({"url": None, "title": None}, ("ok", None, None, 0, 0.0)),
        (article("u", language="EN"), ("other_language", None, None, None, None)),
        (article("u", entities=None), ("null_entities", None, None, None, None)),
        (article("u", ("A", None)), ("null_score", None, None, None, None)),
        (article("u", ("B", "0.5")), ("wrong_type", None, None, None, None)),
        (article("u", title=7), ("wrong_type", None, None, None, None)),
        ("text", ("bad_record", None, None, None, None)),
    ]
    records_df = scan_news_feed(
        responses(spark, make_response(1, "A", [record for record, _ in cases]))
    )
    assert_rows_equal(
        records_df.select("pos", "outcome", "url", "title", "scores", "sentiment"),
        [(pos, *expected) for pos, (_, expected) in enumerate(cases)],
    )


def test_pagination_stops_before_first_missing_failed_or_empty_page(spark):
    valid = ([article("u")], 200)
    failed = ([article("u")], 500)
    empty = ([], 200)
    pages_by_symbol = {
        "WHOLE": [(2, valid), (1, valid), (1, failed), (0, valid)],
        "HOLE": [(1, valid), (3, valid), (2**31 - 1, valid)],
        "FAILED": [(1, valid), (2, failed), (2, valid), (3, valid)],
        "EMPTY": [(1, empty), (2, valid)],
        "HEADLESS": [(2, valid), (3, valid)],
    }
    pages = [
        (symbol, page, *response)
        for symbol, symbol_pages in pages_by_symbol.items()
        for page, response in symbol_pages
    ]
    responses_df = responses(
        spark,
        *(
            make_response(n, symbol, body, page, status)
            for n, (symbol, page, body, status) in enumerate(pages)
        ),
    )
    accepted_df = (
        scan_news_pages(responses_df).filter("outcome = 'ok'").select("symbol", "page")
    )
    assert_rows_equal(
        accepted_df, [("WHOLE", 1), ("WHOLE", 2), ("HOLE", 1), ("FAILED", 1)]
    )


def test_rejected_rows_are_quarantined_with_reason_and_raw_text(spark, tmp_path):
    invalid_record = {"date": "2025-01-02", "dividend": "n/a"}
    data_dir = write_data_dir(
        tmp_path / "data",
        watchlist=[(1, "A")],
        price_bars=[
            make_bar("A", None, 1.0),
            make_bar("A", FETCHED_AT.date(), -1.0),
            make_bar("A", FETCHED_AT.date(), 1.0),
            make_bar("B", None, 1.0),
        ],
        dividend_responses=[
            make_response(1, "A", [invalid_record]),
            make_response(2, "A", "<html>"),
            make_response(3, "A", []),
        ],
    )
    queries.dividend_feed_records(spark, data_dir, output_dir=str(tmp_path))
    queries.price_feed_outcomes(spark, data_dir, output_dir=str(tmp_path))
    raw_by_reason = dict(
        collect_rows(
            Store(spark, str(tmp_path)).quarantine.read().select("reason", "raw")
        )
    )
    assert raw_by_reason.keys() == {"bad_amount", "malformed", "no_ts", "not_positive"}
    assert (json.loads(raw_by_reason["bad_amount"]), raw_by_reason["malformed"]) == (
        invalid_record,
        "<html>",
    )
    assert json.loads(raw_by_reason["not_positive"])["close"] == -1.0


def test_valid_records_rejected_downstream_keep_raw_text(spark):
    record_after_error = {"date": "2025-01-03", "dividend": 1}
    unread_article = article("u")
    dividends_df = reject_after_first_error(
        scan_dividend_feed(
            responses(spark, make_response(1, "A", [7, record_after_error]))
        )
    )
    news_df = scan_news_pages(
        responses(spark, make_response(1, "A", [unread_article], page=2))
    )
    rejected_rows = collect_rows(
        get_rejected_records(dividends_df)
        .union(get_rejected_records(news_df))
        .select("reason", "raw")
    )
    assert {reason: json.loads(raw) for reason, raw in rejected_rows} == {
        "bad_record": 7,
        "after_error": record_after_error,
        "unread_page": unread_article,
    }


def test_explicitly_disabled_duplicate_keys_setting_is_not_overridden(
    spark, configure, small_market
):
    configure(DUPLICATE_KEYS_SETTING, "false")
    with pytest.raises(RuntimeError, match=DUPLICATE_KEYS_SETTING):
        queries.feed_health(spark, small_market)
    spark.conf.unset(DUPLICATE_KEYS_SETTING)
    queries.feed_health(spark, small_market)
    assert spark.conf.get(DUPLICATE_KEYS_SETTING) == "true"


def test_spelling_hints_use_canonical_symbol_regardless_of_watchlist_position(
    spark, tmp_path
):
    symbols = ["ABC ", "abc", "ABC", "de", "De", " fg", "fg", "hi"]
    bars = [
        make_bar(symbol, FETCHED_AT.date(), 1.0)
        for symbol in ("ABC ", "De", "HI", "jk", "JK")
    ]
    coverage_df = queries.watchlist_coverage(
        spark, write_data_dir(tmp_path, watchlist=enumerate(symbols), price_bars=bars)
    )
    hints = dict(collect_rows(coverage_df.select("symbol", "spelling_of").dropna()))
    assert hints == {"ABC ": "ABC", "abc": "ABC", "de": "De", "fg": " fg", "hi": "HI"}


def test_close_reverting_to_earlier_value_creates_new_version(spark):
    day = dt.date(2025, 6, 2)
    fetch_times = [FETCHED_AT + dt.timedelta(days) for days in range(4)]
    bars_df = create_df(
        spark,
        "price_bars",
        [
            make_bar("A", day, close, fetched_at)
            for close, fetched_at in zip([1.0, 1.0, 2.0, 1.0], fetch_times)
        ],
    )
    assert_rows_equal(
        build_price_version_history(bars_df).drop("symbol", "date"),
        [
            (1, 1.0, fetch_times[0], fetch_times[2]),
            (2, 2.0, fetch_times[2], fetch_times[3]),
            (3, 1.0, fetch_times[3], None),
        ],
    )


def test_version_history_is_unchanged_when_symbols_exceed_max_group_rows(
    spark, odd_market
):
    bars_df = read_table(spark, odd_market, "price_bars")
    assert_rows_equal(
        build_price_version_history(bars_df, max_group_rows=5),
        collect_rows(build_price_version_history(bars_df)),
    )
