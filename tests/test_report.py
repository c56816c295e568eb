import datetime as dt
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows_equal,
    run_duckdb_query,
    get_data_file_mtimes,
    collect_rows,
    write_data_dir,
)
from tickerloom.analytics import queries as analytics
from tickerloom.analytics import sql
from tickerloom.plans import queries, report
from tickerloom.sources import Store

GENERATED_AT = dt.datetime(2025, 7, 1, 6)

EXPECTED = """\
==================================================
STOCK DATA ANALYSIS REPORT
==================================================
Generated on: 2025-07-01 06:00:00

### Average Closing Prices ###
 - B%s: Avg=$6172839.45, Min=$0.0005, Max=$12345678.9
 - C: Avg=$nan, Min=$nan, Max=$nan
 - a: Avg=$10.67, Min=$9.0, Max=$14.0

### Total Dividends per Stock ###
 - B%s: $0.0
 - C: $0.0
 - a: $5.4

### Total Insider Transactions per Stock ###
 - a: 1 transactions

### Average Sentiment per Stock ###
 - a: Sentiment Score = 0.0

### Closing Price Trends Over Time ###
This section shows the minimum and maximum prices, and trends for each stock.

 - B%s: Min=$0.0005 on nan, Max=$12345678.9 on 20240230
 - a: Min=$9.0 on 20240620, Max=$14.0 on 20240626

==================================================
End of Report
==================================================
"""


@pytest.fixture
def store(spark, tmp_path):
    closes = [
        (1, 20240624, 9.0),
        (1, 20240620, 9.0),
        (1, 20240626, 14.0),
        (2, None, 5e-4),
        (2, 20240230, 12345678.9),
        (3, 1, None),
    ]
    data_dir = write_data_dir(
        tmp_path / "store",
        stocks=[(1, "a"), (2, "B%s"), (3, "C")],
        stock_prices=[
            (n, stock, date, None, close, None, None)
            for n, (stock, date, close) in enumerate(closes)
        ],
        dividends=[(1, 1, 20240101, 270), (2, 1, 20240101, 270)],
        insider_transactions=[(1, 1, None, None, None, None, None)],
        sentiments=[(1, None, 1, -0.001)],
    )
    return Store(spark, data_dir)


def read_report_text(folder: report.AnalysisFolder) -> str:
    return "".join(
        part.read_text() for part in sorted(Path(folder.path("report")).glob("part-*"))
    )


def test_report_matches_expected_layout(store, tmp_path):
    assert (
        read_report_text(
            report.summary_report(store, str(tmp_path / "out"), GENERATED_AT)
        )
        == EXPECTED
    )


def test_multi_file_report_lists_summaries_in_ticker_order(
    spark, like_a_cluster, odd_market
):
    def format_value(value) -> str:
        if isinstance(value, float):
            return np.format_float_positional(value, trim="0") if value else "0.0"
        return "nan" if value is None else str(value)

    statements = [
        sql.CLOSING_PRICE_STATS_SQL,
        sql.TOTAL_DIVIDENDS_SQL,
        sql.INSIDER_TRANSACTION_COUNTS_SQL,
        sql.AVERAGE_SENTIMENT_SQL,
        sql.PRICE_EXTREMES_SQL,
    ]
    expected = EXPECTED.splitlines()[:4]
    for statement, (heading, template) in zip(statements, report.SECTIONS, strict=True):
        rows = sorted(
            collect_rows(run_duckdb_query(odd_market, statement)),
            key=lambda row: row[0].encode(),
        )
        expected += [
            "",
            *heading,
            *(f" - %s: {template}" % tuple(map(format_value, row)) for row in rows),
        ]
    expected += EXPECTED.splitlines()[-4:]
    assert sorted(collect_rows(queries.summary_report(spark, odd_market))) == list(
        enumerate(expected, start=1)
    )


def test_analysis_run_replaces_previous_output_atomically(
    spark, store, odd_market, tmp_path
):
    output_dir = str(tmp_path / "out")
    folder = report.run_analysis(Store(spark, odd_market), output_dir, GENERATED_AT)
    parts = sorted(Path(folder.path("trend")).glob("part-*"))
    sort_keys = [
        (ticker.encode(), date, key)
        for part in parts
        for key, ticker, date, *_ in collect_rows(pq.read_table(part))
    ]
    assert sort_keys == sorted(sort_keys)

    first_run_mtimes = get_data_file_mtimes(output_dir)
    (notes := tmp_path / "out" / "notes.txt").write_text("unrelated")
    with mock.patch.object(report, "write_report", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        report.run_analysis(store, output_dir, GENERATED_AT)
    assert_matches_sql(folder.read_chart("trend"), odd_market, sql.TREND_SERIES_SQL)

    stored_files = sorted(Path(store.root).rglob("*"))
    report.run_analysis(store, output_dir, GENERATED_AT)
    assert read_report_text(folder) == EXPECTED
    assert not first_run_mtimes.keys() & get_data_file_mtimes(output_dir).keys()
    assert {path.name for path in Path(output_dir).iterdir()} == {
        "report",
        *report.CHART_SCHEMAS,
        notes.name,
    }
    assert notes.read_text() == "unrelated"
    summary_df = folder.describe().filter(
        "output_name IN ('report', 'total_dividends', 'trend')"
    )
    assert_rows_equal(
        summary_df,
        [
            ("report", 30, None, None, None, None),
            ("total_dividends", 3, 3, 3, 0.0, 5.4),
            ("trend", 3, 1, 0, None, None),
        ],
    )
    for metric in report.BAR_CHARTS:
        assert_matches_sql(
            folder.read_chart(metric),
            store.root,
            f"FROM ({sql.BAR_SERIES_SQL}) WHERE metric = '{metric}'",
        )
    assert sorted(Path(store.root).rglob("*")) == stored_files

    second_run_mtimes = get_data_file_mtimes(output_dir)
    report.summary_report(store, output_dir, GENERATED_AT)
    assert {
        Path(name).parent.name
        for name, _ in second_run_mtimes.items()
        ^ get_data_file_mtimes(output_dir).items()
    } == {"report"}


def test_exported_series_is_sorted(spark, odd_market):
    exported = analytics.closing_price_series(spark, odd_market).toArrow()
    assert (
        exported["price_id"].to_pylist()
        == run_duckdb_query(odd_market, sql.CLOSING_PRICE_SERIES_SQL)[
            "price_id"
        ].to_pylist()
    )
