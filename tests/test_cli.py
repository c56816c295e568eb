import datetime as dt
from functools import partial
from pathlib import Path

import pytest

from tests.support import (
    article,
    assert_rows_equal,
    make_bar,
    make_response,
    weekdays,
    write_data_dir,
    write_rows,
)
from tickerloom import cli

DAYS = weekdays(dt.date(2025, 6, 2), 3)


def test_end_to_end_from_feeds_to_report(spark, tmp_path, capsys):
    feeds_dir = write_data_dir(
        tmp_path / "feeds",
        watchlist=[(1, "A")],
        price_bars=[
            make_bar("A", day, close) for day, close in zip(DAYS, (1.0, 2.0, 6.0))
        ],
        dividend_responses=[
            make_response(1, "A", [{"date": "2025-05-02", "dividend": 0.25}] * 2)
        ],
        news_responses=[make_response(1, "A", [article("u1", ("A", 0.5))])],
    )
    store_dir = str(tmp_path / "store")
    cli.main(["load", store_dir, feeds_dir, "--as-of", "2025-06-30", "--quota", "2"])
    cli.main(["backfill", store_dir, feeds_dir, "--as-of", "2025-06-30"])
    cli.main(["revise", store_dir, feeds_dir])
    cli.main(["compact", store_dir])
    cli.main(
        ["query", "total_dividends", store_dir, "--output", str(tmp_path / "dividends")]
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "dividends")), [("A", 0.25)])

    capsys.readouterr()
    cli.main(
        [
            "sql",
            store_dir,
            "SELECT count(*) * :factor FROM stock_prices",
            "--param",
            "factor=1111",
        ]
    )
    assert "3333" in capsys.readouterr().out
    cli.main(["price-summary", store_dir, "--output", str(tmp_path / "summary")])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "summary")), [("A", 0, 3, 3.0, 1.0, 6.0)]
    )
    cli.main(["analyse", store_dir, str(tmp_path / "analysis")])
    report = "".join(
        part.read_text()
        for part in sorted(Path(capsys.readouterr().out.split()[0]).glob("part-*"))
    )
    assert " - A: Avg=$3.0, Min=$1.0, Max=$6.0\n" in report
    assert " - A: Sentiment Score = 0.5\n" in report


def test_merge_fold_tickers_and_archive_commands(spark, tmp_path):
    store_dir = write_data_dir(
        tmp_path / "store", stocks=[(1, "A")], watchlist=[(1, "A")]
    )
    source_dir = write_data_dir(
        tmp_path / "other",
        stocks=[(1, "GONE"), (2, "a")],
        dividends=[(1, 1, 0, 5), (2, 2, 0, 7)],
    )
    cli.main(["merge", store_dir, source_dir])
    cli.main(["fold-tickers", store_dir])
    cli.main(["archive", store_dir, store_dir, str(tmp_path / "archive")])
    for data_dir, expected in (
        (store_dir, ("A", 7)),
        (tmp_path / "archive", ("GONE", 5)),
    ):
        stocks_df, dividends_df = (
            spark.read.parquet(f"{data_dir}/{name}.parquet")
            for name in ("stocks", "dividends")
        )
        assert_rows_equal(
            stocks_df.join(dividends_df, "stock_id", "outer").select(
                "ticker", "dividend"
            ),
            [expected],
        )


def test_repair_fold_articles_and_trend_commands(spark, tmp_path):
    store_dir = write_data_dir(
        tmp_path / "store",
        stocks=[(1, "A")],
        watchlist=[(1, "A")],
        news=[(1, "http://a.example/x", "t"), (2, "https://a.example/x", "t")],
        stock_prices=[(n, 1, 20250601 + n, *[float(n)] * 4) for n in (1, 2)],
    )
    cli.main(["repair", store_dir, store_dir])
    cli.main(["fold-articles", store_dir])
    assert_rows_equal(
        spark.read.parquet(f"{store_dir}/news.parquet").select("news_id"), [(1,)]
    )
    cli.main(["trend-table", store_dir, str(tmp_path / "trend"), "--buckets", "2"])
    cli.main(
        ["trends", str(tmp_path / "trend"), "2", "--output", str(tmp_path / "averages")]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "averages")).select("price_id", "avg_2"),
        [(1, None), (2, 1.5)],
    )


def test_stream_processes_all_input_files(spark, tmp_path):
    for i, day in enumerate(DAYS[:2]):
        write_rows(
            tmp_path / "inbox" / "price_bars" / f"{i}.parquet",
            "price_bars",
            [make_bar("A", day, 1.0 + i)],
        )
    input_dir, job_dir, output_dir = (
        str(tmp_path / name) for name in ("inbox", "job", "result")
    )
    cli.main(
        [
            "stream",
            "moving-average",
            input_dir,
            job_dir,
            "--max-batch-bytes",
            "1",
            "--consolidate",
            "--output",
            output_dir,
        ]
    )
    assert_rows_equal(spark.read.parquet(output_dir), [("A", DAYS[1], 2.0, None)])


def test_stream_stores_utc_bars_by_exchange_local_date(spark, tmp_path):
    input_dir = write_data_dir(
        tmp_path / "inbox", watchlist=enumerate(["TOKYO", "NY", "NOWHERE"])
    )
    (tmp_path / "inbox" / "exchange_zones.csv").write_text(
        "symbol,zone\nTOKYO,Asia/Tokyo\nNY,America/New_York\n"
    )
    march = partial(dt.date, 2025, 3)
    # DST starts in New York on 9 March, so 04:00 UTC is 23:00 local time before the change and midnight after it.
    batches = [
        [
            make_bar("TOKYO", march(9), 1.0, hour=15),
            make_bar("NY", march(9), 2.0, hour=4),
            make_bar("NOWHERE", march(9), 3.0),
        ],
        [make_bar("NY", march(10), 4.0, hour=4)],
    ]
    for i, bars in enumerate(batches):
        write_rows(
            tmp_path / "inbox" / "price_bars" / f"{i}.parquet", "price_bars", bars
        )
        output_dir = str(tmp_path / f"result-{i}")
        cli.main(
            [
                "stream",
                "prices",
                input_dir,
                str(tmp_path / "job"),
                "--utc-bars",
                "--output",
                output_dir,
            ]
        )
    expected = [("TOKYO", 20250310, 1.0), ("NY", 20250308, 2.0), ("NY", 20250310, 4.0)]
    assert_rows_equal(
        spark.read.parquet(output_dir).select("symbol", "date", "close"), expected
    )
    (rejected_row,) = spark.read.parquet(
        str(tmp_path / "job" / "quarantine.parquet")
    ).collect()
    assert (rejected_row.symbol, rejected_row.reason) == (
        "NOWHERE",
        "no_zone",
    ) and "2025-03-09" in rejected_row.raw


@pytest.mark.parametrize(
    "arguments", [["load", "s", "f", "--quota", "-1"], ["query", "unknown", "data"], []]
)
def test_invalid_arguments_exit_with_usage_message(arguments, capsys):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert "usage: tickerloom" in capsys.readouterr().err
