import datetime as dt
import json
import shutil
from contextlib import suppress
from functools import partial
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ParseException

from tests.support import (
    FETCHED_AT,
    Stopped,
    assert_rows_equal,
    get_all_mtimes,
    measure_io_bytes,
    get_data_file_mtimes,
    create_df,
    collect_rows,
    stop_before_commit,
    write_data_dir,
    write_rows,
)
from tickerloom.feeds.news import filter_new_articles
from tickerloom.operators.numbering import number_rows
from tickerloom.plans.tidy import merge_small_batches
from tickerloom.session import run_concurrently, scratch_path, shared_folder
from tickerloom.sources import Feeds, Store
from tickerloom.sources.feed_files import scan_price_bars
from tickerloom.sources.files import Files
from tickerloom.sources.keys import ConcurrentWriteError
from tickerloom.sources.schemas import STORE_SCHEMAS
from tickerloom.sources.table import Superseded, Table


def create_numbers_df(spark, *values):
    return create_df(spark, "n INT", [(value,) for value in values])


def read_with_pyarrow(table: Table) -> list[int]:
    return sorted(pq.read_table(table.path)["n"].to_pylist())


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = Table(spark, str(tmp_path / "numbers"), "n INT")
    table.append(create_numbers_df(spark, 1), "first")
    table.append(create_numbers_df(spark, 9), "first")
    with stop_before_commit("numbers"), pytest.raises(Stopped):
        table.replace(create_numbers_df(spark, 2), "second")
    assert read_with_pyarrow(table) == [1]

    Table(spark, str(tmp_path / "numbers"), "n INT").replace(
        create_numbers_df(spark, 2), "second"
    )
    assert read_with_pyarrow(table) == [2]
    assert table.has("first") and collect_rows(table.read_batch("first")) == [(1,)]


@pytest.mark.parametrize(
    "months", [None, [202502, 202503, 202504]], ids=["whole table", "some months"]
)
@pytest.mark.parametrize("is_foreign", [False, True], ids=["own files", "foreign file"])
def test_reads_after_interrupted_rewrite_are_consistent_and_modify_no_files(
    spark, tmp_path, months, is_foreign
):
    old_values = [20250101, 20250201, 20250301]
    replacements = [20250202, 20250401]
    new_values = sorted(replacements + old_values[:1] * bool(months))
    snapshots = []

    def open_table(data_dir) -> Table:
        return Table(spark, f"{data_dir}/numbers", "n INT", date_key="n")

    def rewrite(table: Table) -> None:
        table.replace(
            create_numbers_df(spark, *replacements),
            "second",
            Superseded(table.batches(), months),
        )

    def check_interrupted_rewrite(max_moves: int) -> None:
        data_dir = shutil.copytree(tmp_path / "start", tmp_path / str(max_moves))
        writer = open_table(data_dir)
        remaining_moves = iter(range(max_moves))

        def move_or_fail(source: str, target: str) -> None:
            if next(remaining_moves, None) is None:
                raise Stopped(target)
            Files.move(writer.files, source, target)

        writer.files.move = move_or_fail
        with suppress(Stopped):
            rewrite(writer)
        mtimes = get_all_mtimes(data_dir)
        snapshots.append(
            (max_moves, sorted(n for (n,) in collect_rows(open_table(data_dir).read())))
        )
        assert get_all_mtimes(data_dir) == mtimes
        rewrite(open_table(data_dir))
        assert read_with_pyarrow(open_table(data_dir)) == new_values

    if is_foreign:
        (tmp_path / "start").mkdir()
        pq.write_table(
            create_numbers_df(spark, *old_values).toArrow(),
            tmp_path / "start" / "numbers.parquet",
        )
    else:
        for batch_id, values in (
            ("first", old_values[:2]),
            ("a later/one", old_values[2:]),
        ):
            open_table(tmp_path / "start").append(
                create_numbers_df(spark, *values), batch_id
            )
    run_concurrently(
        spark,
        *(partial(check_interrupted_rewrite, max_moves) for max_moves in range(8)),
    )
    moves_to_commit = 4 if is_foreign and months else 3 if is_foreign else 2
    assert [rows for _, rows in sorted(snapshots)] == [old_values] * moves_to_commit + [
        new_values
    ] * (8 - moves_to_commit)


def test_append_leaves_no_files_outside_batch_directories(spark, tmp_path):
    table = Table(spark, str(tmp_path / "numbers"), "n INT")
    for number in range(3):
        table.append(create_numbers_df(spark, number), str(number))
    assert {
        path.parent.parent.name for path in tmp_path.rglob("*") if path.is_file()
    } == {"numbers.parquet"}
    assert_rows_equal(table.scan(), [(number, str(number)) for number in range(3)])


def test_compaction_merges_only_small_batches_and_preserves_idempotency(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tickerloom.plans.tidy.MAX_BATCHES", 2)
    table = Table(spark, str(tmp_path / "numbers"), "n INT")
    table.append(create_numbers_df(spark, *range(4, 2_000)).coalesce(1), "large")
    large_batch_mtimes = get_data_file_mtimes(table.path)
    for number in (1, 2, 3, 1):
        table.append(create_numbers_df(spark, number), str(number))
        merge_small_batches(table)
    assert (
        len(get_data_file_mtimes(table.path).items() - large_batch_mtimes.items())
        == len(large_batch_mtimes)
        == 1
    )
    assert get_data_file_mtimes(table.path).items() >= large_batch_mtimes.items()
    assert_rows_equal(table.read(), [(number,) for number in range(1, 2_000)])


def generate_news_df(spark, start: int, end: int, step: int = 1):
    url_expr = "concat('https://site', id % 7, '.example/', md5(string(id)))"
    return spark.range(start, end, step, 4).selectExpr(
        "id AS news_id", f"{url_expr} AS url"
    )


def test_url_lookup_bytes_read_scale_sublinearly_with_table_size(spark, tmp_path):
    batch_df = generate_news_df(spark, 0, 150_000, 3_000).union(
        generate_news_df(spark, -50, 0)
    )

    def measure_bytes_read(num_articles: int) -> int:
        store = Store(spark, str(tmp_path / str(num_articles)))
        store.table("news").append(
            generate_news_df(spark, 0, num_articles).repartitionByRange(4, "url"),
            "history",
        )

        def run_lookup() -> None:
            assert_rows_equal(
                filter_new_articles(batch_df, store.news_urls(batch_df)).select(
                    "news_id"
                ),
                zip(range(-50, 0)),
            )

        return measure_io_bytes(spark, run_lookup)[0]

    small_lookup_bytes = measure_bytes_read(200_000)
    large_lookup_bytes = measure_bytes_read(2_000_000)
    assert (
        1_000_000 < small_lookup_bytes and large_lookup_bytes < 1.6 * small_lookup_bytes
    )


@pytest.mark.parametrize("max_probes", [3, 100], ids=["scanned", "probed"])
def test_url_lookup_matches_edge_case_urls_exactly(
    spark, tmp_path, monkeypatch, max_probes
):
    for name, value in {
        "MIN_TABLE_BYTES": 0,
        "BYTES_PER_PROBE": 1,
        "PAGE_ROWS": 2,
        "MAX_PROBES": max_probes,
    }.items():
        monkeypatch.setattr(f"tickerloom.sources.lookup.{name}", value)
    stored_urls = [
        "",
        "it's",
        "a\\b",
        "${spark.app.name}",
        "é\U0001f600",
        "x" * 256,
        "x" * 300 + "1",
        "twice",
        "twice",
    ]
    new_urls = [None, "IT'S", "x" * 255, "x" * 300 + "2", "twice "]
    store = Store(spark, str(tmp_path))
    store.table("news").append(
        create_df(spark, "url STRING", zip([*stored_urls, None])), "history"
    )
    batch_df = create_df(spark, "url STRING", zip(stored_urls + new_urls))
    assert_rows_equal(
        filter_new_articles(batch_df, store.news_urls(batch_df)), zip(new_urls)
    )
    assert_rows_equal(store.news_urls(batch_df.limit(0)), [])


def test_conflicting_concurrent_write_is_rejected(spark, tmp_path):
    data_dir = write_data_dir(tmp_path)
    ticker_rows = number_rows(create_df(spark, "ticker STRING", [("A",)]))
    slow_writer = Store(spark, data_dir)
    fast_writer = Store(spark, data_dir)
    assert (
        slow_writer.read("stocks").isEmpty() and slow_writer.quarantine.read().isEmpty()
    )
    fast_writer.append_rows("stocks", ticker_rows, "fast")
    with pytest.raises(ConcurrentWriteError):
        slow_writer.append_rows("stocks", ticker_rows, "slow")
    assert_rows_equal(slow_writer.read("stocks"), [(1, "A")])

    for store, batch_id in ((fast_writer, "fast"), (slow_writer, "slow")):
        store.set_aside(
            create_df(spark, "reason STRING", [("bad",)]), "prices", batch_id
        )
    assert_rows_equal(
        fast_writer.quarantine.read().select("batch"), [("fast",), ("slow",)]
    )


def test_relocated_table_preserves_data_and_idempotency(spark, tmp_path):
    Table(spark, str(tmp_path / "here" / "numbers"), "n INT").append(
        create_numbers_df(spark, 1), "first"
    )
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    relocated_table = Table(spark, str(tmp_path / "there" / "numbers"), "n INT")
    relocated_table.append(create_numbers_df(spark, 2), "first")
    assert_rows_equal(relocated_table.read(), [(1,)])


def test_create_tables_creates_only_missing_tables(spark, tmp_path):
    write_rows(tmp_path / "stocks.parquet", "stocks", [(4, "A")])
    store = Store(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.read("news")
    store.create_tables()
    files = sorted(tmp_path.rglob("*"))
    Store(spark, str(tmp_path)).create_tables()

    assert sorted(tmp_path.rglob("*")) == files
    assert_rows_equal(store.read("stocks"), [(4, "A")])
    for name in STORE_SCHEMAS:
        assert (
            spark.read.parquet(store.table(name).path, recursiveFileLookup=True).dtypes
            == store.read(name).dtypes
        )
    store.append_rows(
        "news",
        number_rows(create_df(spark, "url STRING, title STRING", [("u", "t")])),
        "first",
    )
    assert_rows_equal(store.read("news"), [(1, "u", "t")])


def test_store_copy_is_isolated_from_source(spark, tmp_path):
    source = Store(spark, write_data_dir(tmp_path / "source", stocks=[(1, "A")]))
    copy = source.copy_to(str(tmp_path / "copy"))
    for store, ticker in ((source, "B"), (copy, "C")):
        store.append_rows(
            "stocks",
            number_rows(create_df(spark, "ticker STRING", [(ticker,)])),
            "more",
        )
    assert_rows_equal(source.read("stocks"), [(1, "A"), (2, "B")])
    assert_rows_equal(Store(spark, copy.root).read("stocks"), [(1, "A"), (2, "C")])
    with pytest.raises(FileExistsError):
        source.copy_to(copy.root)


def test_last_id_accounts_for_orphaned_foreign_keys(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, stocks=[(1, "A")], news=[(-4, "u", "t")], sentiments=[(3, 70, 9, 0.5)]
    )
    store = Store(spark, data_dir)
    assert [
        store.last_id(name) for name in ("stocks", "news", "sentiments", "dividends")
    ] == [9, 70, 3, 0]


def test_sql_query_supports_joins_and_literal_braces(spark, tmp_path):
    store = Store(
        spark,
        write_data_dir(
            tmp_path, stocks=[(1, "A"), (2, "B")], dividends=[(1, 2, 20250102, 7)]
        ),
    )
    assert_rows_equal(
        store.sql_query(
            "SELECT ticker || '{}' FROM stocks SEMI JOIN dividends USING (stock_id)"
        ),
        [("B{}",)],
    )


def test_sql_query_binds_parameters_without_interpolation(spark, tmp_path):
    store = Store(spark, write_data_dir(tmp_path, stocks=[(1, "O'R"), (2, "B")]))
    named_query = "SELECT stock_id FROM stocks WHERE ticker = :ticker; "
    assert_rows_equal(store.sql_query(named_query, {"ticker": "O'R"}), [(1,)])
    assert_rows_equal(store.sql_query(named_query, {"ticker": "' OR ''='"}), [])
    positional_query = "WITH s AS (SELECT * FROM stocks WHERE stock_id <= ?) SELECT ticker FROM s ORDER BY ticker -- sorted"
    assert collect_rows(store.sql_query(positional_query, [2])) == [("B",), ("O'R",)]


def test_sql_query_is_read_only_and_preserves_existing_temp_views(spark, tmp_path):
    session = spark.newSession()
    store = Store(
        session,
        write_data_dir(tmp_path, stocks=[(1, "A"), (2, "B")], news=[(1, "u", "t")]),
    )
    session.sql("SELECT 'mine' AS url").createTempView("news")
    session.sql("SELECT 2 AS stock_id").createTempView("picks")
    query = "SELECT url, ticker, weight FROM news, stocks JOIN picks USING (stock_id), weights"
    assert_rows_equal(
        store.sql_query(query, weights=session.sql("SELECT 5 AS weight")),
        [("u", "B", 5)],
    )
    with pytest.raises(ParseException):
        store.sql_query("DROP VIEW news")
    assert_rows_equal(session.table("news"), [("mine",)])
    assert {
        table.name for table in session.catalog.listTables() if table.isTemporary
    } == {"news", "picks"}


def test_csv_bars_preserve_symbols_and_precision(spark, tmp_path):
    (tmp_path / "bars.csv").write_text(
        "symbol,fetched_at,ts,open,close,high,low,volume\n"
        "A ,2025-06-30T22:00:00,2025-06-02T23:59:59.999999,206.76292419433594,1e-7,,\\N,5\n"
        '"B,""1""",2025-06-30 22:00:00,,1,2,3,4,\n'
    )
    assert_rows_equal(
        scan_price_bars(spark, str(tmp_path), "csv"),
        [
            (
                "A ",
                FETCHED_AT,
                dt.datetime(2025, 6, 2, 23, 59, 59, 999_999),
                206.76292419433594,
                1e-7,
                None,
                None,
                5,
            ),
            ('B,"1"', FETCHED_AT, None, 1.0, 2.0, 3.0, 4.0, None),
        ],
    )


def test_csv_bars_with_mismatched_header_are_rejected(spark, tmp_path):
    (tmp_path / "bars.csv").write_text(
        "symbol,fetched_at,ts,open,high,low,close,volume\nA,2025-06-30,2025-06-02,1,2,3,4,5\n"
    )
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        scan_price_bars(spark, str(tmp_path), "csv").collect()


def test_feed_directory_supports_mixed_formats(spark, tmp_path):
    (tmp_path / "watchlist.csv").write_text("symbol_rank,symbol\n1,A \n")
    response = {
        "response_id": 1,
        "symbol": "A ",
        "fetched_at": f"{FETCHED_AT}",
        "page": 1,
        "body": '{\n"data": []}',
    }
    (tmp_path / "news_responses.json").write_text(json.dumps(response))
    feeds = Feeds(spark, str(tmp_path))
    assert_rows_equal(feeds.read("watchlist"), [(1, "A ")])
    assert_rows_equal(
        feeds.read("news_responses"), [(1, "A ", FETCHED_AT, 1, None, response["body"])]
    )


def test_scratch_path_is_under_checkpoint_directory(spark):
    assert scratch_path(spark, "rows").startswith(spark.sparkContext.getCheckpointDir())


def test_shared_folder_requires_checkpoint_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_completes_other_jobs_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
