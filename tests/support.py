"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickerloom.session import run_concurrently
from tickerloom.sources.schemas import FEED_SCHEMAS, STORE_SCHEMAS
from tickerloom.sources.table import Table

SCHEMAS = {**STORE_SCHEMAS, **FEED_SCHEMAS}
FETCHED_AT = dt.datetime(2025, 6, 30, 22)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from literal rows. `schema` is a DDL string or a table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(SCHEMAS[table_name], rows), path)


def write_data_dir(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all tables to `folder` as Parquet and return its path. Unspecified tables are empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_response(
    response_id: int,
    symbol: str,
    body,
    page: int = 1,
    status: int | None = 200,
    at: dt.datetime = FETCHED_AT,
):
    """Build a raw API response row.

    A list of records is wrapped in a response envelope. Any body other than a string or None is serialized as JSON.
    """
    if isinstance(body, list):
        body = {"historical": body, "data": body}
    return (
        response_id,
        symbol,
        at,
        page,
        status,
        body if body is None or isinstance(body, str) else json.dumps(body),
    )


def article(url: str | None, *entities: tuple, **fields) -> dict:
    """Build a news record with entities given as (symbol, score) tuples."""
    entity_records = [
        {"symbol": symbol, "sentiment_score": score} for symbol, score in entities
    ]
    return {"url": url, "title": f"About {url}", "entities": entity_records, **fields}


def make_bar(
    symbol: str,
    day: dt.date | None,
    close: float | None,
    at: dt.datetime = FETCHED_AT,
    hour: int = 0,
):
    """Build a price bar with all OHLC prices set to `close`."""
    return (
        symbol,
        at,
        day and dt.datetime.combine(day, dt.time(hour)),
        close,
        close,
        close,
        close,
        100,
    )


def key(day: dt.date) -> int:
    return int(f"{day:%Y%m%d}")


def weekdays(start: dt.date, count: int) -> list[dt.date]:
    days = (start + dt.timedelta(offset) for offset in range(count * 2 + 7))
    return [day for day in days if day.weekday() < 5][:count]


def create_closes_df(
    spark: SparkSession,
    closes_by_ticker: dict[str, Sequence[float]],
    start=dt.date(2024, 1, 1),
) -> DataFrame:
    """Create a DataFrame of closing prices on consecutive weekdays, matching the `daily_closes` output schema."""
    rows = [
        (stock_id, day, float(close), ticker)
        for stock_id, (ticker, closes) in enumerate(closes_by_ticker.items(), start=1)
        for day, close in zip(weekdays(start, len(closes)), closes)
    ]
    return create_df(
        spark, "stock_id BIGINT, date DATE, close DOUBLE, ticker STRING", rows
    )


def _row_sort_key(row: Sequence) -> tuple:
    exact_key = [
        (value is None, str(value))
        for value in row
        if not isinstance(value, float | None)
    ]
    approx_key = [
        (value is None, round(value or 0, 7))
        for value in row
        if isinstance(value, float | None)
    ]
    return exact_key, approx_key


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    result: DataFrame | list[tuple], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point error."""
    actual = sorted(
        result if isinstance(result, list) else collect_rows(result), key=_row_sort_key
    )
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            assert _values_match(a, b), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(
    result_df: DataFrame, data_dir: str, sql: str, surrogate_key: str | None = None
) -> None:
    """Assert that `result_df` has the same schema and rows as the reference SQL output.

    The SQL omits the optional `surrogate_key` column, so it is checked for uniqueness rather than compared by value.
    """
    actual, expected = result_df.toArrow(), run_duckdb_query(data_dir, sql)
    if surrogate_key == "row_id":
        keys = [
            (feed, row_id)
            for feed, row_id in collect_rows(actual.select(["feed", surrogate_key]))
            if row_id is not None
        ]
        assert len(set(keys)) == len(keys) == actual["fate"].to_pylist().count("loaded")
    elif surrogate_key:
        assert (
            len(set(actual[surrogate_key].drop_null().to_pylist())) == actual.num_rows
        )
    if surrogate_key:
        actual = actual.drop_columns(surrogate_key)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(collect_rows(actual), collect_rows(expected))


def assert_query_matches_sql(
    spark: SparkSession, query, sql: str, data_dirs: Iterable[str], surrogate_key=None
) -> None:
    def check(data_dir: str) -> None:
        assert_matches_sql(query(spark, data_dir), data_dir, sql, surrogate_key)

    run_concurrently(spark, *(partial(check, data_dir) for data_dir in data_dirs))


def get_data_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Return the modification time of each data file under `folder`, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in Path(folder).rglob("part-*")
    }


def get_all_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of every file and directory under `folder`, including hidden ones."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


def measure_io_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run `action` and return the table, state and checkpoint bytes read and written by a local session."""

    def get_io_totals() -> list[int]:
        hadoop_fs = spark._jvm.org.apache.hadoop.fs
        fs_stats = [
            *hadoop_fs.FileSystem.getAllStatistics(),
            *hadoop_fs.FileContext.getAllStatistics().values(),
        ]
        return [
            sum(stats.getBytesRead() for stats in fs_stats),
            sum(stats.getBytesWritten() for stats in fs_stats),
        ]

    # Disable vectored reads because they bypass Hadoop's filesystem statistics.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    read_before, written_before = get_io_totals()
    try:
        action()
    finally:
        spark.conf.unset("parquet.hadoop.vectored.io.enabled")
    return get_io_totals()[0] - read_before, get_io_totals()[1] - written_before


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_before_commit(*tables: str) -> Iterator[None]:
    """Fail every write to the named tables after its data files are written but before it commits."""
    original_publish = Table.publish

    def publish_or_fail(table: Table, *args) -> None:
        if table.name in tables:
            raise Stopped(table.path)
        original_publish(table, *args)

    with mock.patch.object(Table, "publish", publish_or_fail):
        yield
