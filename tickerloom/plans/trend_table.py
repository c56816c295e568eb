"""Closing prices stored for trend charts, so that any number of moving averages can be computed without a shuffle.

The table is bucketed by the blocks from `trend_blocks` and sorted by date. After a load, only the new prices are
written, as an identically bucketed subdirectory that is committed with a single rename.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col

from tickerloom.analytics.summaries import TREND_WINDOW_ROWS, moving_average
from tickerloom.operators.dimension import with_ticker
from tickerloom.operators.hot_groups import MAX_GROUP_ROWS
from tickerloom.plans.trend_blocks import (
    BLOCK,
    DIRECTORY_SCHEMA,
    ORDER,
    build_block_directory,
    split_into_blocks,
    update_block_directory,
    assign_to_blocks,
)
from tickerloom.session import checkpoint_with_counts, scratch_scope
from tickerloom.sources import Store
from tickerloom.sources.files import Files
from tickerloom.sources.table import new_batch_name

LONGEST_AVERAGE = 200
# Each increment adds one more file to every bucket.
MAX_ADDITIONS = 64

_SCHEMA = "price_id BIGINT, stock_id BIGINT, ticker STRING, date DATE, close DOUBLE, block BIGINT, borrowed BOOLEAN"
_INCREMENT_PREFIX = "up-to-"


class _Layout(NamedTuple):
    """A table's bucket and block settings and, if it tracks a store, its `source` and `price_id` high-water mark."""

    buckets: int
    longest_average: int = LONGEST_AVERAGE
    block_rows: int = MAX_GROUP_ROWS
    source: str | None = None
    last_id: int = 0


class TrendTable:
    """The bucketed table at `path`. Registered on use, because Spark reads bucketing metadata only from its catalog."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._files = Files(spark, path)
        self.path = self._files.absolute(path)
        self._successor = f"{self.path}.work/successor"

    def write(
        self,
        prices: DataFrame,
        stocks: DataFrame,
        buckets: int | None = None,
        longest_average: int = LONGEST_AVERAGE,
        block_rows: int = MAX_GROUP_ROWS,
    ) -> TrendTable:
        """Write the table to a new path, one file per bucket. `buckets` defaults to the shuffle partition count."""
        if self._files.exists(self._location()):
            raise FileExistsError(f"{self.path} exists already.")
        self._build(
            prices,
            stocks,
            _Layout(buckets or self._default_buckets(), longest_average, block_rows),
        )
        return self

    def refresh(
        self,
        store: Store,
        buckets: int | None = None,
        longest_average: int | None = None,
        block_rows: int | None = None,
    ) -> str:
        """Sync the table with a store's prices and return 'current' (no change), 'extended' or 'built'.

        An incremental refresh reads only newly appended prices, regardless of their dates. A full build runs if the
        table is new, prices or stocks were rewritten, a setting changes, a block would exceed twice its target size,
        or `MAX_ADDITIONS` is reached. The replaced table is archived in `<path>.history`. Omitted settings keep their
        saved values. If interrupted, call this again to recover.
        """
        self._finish_build()
        saved = (
            self._layout(self.path)
            if self._files.exists(self.path)
            else _Layout(self._default_buckets())
        )
        last_id = store.last_written_id("stock_prices")
        prices = store.read("stock_prices").filter(col("price_id") <= last_id)
        stocks = store.read("stocks")
        rewrite_counts = [
            store.position(name).rewrites for name in ("stock_prices", "stocks")
        ]
        requested = saved._replace(
            buckets=buckets or saved.buckets,
            longest_average=longest_average or saved.longest_average,
            block_rows=block_rows or saved.block_rows,
            source=f"{store.table('stocks').files.absolute(store.root)} after rewrites {rewrite_counts}",
        )
        if requested == saved:
            increments = self._additions()
            synced_id = max(increments, default=saved.last_id)
            if last_id == synced_id:
                return "current"
            new_prices = prices.filter(col("price_id") > synced_id)
            latest = increments.get(synced_id, self.path)
            can_extend = last_id > synced_id and len(increments) < MAX_ADDITIONS
            if can_extend and self._extend(
                new_prices, stocks, saved._replace(last_id=last_id), latest
            ):
                return "extended"
        self._build(prices, stocks, requested._replace(last_id=last_id))
        return "built"

    def averages(self, window_sizes: Mapping[str, int]) -> DataFrame:
        """Return all trend points with a moving average for each column name and row count in `window_sizes`."""
        layout = self._layout(folder := self._location())
        if not all(
            1 <= size <= layout.longest_average for size in window_sizes.values()
        ):
            raise ValueError(
                f"This table serves averages of 1 to {layout.longest_average} rows."
            )
        table = (
            f"trend_{hashlib.sha256(folder.encode()).hexdigest()[:32]}_{layout.buckets}"
        )
        escaped_path = folder.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({_SCHEMA}) USING parquet OPTIONS (recursiveFileLookup 'true') "
            f"CLUSTERED BY ({', '.join(BLOCK)}) SORTED BY ({', '.join(BLOCK + ORDER)}) INTO {layout.buckets} BUCKETS "
            f"LOCATION '{escaped_path}'"
        )
        self.spark.catalog.refreshTable(table)
        window = Window.partitionBy(*BLOCK).orderBy(*ORDER)
        return (
            self.spark.table(table)
            .withColumns(
                {
                    name: moving_average("close", window, size)
                    for name, size in window_sizes.items()
                }
            )
            .filter("NOT borrowed")
            .select("price_id", "ticker", "date", "close", *window_sizes)
        )

    def trend_series(self, rows: int = TREND_WINDOW_ROWS) -> DataFrame:
        """Return the same result as `summaries.trend_series` for the prices in this table."""
        return self.averages({"moving_avg": rows})

    @scratch_scope()
    def _build(self, prices: DataFrame, stocks: DataFrame, layout: _Layout) -> None:
        points = with_ticker(
            split_into_blocks(prices, layout.longest_average, layout.block_rows), stocks
        )
        staging_dir = self._stage(points, layout.buckets)
        if layout.source:
            staged_df = self.spark.read.schema(_SCHEMA).parquet(staging_dir)
            build_block_directory(staged_df, layout.longest_average).write.parquet(
                f"{staging_dir}/_directory/blocks"
            )
        self._files.write_new_text(
            f"{staging_dir}/_layout.json", json.dumps(layout._asdict())
        )
        self._files.move(staging_dir, self._successor)
        self._finish_build()

    def _finish_build(self) -> None:
        """If a completed build is pending, archive the old table and swap in the new one."""
        if self._files.exists(self._successor):
            if self._files.exists(self.path):
                self._files.move(
                    self.path, f"{self.path}.history/{new_batch_name('until')}"
                )
            self._files.move(self._successor, self.path)

    def _location(self) -> str:
        """Return the path to read: the pending build if a swap failed after archiving the old table, else `path`."""
        is_mid_swap = not self._files.exists(self.path) and self._files.exists(
            self._successor
        )
        return self._successor if is_mid_swap else self.path

    @scratch_scope()
    def _extend(
        self, prices: DataFrame, stocks: DataFrame, layout: _Layout, latest: str
    ) -> bool:
        """Append `prices` using the block directory under `latest`, or return False if a block would grow too large."""
        directory = self.spark.read.schema(DIRECTORY_SCHEMA).parquet(
            f"{latest}/_directory/blocks"
        )
        points = with_ticker(assign_to_blocks(prices, directory), stocks)
        is_oversized = col("rows") > 2 * (layout.block_rows + layout.longest_average)
        updated_df, (oversized_count,) = checkpoint_with_counts(
            update_block_directory(directory, points), is_oversized
        )
        if not oversized_count:
            staging_dir = self._stage(points, layout.buckets)
            updated_df.write.parquet(f"{staging_dir}/_directory/blocks")
            self._files.move(
                staging_dir, f"{self.path}/{_INCREMENT_PREFIX}{layout.last_id}"
            )
        return not oversized_count

    def _stage(self, points: DataFrame, buckets: int) -> str:
        """Write one sorted file per bucket to a new staging directory and return its path."""
        temp_table = f"draft_{uuid.uuid4().hex}"
        writer = (
            points.repartition(buckets, *BLOCK)
            .write.bucketBy(buckets, *BLOCK)
            .sortBy(*BLOCK, *ORDER)
        )
        writer.saveAsTable(
            temp_table,
            "parquet",
            path=(staging_dir := f"{self.path}.work/{temp_table}"),
        )
        # The table is external, so dropping it keeps the data files.
        self.spark.sql(f"DROP TABLE {temp_table}")
        return staging_dir

    def _additions(self) -> dict[int, str]:
        """Return the path of each increment, keyed by the highest `price_id` it covers."""
        names = (
            name
            for name in self._files.children(self.path)
            if name.startswith(_INCREMENT_PREFIX)
        )
        return {
            int(name.removeprefix(_INCREMENT_PREFIX)): f"{self.path}/{name}"
            for name in names
        }

    def _layout(self, folder: str) -> _Layout:
        if not self._files.exists(path := f"{folder}/_layout.json"):
            raise FileNotFoundError(f"There is no trend table at {self.path}.")
        return _Layout(**json.loads(self._files.read_text(path)))

    def _default_buckets(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))
