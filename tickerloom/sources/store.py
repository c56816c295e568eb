"""The store: `stocks` and five fact tables in one directory, plus a quarantine table for rejected records."""

from __future__ import annotations

import threading
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tickerloom.operators.numbering import NumberedRows, assign_ids
from tickerloom.session import checkpoint, run_concurrently
from tickerloom.sources.keys import KeySequence, SequencePosition
from tickerloom.sources.lookup import prefilter_by_keys
from tickerloom.sources.schemas import (
    QUARANTINE_SCHEMA,
    STORE_COLUMNS,
    STORE_KEYS,
    STORE_SCHEMAS,
)
from tickerloom.sources.table import IMPORTED, Superseded, Table, folder_name

# Loads and revisions touch only recent prices, and look up articles by URL.
_LAYOUTS = {"stock_prices": {"date_key": "date"}, "news": {"lookup_key": "url"}}


class Store:
    """The tables under `root`. Each is a plain Parquet file or directory at `<table>.parquet`.

    Create one instance per job: a write fails if another job has modified the table since this instance first read
    it. Reading needs no write access.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.removesuffix("/")
        self._tables: dict[str, Table] = {}
        self._sequences: dict[str, KeySequence] = {}
        self._lock = threading.Lock()
        self._key_lock = threading.Lock()

    def table(self, name: str, schema: str | None = None) -> Table:
        """Return one of the six store tables or, given its `schema`, a job's auxiliary table."""
        with self._lock:
            if name not in self._tables:
                root = f"{self.root}/{name}"
                layout = _LAYOUTS.get(name, {})
                table = self._tables[name] = Table(
                    self.spark, root, schema or STORE_SCHEMAS[name], **layout
                )
                if name in STORE_SCHEMAS:
                    self._sequences[name] = KeySequence(
                        table.files, f"{self.root}/_keys/{name}"
                    )
            return self._tables[name]

    @property
    def quarantine(self) -> Table:
        return self.table("quarantine", QUARANTINE_SCHEMA)

    def read(self, name: str) -> DataFrame:
        return self._existing(name).read()

    def scan(self, name: str) -> DataFrame:
        """Read a table, including its partition columns."""
        return self._existing(name).scan()

    def news_urls(self, articles: DataFrame) -> DataFrame:
        """Return a superset of the stored URLs that match `articles`. A small batch reads only a few Parquet pages."""
        news = self._existing("news")
        urls = self.read("news").select("url")
        filtered = (
            urls
            if news.foreign_files()
            else prefilter_by_keys(urls, news.files.size(news.path), articles, "url")
        )
        return urls if filtered is urls else checkpoint(filtered.distinct())

    def create_tables(self) -> None:
        """Create any missing tables as empty tables, leaving existing data unchanged."""
        self.finish_rewrites()
        run_concurrently(
            self.spark, *(self.table(name).create for name in STORE_SCHEMAS)
        )

    def finish_rewrites(self) -> None:
        """Archive superseded data left behind by an interrupted job. Jobs call this before writing."""
        for name in STORE_SCHEMAS:
            self.table(name).finish_rewrite()

    def copy_to(self, root: str, tables: Collection[str] = STORE_SCHEMAS) -> Store:
        """Create an independent copy of `tables` at `root`, for testing a job without modifying this store."""
        target = Store(self.spark, root)
        if existing_tables := [name for name in tables if target.table(name).exists()]:
            raise FileExistsError(
                f"The store at {root} already has a table {existing_tables[0]}."
            )
        copy_jobs = (partial(target.import_table, self, name) for name in tables)
        run_concurrently(
            self.spark, *copy_jobs, partial(target.import_keys, self, tables)
        )
        return target

    def import_table(self, source: Store, name: str) -> None:
        """Initialize a table with its current rows in the `source` store."""
        self.table(name).append(source.table(name).read(), IMPORTED)

    def import_keys(self, source: Store, tables: Iterable[str]) -> None:
        """Initialize the key sequences of new `tables` to continue from those of the `source` store."""
        for name, last_id in source._last_ids(tables).items():
            self._keys(name).move_to(SequencePosition(last_id))

    def position(self, name: str) -> SequencePosition:
        """Return the position of a table's key sequence, initializing the sequence if an existing table has none."""
        with self._key_lock:
            if self._keys(name).position is None:
                for table, last_id in self._last_ids(STORE_SCHEMAS).items():
                    if self._keys(table).position is None:
                        self._keys(table).move_to(SequencePosition(last_id))
            return self._keys(name).position or SequencePosition()

    def last_id(self, name: str) -> int:
        """Return the highest key ever allocated or referenced for a table. Keys are never reused."""
        return self.position(name).last_id

    def last_written_id(self, name: str) -> int:
        """Return the high-water mark of committed keys. Keys reserved by an interrupted load are written on retry."""
        position = self.position(name)
        return (
            position.last_id
            if not position.batch or self.table(name).has(position.batch)
            else position.base
        )

    def key_base(self, name: str, batch: str) -> int:
        """Return the offset above which an unwritten batch's keys start. A retried batch reuses its reserved keys."""
        position = self.position(name)
        return (
            position.base if position.batch == folder_name(batch) else position.last_id
        )

    def draw_keys(self, name: str, batch: str, count: int) -> None:
        """Reserve `count` keys above `key_base`. Call immediately before publishing the batch that uses them."""
        base = self.key_base(name, batch)
        self._keys(name).move_to(
            SequencePosition(
                base + count, self.position(name).rewrites, base, folder_name(batch)
            )
        )

    def append_rows(self, name: str, numbered: NumberedRows, batch: str) -> None:
        """Append rows with new surrogate keys assigned in row number order. Idempotent per batch name."""
        table = self.table(name)
        if not table.has(batch):
            staging_dir = table.stage(
                assign_ids(numbered, STORE_KEYS[name], self.key_base(name, batch))
            )
            self.draw_keys(name, batch, numbered.total)
            table.publish(staging_dir, batch)

    def rewrite(
        self,
        name: str,
        df: DataFrame,
        batch: str,
        old: Superseded | None = None,
        last_id: int = 0,
    ) -> None:
        """Replace `old` (default: all rows) with `df`, whose keys go up to `last_id`. Deleted keys are not reused."""
        table = self.table(name)
        position = self.position(name)
        old = old or Superseded(table.batches())
        staging_dir = table.stage(df)
        self._keys(name).move_to(
            SequencePosition(max(position.last_id, last_id), position.rewrites + 1)
        )
        table.publish(staging_dir, batch, old)

    def set_aside(self, rejected_df: DataFrame, source: str, batch: str) -> None:
        """Quarantine a batch's rejected records from `source`. Columns missing from `rejected_df` are set to null."""
        tagged_df = rejected_df.withColumns(
            {"batch": lit(batch), "source": lit(source)}
        )
        self.quarantine.append(tagged_df, f"{batch}.{source}")

    def has_set_aside(self, source: str, batch: str) -> bool:
        return self.quarantine.has(f"{batch}.{source}")

    def quarantined(self, batch: str, sources: Iterable[str]) -> DataFrame:
        """Return the records that a batch quarantined from `sources`."""
        return reduce(
            DataFrame.union,
            (self.quarantine.read_batch(f"{batch}.{source}") for source in sources),
        )

    def sql_query(
        self,
        query: str,
        parameters: Mapping[str, Any] | Sequence[Any] | None = None,
        **dataframes: DataFrame,
    ) -> DataFrame:
        """Run a SQL query over the store's tables, its quarantine table and the named `dataframes`.

        The names are CTEs scoped to this statement: they shadow session views of the same name without modifying
        them. `parameters` are bound to named (`:name`) or positional (`?`) markers and are never parsed as SQL.
        Non-query statements, such as DROP or INSERT, are rejected.
        """
        tables = [*map(self.table, STORE_SCHEMAS), self.quarantine]
        dataframes = {
            table.name: table.read() for table in tables if table.exists()
        } | dataframes
        if not dataframes:
            raise FileNotFoundError(f"There is no store at {self.root}.")
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {{t{i}}})" for i, name in enumerate(dataframes)
        )
        escaped_query = query.rstrip("; \t\r\n").replace("{", "{{").replace("}", "}}")
        sql_args = (
            dict(parameters)
            if isinstance(parameters, Mapping)
            else list(parameters) if parameters else None
        )
        df_by_placeholder = {f"t{i}": df for i, df in enumerate(dataframes.values())}
        return self.spark.sql(
            f"WITH {ctes} ({escaped_query}\n)", sql_args, **df_by_placeholder
        )

    def _existing(self, name: str) -> Table:
        table = self.table(name)
        if not table.exists():
            raise FileNotFoundError(f"The store at {self.root} has no table {name}.")
        return table

    def _keys(self, name: str) -> KeySequence:
        self.table(name)
        return self._sequences[name]

    def _last_ids(self, tables: Iterable[str]) -> dict[str, int]:
        """Return the highest key of each existing table. Tables without a key sequence are scanned in a single job.

        Foreign keys are not enforced, so the scan includes them to keep a new key from matching orphaned rows.
        """
        positions = {
            name: self._keys(name).position
            for name in tables
            if self.table(name).exists()
        }
        last_ids = {
            name: position.last_id for name, position in positions.items() if position
        }
        if to_scan := {
            STORE_KEYS[name]: name for name in positions if name not in last_ids
        }:
            id_dfs = [
                self.read(name).select(*(to_scan.keys() & STORE_COLUMNS[name]))
                for name in positions
            ]
            max_ids = reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), id_dfs
            ).agg(*map(F.max, to_scan))
            last_ids |= {
                name: max(key or 0, 0)
                for name, key in zip(to_scan.values(), max_ids.first(), strict=True)
            }
        return last_ids
