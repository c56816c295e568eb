"""Plain Parquet tables in which every write is a partition: `<name>.parquet/written_by=<batch>/[month=<yyyyMM>/]`.

Each batch is written to a staging directory and committed with a single rename, so a restarted job can skip batches
whose partition exists. A rewrite is also a batch, after which the superseded partitions are archived in `_history`.
Until then, a marker file lists them so that readers skip them. Reads never modify files.
"""

from __future__ import annotations

import hashlib
import json
import threading
import uuid
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tickerloom.functions.dates import MONTH_COLUMN, to_month_partition
from tickerloom.sources.files import Files
from tickerloom.sources.lookup import lookup_options

BATCH_COLUMN = "written_by"
IMPORTED = "imported"


def new_batch_name(prefix: str) -> str:
    """Generate a unique batch name."""
    return f"{prefix}-{uuid.uuid4().hex}"


def folder_name(batch: str) -> str:
    """Encode a batch name as it appears in its partition path and the `written_by` column."""
    return quote(batch, safe="").replace("%", "~")


class Superseded(NamedTuple):
    """The partitions that a rewrite replaces: whole `batches`, or only the given `months` within them."""

    batches: Sequence[str]
    months: Sequence[int] | None = None


class Table:
    """The table `<root>.parquet`, partitioned by the month of `date_key` or sorted for lookups on `lookup_key`.

    External files without batch partitions are read in place, and become the batch `imported` on the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        date_key: str | None = None,
        lookup_key: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.date_key = date_key
        self.lookup_key = lookup_key
        self.path = f"{root}.parquet"
        self.files = Files(spark, root)
        parent_dir, _, self.name = self.files.absolute(root).rpartition("/")
        self.work, self._history = (
            f"{parent_dir}/_work/{self.name}",
            f"{parent_dir}/_history/{self.name}",
        )
        self._marker, self._original = (
            f"{self.work}/rewrite.json",
            f"{self._history}/original.parquet",
        )
        self._lock = threading.Lock()

    def exists(self) -> bool:
        return any(self.files.children(self.path)) or self.files.exists(self._original)

    def foreign_files(self) -> str | None:
        """Return the path of externally written data that has not been imported yet, if any."""
        first_entry = next(self.files.children(self.path), "")
        if first_entry.startswith(f"{BATCH_COLUMN}="):
            return None
        return (
            self._original
            if self.files.exists(self._original)
            else self.path if first_entry else None
        )

    def batches(self) -> list[str]:
        """Return the encoded names of the table's batches."""
        if self.foreign_files():
            return [IMPORTED]
        return sorted(
            name.removeprefix(f"{BATCH_COLUMN}=")
            for name in self.files.children(self.path)
        )

    def version(self) -> str:
        """Return a hash that changes with every write. Jobs can name batches after it to detect them on restart."""
        return hashlib.sha256("/".join(self.batches()).encode()).hexdigest()[:32]

    def folder(self, batch: str) -> str:
        return f"{self.path}/{BATCH_COLUMN}={folder_name(batch)}"

    def has(self, batch: str) -> bool:
        """Return whether a batch was committed, even if it has since been superseded."""
        return bool(self._folders_of(batch))

    def scan(self) -> DataFrame:
        """Return the current rows with their partition columns, so that filters can prune partitions."""
        if self.foreign_files() or not self.exists():
            month_columns = (
                {MONTH_COLUMN: to_month_partition(expr(self.date_key))}
                if self.date_key
                else {}
            )
            return self.read().withColumns(
                {BATCH_COLUMN: lit(IMPORTED), **month_columns}
            )
        read_schema = f"{self.schema}, {BATCH_COLUMN} STRING" + (
            f", {MONTH_COLUMN} INT" if self.date_key else ""
        )
        df = self.spark.read.schema(read_schema).parquet(self.path)
        if old := self._superseded():
            df = df.filter(
                ~(
                    df[BATCH_COLUMN].isin(old.batches)
                    & (old.months is None or df[MONTH_COLUMN].isin(old.months))
                )
            )
        return df

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been written yet."""
        if external_path := self.foreign_files():
            return self._load([external_path])
        return (
            self.scan().drop(BATCH_COLUMN, MONTH_COLUMN)
            if self.exists()
            else self._load([])
        )

    def read_batch(self, batch: str) -> DataFrame:
        """Return a batch's rows as originally written, or an empty DataFrame if it hasn't been written."""
        return self._load(self._folders_of(batch))

    def create(self) -> None:
        """Create an empty table with the declared schema if the table doesn't exist."""
        if not self.exists():
            self.append(self._load([]), "created")

    def append(self, rows: DataFrame, batch: str) -> None:
        """Append `rows`. Idempotent per batch name."""
        if not self.has(batch):
            self.publish(self.stage(rows), batch)

    def replace(
        self, rows: DataFrame, batch: str, old: Superseded | None = None
    ) -> None:
        """Replace the `old` partitions (default: the whole table) with `rows`. Idempotent per batch name."""
        self.finish_rewrite()
        old = old or Superseded(self.batches())
        if not self.has(batch):
            self.publish(self.stage(rows), batch, old)

    def stage(self, rows: DataFrame) -> str:
        """Write `rows` in the table's layout to a new staging directory and return its path."""
        path = f"{self.work}/{new_batch_name('draft')}"
        rows = rows.to(StructType.fromDDL(self.schema))
        if self.lookup_key:
            rows.sortWithinPartitions(self.lookup_key).write.options(
                **lookup_options(self.lookup_key)
            ).parquet(path)
        elif self.date_key:
            rebalanced_df = rows.withColumn(
                MONTH_COLUMN, to_month_partition(expr(self.date_key))
            ).hint("rebalance", col(MONTH_COLUMN))
            rebalanced_df.write.partitionBy(MONTH_COLUMN).parquet(path)
            if not any(self.files.children(path)):
                self._load([]).write.parquet(f"{path}/{MONTH_COLUMN}=0")
        else:
            rows.write.parquet(path)
        return path

    def publish(
        self, staging_dir: str, batch: str, old: Superseded | None = None
    ) -> None:
        """Commit a staging directory as a batch of the table, replacing the `old` partitions if given."""
        with self._lock:
            if external_path := self.foreign_files():
                staged_import = (
                    None if old == Superseded([IMPORTED]) else self.stage(self.read())
                )
                if external_path != self._original:
                    self.files.move(external_path, self._original)
                if staged_import:
                    self.files.move(staged_import, self.folder(IMPORTED))
            if old:
                self.finish_rewrite()
                self.files.write_new_text(
                    self._marker, json.dumps({"by": batch, **old._asdict()})
                )
            self.files.move(staging_dir, self.folder(batch))
            if old:
                self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Archive the partitions superseded by the last rewrite. Until then, external Parquet readers see them."""
        if not self.files.exists(self._marker):
            return
        old = self._superseded() or Superseded([])
        archive_id = new_batch_name("until")
        for batch in old.batches:
            for subpath in (
                [""]
                if old.months is None
                else [f"/{MONTH_COLUMN}={month}" for month in old.months]
            ):
                if self.files.exists(self.folder(batch) + subpath):
                    self.files.move(
                        self.folder(batch) + subpath,
                        f"{self._history}/{batch}/{archive_id}{subpath}",
                    )
        self.files.move(self._marker, f"{self._history}/_{archive_id}.json")

    def _superseded(self) -> Superseded | None:
        """Return the partitions listed in the marker file, if it exists and its rewrite has been committed."""
        marker = (
            json.loads(self.files.read_text(self._marker))
            if self.files.exists(self._marker)
            else None
        )
        return (
            Superseded(marker["batches"], marker["months"])
            if marker and self.has(marker["by"])
            else None
        )

    def _folders_of(self, batch: str) -> list[str]:
        return list(
            filter(
                self.files.exists,
                [self.folder(batch), f"{self._history}/{folder_name(batch)}"],
            )
        )

    def _load(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
