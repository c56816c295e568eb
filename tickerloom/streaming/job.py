"""Base class and shared utilities for streaming jobs."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any, ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery

from tickerloom.operators.top_rows import top_n_per_key
from tickerloom.plans.tidy import merge_small_batches
from tickerloom.session import checkpoint_with_counts
from tickerloom.sources.files import Files
from tickerloom.sources.table import Table, new_batch_name
from tickerloom.streaming.state import state_settings


@dataclass(frozen=True)
class ResultTable:
    """A merge-on-read table. Each batch appends only its changes, with `batch_id` if the schema includes it.

    `combine` reduces any subset of the table's rows to the current rows. Small batches are compacted as the job runs.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame] = lambda df: df

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently, skipping it if empty. The batch is always evaluated, as that updates the state."""
        checkpointed_df, (row_count,) = checkpoint_with_counts(changes, lit(True))
        if row_count:
            self.write(checkpointed_df, batch_id)

    def write(self, changes: DataFrame, batch_id: int) -> None:
        self.table.append(changes.withColumn("batch_id", lit(batch_id)), str(batch_id))
        merge_small_batches(self.table, self.combine)

    def read(self) -> DataFrame:
        return self.combine(self.table.read())

    def consolidate(self) -> None:
        """Overwrite the table with only its current rows, for tools that read it as plain Parquet."""
        self.table.replace(self.read(), new_batch_name("consolidated"))


def latest_per_key(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a `combine` function that keeps the row with the highest `batch_id` for each key."""
    return lambda df: top_n_per_key(df, keys, [desc("batch_id")])


class RunningQueries(NamedTuple):
    """The streaming queries of a job."""

    queries: list[StreamingQuery]

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


class StreamJob(ABC):
    """Base class for jobs that store their tables, state and checkpoints in `folder` and resume from it on restart.

    After a restart, Spark retries the uncommitted batch with the same batch ID. Writes are named by batch ID, so
    those that already succeeded are skipped.
    """

    feeds: ClassVar[tuple[str, ...]]
    """The input feeds, in the order that `start` expects their streams."""

    result: ResultTable | None = None
    """The output table, or None if the job writes to a store."""

    state_partitions: int | None = None
    """The number of state partitions, fixed on first start. Defaults to the session's shuffle partitions."""

    fixed_settings: dict[str, Any] | None = None
    """Settings the saved state depends on. Resuming with different values is rejected to keep the state consistent."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, *streams: DataFrame, **trigger: Any) -> RunningQueries:
        """Start or resume the job. Without a `trigger`, process all available data and stop."""
        return RunningQueries(
            [self._start_query("main", self.prepare(*streams), self.apply, trigger)]
        )

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the stream of changes to write."""

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream."""
        self.result.add(changes, batch_id)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def _keep_settings(self) -> None:
        files = Files(self.spark, self.folder)
        path = f"{self.folder}/_progress/settings.json"
        if not files.exists(path):
            files.write_new_text(path, json.dumps(self.fixed_settings))
        elif (saved := json.loads(files.read_text(path))) != self.fixed_settings:
            raise ValueError(
                f"{self.folder} was started with {saved}; take a new folder for {self.fixed_settings}."
            )

    def _start_query(
        self,
        name: str,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        trigger: Mapping[str, Any],
        output_mode: str = "update",
    ) -> StreamingQuery:
        if self.fixed_settings:
            self._keep_settings()
        writer = stream.writeStream.outputMode(output_mode).option(
            "checkpointLocation", f"{self.folder}/_progress/{name}"
        )
        with state_settings(self.spark, self.folder, self.state_partitions):
            return (
                writer.foreachBatch(write_batch)
                .trigger(**(trigger or {"availableNow": True}))
                .start()
            )
