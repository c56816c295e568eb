"""Spark session setup, the shared scratch directory, and checkpointing and materialization of intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count_if

DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One symbol can dominate a feed, so split skewed join partitions even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # If a provider sends duplicate JSON keys, keep the last value.
    DUPLICATE_KEYS_SETTING: "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

MAX_BROADCAST_ROWS = 250_000

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If `master` is omitted, the spark-submit value applies."""
    builder = SparkSession.builder.appName("tickerloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_default_config(spark: SparkSession, key: str, value: str) -> None:
    """Set a session config that a source needs, unless the user has already set it."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tickerloom-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared scratch directory, so that the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_counts(
    rows: DataFrame, *conditions: Column
) -> tuple[DataFrame, list[int]]:
    """Return a checkpoint of `rows` and the number of rows matching each condition, observed during the write."""
    metrics = {
        f"count_{i}": count_if(condition) for i, condition in enumerate(conditions)
    }
    df = checkpoint(
        rows.observe(
            observation := Observation(),
            *(expr.alias(name) for name, expr in metrics.items()),
        )
    )
    return df, [observation.get[name] for name in metrics]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in this scope, including via `run_concurrently`, on exit or on error.

    DataFrames that read them are invalid afterwards, so use this for jobs that end by writing their result. When
    scopes are nested, the innermost one owns a table. Can also be used as a decorator.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_SCOPE.reset, _SCOPE.set(cleanup_stack))
        yield


class ScratchTable:
    """A temporary Parquet copy of `rows` in its own scratch subdirectory, kept until its `scratch_scope` exits."""

    def __init__(self, rows: DataFrame):
        spark = self._spark = rows.sparkSession
        self._path = scratch_path(spark, "rows")
        if cleanup_stack := _SCOPE.get():
            cleanup_stack.callback(self.remove)
        rows.write.parquet(self._path)
        self.rows = spark.read.schema(rows.schema).parquet(self._path)

    def remove(self) -> None:
        """Delete this table's directory. Call only once nothing reads its rows any more."""
        spark = self._spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet. Unlike `checkpoint`, this allows column pruning and gives accurate size stats.

    Use this for a lookup table that is joined to raw rows. Spark broadcasts it if its files are below the
    session's broadcast threshold, and can otherwise split the skewed partitions of the shuffle join.
    """
    return ScratchTable(rows).rows


def fits_broadcast(row_count: int) -> bool:
    """Return whether a narrow lookup table with this many rows is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(lookup_df: DataFrame, row_count: int) -> DataFrame:
    return broadcast(lookup_df) if fits_broadcast(row_count) else lookup_df


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in order.

    Every job runs to completion even if another fails; the first failure is raised afterwards.
    """
    shared_folder(spark)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
