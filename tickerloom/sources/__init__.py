"""The storage layer: declared schemas, saved feeds and the six-table Parquet store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.session import scratch_path
from tickerloom.sources.feed_files import Feeds
from tickerloom.sources.schemas import STORE_SCHEMAS
from tickerloom.sources.store import Store

__all__ = ["Feeds", "Store", "read_table", "read_tables", "working_copy"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a store table or a saved feed from `data_dir` with its declared schema."""
    return (Store if name in STORE_SCHEMAS else Feeds)(spark, data_dir).read(name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def working_copy(spark: SparkSession, data_dir: str, *tables: str) -> Store:
    """Copy the named tables (all six by default) to a new store in the shared scratch directory."""
    return Store(spark, data_dir).copy_to(
        scratch_path(spark, "store"), tables or STORE_SCHEMAS
    )
