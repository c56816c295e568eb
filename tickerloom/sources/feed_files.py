"""Readers for the watchlist and for provider responses that a collector has saved to files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickerloom.session import DUPLICATE_KEYS_SETTING, set_default_config
from tickerloom.sources.files import Files
from tickerloom.sources.schemas import FEED_SCHEMAS, ZONES, ZONES_SCHEMA
from tickerloom.sources.zones import to_exchange_time

# CSV files have a header and encode null as `\N`. Symbols must match exactly, so whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Fail fast on JSON or CSV that doesn't match the schema, instead of silently producing nulls.
_READ_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {**CSV_DIALECT, "mode": "FAILFAST", "enforceSchema": "false"},
}


def scan_feed(
    spark: SparkSession, name: str, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a feed from Parquet, or from JSON or CSV files with one record per line and ISO timestamps."""
    set_default_config(spark, DUPLICATE_KEYS_SETTING, "true")
    schema = ZONES_SCHEMA if name == ZONES else FEED_SCHEMAS[name]
    return spark.read.load(path, file_format, schema, **_READ_OPTIONS[file_format])


def scan_price_bars(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    return scan_feed(spark, "price_bars", path, file_format)


@dataclass(frozen=True)
class Feeds:
    """A directory that holds the watchlist and each saved feed as `<name>.parquet`, `<name>.json` or `<name>.csv`.

    With `utc_bars`, price bar timestamps are converted from UTC to local time using the directory's `exchange_zones`.
    """

    spark: SparkSession
    folder: str
    utc_bars: bool = False

    def read(self, name: str) -> DataFrame:
        return self._in_local_time(name, self._saved(name))

    def stream(self, name: str, max_batch_bytes: int | None = None) -> DataFrame:
        """Stream files from the subdirectory `name`. Time zones are read once and fixed until the stream restarts."""
        return self._in_local_time(
            name,
            stream_feed(self.spark, name, f"{self.folder}/{name}", max_batch_bytes),
        )

    def _in_local_time(self, name: str, df: DataFrame) -> DataFrame:
        return (
            to_exchange_time(df, self._saved(ZONES))
            if self.utc_bars and name == "price_bars"
            else df
        )

    def _saved(self, name: str) -> DataFrame:
        files = Files(self.spark, self.folder)
        for file_format in _READ_OPTIONS:
            path = f"{self.folder}/{name}.{file_format}"
            if files.exists(path):
                return scan_feed(self.spark, name, path, file_format)
        raise FileNotFoundError(f"The folder {self.folder} has no {name}.")


def stream_feed(
    spark: SparkSession, name: str, landing_dir: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream a feed's Parquet files from `landing_dir` in arrival order."""
    set_default_config(spark, DUPLICATE_KEYS_SETTING, "true")
    reader = spark.readStream.schema(FEED_SCHEMAS[name]).option(
        "recursiveFileLookup", "true"
    )
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(landing_dir)
