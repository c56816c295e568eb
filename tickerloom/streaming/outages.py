"""Streaming outage detection for all three JSON feeds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    concat,
    concat_ws,
    get,
    inline,
    isnotnull,
    lit,
    split,
    transform,
)

from tickerloom.feeds.responses import RESPONSE_TABLES, union_feeds, open_responses
from tickerloom.functions.dates import from_micros, to_micros
from tickerloom.sources.table import Table
from tickerloom.streaming.job import ResultTable, StreamJob, latest_per_key
from tickerloom.streaming.state import compact_state_per_key

MAX_GAP_HOURS = 36

_OUTAGES_SCHEMA = "feed STRING, symbol STRING, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, failures BIGINT, batch_id BIGINT"


def _merge_outages(
    sources: np.ndarray, spans: np.recarray
) -> tuple[np.ndarray, np.recarray]:
    """Merge each source's intervals that overlap or are at most `MAX_GAP_HOURS` apart.

    Starts and ends are sorted independently: if a start is after the preceding end, all earlier intervals have ended.
    """
    start_order = np.lexsort((spans.first_at, sources))
    ends = spans.last_at[np.lexsort((spans.last_at, sources))]
    sources = sources[start_order]
    spans = spans[start_order]
    is_boundary = (np.diff(sources) != 0) | (
        spans.first_at[1:] - ends[:-1] > MAX_GAP_HOURS * 3_600_000_000
    )
    first_idx = np.flatnonzero(np.append(True, is_boundary))
    last_idx = np.flatnonzero(np.append(is_boundary, True))
    columns = [
        spans.first_at[first_idx],
        ends[last_idx],
        np.add.reduceat(spans.failures, first_idx),
    ]
    return sources[first_idx], np.rec.fromarrays(columns, spans.dtype)


class FeedOutages(StreamJob):
    """Sessionizes failed responses into outages per feed and symbol. A late-arriving failure can merge two outages.

    Outages are more than a day apart, so the state per feed and symbol is bounded by elapsed time, not failure count.
    If an outage's start changes or it merges into an earlier one, it is retracted by a tombstone with zero failures.
    """

    feeds = tuple(RESPONSE_TABLES.values())

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        table = Table(spark, f"{folder}/outages", _OUTAGES_SCHEMA)
        self.result = ResultTable(table, latest_per_key("feed", "symbol", "first_at"))

    def prepare(self, *responses: DataFrame) -> DataFrame:
        parsed = union_feeds(
            dict(zip(RESPONSE_TABLES, responses, strict=True)), open_responses
        )
        time_cols = ("first_at", "last_at")
        failures = parsed.filter(isnotnull("failure") & isnotnull("fetched_at")).select(
            concat_ws(":", "feed", "symbol").alias("source"),
            *(to_micros(col("fetched_at")).alias(name) for name in time_cols),
            lit(1).cast("bigint").alias("failures"),
        )
        superseded = array_except("before", "after")
        deleted = F.filter(
            superseded,
            lambda outage: ~array_contains("after.first_at", outage["first_at"]),
        )
        tombstones = transform(
            deleted, lambda outage: outage.withField("failures", lit(0).cast("bigint"))
        )
        changes = concat(array_except("after", "before"), tombstones)
        source_parts = split("source", ":", 2)
        return (
            compact_state_per_key(failures, "source", _merge_outages)
            .select(
                source_parts[0].alias("feed"),
                get(source_parts, 1).alias("symbol"),
                inline(changes),
            )
            .withColumns({name: from_micros(col(name)) for name in time_cols})
        )

    def read(self) -> DataFrame:
        return self.result.read().filter("failures > 0").drop("batch_id")
