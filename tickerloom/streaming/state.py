"""Stateful operators that emit only the rows each batch changes. All run in update mode and need no watermark.

Each uses map-side partial aggregation, so a hot key sends little data through the shuffle.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    col,
    current_timestamp,
    isnotnull,
    struct,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.streaming.state import GroupState

from tickerloom.session import set_default_config
from tickerloom.sources.files import Files

# Keep state in RocksDB on executor disks and checkpoint only each batch's changelog. Row count tracking is disabled
# because it requires a read before every write.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Takes an integer key ID per row and the rows as a record array, and returns an equivalent, compacted set in the same
# form. Must be commutative and associative: row order and earlier partial reductions must not affect the result.
StateReducer = Callable[[np.ndarray, np.recarray], tuple[np.ndarray, np.recarray]]

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# On a local file system, Spark's default manager spawns several shell commands per checkpoint rename. This one does not.
_CHECKPOINT_MANAGER_CONF_KEY = "spark.sql.streaming.checkpointFileManagerClass"
_FILE_SYSTEM_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

# A Python worker buffers two pandas DataFrames per updated key until it has this many output rows to flush.
_ARROW_BATCH_SIZE_CONF_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
_ARROW_BATCH_SIZE = 1_000

_ROWS_PER_MERGE = 100_000
_QUERY_START_LOCK = threading.Lock()


@contextmanager
def state_settings(
    spark: SparkSession, folder: str, partitions: int | None
) -> Iterator[None]:
    """Configure the session for starting a query. Spark reads a new query's state partition count from the session."""
    for name, value in STATE_SETTINGS.items():
        set_default_config(spark, name, value)
    is_local_fs = Files(spark, folder).absolute(folder).startswith("file:")
    with _QUERY_START_LOCK:
        prev_partitions = spark.conf.get(PARTITIONS_SETTING)
        prev_batch_size = spark.conf.get(_ARROW_BATCH_SIZE_CONF_KEY)
        spark.conf.set(PARTITIONS_SETTING, partitions or prev_partitions)
        spark.conf.set(
            _ARROW_BATCH_SIZE_CONF_KEY,
            (
                prev_batch_size
                if 0 < int(prev_batch_size) < _ARROW_BATCH_SIZE
                else _ARROW_BATCH_SIZE
            ),
        )
        if (
            should_set_manager := is_local_fs
            and spark.conf.get(_CHECKPOINT_MANAGER_CONF_KEY, None) is None
        ):
            spark.conf.set(
                _CHECKPOINT_MANAGER_CONF_KEY, _FILE_SYSTEM_CHECKPOINT_MANAGER
            )
        try:
            yield
        finally:
            spark.conf.set(PARTITIONS_SETTING, prev_partitions)
            spark.conf.set(_ARROW_BATCH_SIZE_CONF_KEY, prev_batch_size)
            if should_set_manager:
                spark.conf.unset(_CHECKPOINT_MANAGER_CONF_KEY)


def _batch_timestamp() -> Column:
    """Return the batch's unique timestamp in microseconds. Spark logs it, so it is stable across retries."""
    return unix_micros(current_timestamp())


def track_max_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Emit each key's maximum `order_cols` tuple whenever a batch increases it. Nulls sort lowest."""
    max_value = F.max(struct(*order_cols, "_earliness")).alias("_greatest")
    per_key = (
        df.withColumn("_earliness", -_batch_timestamp()).groupBy(*keys).agg(max_value)
    )
    changed = per_key.where(col("_greatest._earliness") == -_batch_timestamp())
    return changed.select(*keys, *(f"_greatest.{name}" for name in order_cols))


def track_max_per_slot(
    df: DataFrame,
    keys: Sequence[str],
    slot_col: str,
    num_slots: int,
    order_cols: Sequence[str],
) -> DataFrame:
    """Like `track_max_per_key`, but per key and zero-based `slot_col`, with all of a key's slots in one state row.

    Emits each changed key with a `maxima` array: a struct for each slot whose maximum increased, null for the others.
    """
    timestamped = df.select(
        *keys,
        slot_col,
        struct(*order_cols, (-_batch_timestamp()).alias("_earliness")).alias("_value"),
    )
    slot_maxima = array(
        *(
            F.max(when(col(slot_col) == index, col("_value")))
            for index in range(num_slots)
        )
    )
    updated = transform(
        "_greatest",
        lambda value: when(
            value["_earliness"] == -_batch_timestamp(), value.dropFields("_earliness")
        ),
    )
    per_key = timestamped.groupBy(*keys).agg(slot_maxima.alias("_greatest"))
    return per_key.where(
        array_contains("_greatest._earliness", -_batch_timestamp())
    ).select(*keys, updated.alias("maxima"))


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str] = ()
) -> DataFrame:
    """Emit each key once, in the first batch that contains it, with that batch's minimum `order_cols` tuple."""
    first_row = F.min(struct("_arrival", *order_cols)).alias("_first")
    last_arrival = F.max("_arrival").alias("_last")
    per_key = (
        df.withColumn("_arrival", _batch_timestamp())
        .groupBy(*keys)
        .agg(first_row, last_arrival)
    )
    return per_key.where("_first._arrival = _last").select(
        *keys, *(f"_first.{name}" for name in order_cols)
    )


def compact_state_per_key(
    df: DataFrame, key_col: str, reducer: StateReducer
) -> DataFrame:
    """Keep each key's reduced rows in state. Requires a string `key_col`, numeric value columns and no nulls.

    Emits the key and its `before` and `after` rows, as arrays of structs, whenever a batch changes them.
    """
    dtypes = dict(df.drop(key_col).dtypes)
    value_cols = list(dtypes)

    def merge_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        keys = table[key_col].combine_chunks().dictionary_encode()
        values = np.rec.fromarrays(
            [table[name].to_numpy() for name in value_cols], names=value_cols
        )
        key_ids, reduced = reducer(keys.indices.to_numpy(), values)
        return pa.record_batch(
            [
                keys.dictionary.take(key_ids),
                *(reduced[name].copy() for name in value_cols),
            ],
            [key_col, *value_cols],
        )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= _ROWS_PER_MERGE:
                buffer = [merge_batches(buffer)]
                # Keep small results buffered for the next merge, so a hot key is not shuffled repeatedly.
                if 2 * len(buffer[0]) > _ROWS_PER_MERGE:
                    yield buffer.pop()
        if buffer:
            yield merge_batches(buffer)

    def update_state(
        group_key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        before = after = (
            [list(values) for values in state.get]
            if state.exists
            else [[] for _ in value_cols]
        )
        for pdf in pdfs:
            values = np.rec.fromarrays(
                [acc + pdf[name].tolist() for name, acc in zip(value_cols, after)],
                names=value_cols,
            )
            _, reduced = reducer(np.zeros(len(values), np.int32), values)
            after = [reduced[name].tolist() for name in value_cols]
        if after != before:
            state.update(tuple(after))
            yield pd.DataFrame(
                [[*group_key, *before, *after]], columns=null_row.columns, dtype=object
            )
        else:
            # Spark flushes buffered state only together with output rows, so every key must emit a row.
            yield null_row

    def to_array_ddl(columns: Sequence[str]) -> str:
        return ", ".join(
            f"{column} array<{dtype}>"
            for column, dtype in zip(columns, dtypes.values(), strict=True)
        )

    snapshot_cols = {
        snapshot: [f"{snapshot}_{name}" for name in value_cols]
        for snapshot in ("before", "after")
    }
    null_row = pd.DataFrame(
        [dict.fromkeys([key_col, *snapshot_cols["before"], *snapshot_cols["after"]])]
    )
    df, snapshot_type = (
        df.select(key_col, *value_cols),
        f"array<{df.select(value_cols).schema.simpleString()}>",
    )
    output_schema = f"{key_col} string, {to_array_ddl(snapshot_cols['before'])}, {to_array_ddl(snapshot_cols['after'])}"
    per_key = df.mapInArrow(reduce_partition, df.schema.simpleString()).groupBy(key_col)
    updates = per_key.applyInPandasWithState(
        update_state, output_schema, to_array_ddl(value_cols), "update", "NoTimeout"
    )
    changes = updates.where(isnotnull(key_col))
    return changes.select(
        key_col,
        *(
            arrays_zip(*columns).cast(snapshot_type).alias(snapshot)
            for snapshot, columns in snapshot_cols.items()
        ),
    )
