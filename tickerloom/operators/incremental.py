"""Compare an incremental batch with a history table that may be far larger.

The batch is counted, so it should be checkpointed. If it is small, its keys are broadcast so the history is
scanned without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, broadcast, isnull

from tickerloom.session import checkpoint, fits_broadcast


def find_existing_keys(
    batch: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys present in both `batch` and `history`. Keys are deduplicated before any shuffle."""
    batch_keys = batch.select(*keys)
    history_keys = history.select(*keys)
    if fits_broadcast(batch.count()):
        return history_keys.join(
            broadcast(batch_keys), list(keys), "left_semi"
        ).distinct()
    return history_keys.distinct().join(batch_keys.distinct(), list(keys))


def filter_new_rows(
    batch: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch` whose key is not in `history`. Keys with a null never match and bypass the join."""
    batch = checkpoint(batch)
    has_null_key = array_contains(array(*map(isnull, keys)), True)
    new_rows = batch.filter(~has_null_key).join(
        find_existing_keys(batch, history, keys), list(keys), "left_anti"
    )
    return batch.filter(has_null_key).unionByName(new_rows)
