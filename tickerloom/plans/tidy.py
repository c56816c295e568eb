"""Small-file compaction for tables that receive many small batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerloom.sources.table import BATCH_COLUMN, Superseded, Table, new_batch_name

MAX_BATCHES = 32


def merge_small_batches(
    table: Table,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    prefix: str = "",
) -> None:
    """Compact the batches matching `prefix` into one once they exceed `MAX_BATCHES`, optionally applying `transform`.

    A batch larger than all smaller ones combined is skipped. A row is therefore rewritten only when its batch at
    least doubles in size, so write amplification is logarithmic in the table size.
    """
    table.finish_rewrite()
    batches = [batch for batch in table.batches() if batch.startswith(prefix)]
    if len(batches) <= MAX_BATCHES:
        return
    sizes = {batch: table.files.size(table.folder(batch)) for batch in batches}
    while len(sizes) > 2 and 2 * sizes[largest := max(sizes, key=sizes.get)] > sum(
        sizes.values()
    ):
        del sizes[largest]
    rows = table.scan().filter(col(BATCH_COLUMN).isin(*sizes))
    rows = transform(rows) if transform else rows
    repartitioned = (
        rows.repartitionByRange(table.lookup_key, rows[0])
        if table.lookup_key
        else rows.hint("rebalance")
    )
    table.replace(
        repartitioned, new_batch_name(f"{prefix}merged"), Superseded(list(sizes))
    )
