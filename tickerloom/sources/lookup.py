"""Point lookups of string keys in a large Parquet table without a full scan.

The table's files are sorted by the key and written in small pages, each with min/max statistics. When the keys are
pushed down as a filter, the reader opens about one page per key per file, regardless of file size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, length, substring

from tickerloom.session import set_default_config

PAGE_ROWS = 1_000
MAX_PROBES = 10_000
# Fall back to a full scan if the table is below the minimum size, either in total or per requested key.
MIN_TABLE_BYTES = 4 << 20
BYTES_PER_PROBE = 32 << 10

# Parquet skips pages only for equality predicates, and Spark expands an IN list into those only up to this threshold.
_IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
_PROBE_PREFIX_LENGTH = 256


def lookup_options(key: str) -> dict[str, str]:
    """Return the Parquet write options for files sorted by `key`.

    Dictionary encoding is disabled for `key`, because reading any page would require reading the whole dictionary.
    """
    return {
        "parquet.page.row.count.limit": str(PAGE_ROWS),
        "parquet.columnindex.truncate.length": str(_PROBE_PREFIX_LENGTH),
        f"parquet.enable.dictionary#{key}": "false",
    }


def prefilter_by_keys(
    table_df: DataFrame, table_bytes: int, keys_df: DataFrame, key: str
) -> DataFrame:
    """Filter `table_df` to a superset of the rows whose string `key` is in `keys_df`, or return it as is if cheaper.

    At most `MAX_PROBES` key prefixes are pushed down via the driver. If there are enough of them to touch most pages
    anyway, a full scan and a join are more efficient.
    """
    if table_bytes < MIN_TABLE_BYTES:
        return table_df
    limit = min(MAX_PROBES, table_bytes // BYTES_PER_PROBE)
    prefix = substring(key, 1, _PROBE_PREFIX_LENGTH)
    prefixes_df = keys_df.filter(isnotnull(key)).select(
        F.hex(prefix), length(prefix) < _PROBE_PREFIX_LENGTH
    )
    probes = prefixes_df.distinct().take(limit + 1)
    if len(probes) > limit:
        return table_df
    set_default_config(table_df.sparkSession, _IN_FILTER_THRESHOLD_SETTING, "100")
    chunk_size = max(
        int(table_df.sparkSession.conf.get(_IN_FILTER_THRESHOLD_SETTING)), 1
    )
    literals = sorted(
        f"string(X'{hex_key}')" for hex_key, is_full_key in probes if is_full_key
    )
    predicates = [
        f"{key} IN ({', '.join(literals[i : i + chunk_size])})"
        for i in range(0, len(literals), chunk_size)
    ]
    predicates += [
        f"startswith({key}, string(X'{hex_key}'))"
        for hex_key, is_full_key in probes
        if not is_full_key
    ]
    return table_df.filter(" OR ".join(predicates) or "false")
