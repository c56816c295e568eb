"""Jobs that change which stocks a store contains: archiving, merging mistyped tickers and merging two stores.

Writes are not atomic across tables. Each job therefore orders its writes so that an interruption loses no data and
a rerun completes the work.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from tickerloom.functions.text import normalize_ticker
from tickerloom.operators.numbering import ROW_NO, NumberedRows, number_rows
from tickerloom.operators.top_rows import top_n_per_key
from tickerloom.plans.maintenance import FACT_IDENTITY, to_quarantine_rows
from tickerloom.session import materialize, run_concurrently, scratch_scope
from tickerloom.sources import Store
from tickerloom.sources.schemas import STORE_KEYS
from tickerloom.sources.table import Superseded, new_batch_name

# Every table that references a stock, mapped to the natural key used to deduplicate its rows.
STOCK_FACTS = {**FACT_IDENTITY, "sentiments": ["stock_id", "news_id"]}


def _rewrite(store: Store, name: str, rows: DataFrame, label: str) -> None:
    """Overwrite a table. The keys of deleted rows are never reused."""
    store.rewrite(name, rows, new_batch_name(label))


@scratch_scope()
def archive_unwatched_stocks(
    store: Store, archive: Store, watchlist: DataFrame
) -> None:
    """Move the stocks whose exact ticker isn't on the watchlist to `archive`, with all their facts and articles.

    Ids and values are preserved. An article still referenced by a remaining sentiment is archived but not deleted.
    """
    store.finish_rewrites()
    archive.create_tables()
    unwatched = materialize(
        store.read("stocks").join(
            watchlist, col("ticker") == col("symbol"), "left_anti"
        )
    )
    if unwatched.isEmpty():
        return
    to_archive, to_retain = (
        {
            name: store.read(name).join(unwatched, "stock_id", how)
            for name in ("stocks", *STOCK_FACTS)
        }
        for how in ("left_semi", "left_anti")
    )
    archived_ids, retained_ids = (
        dfs["sentiments"].select("news_id").distinct()
        for dfs in (to_archive, to_retain)
    )
    to_archive["news"] = store.read("news").join(archived_ids, "news_id", "left_semi")
    to_retain["news"] = store.read("news").join(
        archived_ids.subtract(retained_ids), "news_id", "left_anti"
    )

    def copy_to_archive(name: str) -> None:
        missing = to_archive[name].join(
            archive.read(name), STORE_KEYS[name], "left_anti"
        )
        archive.rewrite(
            name,
            missing,
            new_batch_name("archive"),
            Superseded([]),
            store.last_id(name),
        )

    run_concurrently(
        store.spark, *(partial(copy_to_archive, name) for name in to_archive)
    )
    # Order matters for reruns: sentiments determine which articles to delete, and stocks determine which sentiments.
    for names in (["news"], STOCK_FACTS, ["stocks"]):
        run_concurrently(
            store.spark,
            *(
                partial(_rewrite, store, name, to_retain[name], "archive")
                for name in names
            ),
        )


def resolve_canonical_tickers(stocks: DataFrame) -> DataFrame:
    """Add the id (`survivor_id`) and ticker (`survivor`) of the canonical record to each stock.

    Tickers that differ only in case or surrounding spaces form a group. Its canonical record is the stock whose
    ticker is already normalized, or else the oldest.
    """
    normalized = stocks.withColumn("plain", normalize_ticker(col("ticker")))
    best = F.min(
        struct((col("ticker") != col("plain")).alias("misspelt"), "stock_id", "ticker")
    )
    canonical = normalized.groupBy("plain").agg(
        best["stock_id"].alias("survivor_id"), best["ticker"].alias("survivor")
    )
    return normalized.join(canonical, "plain").drop("plain")


def _reassign_facts(store: Store, name: str, leaving: DataFrame) -> None:
    rows, key = store.read(name), STORE_KEYS[name]
    to_remap = materialize(rows.join(leaving, "stock_id"))
    if to_remap.isEmpty():
        return
    canonical_ids = leaving.select(col("survivor_id").alias("stock_id"))
    existing = rows.join(canonical_ids, "stock_id", "left_semi").withColumn(
        "is_stray", lit(False)
    )
    remapped = to_remap.withColumns(
        {"stock_id": col("survivor_id"), "is_stray": lit(True)}
    ).drop("survivor_id")
    moved = materialize(
        top_n_per_key(
            existing.unionByName(remapped), STOCK_FACTS[name], ["is_stray", key]
        ).filter("is_stray")
    )
    # The batch is named after the table version, so a restart doesn't quarantine the same rows twice.
    duplicates = to_quarantine_rows(
        to_remap.join(moved, key, "left_anti").select(rows.columns),
        lit("repeats_merged_stock"),
    )
    store.set_aside(duplicates, name, f"fold-of-{store.table(name).version()}")
    _rewrite(
        store,
        name,
        rows.join(leaving, "stock_id", "left_anti").unionByName(moved.drop("is_stray")),
        "fold",
    )


@scratch_scope()
def merge_mistyped_tickers(store: Store) -> None:
    """Merge each mistyped stock into its canonical one. Facts keep their ids; resulting duplicates are quarantined."""
    store.finish_rewrites()
    stocks = store.read("stocks")
    id_map = materialize(
        resolve_canonical_tickers(stocks)
        .filter("stock_id != survivor_id")
        .select("stock_id", "survivor_id")
    )
    if not id_map.isEmpty():
        run_concurrently(
            store.spark,
            *(partial(_reassign_facts, store, name, id_map) for name in STOCK_FACTS),
        )
        _rewrite(store, "stocks", stocks.join(id_map, "stock_id", "left_anti"), "fold")


def _merge_dimension(
    source: Store, target: Store, name: str, match_on: str, merge_id: str
) -> DataFrame:
    """Append unmatched source rows to the target and return a mapping from each source key to its `new_<key>`."""
    key, table = STORE_KEYS[name], target.table(name)
    # On a restart, use the first key this merge inserted to recover the target's pre-merge rows and the key offset.
    first_new_key = (
        table.read_batch(merge_id).agg(F.min(key)).first()[0]
        if table.has(merge_id)
        else None
    )
    pre_merge = (
        table.read()
        if first_new_key is None
        else table.read().filter(col(key) < first_new_key)
    )
    existing_keys = materialize(
        pre_merge.groupBy(match_on).agg(F.min(key).alias("match"))
    )
    rows, total = number_rows(
        source.read(name).join(existing_keys, match_on, "left"), [key]
    )
    unmatched = rows.filter(isnull("match"))
    key_offset = target.key_base(name, merge_id)
    if first_new_key is not None:
        key_offset = first_new_key - unmatched.agg(F.min(ROW_NO)).first()[0]
    target.append_rows(name, NumberedRows(unmatched, total), merge_id)
    return materialize(
        rows.select(
            key, coalesce("match", col(ROW_NO) + key_offset).alias(f"new_{key}")
        )
    )


def _merge_facts(
    source: Store,
    target: Store,
    name: str,
    new_keys: dict[str, DataFrame],
    merge_id: str,
) -> None:
    rows = joined = source.read(name)
    foreign_keys = [fk for fk in new_keys if fk in rows.columns]
    for fk in foreign_keys:
        joined = joined.join(new_keys[fk], fk, "left")
    reason = coalesce(
        *(
            when(isnull(f"new_{fk}"), f"unknown_{fk.removesuffix('_id')}")
            for fk in foreign_keys
        )
    )
    target.set_aside(
        to_quarantine_rows(joined.filter(reason.isNotNull()), reason, rows.columns),
        name,
        merge_id,
    )

    remapped = joined.filter(reason.isNull()).withColumns(
        {fk: col(f"new_{fk}") for fk in foreign_keys}
    )
    natural_key = struct(*STOCK_FACTS[name])
    existing = materialize(
        target.read(name).select(natural_key.alias("fact")).distinct()
    )
    new_rows = remapped.join(existing, natural_key == existing["fact"], "left_anti")
    target.append_rows(name, number_rows(new_rows, [STORE_KEYS[name]]), merge_id)


@scratch_scope()
def merge_stores(source: Store, target: Store, merge_id: str | None = None) -> str:
    """Append the `source` rows missing from `target`, assigning new keys in the same order. Returns the merge id.

    Stocks match by exact ticker and articles by exact url. Facts already in the target are skipped, but duplicates
    within the source are preserved. Orphaned source facts go to the target's quarantine. To resume an interrupted
    merge, rerun it with the same `merge_id`.
    """
    merge_id = merge_id or new_batch_name("merge")
    target.create_tables()
    stock_ids, news_ids = run_concurrently(
        target.spark,
        partial(_merge_dimension, source, target, "stocks", "ticker", merge_id),
        partial(_merge_dimension, source, target, "news", "url", merge_id),
    )
    new_keys = {"stock_id": stock_ids, "news_id": news_ids}
    merges = (
        partial(_merge_facts, source, target, name, new_keys, merge_id)
        for name in STOCK_FACTS
    )
    run_concurrently(target.spark, *merges)
    return merge_id
