"""The final write step of each load. Batches are named by load id, so retries are idempotent."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerloom.operators.numbering import ROW_NO, NumberedRows
from tickerloom.plans.tidy import merge_small_batches
from tickerloom.session import run_concurrently, scratch_scope
from tickerloom.sources import Store
from tickerloom.sources.schemas import STORE_KEYS
from tickerloom.sources.table import folder_name, new_batch_name

# Maps each feed to the fact table that links its rows to a stock.
FEED_TABLES = {
    "prices": "stock_prices",
    "dividends": "dividends",
    "insider": "insider_transactions",
    "news": "sentiments",
}

# Returns a load's accepted rows (numbered) and its rejected rows. Not called if both have already been written.
# Any scratch tables it creates are released after the writes complete.
RowSelector = Callable[[], tuple[NumberedRows, DataFrame]]

_ARTICLE_TABLES = ("news", "sentiments")


@scratch_scope()
def append_facts(store: Store, feed: str, choose: RowSelector, load_id: str) -> None:
    """Append the selected prices, dividends or filings, and quarantine the rejected rows."""
    table = FEED_TABLES[feed]
    if store.table(table).has(load_id) and store.has_set_aside(feed, load_id):
        return
    rows, rejects = choose()
    run_concurrently(
        store.spark,
        lambda: store.append_rows(table, rows, load_id),
        lambda: store.set_aside(rejects, feed, load_id),
    )


@scratch_scope()
def append_articles(store: Store, choose: RowSelector, load_id: str) -> None:
    """Append each selected article to `news` with one linked row in `sentiments`, and quarantine the rejected rows.

    The two tables cannot be published atomically, and once `news` is published a retry treats the articles as
    already loaded. Sentiments are therefore staged under the load id, so the next load, whether a retry or a new
    one, can recover them after a failure.
    """
    news, sentiments = map(store.table, _ARTICLE_TABLES)
    publish_pending_sentiments(store)
    if news.has(load_id):
        return
    articles, rejects = choose()
    key_columns = {
        STORE_KEYS[name]: col(ROW_NO) + store.key_base(name, load_id)
        for name in _ARTICLE_TABLES
    }
    keyed_articles = articles.rows.withColumns(key_columns)
    staged_news, staged_sentiments, _ = run_concurrently(
        store.spark,
        partial(news.stage, keyed_articles),
        partial(sentiments.stage, keyed_articles),
        partial(store.set_aside, rejects, "news", load_id),
    )
    for name in _ARTICLE_TABLES:
        store.draw_keys(name, load_id, articles.total)
    sentiments.files.move(
        staged_sentiments, f"{sentiments.work}/waiting/for-{folder_name(load_id)}"
    )
    news.publish(staged_news, load_id)
    publish_pending_sentiments(store)
    merge_small_batches(news)


def publish_pending_sentiments(store: Store) -> None:
    """Publish pending sentiments whose articles are in `news`. Revert the rest, left by failed loads, to drafts."""
    news, sentiments = map(store.table, _ARTICLE_TABLES)
    for name in sentiments.files.children(pending_dir := f"{sentiments.work}/waiting"):
        if news.has(batch := name.removeprefix("for-")):
            sentiments.publish(f"{pending_dir}/{name}", batch)
        else:
            sentiments.files.move(
                f"{pending_dir}/{name}", f"{sentiments.work}/{new_batch_name('draft')}"
            )
