"""Deduplication of articles that were stored more than once because loads compare URLs as exact strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tickerloom.functions.text import normalize_url
from tickerloom.operators.top_rows import top_n_per_key
from tickerloom.plans.appends import publish_pending_sentiments
from tickerloom.plans.maintenance import to_quarantine_rows
from tickerloom.session import materialize, run_concurrently
from tickerloom.sources import Store


def merge_duplicate_articles(store: Store) -> DataFrame:
    """Keep one article per normalized URL, with one sentiment per stock, and quarantine the duplicates.

    The article with the lowest (url, news_id) survives. For each stock, the first sentiment by (url, news_id,
    sentiment_id) is relinked to it. Retained rows keep their primary keys. Sentiments are rewritten first to
    preserve referential integrity, and the job is safe to rerun after a failure.

    Returns each deduplicated `address` with its surviving `news_id` and its `articles` and `sentiments_before` counts.
    """
    store.finish_rewrites()
    publish_pending_sentiments(store)
    news = store.read("news")
    sentiments = store.read("sentiments")
    normalized = news.select(
        "news_id", "url", normalize_url(col("url")).alias("address")
    ).dropna(subset="address")
    survivor_id = F.min(struct("url", "news_id"))["news_id"].alias("survivor")
    url_counts = normalized.groupBy("address").agg(
        survivor_id, count("*").alias("articles")
    )
    duplicate_groups = materialize(url_counts.filter("articles > 1"))
    members = materialize(
        normalized.join(duplicate_groups, "address").select(
            "news_id", "url", "survivor"
        )
    )
    linked = materialize(sentiments.join(members, "news_id"))

    if not duplicate_groups.isEmpty():
        batch = f"article-fold-of-{store.table('news').version()}"
        deduplicated = materialize(
            top_n_per_key(
                linked, ["survivor", "stock_id"], ["url", "news_id", "sentiment_id"]
            )
        )
        dup_sentiments = linked.join(deduplicated, "sentiment_id", "left_anti")
        dup_articles = members.filter("news_id != survivor")
        reason = lit("duplicate_article")
        run_concurrently(
            store.spark,
            lambda: store.set_aside(
                to_quarantine_rows(dup_sentiments, reason, sentiments.columns),
                "sentiments",
                batch,
            ),
            lambda: store.set_aside(
                to_quarantine_rows(
                    news.join(dup_articles, "news_id", "left_semi"), reason
                ),
                "news",
                batch,
            ),
        )
        if not store.table("sentiments").has(batch):
            relinked = deduplicated.withColumn("news_id", col("survivor")).select(
                sentiments.columns
            )
            unchanged = sentiments.join(linked, "sentiment_id", "left_anti")
            store.rewrite("sentiments", unchanged.unionByName(relinked), batch)
        store.rewrite("news", news.join(dup_articles, "news_id", "left_anti"), batch)

    sentiment_counts = linked.groupBy("survivor").agg(
        count("*").alias("sentiments_before")
    )
    return (
        duplicate_groups.join(sentiment_counts, "survivor", "left")
        .fillna(0)
        .withColumnRenamed("survivor", "news_id")
    )
