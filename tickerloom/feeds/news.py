"""Parse and validate the paginated news feed, scoring each article's sentiment for the requested symbol."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_size,
    coalesce,
    col,
    explode,
    is_variant_null,
    isnull,
    lit,
    min_by,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tickerloom.feeds.responses import scan_records, with_outcome
from tickerloom.functions.json_fields import (
    as_number,
    as_text,
    default_if_absent,
    is_type_mismatch,
)
from tickerloom.operators.incremental import filter_new_rows
from tickerloom.operators.top_rows import top_n_per_key
from tickerloom.session import materialize

# Defaults stored when an article omits these fields.
NO_URL = "No URL"
NO_TITLE = "No Title"

ENTITY_FIELDS = "array<struct<symbol:variant, sentiment_score:variant>>"
_ARTICLE_FIELDS = (
    "struct<url:variant, title:variant, language:variant, entities:variant>"
)
_FETCH_KEYS = ["symbol", "fetched_at"]


def filter_entities(entities: Column, symbol: Column) -> Column:
    """Keep entities that match `symbol` or have no symbol."""
    return F.filter(
        entities,
        lambda entity: entity["symbol"].isNull() | (entity["symbol"] == symbol),
    )


def article_sentiment(scores: Column) -> Column:
    """Return the mean of an array of scores, or 0 for an unscored article."""
    return zeroifnull(
        try_divide(
            aggregate(scores, lit(0.0), lambda acc, x: acc + x), array_size(scores)
        )
    )


def _parse_entities(raw_entities: Column) -> Column:
    """Parse each entity's symbol and score and add validation flags. Two passes avoid casting each value twice."""

    def cast_fields(entity: Column) -> Column:
        symbol = as_text(entity["symbol"])
        score = as_number(entity["sentiment_score"])
        return struct(
            entity.alias("sent"), symbol.alias("symbol"), score.alias("score")
        )

    def validate_entity(entity: Column) -> Column:
        raw_fields = entity["sent"]
        symbol = entity["symbol"]
        score = entity["score"]
        has_type_mismatch = is_type_mismatch(
            raw_fields["symbol"], symbol
        ) | is_type_mismatch(raw_fields["sentiment_score"], score)
        return struct(
            symbol.alias("symbol"),
            score.alias("score"),
            (score.isNull() & raw_fields["sentiment_score"].isNotNull()).alias(
                "null_score"
            ),
            (raw_fields.isNull() | has_type_mismatch).alias("mistyped"),
        )

    return transform(
        transform(raw_entities.try_cast(ENTITY_FIELDS), cast_fields), validate_entity
    )


def _parse_articles(entries: DataFrame) -> DataFrame:
    """Add each record's raw fields as `sent`, their typed columns, and a `mistyped` flag for any type mismatch."""
    raw_fields = col("sent")
    typed_cols = {
        name: as_text(raw_fields[name]) for name in ("url", "title", "language")
    }
    typed_cols["entities"] = _parse_entities(raw_fields["entities"])
    has_type_mismatch = array_contains("entities.mistyped", True)
    for name in typed_cols:
        has_type_mismatch |= is_type_mismatch(raw_fields[name], col(name))
    raw_articles = entries.withColumn("sent", col("record").try_cast(_ARTICLE_FIELDS))
    return raw_articles.withColumns(typed_cols).withColumn(
        "mistyped", has_type_mismatch
    )


def apply_news_defaults(articles: DataFrame) -> DataFrame:
    """Fill in defaults for an absent url or title. Explicit nulls are preserved."""
    defaults = {"url": NO_URL, "title": NO_TITLE}
    filled_cols = {
        name: default_if_absent(col("sent")[name], col(name), default)
        for name, default in defaults.items()
    }
    return articles.withColumns(filled_cols)


def filter_language(articles: DataFrame, language: str) -> DataFrame:
    """Mark articles in another language as rejected. Articles with no language pass."""
    reject_reason = when(col("language") != language, "other_language")
    return articles.withColumn("outcome", coalesce("outcome", reject_reason))


def scan_news_feed(responses: DataFrame, language: str = "en") -> DataFrame:
    """Parse news responses into individually validated entries with `url`, `title`, `scores` and `sentiment`."""
    scores = col("scores")
    scored_articles = (
        apply_news_defaults(
            filter_language(_parse_articles(scan_records(responses, "news")), language)
        )
        .withColumn("kept", filter_entities(col("entities"), col("symbol")))
        .withColumn("scores", array_compact("kept.score"))
        .withColumns(
            {
                "sentiment": article_sentiment(scores),
                "scores": zeroifnull(array_size(scores)),
            }
        )
    )
    reject_reason = (
        when(isnull("sent"), "bad_record")
        .when(col("mistyped"), "wrong_type")
        .when(is_variant_null("sent.entities"), "null_entities")
        .when(array_contains("kept.null_score", True), "null_score")
    )
    return with_outcome(
        scored_articles, reject_reason, ["url", "title", "scores", "sentiment"]
    )


def _get_reachable_pages(entries: DataFrame) -> DataFrame:
    """Return the `response_id` of every page reached by paginating sequentially from page 1 of its fetch.

    Each response is exploded into a slot for its own page, plus placeholders for page 1 and the next page. The first
    slot without articles ends the fetch, so finding the end takes two aggregations and no sort.
    """
    page, slot = col("page"), col("slot")
    page_response_id = when(slot == page, col("response_id"))
    pages = (
        entries.filter((zeroifnull("pos") == 0) & (page >= 1))
        .withColumn("slot", explode(array(lit(1), page, page.cast("bigint") + 1)))
        .groupBy(*_FETCH_KEYS, "slot")
        .agg(
            F.min(page_response_id).alias("response_id"),
            min_by("pos", page_response_id).isNotNull().alias("has_articles"),
        )
    )
    end_pages = pages.groupBy(*_FETCH_KEYS).agg(
        F.min(when(~col("has_articles"), slot)).alias("end")
    )
    return (
        pages.join(end_pages, _FETCH_KEYS)
        .filter(slot < col("end"))
        .select("response_id")
    )


def apply_pagination(entries: DataFrame) -> DataFrame:
    """Apply the pagination rules to the materialized entries of complete news fetches.

    For duplicate pages the first response is used, and a missing, failed or empty page ends its fetch. Valid
    articles in skipped responses get the outcome 'unread_page'.
    """
    reachable_pages = materialize(
        _get_reachable_pages(entries).withColumn("reached", lit(True))
    )
    is_unread = isnull("reached") & (col("outcome") == "ok")
    outcome = when(is_unread, "unread_page").otherwise(col("outcome"))
    return (
        entries.join(reachable_pages, "response_id", "left")
        .withColumn("outcome", outcome)
        .drop("reached")
    )


def scan_news_pages(responses: DataFrame, language: str = "en") -> DataFrame:
    """Parse complete news fetches and run `apply_pagination` on them. The entries are materialized for reuse."""
    return apply_pagination(materialize(scan_news_feed(responses, language)))


def deduplicate_articles_by_url(
    articles: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Keep the first occurrence of each url, globally or per `within` group. Articles with a null url are all kept."""
    null_url_key = when(isnull("url"), struct("response_id", "pos"))
    return top_n_per_key(articles, [*within, "url", null_url_key], order_by)


def filter_new_articles(articles: DataFrame, existing_news: DataFrame) -> DataFrame:
    """Keep articles whose exact url is not in `existing_news` under any ticker. A null url always counts as new."""
    return filter_new_rows(articles, existing_news, ["url"])
