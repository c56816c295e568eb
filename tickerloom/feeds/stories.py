"""Analyst view of the news feed: one *story* per URL, in any language, with every symbol it mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, inline_outer, isnotnull, struct, transform

from tickerloom.feeds.news import ENTITY_FIELDS
from tickerloom.feeds.responses import scan_records
from tickerloom.functions.dates import utc_day
from tickerloom.functions.json_fields import as_number, as_text, json_field
from tickerloom.operators.top_rows import top_n_per_key

STORY_SCHEMA = "url STRING, published_day DATE, entities ARRAY<STRUCT<symbol: STRING, score: DOUBLE>>"


def extract_story_deliveries(responses_df: DataFrame) -> DataFrame:
    """Extract every article with a string URL from the valid responses, including duplicates."""
    record = col("record")
    entities = transform(
        json_field(record, "entities", ENTITY_FIELDS),
        lambda entity: struct(
            as_text(entity["symbol"]).alias("symbol"),
            as_number(entity["sentiment_score"]).alias("score"),
        ),
    )
    articles_df = scan_records(responses_df, "news").select(
        "response_id",
        "pos",
        "symbol",
        "fetched_at",
        as_text(json_field(record, "url")).alias("url"),
        utc_day(json_field(record, "published_at", "string")).alias("published_day"),
        entities.alias("entities"),
    )
    return articles_df.filter(isnotnull("url"))


def deduplicate_stories(deliveries_df: DataFrame) -> DataFrame:
    """Keep the first delivery of each URL. `published_day` is null if the publication time is missing or invalid."""
    return top_n_per_key(deliveries_df, ["url"], ["response_id", "pos"]).select(
        "url", "published_day", "entities"
    )


def extract_story_mentions(stories_df: DataFrame) -> DataFrame:
    """Return one row per story and mentioned symbol; `score` is the mean of that symbol's numeric scores, if any."""
    return (
        stories_df.select("url", "published_day", inline_outer("entities"))
        .filter(isnotnull("symbol"))
        .groupBy("url", "published_day", "symbol")
        .agg(avg("score").alias("score"))
    )


def scan_mentions(responses_df: DataFrame) -> DataFrame:
    """Return the symbol mentions of the deduplicated stories in saved news responses."""
    return extract_story_mentions(
        deduplicate_stories(extract_story_deliveries(responses_df))
    )
