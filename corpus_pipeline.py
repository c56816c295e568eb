"""Pipeline that turns raw documents into training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the data directory. Stages process the full
text of each document, pass other columns through, and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.llm.decontamination import drop_contaminated
from tickerloom.llm.jaccard_join import drop_near_duplicates
from tickerloom.llm.mixing import MAX_PATTERNS, repeat_documents
from tickerloom.llm.quality import drop_low_quality, learn_quality_rules
from tickerloom.llm.queries import SHARDS, read_corpus_table, weighted_mix
from tickerloom.llm.sharding import assign_shards, write_shards
from tickerloom.session import ScratchTable


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or the rules learned from the labels table, including null texts."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates.

    Uses a Jaccard similarity threshold of 0.8 on five-word shingles. Documents with no words are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(
    spark: SparkSession, docs: DataFrame, sf_dir: str, max_patterns: int = MAX_PATTERNS
) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share. Repeated documents keep their ID."""
    return repeat_documents(docs, weighted_mix(docs, max_patterns))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the `shard` and `slot` columns. Each copy of a repeated document gets its own slot."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("sharding", shard),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    shard_dir: str | None = None,
    max_patterns: int = MAX_PATTERNS,
) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, optionally writing the shards to a new directory, `shard_dir`.

    Each stage's output is materialized to shared storage and deleted once the next stage's output has been written.
    `max_patterns` limits the number of sources in the mix.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_result = None
    for _, stage in STAGES:
        options = {"max_patterns": max_patterns} if stage is mix else {}
        result = ScratchTable(stage(spark, docs, sf_dir, **options))
        if previous_result:
            previous_result.remove()
        docs, previous_result = result.rows, result
    if shard_dir:
        write_shards(docs, shard_dir)
    return docs
