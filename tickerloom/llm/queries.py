"""Corpus queries that apply each operator, with its production settings, to the tables in a data directory."""

from __future__ import annotations

import datetime as dt
import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    concat_ws,
    crc32,
    every,
    isnotnull,
    length,
    lit,
    regexp_count,
    sha2,
    size,
    sort_array,
    transform,
    try_sum,
    when,
)

from tickerloom.llm import (
    decontamination,
    jaccard_join,
    mixing,
    quality,
    ranked_search,
    secret_scan,
    web_archives,
)
from tickerloom.llm.chat import format_chats
from tickerloom.llm.clustering import cluster_vectors
from tickerloom.llm.expressions import WORD_PATTERN, create_literal_table, null_to_empty
from tickerloom.llm.frames import join_null_safe
from tickerloom.llm.html_text import extract_main_text
from tickerloom.llm.licenses import scan_licenses
from tickerloom.llm.mixing_flow import compute_capped_targets
from tickerloom.llm.packing import pack_pieces
from tickerloom.llm.sharding import assign_shards
from tickerloom.llm.tokens import Vocabulary, tokenize_into_pieces
from tickerloom.session import set_default_config, materialize, scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SHARDS = 16
SEQUENCE_TOKENS = 4096
ARROW_BATCH_BYTES = 4_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table. Texts are long, so use small Arrow batches unless the session already sets a size."""
    set_default_config(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES)
    )
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _sha256_of_list(values: Column) -> Column:
    return sha2(array_join(values, ","), 256)


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML with training spans, dropping any that are a prefix of another."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and their positions."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared scratch directory, then read the records back and return their metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archives = web_archives.write_archives(
        pages, scratch_path(spark, "archives"), dt.datetime.now(dt.UTC)
    )
    records = web_archives.read_records(web_archives.locate_records(archives))
    metadata = records.withColumn("payload_bytes", length("payload").cast("long")).drop(
        "payload"
    )
    return web_archives.resolve_revisits(
        metadata, "payload_bytes", "payload_digest"
    ).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items match."""
    index = decontamination.build_positional_index(
        read_corpus_table(spark, data_dir, "documents")
    )
    matches = decontamination.find_matches(
        index, read_corpus_table(spark, data_dir, "benchmark")
    )
    return decontamination.build_contamination_report(index, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256_of_list(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def weighted_mix(docs: DataFrame, max_patterns: int = mixing.MAX_PATTERNS) -> DataFrame:
    """Mix `docs` (doc_id, text, source) to the same word count, weighting sources 5, 2, 1, 5, ... in name order."""
    word_count = regexp_count(null_to_empty("text"), lit(WORD_PATTERN))
    doc_sizes = materialize(
        docs.select(
            "doc_id", word_count.alias("size"), array("source").alias("sources")
        )
    )
    sizes = {
        source: n_words
        for (source,), n_words in mixing.collect_pattern_sizes(
            doc_sizes, max_patterns
        ).items()
    }
    weights = dict(zip(sorted(sizes, key=mixing.source_order), cycle(SOURCE_WEIGHTS)))
    targets = compute_capped_targets(sizes, weights, sum(sizes.values()), MAX_REPEATS)
    sources = create_literal_table(
        docs.sparkSession,
        [
            {"source": source, "source_size": sizes[source], "target": target}
            for source, target in targets.items()
        ],
        "source string, source_size long, target double",
    )
    mix = mixing.mix_sources(doc_sizes, targets, MAX_REPEATS, max_patterns=max_patterns)
    return join_null_safe(
        mix.withColumn("source", col("sources")[0]), broadcast(sources), ["source"]
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "source",
        "copies",
    )


def source_mix(
    spark: SparkSession, data_dir: str, max_patterns: int = mixing.MAX_PATTERNS
) -> DataFrame:
    """Return the number of words each document contributes to the weighted mix, with its source's size and target."""
    return weighted_mix(read_corpus_table(spark, data_dir, "documents"), max_patterns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base rule match counts and digest, plus the spans of all rules as kind:start:end.

    Base rules report the whole match, so an assignment's span runs from the name to the end of the value.
    """
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    rules = [
        *(rule._replace(whole_match=True) for rule in secret_scan.BASE_RULES),
        *secret_scan.FORMAT_RULES,
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    return secret_scan.scan_secrets(
        read_corpus_table(spark, data_dir, "documents"), rules
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        _sha256_of_list(format_spans(filter_spans(*base_kinds))).alias("base_sha256"),
        array_join(format_spans("spans"), ",").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and those learned from the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    rules = quality.learn_quality_rules(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.evaluate_quality(docs, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards whose row counts differ by at most one, with each document's size and checksum."""
    content = null_to_empty("text").cast("binary")
    entries = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return assign_shards(entries, SHARDS).select(
        *entries.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.9."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_join.find_similarity_components(docs, shingle_words=3, threshold=0.9)


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token id checksum.

    The vocabulary is read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
    """
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, Vocabulary(path, end_id=1, by_word=True), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    index = ranked_search.build_search_index(
        read_corpus_table(spark, data_dir, "documents")
    )
    return ranked_search.search(
        index, read_corpus_table(spark, data_dir, "benchmark"), limit=10
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign embeddings to 40 clusters in five iterations, adding cluster and total inertia and a centroid digest."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    members, centroids = cluster_vectors(
        vectors, dimensions=64, clusters=40, rounds=5, seed=2
    )
    total_inertia = when(every(isnotnull("inertia")), try_sum("inertia"))
    stats = centroids.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        centroids.agg(total_inertia).scalar().alias("inertia"),
        _sha256_of_list(col("centroid").cast("array<string>")).alias("centroid_sha256"),
    )
    return members.join(broadcast(stats), "cluster", "left").select(
        *members.columns, *stats.columns[1:]
    )
