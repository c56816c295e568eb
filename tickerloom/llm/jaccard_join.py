"""An exact Jaccard self-join on word n-grams by vertical partitioning (Rong et al., 2017).

The n-gram hash space is range-partitioned into fragments, which splits every set into disjoint segments. The overlap
of two sets is computed per fragment and summed per pair. The other steps only prune the candidate pairs that need
this verification, without introducing false negatives:

1. Deduplicate identical texts into a single set.
2. Prune isolated texts, which have too many unique n-grams to match any other text.
3. Build a prefix index. Matching sets must share one of their rarest n-grams, so index each set under those.
4. Pair each set with a hub (a central member) of its posting lists, connecting near-duplicates with a pair per member.
5. Pair posting list members that are still in different components if they pass the size and parity sketch filters.
   Sets that co-occur in many posting lists are compared once, in a tile, and sketch length scales with set size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_repeat,
    bit_count,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    some,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from tickerloom.llm.expressions import bind_once, null_to_empty, hash128_columns
from tickerloom.llm.frames import join_group_totals, split_by_bloom_filter, sparse_join
from tickerloom.llm.shingles import build_shingle_sets
from tickerloom.llm.text_arrays import (
    counts_to_offsets,
    concat_ranges,
    iter_text_chunks,
)
from tickerloom.operators.components import connected_components
from tickerloom.session import materialize

FRAGMENTS = 8
SLICE_ROWS = 256

_TEXT_KEY = ["text_a", "text_b"]
_CHUNK_BYTES = 1 << 20
_PARITY_WORDS = 16
# Fine sketch bits per n-gram in which matching sets may differ. With fewer bits, differences collide and cancel out.
_BITS_PER_DIFFERENCE = 8


class SimilarPairs(NamedTuple):
    """Matching `pairs` (doc_id, other_id, similarity) of distinct texts, and a `members` (doc_id, first_id) mapping."""

    pairs: DataFrame
    members: DataFrame


def _extra_probe_ngrams(size: np.ndarray | Column) -> np.ndarray | Column:
    """Return the number of probe n-grams beyond the maximum that can be missing from a matching set."""
    return 2 + (floor(size / 20) if isinstance(size, Column) else size // 20)


def _find_isolated_texts(
    texts: DataFrame, ngram_size: int, threshold: Fraction
) -> DataFrame:
    """Return `text_a` (half of the text key) and the set `size` of texts whose probes prove they have no match.

    A probe is a prefix of a set's n-grams in a fixed order: the maximum number that can be missing from a matching
    set, plus some extra. The probes of matching sets therefore overlap by at least the smaller set's extra count.
    Long n-grams are ordered first because they are the most likely to be unique to one probe.
    """
    num, denom = threshold.as_integer_ratio()

    def extract_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            grams, sizes = build_shingle_sets(
                chunk["text"], ngram_size, longest_first=True
            )
            lengths = np.minimum(
                sizes, sizes * (denom - num) // denom + _extra_probe_ngrams(sizes)
            )
            set_columns = [
                np.repeat(column, lengths)
                for column in (chunk["text_a"].to_numpy(), sizes)
            ]
            probes = grams[concat_ranges(counts_to_offsets(sizes)[:-1], lengths)].view(
                np.int64
            )
            yield pa.record_batch([probes, *set_columns], ["gram", "text_a", "size"])

    size = col("size")
    max_missing = expr(f"size * {denom - num} div {denom}")
    return (
        texts.select("text_a", "text")
        .mapInArrow(extract_probes, "gram long, text_a long, size long")
        .groupBy("gram")
        .agg(
            F.min("text_a").alias("text_a"),
            F.max("text_a").alias("last_owner"),
            F.min(size).alias("size"),
        )
        .filter(col("text_a") == col("last_owner"))
        .groupBy("text_a")
        .agg(F.min(size).alias("size"), count("*").alias("count"))
        .filter(
            col("count")
            > max_missing
            + _extra_probe_ngrams(size)
            - _extra_probe_ngrams(size - max_missing)
        )
        .drop("count")
    )


def _build_parity_sketches(
    grams: np.ndarray, set_ids: np.ndarray, n_words: np.ndarray
) -> pa.Array:
    """Build a sketch of `n_words` (0 or a power of two) words per set, with one parity bit per n-gram hash bucket."""
    offsets = counts_to_offsets(n_words)
    has_sketch = n_words[set_ids] > 0
    parity = np.zeros(offsets[-1], np.int64)
    grams = grams[has_sketch]
    set_ids = set_ids[has_sketch]
    np.bitwise_xor.at(
        parity,
        offsets[set_ids] + (grams >> 6 & n_words[set_ids] - 1),
        1 << (grams & 63),
    )
    return pa.ListArray.from_arrays(offsets, parity)


def _split_into_segments(
    texts: DataFrame, ngram_size: int, threshold: Fraction, fragments: int
) -> DataFrame:
    """Replace `text` with its set's `size`, `segments`, `parity` sketch and, for large sets, `fine` sketch."""
    words_per_gram = (
        float(2 * (1 - threshold) / (1 + threshold)) * _BITS_PER_DIFFERENCE / 64
    )

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            grams, sizes = build_shingle_sets(chunk["text"], ngram_size)
            set_ids, row_offsets = np.repeat(np.arange(len(chunk)), sizes), np.arange(
                len(chunk) + 1
            )
            fragment_ids = ((grams >> 32) * fragments >> 32).view(np.int64)
            lengths = np.bincount(
                set_ids * fragments + fragment_ids, minlength=len(chunk) * fragments
            )
            grams, fine_words = grams.view(np.int64), 1 << np.frexp(
                sizes * words_per_gram + 1
            )[1].astype(np.int64)
            sketch_words = np.full(len(chunk), _PARITY_WORDS), fine_words * (
                fine_words > _PARITY_WORDS
            )
            segments = pa.ListArray.from_arrays(counts_to_offsets(lengths), grams)
            segments = pa.ListArray.from_arrays(row_offsets * fragments, segments)
            new_cols = [
                sizes,
                *(
                    _build_parity_sketches(grams, set_ids, n_words)
                    for n_words in sketch_words
                ),
                segments,
            ]
            yield pa.record_batch(
                [*chunk.drop_columns("text").columns, *new_cols], schema.names
            )

    new_fields = StructType.fromDDL(
        "size long, parity array<long>, fine array<long>, segments array<array<long>>"
    )
    schema = StructType([*texts.drop("text").schema, *new_fields])
    return texts.mapInArrow(segment_batches, schema)


def _confirm(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Verify distinct candidate pairs (node, other) against the threshold by summing their per-fragment overlaps."""
    num, denom = threshold.as_integer_ratio()
    pairs = materialize(pairs)
    segments = posexplode("segments").alias("fragment", "grams")
    node_segments = sparse_join(sets, pairs, ["node"], "inner").select(
        "node", "other", "size", segments
    )
    other_sets, _ = split_by_bloom_filter(
        sets, pairs.select(col("other").alias("node")), ["node"]
    )
    other_segments = other_sets.select("node", "size", segments)
    return (
        node_segments.join(
            other_segments.toDF("other", "other_size", "fragment", "other_grams"),
            ["other", "fragment"],
        )
        .groupBy("node", "other", (col("size") + col("other_size")).alias("both_sizes"))
        .agg(F.sum(F.size(array_intersect("grams", "other_grams"))).alias("overlap"))
        .withColumn("union", col("both_sizes") - col("overlap"))
        .filter(denom * col("overlap") >= num * col("union"))
        .select("node", "other", (col("overlap") / col("union")).alias("similarity"))
    )


def _build_prefix_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each set under every `gram` that could be the rarest one it shares with a matching set.

    The entire overlap must then come from that n-gram and more frequent ones, so the partner's size is at most `reach`.
    """
    num, denom = threshold.as_integer_ratio()
    grams = sets.select("node", "size", explode(flatten("segments")).alias("gram"))
    shared_gram_counts = materialize(
        grams.groupBy("gram").count().filter(col("count") > 1)
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "gram")
    return materialize(
        grams.join(shared_gram_counts, "gram")
        .withColumn("overlap", row_number().over(frequency_window).cast("long"))
        .filter(denom * col("overlap") >= num * col("size"))
        .select(
            "gram",
            "node",
            "size",
            expr(f"overlap * {num + denom} div {num} - size").alias("reach"),
        )
    )


def _may_merge_components() -> Column:
    """Check that an entry and its `partner` are in different components and within each other's size bound."""
    return expr(
        "label != partner.label AND size <= partner.reach AND partner.size <= reach"
    )


def _generate_hub_pairs(entries: DataFrame) -> DataFrame:
    """Pair each `outsider` with up to two hubs: the most central outsider and non-outsider in its posting lists.

    A set's centrality is higher when a smaller fraction of its n-grams are rarer than the posting list's n-gram.
    """
    centrality = (col("reach") / col("size")).alias("centrality")
    candidate = struct(centrality, "node", "size", "reach", "label", "outsider")
    hubs = (
        entries.groupBy("gram", "outsider")
        .agg(F.max(candidate).alias("partner"))
        .drop("outsider")
    )
    best_hubs = (
        F.max(when(col("partner.outsider") == flag, col("partner")))["node"]
        for flag in (True, False)
    )
    return (
        join_group_totals(entries.filter("outsider"), hubs, "gram")
        .filter(_may_merge_components())
        .groupBy("node")
        .agg(array_distinct(array_compact(array(*best_hubs))).alias("hubs"))
        .select("node", explode("hubs").alias("other"))
    )


def _get_unresolved_entries(entries: DataFrame, components: DataFrame) -> DataFrame:
    """Return entries of multi-component posting lists. `outsider` flags those outside the list's largest component."""
    labelled = entries.join(components, "node", "left").select(
        "gram", "node", "size", "reach", coalesce("leader", "node").alias("label")
    )
    posting_stats = (
        labelled.groupBy("gram", "label")
        .agg(count("*").alias("length"), F.min("size").alias("smallest"))
        .groupBy("gram")
        .agg(
            F.sum("length").alias("length"),
            F.min("smallest").alias("smallest"),
            F.max("length").alias("main_length"),
            max_by("label", "length").alias("main_label"),
        )
        .filter(col("main_length") < col("length"))
    )
    return materialize(
        join_group_totals(labelled, posting_stats, "gram")
        .filter(col("reach") >= col("smallest"))
        .select(
            *labelled.columns,
            "length",
            (col("label") != col("main_label")).alias("outsider"),
        )
    )


def _in_tiles(entries: DataFrame) -> DataFrame:
    """Merge heavily overlapping posting lists of unresolved entries into tiles, preserving all candidate pairs.

    A set's tile id is the smallest node id in any of its posting lists. A tile is created only if it needs fewer
    comparisons than its members' posting lists, and a posting list is dropped if a single tile fully covers it.
    """
    min_nodes = entries.groupBy("gram").agg(F.min("node").alias("tile"))
    length = col("length").cast("double")
    total_cost = F.sum("work").alias("work")
    members = materialize(
        join_group_totals(
            entries.withColumn("work", when(col("outsider"), length)), min_nodes, "gram"
        )
        .groupBy("node", "size", "label")
        .agg(F.min("tile").alias("tile"), F.max("reach").alias("reach"), total_cost)
    )
    tiles = (
        members.groupBy("tile", "label")
        .agg(count("*").alias("length"), total_cost)
        .groupBy("tile")
        .agg(
            F.sum("length").alias("length"),
            F.max(struct("length", "label")).alias("main"),
            total_cost,
        )
        .filter(col("work") > (length - col("main.length")) * length)
    )
    is_outsider = (col("label") != col("main.label")).alias("outsider")
    tiled = join_group_totals(members.drop("work"), tiles, "tile")
    tiled = materialize(
        tiled.select("tile", "node", "size", "reach", "label", "length", is_outsider)
    )
    uncovered_grams = (
        entries.join(tiled.select("node", "tile"), "node", "left")
        .groupBy("gram")
        .agg(
            ((count("tile") < count("*")) | (F.min("tile") < F.max("tile"))).alias(
                "spans"
            )
        )
        .filter("spans")
    )
    uncovered_entries = join_group_totals(
        entries, uncovered_grams.drop("spans"), "gram"
    )
    return materialize(
        uncovered_entries.unionByName(tiled.withColumnRenamed("tile", "gram"))
    )


def _hamming_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two sketches, XOR-folding the longer to the length of the shorter."""
    n_words = least(F.size(left), F.size(right))
    zero = lit(0).cast("long")

    def xor_fold(concatenated: Column) -> Column:
        def fold_word(start: Column) -> Column:
            indices = sequence(start, F.size(concatenated) - 1, n_words)
            return aggregate(
                indices, zero, lambda acc, i: acc.bitwiseXOR(concatenated[i])
            )

        return transform(sequence(lit(0), n_words - 1), fold_word)

    wordwise_xor = zip_with(left, right, lambda a, b: a.bitwiseXOR(b))
    diff = when(F.size(left) == F.size(right), wordwise_xor).otherwise(
        bind_once(concat(left, right), xor_fold)
    )
    distance = aggregate(diff, zero, lambda acc, word: acc + bit_count(word))
    return when(n_words > 0, distance).otherwise(zero)


def _generate_remaining_pairs(
    entries: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each `outsider` with the members of its posting lists that pass the size and sketch filters.

    Long posting lists are joined in slices by salting the join key. Each differing parity bit implies an n-gram
    present in only one set, so the Hamming distance is a lower bound on the size of the symmetric difference.
    """
    num, denom = threshold.as_integer_ratio()
    with_sketches = _in_tiles(entries).join(
        sets.select("node", "parity", "fine"), "node"
    )
    n_slices = ceil(col("length") / SLICE_ROWS)
    members = with_sketches.select(
        "gram",
        pmod(xxhash64("node"), n_slices).alias("slice"),
        struct("node", "size", "reach", "label", "outsider", "parity", "fine").alias(
            "partner"
        ),
    )
    outsiders = with_sketches.filter("outsider").withColumn(
        "slice", explode(sequence(lit(0), n_slices - 1))
    )
    distance = sum(
        expr(f"bigint(bit_count(parity[{i}] ^ partner.parity[{i}]))")
        for i in range(_PARITY_WORDS)
    )
    fine_distance = _hamming_distance(col("fine"), col("partner.fine"))
    max_distance = expr(f"{denom - num} * (size + partner.size) div {num + denom}")
    return (
        outsiders.join(members, ["gram", "slice"])
        .filter(
            _may_merge_components()
            & (~col("partner.outsider") | (col("node") < col("partner.node")))
        )
        .filter(distance <= max_distance)
        # Filter via explode: in the join condition, the loop over the fine sketches would disable codegen for the join.
        .withColumn(
            "near",
            explode(
                array_repeat(lit(True), (fine_distance <= max_distance).cast("int"))
            ),
        )
        .select(
            least("node", "partner.node").alias("node"),
            greatest("node", "partner.node").alias("other"),
        )
        .distinct()
    )


def _find_set_components(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each matched `node` with its component `leader`. Hub rounds repeat while they halve the comparisons."""
    entries = _build_prefix_index(sets, threshold).withColumns(
        {"label": col("node"), "outsider": lit(True)}
    )
    components, previous_cost = None, math.inf

    def merge_components(pairs: DataFrame) -> DataFrame:
        edges = _confirm(pairs, sets, threshold).drop("similarity")
        return connected_components(
            edges if components is None else components.union(edges)
        )

    while True:
        components = merge_components(_generate_hub_pairs(entries))
        entries = _get_unresolved_entries(entries, components)
        cost, max_length = (
            entries.filter("outsider")
            .agg(F.sum(col("length").cast("double")), F.max("length"))
            .first()
        )
        if cost is None:
            return components
        if max_length <= SLICE_ROWS or 2 * cost > previous_cost:
            return merge_components(_generate_remaining_pairs(entries, sets, threshold))
        previous_cost = cost


def _as_fraction(threshold: float) -> Fraction:
    if not 1e-6 <= threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    return Fraction(threshold).limit_denominator(1_000_000)


def _prepare_shingle_sets(
    docs: DataFrame, ngram_size: int, threshold: Fraction, fragments: int
) -> tuple[DataFrame, ...]:
    """Return each row's text key, the distinct texts (with a `size` if isolated), and the non-isolated shingle sets."""
    if ngram_size < 1 or fragments < 1:
        raise ValueError("A shingle needs a word, and a set needs a fragment.")
    keyed = docs.select(
        "doc_id",
        null_to_empty("text").alias("text"),
        *hash128_columns("text", null_to_empty("text")),
    )
    members = materialize(keyed.drop("text"))
    texts = materialize(
        members.groupBy(*_TEXT_KEY)
        .agg(F.min("doc_id").alias("doc_id"))
        .join(_find_isolated_texts(keyed, ngram_size, threshold), "text_a", "left")
        .withColumn(
            "size",
            when(count("*").over(Window.partitionBy("text_a")) == 1, col("size")),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    candidates = texts.filter(isnull("size")).drop("size")
    deduped = (
        split_by_bloom_filter(keyed, candidates, members.columns)[0]
        .drop("doc_id")
        .dropDuplicates(_TEXT_KEY)
    )
    sets = _split_into_segments(
        deduped.join(candidates, _TEXT_KEY), ngram_size, threshold, fragments
    )
    return members, texts, materialize(sets)


def find_similarity_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    fragments: int = FRAGMENTS,
) -> DataFrame:
    """Return doc_id, n_shingles and component_id (the smallest connected id) for each row of `docs` (doc_id, text).

    Two documents match if the Jaccard similarity of their sets of `shingle_words`-grams is at least `threshold`.
    Text is tokenized on ASCII whitespace with A-Z lowercased; a text with fewer than `shingle_words` words forms a
    single n-gram. A null or blank text has an empty set and matches nothing. N-grams are compared as 64-bit hashes.

    Rows are matched on text only, so duplicate and null ids are safe: a null id is never used as the component_id
    of a component that has a non-null id. Other columns are ignored.
    """
    ratio = _as_fraction(threshold)
    members, texts, sets = _prepare_shingle_sets(docs, shingle_words, ratio, fragments)
    labelled = sets.join(_find_set_components(sets, ratio), "node", "left")
    labelled = labelled.select(
        *_TEXT_KEY, "size", "doc_id", coalesce("leader", "node").alias("leader")
    )
    component_ids = labelled.groupBy("leader").agg(
        F.min("doc_id").alias("component_id")
    )
    set_components = join_group_totals(labelled, component_ids, "leader").select(
        *_TEXT_KEY, "size", "component_id"
    )
    text_components = set_components.union(
        texts.filter(isnotnull("size")).select(*_TEXT_KEY, "size", "doc_id")
    )
    component_id = (
        when(col("size") > 0, col("component_id"))
        .otherwise(col("doc_id"))
        .alias("component_id")
    )
    return members.join(text_components, _TEXT_KEY).select(
        "doc_id", col("size").alias("n_shingles"), component_id
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    fragments: int = FRAGMENTS,
) -> SimilarPairs:
    """Return all matching pairs of distinct texts, using the same rules as `find_similarity_components`.

    Exact duplicates are represented by their smallest id. Hub pruning is not applied, so k mutually similar texts
    produce k(k - 1)/2 rows.
    """
    ratio = _as_fraction(threshold)
    members, texts, sets = _prepare_shingle_sets(docs, shingle_words, ratio, fragments)
    entries = _get_unresolved_entries(
        _build_prefix_index(sets, ratio),
        sets.select("node", col("node").alias("leader")),
    )
    doc_ids = sets.select("node", "doc_id")
    id_cols = ["doc_id", "other_id"]
    edges = _confirm(_generate_remaining_pairs(entries, sets, ratio), sets, ratio)
    pairs = edges.join(doc_ids, "node").join(doc_ids.toDF("other", "other_id"), "other")
    return SimilarPairs(
        pairs.select(least(*id_cols), greatest(*id_cols), "similarity").toDF(
            *id_cols, "similarity"
        ),
        members.join(texts.withColumnRenamed("doc_id", "first_id"), _TEXT_KEY).select(
            "doc_id", "first_id"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows of `docs` whose id is the smallest in their component, preserving all columns.

    Rows with the same id and text are deduplicated. Distinct texts that share an id are all kept if that id is the
    smallest in any of their components.
    """
    duplicate_ids = materialize(
        find_similarity_components(docs, shingle_words, threshold)
        .groupBy("doc_id")
        .agg(
            some(col("doc_id").eqNullSafe(col("component_id"))).alias("leads"),
            count("*").alias("rows"),
        )
        .filter("NOT leads OR rows > 1")
    )
    unique_docs = sparse_join(docs, duplicate_ids, ["doc_id"], "left_anti")
    canonical_ids = duplicate_ids.filter("leads").select("doc_id")
    if canonical_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        sparse_join(docs, canonical_ids, ["doc_id"], "inner").dropDuplicates(
            ["doc_id", "text"]
        )
    )
