"""Mix potentially overlapping sources according to target weights.

Spark aggregates word counts by membership pattern, a min-cost flow over those totals allocates words from patterns
to sources, and Spark then samples each pattern's documents in a seeded order to meet the allocation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickerloom.llm.expressions import create_literal_table
from tickerloom.llm.frames import with_preceding_totals, with_label
from tickerloom.llm.mixing_flow import Pattern, Source, solve_min_cost_flow
from tickerloom.session import materialize

MAX_PATTERNS = 100_000

_BLOCK_BITS = 12


def source_order(source: Source) -> tuple[bool, str]:
    """Return a sort key that orders sources by code point, nulls last."""
    return source is None, source or ""


def _with_patterns(docs: DataFrame) -> DataFrame:
    sources = sort_array(
        array_distinct(coalesce(col("sources").cast("array<string>"), array()))
    )
    return docs.select(
        "doc_id",
        greatest("size", lit(0)).cast("long").alias("size"),
        sources.alias("sources"),
    )


def collect_pattern_sizes(
    docs: DataFrame, max_patterns: int = MAX_PATTERNS
) -> dict[Pattern, int]:
    """Collect the total `size` per distinct set of `sources`. Raise ValueError for more than `max_patterns` sets."""
    totals = (
        _with_patterns(docs)
        .groupBy("sources")
        .agg(F.sum("size"))
        .limit(max_patterns + 1)
        .collect()
    )
    if len(totals) > max_patterns:
        raise ValueError(
            f"The documents have over {max_patterns} combinations of sources; raise max_patterns."
        )
    totals.sort(key=lambda row: [source_order(source) for source in row["sources"]])
    return {tuple(sources): word_count for sources, word_count in totals}


def _allocate_lots(
    sizes: Mapping[Pattern, int], flows: Mapping[tuple[Pattern, Source], int]
) -> list[dict]:
    """Split each pattern's cumulative word offsets into one range (lot) per source, proportional to its flow."""
    lots = []
    for pattern, word_count in sizes.items():
        source_flows = {
            source: flows[pattern, source]
            for source in pattern
            if (pattern, source) in flows
        }
        allocated = 0
        total_flow = sum(source_flows.values())
        for source, target_words in source_flows.items():
            low = word_count * allocated / total_flow
            allocated = allocated + target_words
            high = (
                word_count * allocated / total_flow
                if allocated < total_flow
                else word_count + 1
            )
            lots.append(
                {
                    "lot": len(lots),
                    "of": pattern,
                    "source": source,
                    "low": low,
                    "high": high,
                    "wanted": target_words,
                }
            )
    return lots


def _select_top_up_documents(docs: DataFrame) -> DataFrame:
    """Return the `lot` and `offset` of documents that fill the word budget left after each lot's final partial pass.

    Remaining documents are selected greedily in seeded order, so one long document doesn't cause a large shortfall.
    Each iteration skips documents larger than the budget and selects the rest while their running total fits. Once
    nothing fits, the shortest unselected document is added if overshooting is closer to the target than stopping.
    """

    def with_remaining_budget(df: DataFrame) -> DataFrame:
        rows = [
            {"lot": lot, "room": remaining_words}
            for lot, remaining_words in budget_by_lot.items()
        ]
        return df.drop("room").join(
            broadcast(
                create_literal_table(df.sparkSession, rows, "lot int, room long")
            ),
            "lot",
        )

    size, budget = col("size"), col("room")
    candidates_df = materialize(
        docs.filter((size > budget) & (size > 0)).select(
            "lot", "block", "offset", "size", "room"
        )
    )
    selected_df, pending_df, budget_by_lot = (
        candidates_df.select("lot", "offset").limit(0),
        candidates_df,
        {},
    )
    lot_stats_df = candidates_df.groupBy("lot").agg(F.max(budget), F.min(size))
    while True:
        lot_stats = lot_stats_df.collect()
        budget_by_lot |= {lot: remaining_words for lot, remaining_words, _ in lot_stats}
        if not any(
            min_size is not None and min_size <= remaining_words
            for _, remaining_words, min_size in lot_stats
        ):
            break
        eligible_df = with_remaining_budget(pending_df).filter(size <= budget)
        cumulative_df = materialize(
            with_preceding_totals(
                eligible_df, "lot", "block", ["offset"], {"used": size}
            )
        )
        slack = budget - col("used") - size
        selected_df = selected_df.union(
            cumulative_df.filter(slack >= 0).select("lot", "offset")
        )
        pending_df = cumulative_df.filter(slack < 0).drop("used")
        lot_stats_df = cumulative_df.groupBy("lot").agg(
            F.min(when(slack >= 0, slack)), F.min(when(slack < 0, size))
        )

    overshoot_df = (
        with_remaining_budget(candidates_df)
        .filter(size < 2 * budget)
        .join(selected_df, ["lot", "offset"], "left_anti")
    )
    return materialize(
        selected_df.union(
            overshoot_df.groupBy("lot").agg(F.min(struct("size", "offset"))["offset"])
        )
    )


def mix_sources(
    docs: DataFrame,
    quotas: Mapping[Source, float],
    max_repeats: int = 3,
    seed: int = 0,
    max_patterns: int = MAX_PATTERNS,
) -> DataFrame:
    """Return each row of `docs` (doc_id, size, sources) with its assigned `source` and number of `copies`.

    Each source receives approximately its word quota, subject to a limit of `max_repeats` copies per document. A
    document in several sources counts towards only one. For a given seed, the result is independent of partitioning.

    A null in `sources` is treated as a regular source. A document gets zero copies if its list is null or empty, or
    if none of its sources has a quota. Null and negative sizes count as 0, and duplicate rows are separate documents.
    `docs` is read three times, so persist it first if sizes are expensive to compute. Other columns are ignored, and
    empty input returns no rows.
    """
    sizes = collect_pattern_sizes(docs, max_patterns)
    lots_df = create_literal_table(
        docs.sparkSession,
        _allocate_lots(sizes, solve_min_cost_flow(sizes, quotas, max_repeats)),
        "lot int, of array<string>, source string, low double, high double, wanted long",
    )
    sample_key = xxhash64(lit(seed), "doc_id", "size")
    hashed_df = _with_patterns(docs).withColumn(
        "block", shiftright(sample_key, 64 - _BLOCK_BITS)
    )
    offsets_df = with_preceding_totals(
        hashed_df, "sources", "block", [sample_key, "doc_id"], {"offset": col("size")}
    )
    midpoint = col("offset") + col("size") / 2
    in_lot = (
        (col("sources") == col("of"))
        & (midpoint >= col("low"))
        & (midpoint < col("high"))
    )
    assigned_df = materialize(
        offsets_df.join(broadcast(lots_df), in_lot, "left").drop("of", "low", "high")
    )

    # These tables have one row per lot, so `max_patterns` bounds their size.
    lot_stats_df = assigned_df.groupBy("lot").agg(
        F.min("offset").alias("start"), F.sum("size").alias("words")
    )
    full_passes = least(expr("wanted div greatest(words, 1)"), lit(max_repeats))
    partial_pass_words = when(
        full_passes < max_repeats, col("wanted") - full_passes * col("words")
    )
    budgeted_df = assigned_df.join(broadcast(lot_stats_df), "lot", "left")
    budgeted_df = budgeted_df.withColumn(
        "room", partial_pass_words - col("offset") + col("start")
    )
    top_ups_df = _select_top_up_documents(budgeted_df).withColumn("tops_up", lit(True))
    needs_extra_copy = (greatest("size", lit(1)) <= col("room")) | col("tops_up")
    copies = (
        when(col("lot").isNull(), 0)
        .when(needs_extra_copy, full_passes + 1)
        .otherwise(full_passes)
    )
    return budgeted_df.join(top_ups_df, ["lot", "offset"], "left").select(
        "doc_id", "size", "sources", "source", copies.cast("int").alias("copies")
    )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Replicate each row of `docs` by its `copies` in the full `mix` of those documents, preserving all columns.

    Rows with the same id all use the maximum count for that id.
    """
    counts_df = materialize(mix.groupBy("doc_id").agg(F.max("copies").alias("copies")))
    max_copies = counts_df.agg(F.max("copies")).first()[0] or 0
    labelled_df = with_label(docs, counts_df, "doc_id", "copies", range(max_copies + 1))
    return labelled_df.select(
        "row", explode(array_repeat(lit(0), col("copies")))
    ).select("row.*")
