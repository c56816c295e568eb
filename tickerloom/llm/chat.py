"""Chat formatting for logs that store a full snapshot of a conversation each time it grows.

Rolling hashes identify snapshots that are prefixes of a longer conversation, an anti-join keeps the maximal
conversations, and only those are rendered. All steps use native Spark expressions.

The input has one row per turn: conv_id, turn, role, text. Rows with a null conv_id are dropped, and duplicate rows
count once. Turns are ordered by turn number, nulls last, with ties broken by a content hash. A null text defaults to
an empty string and a null role to `unknown`. Other columns are ignored, and empty input returns no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tickerloom.llm.expressions import null_to_empty, hash128_columns
from tickerloom.llm.frames import with_preceding_totals
from tickerloom.operators.numbering import ROW_NO, number_rows
from tickerloom.session import materialize

TURNS_PER_PART = 1024

_PREFIX_HASH_COLUMNS = ["prefix_a", "prefix_b"]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around each turn's role and text, and the roles whose turns are used as training targets."""

    before_role: str
    after_role: str
    after_text: str
    trained_roles: tuple[str, ...] = ("assistant",)


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")


def _clean_turns(turns_df: DataFrame) -> DataFrame:
    role = coalesce("role", lit("unknown"))
    text = null_to_empty("text")
    return turns_df.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        lit(0).cast("long").alias("part"),
        struct(
            col("turn").isNull().alias("unnumbered"),
            "turn",
            *hash128_columns("content", role, text),
        ).alias("place"),
        role.alias("role"),
        text.alias("text"),
    )


def _split_into_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Clean the turns and split each conversation so that a `part` has at most `turns_per_part` distinct turns.

    Only conversations over that limit have multiple parts. They go through a distributed sort and are split by
    position, so gaps or ties in turn numbers do not affect part sizes.
    """
    if turns_per_part < 1:
        raise ValueError("A part must hold at least one turn.")
    cleaned_df = _clean_turns(turns_df)
    oversized_df = (
        cleaned_df.groupBy("conv_id").count().filter(col("count") > turns_per_part)
    )
    oversized_ids_df = materialize(oversized_df.select("conv_id"))
    if oversized_ids_df.isEmpty():
        return cleaned_df
    numbered_df = number_rows(
        cleaned_df.join(oversized_ids_df, "conv_id", "left_semi").distinct(),
        ["conv_id", "place"],
    ).rows
    offsets_df = materialize(
        numbered_df.groupBy("conv_id").agg(F.min(ROW_NO).alias("first_no"))
    )
    split_df = numbered_df.join(offsets_df, "conv_id").withColumn(
        "part", expr(f"({ROW_NO} - first_no) div {turns_per_part}")
    )
    return cleaned_df.join(oversized_ids_df, "conv_id", "left_anti").unionByName(
        split_df.select(cleaned_df.columns)
    )


def find_maximal_conversations(
    turns_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the conversations that are not a prefix of a longer one: conv_id, n_turns and n_copies.

    Only the sequence of roles and texts is compared, not the turn numbers. Among `n_copies` identical conversations,
    the one with the smallest ID is kept. Texts are hashed map-side and compared by hash.
    """
    return _deduplicate_by_prefix(_split_into_parts(turns_df, turns_per_part))


def _deduplicate_by_prefix(cleaned_df: DataFrame) -> DataFrame:
    hashed_df = (
        cleaned_df.select("conv_id", "part", "place")
        .repartition("conv_id", "part")
        .distinct()
    )
    numbered_df = with_preceding_totals(
        hashed_df, "conv_id", "part", ["place"], {"position": lit(1)}
    )
    turn_hash_cols = hash128_columns(
        "step", "position", "place.content_a", "place.content_b"
    )
    turn_hashes_df = materialize(
        numbered_df.select("conv_id", "part", "position", *turn_hash_cols)
    )

    # Each turn's hash depends on its position, so the XOR of the first k hashes identifies that prefix.
    hash_halves = dict(
        zip(_PREFIX_HASH_COLUMNS, (col("step_a"), col("step_b")), strict=True)
    )
    rolling_hashes_df = with_preceding_totals(
        turn_hashes_df,
        "conv_id",
        "part",
        ["position"],
        hash_halves,
        bit_xor,
        lambda a, b: a.bitwiseXOR(b),
    )
    proper_prefixes_df = (
        rolling_hashes_df.filter(col("position") > 0)
        .select(_PREFIX_HASH_COLUMNS)
        .distinct()
    )
    return (
        turn_hashes_df.groupBy("conv_id")
        .agg(
            count("*").alias("n_turns"),
            *(bit_xor(half).alias(name) for name, half in hash_halves.items()),
        )
        .groupBy(_PREFIX_HASH_COLUMNS)
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.min("n_turns").alias("n_turns"),
            count("*").alias("n_copies"),
        )
        .join(proper_prefixes_df, _PREFIX_HASH_COLUMNS, "left_anti")
        .drop(*_PREFIX_HASH_COLUMNS)
    )


def _trained_spans(turns: Column, template: ChatTemplate) -> Column:
    """Return the [start, end) code point offsets of the text and closing delimiter of each turn with a trained role."""

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = (
            acc["end"]
            + len(template.before_role)
            + length(turn["role"])
            + len(template.after_role)
        )
        end = start + length(turn["text"]) + len(template.after_text)
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(
            turn["role"].isin(*template.trained_roles), extended_spans
        ).otherwise(acc["spans"])
        return struct(end.alias("end"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: long, end: long>>")
    return aggregate(
        turns,
        struct(lit(0).cast("long").alias("end"), empty_spans.alias("spans")),
        accumulate_spans,
    )["spans"]


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations as training text: conv_id, part, n_turns, n_copies, text and trained_spans.

    A conversation of up to `turns_per_part` turns produces one row, part 0, regardless of its turn numbers. A longer
    one is split so that no single task has to aggregate all of it; concatenating its parts in order gives the full
    text. Spans are computed from lengths, so they remain correct if a turn contains the template's delimiters.
    """
    cleaned_df = _split_into_parts(turns_df, turns_per_part)
    maximal_df = materialize(_deduplicate_by_prefix(cleaned_df))

    def render_turn(turn: Column) -> Column:
        prefix, separator, suffix = map(
            lit, (template.before_role, template.after_role, template.after_text)
        )
        return concat(prefix, turn["role"], separator, turn["text"], suffix)

    parts_df = (
        cleaned_df.select("conv_id", "part").distinct().join(maximal_df, "conv_id")
    )
    return (
        cleaned_df.join(parts_df, ["conv_id", "part"])
        .groupBy("conv_id", "part", "n_turns", "n_copies")
        .agg(sort_array(collect_set(struct("place", "role", "text"))).alias("turns"))
        .withColumn("text", concat_ws("", transform("turns", render_turn)))
        .withColumn("trained_spans", _trained_spans(col("turns"), template))
        .drop("turns")
    )
