"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    inline,
    lit,
    regexp_extract_all,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it while iterating over an array."""
    return transform(array(value), lambda x: func(x))[0]


def hash128_columns(prefix: str, *cols: Column | str) -> list[Column]:
    """Return a 128-bit hash as columns `<prefix>_a` and `<prefix>_b`; 64 bits would collide over billions of rows."""
    return [xxhash64(lit(suffix), *cols).alias(f"{prefix}_{suffix}") for suffix in "ab"]


def nested_literal(value: Any, data_type: str) -> Column:
    """Encode nested lists and dicts as one literal, which is much faster to plan than an expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_table(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )
