from __future__ import annotations

from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows_equal, create_df
from tickerloom.llm import frames
from tickerloom.llm.frames import sparse_join, with_preceding_totals, with_label


@pytest.mark.parametrize("sieve_words", [1, frames.SIEVE_WORDS])
def test_sparse_join_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, sieve_words
):
    monkeypatch.setattr(frames, "SIEVE_WORDS", sieve_words)
    keys = [None, 7, *range(300)]
    lookup = {None: "null", **{key: str(key) for key in range(0, 500, 7)}}
    df = create_df(spark, "key BIGINT, word STRING", [(key, "kept") for key in keys])
    lookup_df = create_df(spark, "key INT, value STRING", lookup.items())
    assert_rows_equal(
        sparse_join(df, lookup_df, ["key"], "left"),
        [(key, "kept", lookup.get(key)) for key in keys],
    )
    assert_rows_equal(
        sparse_join(df, lookup_df, ["key"], "left_anti"),
        [(key, "kept") for key in keys if key not in lookup],
    )
    assert sparse_join(df, lookup_df, ["key"], "inner").count() == sum(
        key in lookup for key in keys
    )


@pytest.mark.parametrize("sieve_words", [4, frames.SIEVE_WORDS])
def test_with_label_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, sieve_words
):
    monkeypatch.setattr(frames, "SIEVE_WORDS", sieve_words)
    labels = {None: 3, **{key: key % 3 for key in range(300)}}
    df = create_df(
        spark, "key BIGINT, copies STRING", [(key, "kept") for key in [7, *labels]]
    )
    labelled_df = with_label(
        df,
        create_df(spark, "key BIGINT, copies INT", labels.items()),
        "key",
        "copies",
        range(5),
    )
    assert_rows_equal(
        labelled_df.select("row.*", "copies"),
        [(key, "kept", labels[key]) for key in [7, *labels]],
    )


def test_preceding_totals_accumulate_across_blocks_and_reset_per_group(spark):
    df = create_df(
        spark,
        "g STRING, block INT, n INT",
        [(group, n // 4, n) for group in "ab" for n in range(1, 11)],
    )
    totals_df = with_preceding_totals(
        df, "g", "block", ["n"], {"before": col("n")}
    ).select("g", "n", "before")
    assert_rows_equal(
        totals_df,
        [
            (group, n, total)
            for group in "ab"
            for n, total in enumerate(accumulate(range(10)), start=1)
        ],
    )
