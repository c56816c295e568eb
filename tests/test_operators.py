"""Test the generic operators against plain Python reference implementations."""

import datetime as dt
import random
from collections import defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import arrow_udf, col, count, desc, lag, spark_partition_id

from tests.support import assert_matches_sql, assert_rows_equal, create_df, collect_rows
from tickerloom.analytics.series import daily_closes
from tickerloom.analytics.sql import TREND_SERIES_SQL
from tickerloom.analytics.summaries import trend_series
from tickerloom.operators import claims
from tickerloom.operators.claims import allocate_in_order
from tickerloom.operators.components import connected_components
from tickerloom.operators.day_sets import build_day_bitmaps, with_membership
from tickerloom.operators.hot_groups import transform_by_group_size, with_neighbours
from tickerloom.operators.incremental import filter_new_rows
from tickerloom.operators.numbering import descending_ranks, number_rows
from tickerloom.operators.tiled_join import tiled_join
from tickerloom.operators.timeline import as_of_join, with_sessions
from tickerloom.sources import read_tables


def day(offset: int) -> dt.date:
    return dt.date(2025, 1, 1) + dt.timedelta(offset)


def test_rows_are_numbered_in_order_across_partitions(spark, like_a_cluster):
    values = random.Random(1).sample(range(10_000), 500)
    df = create_df(spark, "value INT", [(value,) for value in values]).repartition(5)
    ordered = number_rows(df, [desc("value")])
    unordered = number_rows(df)
    assert ordered.rows.select(spark_partition_id()).distinct().count() > 1
    assert_rows_equal(ordered.rows, zip(sorted(values, reverse=True), range(1, 501)))
    assert sorted(number for _, number in collect_rows(unordered.rows)) == list(
        range(1, 501)
    )
    assert (
        ordered.total,
        unordered.total,
        number_rows(df.limit(0), ["value"]).total,
    ) == (500, 500, 0)


def test_row_numbers_are_stable_across_task_retries_and_repeated_actions(
    spark, like_a_cluster
):
    @arrow_udf("double")
    def flaky_random_udf(ids: pa.Array) -> pa.Array:
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise OSError("This task failure is made up for the test.")
        return pa.array(np.random.default_rng().random(len(ids)))

    numbered_df = number_rows(
        spark.range(300, numPartitions=3).withColumn("draw", flaky_random_udf("id")),
        ["draw"],
    ).rows
    rows = sorted(collect_rows(numbered_df), key=lambda row: row[1])
    assert [number for _, _, number in rows] == list(range(1, 301))
    assert sorted(rows) == sorted(collect_rows(numbered_df))


def test_ranks_handle_ties_across_blocks_and_preserve_bigint_precision(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr("tickerloom.operators.numbering._TIE_BLOCK_ROWS", 7)
    choose = random.Random(2).choice
    rows = [
        (
            key,
            choose([None, 0.5, 0.5, -1.25, 1e300]),
            choose([0, 0, 0, -3, 2**60, 2**60 + 1]),
        )
        for key in range(90)
    ]

    def get_expected_rank(row: tuple, column: int) -> int | None:
        non_null_values = [other[column] for other in rows if other[column] is not None]
        return (
            None
            if row[column] is None
            else 1 + sum(value > row[column] for value in non_null_values)
        )

    ranked_df = descending_ranks(
        create_df(spark, "key INT, a DOUBLE, b BIGINT", rows),
        "key",
        {"a_rank": "a", "b_rank": "b"},
    )
    assert_rows_equal(
        ranked_df,
        [
            (row[0], get_expected_rank(row, 1), get_expected_rank(row, 2))
            for row in rows
        ],
    )


@pytest.mark.parametrize("max_group_rows", [4, 135])
def test_moving_average_is_unchanged_when_stocks_are_split_into_blocks(
    spark, odd_market, max_group_rows
):
    prices, stocks = read_tables(spark, odd_market, "stock_prices", "stocks")
    assert_matches_sql(
        trend_series(prices, stocks, max_group_rows=max_group_rows),
        odd_market,
        TREND_SERIES_SQL,
    )


@pytest.mark.parametrize("listed_keys", [1, 100])
def test_daily_closes_are_unchanged_when_hot_keys_are_preaggregated(
    spark, odd_market, monkeypatch, listed_keys
):
    monkeypatch.setattr("tickerloom.operators.hot_groups._MAX_LISTED_KEYS", listed_keys)
    tables = read_tables(spark, odd_market, "stock_prices", "stocks")
    assert_rows_equal(
        daily_closes(*tables, "open", max_group_rows=125),
        collect_rows(daily_closes(*tables, "open")),
    )


def test_hot_key_is_distributed_across_partitions(spark, like_a_cluster):
    stock_id_expr = "IF(id % 3 = 0, 0, id % 200) AS stock_id"
    prices = spark.range(30_000).selectExpr(
        "id AS price_id", stock_id_expr, "20250602 AS date", "1D AS close"
    )

    def with_lag_and_partition_id(df, block_rows=None):
        lagged_df = with_neighbours(
            df,
            ["stock_id"],
            ["price_id"],
            1,
            lambda w: {"lag": lag("close").over(w)},
            block_rows,
        )
        return lagged_df.withColumn("task", spark_partition_id())

    result_df = transform_by_group_size(
        prices,
        "stock_id",
        with_lag_and_partition_id,
        lambda hot_df: with_lag_and_partition_id(hot_df, 200),
        200,
    )
    partition_counts = collect_rows(
        result_df.filter("stock_id = 0").groupBy("task").agg(count("lag"))
    )
    assert sum(row_count for _, row_count in partition_counts) == 10_099
    assert max(row_count for _, row_count in partition_counts) < 3_000


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_filter_new_rows_keeps_unseen_keys_and_keys_with_nulls(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr("tickerloom.session.MAX_BROADCAST_ROWS", max_broadcast_rows)
    existing_df = create_df(spark, "a INT, b INT", [(1, 1), (1, 1), (1, None), (5, 5)])
    batch = [(7, 1, 1), (8, 1, 2), (9, 1, None), (9, 1, None)]
    assert_rows_equal(
        filter_new_rows(
            create_df(spark, "value INT, a INT, b INT", batch), existing_df, ["a", "b"]
        ),
        batch[1:],
    )


def test_day_bitmap_membership_is_exact(spark):
    dates = [*range(20250125, 20250210), -1, 0, 63, 64, 2**31 - 1]
    stored_rows = [(1, date) for date in dates[::3] * 2] + [(1, None), (None, 20250126)]
    lookup_rows = [(stock, date) for stock in (1, 2, None) for date in (*dates, None)]
    schema = "stock_id BIGINT, date INT"
    result_df = with_membership(
        create_df(spark, schema, lookup_rows),
        build_day_bitmaps(create_df(spark, schema, stored_rows)),
        "found",
    )
    assert_rows_equal(
        result_df,
        [(*row, None not in row and row in stored_rows) for row in lookup_rows],
    )


def test_as_of_join_finds_nearest_rows_in_both_directions(spark):
    series = [
        (key, day(offset), key * 100 + offset)
        for key in (1, 2)
        for offset in range(2, 20, key + 2)
    ]
    events = [(key, day(offset)) for key in (1, 2, 3) for offset in range(22)]

    def get_expected_row(key: int, date: dt.date) -> tuple:
        key_rows = [
            (row_date, value) for row_key, row_date, value in series if row_key == key
        ]
        earlier = [value for row_date, value in key_rows if row_date <= date]
        later = [value for row_date, value in key_rows if row_date > date]
        return key, date, max(earlier, default=None), min(later, default=None)

    joined_df = as_of_join(
        create_df(spark, "key INT, date DATE", events),
        create_df(spark, "key INT, date DATE, value INT", series),
        "key",
        "a",
        "b",
    )
    assert_rows_equal(
        joined_df.select("key", "date", "a.value", col("b.value").alias("next")),
        [get_expected_row(*row) for row in events],
    )


def test_session_gap_is_measured_from_running_max_end(spark):
    intervals = create_df(
        spark,
        "key INT, start INT, end INT",
        [(1, 0, 20), (1, 2, 3), (1, 22, 22), (1, 25, 26), (2, 21, 21)],
    )
    sessions = with_sessions(intervals, ["key"], "start", "end", 2).select(
        "start", "session"
    )
    assert_rows_equal(sessions, [(0, 1), (2, 1), (22, 1), (25, 2), (21, 1)])


def test_tiled_join_yields_every_match_once(spark):
    rows = [
        (group, group * 100 + member, tiles)
        for group, tiles in enumerate([1, 2, 5])
        for member in range(12)
    ]
    left, right = (
        create_df(spark, f"grp INT, {side} INT, tiles INT", rows) for side in "ab"
    )
    expected = [
        (group, a, b)
        for group, a, _ in rows
        for other_group, b, _ in rows
        if group == other_group
    ]
    assert_rows_equal(tiled_join(left, right, ["grp"], "a", "b"), expected)


@pytest.mark.parametrize("links_a_batch", [1, 7, 1000])
def test_connected_components_handles_chains_stars_and_cycles(
    spark, configure, links_a_batch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", links_a_batch)
    chain = [(n, n + 1) for n in range(30)]
    star = [(100, n) for n in range(101, 120)]
    edges = [*chain, *star, (200, 201), (201, 202), (202, 200), (201, 200), (300, 300)]
    random.Random(3).shuffle(edges)
    components = defaultdict(list)
    for node, component_id in sorted(
        collect_rows(
            connected_components(create_df(spark, "a INT, b INT", edges), links_a_batch)
        )
    ):
        components[component_id].append(node)
    assert sorted(components.values()) == [
        list(range(31)),
        list(range(100, 120)),
        [200, 201, 202],
        [300],
    ]


def allocate_sequentially(preferences: list[tuple], quota: int) -> list[tuple]:
    allocations = []
    allocated_items = set()
    counts = defaultdict(int)
    for claimant, choice, item in sorted(
        preferences, key=lambda preference: preference[:2]
    ):
        if counts[claimant] < quota and (item is None or item not in allocated_items):
            allocations.append((claimant, choice, item))
            allocated_items.add(item)
            counts[claimant] += 1
    return allocations


PREFERENCES_SCHEMA = "turn INT, choice INT, item INT"
PREFERENCE_LISTS = st.lists(
    st.lists(st.none() | st.integers(0, 7), unique=True, min_size=2),
    min_size=3,
    max_size=6,
)


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(
    contests=st.lists(PREFERENCE_LISTS, min_size=15, max_size=15),
    quota=st.integers(1, 3),
)
def test_allocation_matches_sequential_reference(spark, contests, quota):
    preferences = [
        (group * 10 + claimant, choice, None if item is None else group * 10 + item)
        for group, preference_lists in enumerate(contests)
        for claimant, items in enumerate(preference_lists)
        for choice, item in enumerate(items)
    ]
    allocated_df = allocate_in_order(
        create_df(spark, PREFERENCES_SCHEMA, preferences),
        "turn",
        "item",
        ["choice"],
        quota,
        queue_claimants=12,
    )
    assert_rows_equal(
        allocated_df.select("turn", "choice", "item"),
        allocate_sequentially(preferences, quota),
    )


def test_allocation_conflict_cascades_through_all_claimants(spark):
    preferences = [(0, 0, 0)] + [
        (claimant, choice, claimant - 1 + choice)
        for claimant in range(1, 8)
        for choice in (0, 1)
    ]
    allocated_df = allocate_in_order(
        create_df(spark, PREFERENCES_SCHEMA, preferences), "turn", "item", ["choice"], 1
    )
    assert_rows_equal(
        allocated_df.select("turn", "item"),
        [(claimant, claimant) for claimant in range(8)],
    )


@pytest.mark.parametrize(
    ("queue_claimants", "passes"), [(claims.MAX_QUEUE_CLAIMANTS, 1), (14, 3)]
)
def test_each_allocation_pass_over_a_shared_feed_reads_fewer_rows(
    spark, monkeypatch, queue_claimants, passes
):
    preferences = [
        (claimant, story, story) for claimant in range(40) for story in range(240)
    ]
    rows_read = []
    original_cut_lists = claims._cut_lists

    def cut_lists_spy(pending_df, *args):
        rows_read.append(pending_df.count())
        return original_cut_lists(pending_df, *args)

    monkeypatch.setattr(claims, "_cut_lists", cut_lists_spy)
    allocated_df = allocate_in_order(
        create_df(spark, PREFERENCES_SCHEMA, preferences),
        "turn",
        "item",
        ["choice"],
        6,
        None,
        queue_claimants,
    )
    assert_rows_equal(
        allocated_df.select("turn", "choice", "item"),
        allocate_sequentially(preferences, 6),
    )
    assert len(rows_read) == passes and rows_read == sorted(
        set(rows_read), reverse=True
    )


def test_disjoint_groups_are_allocated_in_one_pass(spark):
    preferences = [
        (claimant, story, claimant % 3 * 100 + story)
        for claimant in range(15)
        for story in range(12)
    ]
    with mock.patch.object(
        claims, "_cut_lists", wraps=claims._cut_lists
    ) as cut_lists_spy:
        allocated_df = allocate_in_order(
            create_df(spark, PREFERENCES_SCHEMA, preferences),
            "turn",
            "item",
            ["choice"],
            2,
            queue_claimants=4,
        )
    assert_rows_equal(
        allocated_df.select("turn", "choice", "item"),
        allocate_sequentially(preferences, 2),
    )
    assert cut_lists_spy.call_count == 1


def make_preference_chain(kind: str, num_claimants: int) -> list[tuple]:
    """Build one connected component in which adjacent claimants have overlapping preferences."""
    builders = {
        "each displaces the next": lambda claimant: range(
            max(2 * claimant - 2, 0), 2 * claimant + 2
        ),
        "none displaces any": lambda claimant: range(2 * claimant, 2 * claimant + 4),
        "both guesses fail": lambda claimant: [
            2 * claimant,
            2 * claimant + 2,
            2 * claimant + 1,
            2 * claimant + 3,
        ],
    }
    return [
        (claimant, choice, item)
        for claimant in range(num_claimants)
        for choice, item in enumerate(builders[kind](claimant))
    ]


@pytest.mark.parametrize(
    ("kind", "passes"),
    [
        ("each displaces the next", 1),
        ("none displaces any", 1),
        ("both guesses fail", 2),
    ],
)
def test_blocks_of_a_long_chain_are_allocated_in_parallel(
    spark, like_a_cluster, kind, passes
):
    preferences = make_preference_chain(kind, 6_000)
    with mock.patch.object(
        claims, "_cut_lists", wraps=claims._cut_lists
    ) as cut_lists_spy:
        allocated_df = allocate_in_order(
            create_df(spark, PREFERENCES_SCHEMA, preferences),
            "turn",
            "item",
            ["choice"],
            2,
            "place",
            500,
        )
    expected = allocate_sequentially(preferences, 2)
    ranks = [
        1 + (i > 0 and expected[i - 1][0] == allocation[0])
        for i, allocation in enumerate(expected)
    ]
    assert_rows_equal(
        allocated_df, [(*allocation, rank) for allocation, rank in zip(expected, ranks)]
    )
    assert cut_lists_spy.call_count == passes
