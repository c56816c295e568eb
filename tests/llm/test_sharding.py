from __future__ import annotations

import bisect
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    uses_python_udf,
    read_table_rows,
)
from tests.support import assert_rows_equal, collect_rows
from tickerloom.llm import queries
from tickerloom.llm.sharding import (
    RING_CELLS,
    assign_shards,
    build_hash_ring,
    compute_shard_capacities,
    write_shards,
)


def assert_balanced_and_contiguous(
    assignments: list[tuple[int, int]], num_shards: int
) -> None:
    counts = Counter(shard for shard, _ in assignments)
    assert max(counts.values()) - min(counts[shard] for shard in range(num_shards)) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]


@pytest.mark.parametrize("slack", [0, 0.05])
def test_assign_shards_matches_sequential_hash_ring_assignment(spark, slack):
    keys_df = spark.range(2_003).toDF("doc_id")
    ring = build_hash_ring(7, 4, seed=0)
    capacities = compute_shard_capacities(2_003, 7, slack)
    loads = Counter()
    expected = []
    hashed_keys = collect_rows(keys_df.select(xxhash64(lit(0), "doc_id"), "doc_id"))
    for cell, _, doc_id in sorted(
        (key_hash % RING_CELLS, key_hash, doc_id) for key_hash, doc_id in hashed_keys
    ):
        start = bisect.bisect_left(ring, (cell,))
        shard = next(
            shard
            for _, shard in ring[start:] + ring[:start]
            if loads[shard] < capacities[shard]
        )
        expected.append((doc_id, shard, loads[shard]))
        loads[shard] += 1
    assert_rows_equal(
        assign_shards(keys_df.repartition(3), 7, slack=slack, virtual_nodes=4), expected
    )


def test_adding_shard_and_rows_reassigns_few_keys(spark):
    before_df = assign_shards(spark.range(20_000), 16, "id")
    after_df = assign_shards(spark.range(21_000), 17, "id")
    assert before_df.join(after_df, ["id", "shard"]).count() > 0.85 * 20_000


def test_handles_hot_keys_null_keys_and_conflicting_columns(spark, like_a_cluster):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(7, "hot")] * 400,
        *((None, f"text {i}") for i in range(91)),
    ]
    docs_df = create_documents_df(spark, rows)
    sharded_df = assign_shards(docs_df, 16)
    assert not uses_python_udf(sharded_df)
    assert sharded_df.columns == docs_df.columns
    assert_rows_equal(
        sharded_df.drop("shard", "slot"), collect_rows(docs_df.drop("shard", "slot"))
    )
    assert_balanced_and_contiguous(collect_rows(sharded_df.select("shard", "slot")), 16)


def test_fewer_rows_than_shards(spark):
    assert_rows_equal(assign_shards(create_documents_df(spark, []), 16), [])
    assert_balanced_and_contiguous(
        collect_rows(assign_shards(spark.range(3), 16, "id").drop("id")), 16
    )


def test_each_file_contains_consecutive_slots_of_one_shard(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500), 2, "id"),
        str(tmp_path / "out"),
        rows_per_file=100,
    )
    for shard in range(2):
        slots_per_file = [
            pq.read_table(path)["slot"].to_pylist()
            for path in tmp_path.glob(f"out/shard={shard}/*.parquet")
        ]
        assert sorted(slots_per_file) == [
            list(range(start, min(start + 100, 250))) for start in (0, 100, 200)
        ]


def test_document_shards_assigns_and_checksums_every_document(spark, small_market):
    actual = collect_rows(queries.document_shards(spark, small_market))
    encoded_docs = [
        (doc_id, text.encode())
        for doc_id, text in read_table_rows(small_market, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in encoded_docs
    ]
    assert_rows_equal([row[:4] for row in actual], expected)
    assert_balanced_and_contiguous([row[4:6] for row in actual], 16)
