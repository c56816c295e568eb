from __future__ import annotations

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_arrow_table, create_df, collect_rows
from tickerloom.session import ScratchTable, materialize, run_concurrently

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
BENCHMARK_TEXT = generate_text(5_000, 30)


def write_corpus(data_dir: Path, docs=(), labels=(), items=()) -> str:
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, docs), data_dir / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table("doc_id BIGINT, quality INT", labels),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        create_arrow_table("item_id BIGINT, text STRING", items),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def ids_of(docs) -> Counter:
    return Counter(doc_id for (doc_id,) in collect_rows(docs.select("doc_id")))


def test_each_stage_drops_the_expected_documents(spark, tmp_path):
    clean = {i: generate_text(i, 200) for i in range(90)}
    # Generate synthetic low-quality documents by adding symbols to clean text.
    low_quality = {
        100 + i: generate_text(100 + i, 80).replace(" ", "$$$ ") for i in range(12)
    }
    low_quality |= {120: None, 121: "short"}
    duplicates = {
        200: clean[0],
        201: clean[1].replace(".", "!", 2),
        202: f"{clean[1]} and more",
    }
    contaminated = {
        300: f"{generate_text(300, 100)} {' '.join(BENCHMARK_TEXT.split()[5:15])}"
    }
    rows = [
        (doc_id, text, "abc"[doc_id % 3])
        for doc_id, text in (clean | low_quality | duplicates | contaminated).items()
    ]
    labels = [*((i, 1) for i in range(40)), *((100 + i, 0) for i in range(8))]
    data_dir = write_corpus(tmp_path, rows, labels, [(1, BENCHMARK_TEXT)])

    results = [
        with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows)).coalesce(2)
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
        assert results[-1].columns == results[0].columns
    ids = list(map(ids_of, results))
    assert [set(before - after) for before, after in zip(ids[:3], ids[1:])] == [
        set(low_quality),
        set(duplicates),
        set(contaminated),
    ]
    word_counts = Counter()
    for source, text in collect_rows(results[4].select("source", "text")):
        word_counts[source] += len(split_words(text))
    assert word_counts == pytest.approx({"a": 11_250, "b": 4_500, "c": 2_250}, abs=200)
    assert ids[5] == ids[4]
    assert len(set(collect_rows(results[5].select("shard", "slot")))) == ids[5].total()


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, generate_text(2, 50), None),
        *[(20, generate_text(3, 50), None)] * 2,
    ]
    data_dir = write_corpus(tmp_path, items=[(None, None), (1, "ONE")])
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows).coalesce(2)
    filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids, sharded_ids = (
        run_concurrently(
            spark,
            *(
                lambda stage=stage: ids_of(stage(spark, docs, data_dir))
                for _, stage in corpus_pipeline.STAGES
            ),
        )
    )
    input_ids = ids_of(docs)
    assert filtered_ids == Counter([9, None, 20, 20])
    assert input_ids - deduplicated_ids == Counter([5, 20])
    assert input_ids - decontaminated_ids == Counter([3])
    assert mixed_ids == sharded_ids == input_ids


def test_each_stage_handles_null_type_columns(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    docs = spark.sql("SELECT 1L AS doc_id, NULL AS text, NULL AS source")
    jobs = (
        lambda stage=stage: stage(spark, docs, data_dir).count()
        for _, stage in corpus_pipeline.STAGES
    )
    assert run_concurrently(spark, *jobs) == [0, 1, 1, 0, 1]


def test_run_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert (result.columns, result.count()) == (
        ["doc_id", "text", "source", "shard", "slot"],
        0,
    )


def test_run_writes_shards_and_deletes_intermediate_results(
    spark, tmp_path, monkeypatch
):
    scratch_files = []

    def scratch_table_spy(df) -> ScratchTable:
        table = ScratchTable(df)
        scratch_files.append(Path(urlparse(table.rows.inputFiles()[0]).path))
        return table

    monkeypatch.setattr(corpus_pipeline, "ScratchTable", scratch_table_spy)
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    data_dir = write_corpus(
        tmp_path, [(doc_id, generate_text(doc_id, 30), "a") for doc_id in range(20)]
    )
    result = corpus_pipeline.run(spark, data_dir, f"{data_dir}/shards")
    assert [file.exists() for file in scratch_files] == [False, True]
    assert (
        ids_of(spark.read.parquet(f"{data_dir}/shards"))
        == ids_of(result)
        == Counter(range(20))
    )
    with pytest.raises(ValueError, match="max_patterns"):
        corpus_pipeline.run(spark, data_dir, max_patterns=0)
