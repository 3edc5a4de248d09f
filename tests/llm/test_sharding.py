"""Tests for shard balance and assignment stability."""

import zlib
from collections import defaultdict

import pytest

from tests.llm.support import (
    collect_and_check_extra_columns,
    create_documents_df,
    sorted_rows,
    edge_case_rows,
    load_sample_texts,
)
from wardlens.llm import queries, sharding


def shard_sizes(rows):
    """Return the row count of each shard, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [len(slots_by_shard[shard]) for shard in range(max(slots_by_shard) + 1)]


def test_ring_overflow_moves_clockwise_without_displacing_primary_assignments():
    allocations = sharding.allocate_ring_arcs(
        {0: 7, 1: 1, 3: 1}, owners=[0, 1, 0, 2], capacities=[3, 3, 3]
    )
    assert list(allocations) == [
        (0, 3, 0, 0),
        (1, 1, 1, 0),
        (3, 1, 2, 0),
        (0, 2, 1, 1),
        (0, 2, 2, 1),
    ]


def test_shards_are_balanced_with_skewed_ids(spark):
    rows = edge_case_rows() + [
        (n if n % 3 else None, str(n % 50)) for n in range(3_000)
    ]
    result = collect_and_check_extra_columns(
        sharding.assign_shards(create_documents_df(spark, rows))
    )
    assert sorted_rows((row["doc_id"], row["text"]) for row in result) == sorted_rows(
        rows
    )
    sizes = shard_sizes(result)
    assert len(sizes) == 16 and max(sizes) - min(sizes) <= 1


def test_adding_shard_or_rows_reassigns_few_rows(spark):
    def get_assignments(num_rows, num_shards, num_partitions=2):
        docs = spark.range(0, num_rows, 1, num_partitions).toDF("doc_id")
        result = sharding.assign_shards(docs, num_shards, slack=0.05).toPandas()
        assert result["shard"].value_counts().max() <= 1.05 * num_rows / num_shards + 1
        return result.set_index("doc_id")["shard"].sort_index()[:20_000]

    baseline = get_assignments(20_000, 16)
    assert baseline.equals(get_assignments(20_000, 16, num_partitions=5))
    assert (baseline != get_assignments(20_000, 17)).mean() < 2 / 17
    assert (baseline != get_assignments(21_000, 16)).mean() < 0.03


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert sharding.assign_shards(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        sharding.assign_shards(create_documents_df(spark, []), shards=0)


def test_sample_corpus_is_sharded_and_written_without_data_loss(
    spark, small_dir, tmp_path
):
    sharding.write_shards(
        queries.document_shards(spark, small_dir), str(tmp_path / "shards"), 5
    )
    result = spark.read.parquet(str(tmp_path / "shards")).collect()
    texts = {
        doc_id: text.encode() for doc_id, text in load_sample_texts(small_dir).items()
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert sorted_rows(row[:4] for row in result) == sorted_rows(expected)
    assert max(shard_sizes(result)) - min(shard_sizes(result)) <= 1
