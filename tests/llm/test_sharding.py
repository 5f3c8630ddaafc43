import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import edge_case_rows
from tests.support import as_multiset
from tripline.llm.queries import document_shards
from tripline.llm.sharding import (
    Shard,
    even_layout,
    moved_documents,
    plan_shards,
    assign_shard,
    write_shards,
)

NUM_KEYS = 20_000


def collect_shard_assignments(spark, *layouts):
    shard_cols = [
        assign_shard(F.col("id"), layout).alias(f"s{n}")
        for n, layout in enumerate(layouts)
    ]
    return spark.range(NUM_KEYS).select(*shard_cols).toArrow().to_pydict().values()


def assert_proportional_to_weights(assignments, weights):
    expected = {
        shard: NUM_KEYS * weight / sum(weights.values())
        for shard, weight in weights.items()
    }
    assert Counter(assignments) == pytest.approx(expected, rel=0.1)


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    ]
    assert as_multiset((row.shard, row.slot) for row in rows) == as_multiset(expected)


def test_adding_a_shard_moves_rows_only_to_the_new_shard(spark):
    assignments_by_layout = collect_shard_assignments(
        spark, *map(even_layout, range(1, 14))
    )
    for new_shard, (before, after) in enumerate(
        pairwise(assignments_by_layout), start=1
    ):
        assert {
            to_shard
            for from_shard, to_shard in zip(before, after)
            if from_shard != to_shard
        } == {new_shard}
        assert_proportional_to_weights(after, dict.fromkeys(range(new_shard + 1), 1))


def test_assignment_follows_weights_regardless_of_layout_order(spark):
    layout = [
        Shard(0, "east", "a", 1),
        Shard(1, "east", "a", 2),
        Shard(2, "east", "b", 4),
        Shard(3, "west", "a", 3),
        Shard(4, "west", "a", 9, in_service=False),
    ]
    assignments, reordered_assignments = collect_shard_assignments(
        spark, layout, layout[::-1]
    )
    assert_proportional_to_weights(assignments, {0: 1, 1: 2, 2: 4, 3: 3})
    assert assignments == reordered_assignments


def test_increasing_shard_weight_moves_rows_only_into_subtrees_containing_it(spark):
    old_layout = even_layout(27, shards_per_rack=3, racks_per_region=3)
    new_layout = [replace(old_layout[0], weight=4), *old_layout[1:]]
    moves = moved_documents(
        spark.range(NUM_KEYS).toDF("doc_id"), old_layout, new_layout
    ).collect()
    assert 0.05 * NUM_KEYS < len(moves) < 0.25 * NUM_KEYS
    for move in moves:
        assert any(
            move.to_shard < subtree_size <= move.from_shard
            for subtree_size in (1, 3, 9)
        )


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, "r", "a", 0)], [Shard(0, "r", "a")] * 2]
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        assign_shard(F.col("id"), layout)


def test_edge_case_rows_get_sizes_and_contiguous_slots(odd_docs, no_docs):
    rows = plan_shards(odd_docs, even_layout(3)).collect()
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text in edge_case_rows()
    ]
    assert as_multiset(row[:3] for row in rows) == as_multiset(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded_docs
    )
    assert len({(row.doc_id, row.shard) for row in rows}) == len(dict(encoded_docs))
    assert_contiguous_slots(rows)
    assert plan_shards(no_docs, even_layout(3)).collect() == []


def test_write_shards_preserves_rows_and_matches_plan(spark, odd_docs, tmp_path):
    shard_col = write_shards(odd_docs, even_layout(3), str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert as_multiset(stored_df.drop(shard_col)) == as_multiset(odd_docs)
    planned_df = plan_shards(odd_docs, even_layout(3)).select("doc_id", "shard")
    assert as_multiset(stored_df.select("doc_id", shard_col)) == as_multiset(planned_df)


def test_sample_shard_assignments(spark, samples):
    rows = document_shards(spark, str(samples / "sf0.01")).collect()
    assert {row.shard for row in rows} == set(range(8))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}
    assert_contiguous_slots(rows)
