import math

import numpy as np
import pytest

from tests.support import assert_same_rows, get_executed_plan, make_df
from tripline.operators.retrieval import find_nearest_neighbours


@pytest.mark.parametrize("block_elements", [1_000_000, 12], ids=["broadcast", "blocks"])
def test_nearest_neighbours_match_brute_force_search(spark, block_elements):
    rng = np.random.default_rng(4)
    query_vectors = rng.normal(size=(7, 4))
    corpus_vectors = np.tile(rng.normal(size=(10, 4)), (2, 1))
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0] * 3,
        [1.0, 1.0, 1.0, None],
        [1.0, 1.0, 1.0, math.nan],
    ]
    queries_df = make_df(
        spark,
        "q int, embedding array<double>",
        enumerate(query_vectors.tolist() + invalid_vectors),
    )
    corpus_df = make_df(
        spark,
        "id int, embedding array<double>",
        enumerate(corpus_vectors.tolist() + invalid_vectors),
    )

    expected = []
    for query_id, query in enumerate(query_vectors):
        similarities = [
            sum(query * vector) / (math.hypot(*query) * math.hypot(*vector))
            for vector in corpus_vectors
        ]
        top_ids = sorted(
            range(len(corpus_vectors)), key=lambda index: -similarities[index]
        )[:3]
        expected += [
            (query_id, rank, vector_id, float(similarities[vector_id]))
            for rank, vector_id in enumerate(top_ids, 1)
        ]

    neighbours_df = find_nearest_neighbours(
        queries_df, corpus_df, "q", "id", 4, 3, block_elements
    )
    assert_same_rows(neighbours_df.collect(), expected)
    _, upstream_plan = get_executed_plan(neighbours_df).split("MapInArrow")
    assert "Exchange" not in upstream_plan
