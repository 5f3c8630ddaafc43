import numpy as np
import pytest

from tests.support import make_df
from tripline.operators.flows import compute_stationary_distribution


def exact_pagerank(node_count, edges, damping=0.85):
    weights = np.zeros((node_count, node_count))
    for source, target, weight in edges:
        weights[source, target] += weight
    weights[weights.sum(axis=1) == 0] = 1
    damped_transitions = damping * weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(node_count, (1 - damping) / node_count)
    return np.linalg.solve(np.eye(node_count) - damped_transitions.T, teleport).tolist()


@pytest.mark.parametrize(
    "edges",
    [[(0, 0, 5), (0, 1, 1), (1, 2, 3), (1, 0, 1), (3, 2, 1)], []],
    ids=["loops, dead ends and unreached nodes", "no edges"],
)
def test_stationary_distribution_matches_exact_pagerank(spark, edges):
    edges_df = make_df(spark, "source bigint, target bigint, weight bigint", edges)
    distribution = sorted(
        compute_stationary_distribution(spark.range(5).toDF("node"), edges_df).collect()
    )
    assert [probability for _, probability in distribution] == pytest.approx(
        exact_pagerank(5, edges), rel=1e-6
    )
