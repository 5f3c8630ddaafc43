"""Stationary distribution of a random walk on a weighted graph (PageRank)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.operators.joins import broadcast_if_small, join_null_safe
from tripline.operators.shaping import union_all
from tripline.session import materialize
from tripline.sources.files import IterationState

STEPS_PER_PASS = 6


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Return the transition probability (``chance``) from each ``node`` to each ``target``.

    Teleportation goes through a virtual null node that redistributes mass uniformly, so an
    iteration needs no global aggregate. A self-loop on that node prevents oscillation.
    """
    out_weights = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("_out")
    )
    out_edges = join_null_safe(
        edges.withColumnRenamed("source", "node"), out_weights, ["node"]
    )
    teleport_prob = F.when(F.col("_out") > 0, 1 - damping).otherwise(1.0)
    transition_dfs = [
        out_edges.withColumn("chance", damping * F.try_divide("weight", "_out")),
        nodes.join(out_weights, "node", "left").withColumn("chance", teleport_prob),
        nodes.select(
            F.col("node").alias("target"), F.lit(damping / num_nodes).alias("chance")
        ),
        nodes.sparkSession.range(1).select(F.lit(1 - damping).alias("chance")),
    ]
    return union_all(transition_dfs).select("node", "target", "chance")


def _power_iteration_step(state: DataFrame, transitions: DataFrame) -> DataFrame:
    incoming_mass = F.sum(F.col("mass") * F.col("chance")).alias("mass")
    joined = join_null_safe(state, transitions, ["node"])
    return joined.groupBy(F.col("target").alias("node")).agg(incoming_mass)


def compute_stationary_distribution(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Return each ``node``'s stationary probability (``share``), within a relative tolerance.

    ``edges`` has one row per ``source`` and ``target`` pair, both in ``nodes``, with a ``weight``.
    With probability ``damping`` the walk follows an edge chosen in proportion to its weight;
    otherwise, or at a dangling node, it teleports to a uniformly random node.

    Uses power iteration, with the total mass always summing to 1. Convergence is tested with an
    error bound: if a step changes no node by more than some fraction of the mass it receives from
    teleportation, the relative error of every share is at most twice that fraction.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    nodes = nodes.select("node")
    if not (num_nodes := nodes.count()):
        return nodes.withColumn("share", F.lit(1.0))
    transitions = broadcast_if_small(
        materialize(_build_transitions(nodes, edges, num_nodes, damping))
    )
    teleport_node = nodes.sparkSession.range(1).select(F.lit(1 - damping).alias("mass"))
    state = union_all(
        [nodes.withColumn("mass", F.lit(damping / num_nodes)), teleport_node]
    )
    state_store = IterationState()
    while True:
        for _ in range(STEPS_PER_PASS):
            state = _power_iteration_step(state, transitions)
        state = state_store.advance(state)
        next_state = _power_iteration_step(state, transitions).withColumnRenamed(
            "mass", "next"
        )
        max_delta, teleport_mass = (
            join_null_safe(next_state, state, ["node"])
            .selectExpr(
                "max(abs(next - mass))", "sum(mass) FILTER (WHERE node IS NULL)"
            )
            .first()
        )
        if 2 * max_delta <= tolerance * teleport_mass * damping / num_nodes:
            share = (F.col("mass") / (1 - teleport_mass)).alias("share")
            return state.filter("node IS NOT NULL").select("node", share)
