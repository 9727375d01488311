"""Iterative graph algorithms implemented with joins and aggregations.

Each iteration is materialized to shared storage, which truncates the lineage and survives executor loss.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    stack,
    struct,
    when,
    xxhash64,
)

from matchlake.operators.joins import skew_safe_join
from matchlake.runtime import ScratchTable, materialize

LINKS_PER_CHUNK = 100_000
STEPS_PER_ITERATION = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that shares an edge (``source``, ``target``) with another.

    A component is identified by an arbitrary member. Each iteration merges every node into the node with
    the lowest hash within two hops (local contraction). Stars and cliques collapse in one iteration, and
    even a long chain takes logarithmically many iterations over a shrinking set of edges.
    """
    neighbours = _symmetrize_edges(edges)
    mappings = []
    while not mappings or not neighbours.isEmpty():
        representatives = _assign_representatives(neighbours, seed=len(mappings))
        mappings.append(representatives)
        contracted = neighbours.join(representatives.toDF("node", "source"), "node")
        neighbours = _symmetrize_edges(
            contracted.join(representatives.toDF("neighbour", "target"), "neighbour")
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        merged = mapping.join(
            components.toDF("component", "later"), "component", "left"
        )
        components = merged.select(
            "node", coalesce("later", "component").alias("component")
        )
    return components


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    is_relay: Callable[[Column], Column] = lambda node: lit(False),
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` in the edges (``source``, ``target``, ``weight``).

    A relay node is unscored and forwards all incoming rank, representing a many-to-many link with few edges.
    Redistributing the score of dangling nodes uniformly only rescales the solution, so it is left to the
    final normalisation.
    """
    edges = materialize(edges)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    source_damping = when(is_relay(col("source")), 1.0).otherwise(damping)
    share = (source_damping * col("weight") / col("outgoing")).alias("share")
    transitions = skew_safe_join(edges, out_weights, ["source"]).select(
        "source", "target", share
    )
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    is_ranked = ~is_relay(col("node"))
    values = solve_steady_state(
        nodes.withColumn("base", is_ranked.cast("double")), transitions
    ).where(is_ranked)
    total = values.agg(F.sum("value")).scalar()
    return values.select("node", (col("value") / total).alias("score"))


def solve_steady_state(
    nodes: DataFrame,
    edges: DataFrame,
    tolerance: float = 1e-10,
    max_iterations: int = 500,
) -> DataFrame:
    """Solve ``value[target] = base[target] + sum(share * value[source])`` for every ``node``.

    Values must decay as they propagate along the edges. Each iteration propagates the residual for
    several steps and then takes the linear combination of those steps that minimises it (restarted
    GMRES). This needs far fewer shuffles than fixed-point iteration, which remains the fallback.
    """
    edges = _chunk_edges(nodes, edges)
    state = edges.where("own").selectExpr(
        "source", "chunks", "0D AS value", "base AS step_0"
    )
    edges = edges.drop("chunks", "base")
    checkpoint = None
    for _ in range(max_iterations):
        for step in range(STEPS_PER_ITERATION):
            state = _propagate_step(state, edges, step)
        previous_checkpoint = checkpoint
        checkpoint = ScratchTable(state)
        if previous_checkpoint:
            previous_checkpoint.discard()
        state, max_residual = _combine_steps(checkpoint.rows)
        if max_residual <= tolerance:
            checkpoint.discard_at_exit()
            return state.selectExpr("source AS node", "value")
    raise ArithmeticError(f"no steady state within {max_iterations} passes")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = stack(lit(2), "source", "target", "target", "source").alias(
        "node", "neighbour"
    )
    return materialize(
        edges.where(col("source") != col("target")).select(both_directions).distinct()
    )


def _assign_representatives(neighbours: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(node_col, lit(seed)).alias("hash"), col(node_col).alias("id")
        )

    one_hop_min = neighbours.groupBy("node").agg(
        F.min(least(sort_key("node"), sort_key("neighbour")))
    )
    two_hop_candidates = skew_safe_join(
        neighbours, one_hop_min.toDF("neighbour", "best"), ["neighbour"]
    )
    return materialize(
        two_hop_candidates.groupBy("node").agg(F.min("best").id.alias("component"))
    )


def _chunk_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Split high-degree nodes' edges into chunks, and add a self-loop (``own``) to carry each node's state."""
    self_loops = nodes.selectExpr(
        "node AS source", "node AS target", "0D AS share", "true AS own", "base"
    )
    edges = self_loops.unionByName(edges, allowMissingColumns=True)
    chunk_counts = edges.groupBy("source").agg(
        ceil(count("*") / LINKS_PER_CHUNK).alias("chunks")
    )
    chunk = pmod(xxhash64("target"), col("chunks"))
    return materialize(
        skew_safe_join(edges, chunk_counts, ["source"]).withColumn("chunk", chunk)
    )


def _propagate_step(state: DataFrame, edges: DataFrame, step: int) -> DataFrame:
    """Add the next step's column by propagating the current one along the edges.

    The merge hint prevents a broadcast join, which would collect the state or edges to the driver on every step.
    """
    state_aggs = (
        F.expr(f"sum(if(own, {name}, 0)) AS {name}") for name in state.columns[1:]
    )
    return (
        state.selectExpr("*", "explode(sequence(0, chunks - 1)) AS chunk")
        .join(edges.hint("merge"), ["source", "chunk"])
        .groupBy(col("target").alias("source"))
        .agg(*state_aggs, F.expr(f"sum(share * step_{step}) AS step_{step + 1}"))
    )


def _combine_steps(propagated: DataFrame) -> tuple[DataFrame, float]:
    """Return the updated state and its maximum absolute residual.

    Uses either least-squares or unit weights, whichever gives the smaller L1 residual.
    """
    step_cols = [f"step_{step}" for step in range(STEPS_PER_ITERATION + 1)]
    deltas = [f"({before} - {after})" for before, after in pairwise(step_cols)]

    def build_weighted_sum(weights: list[float], terms: list[str]) -> str:
        return " + ".join(
            f"{weight!r}D * {term}" for weight, term in zip(weights, terms)
        )

    candidate_weights = [
        _solve_least_squares(propagated, deltas, "step_0"),
        [1.0] * STEPS_PER_ITERATION,
    ]
    residuals = [
        f"step_0 - ({build_weighted_sum(weights, deltas)})"
        for weights in candidate_weights
    ]
    norms = propagated.selectExpr(
        *(f"array(sum(abs({expr})), max(abs({expr})))" for expr in residuals)
    ).first()
    best_index = norms.index(min(norms))
    value_expr = f"value + {build_weighted_sum(candidate_weights[best_index], step_cols)} AS value"
    state = propagated.selectExpr(
        "source", "chunks", value_expr, f"{residuals[best_index]} AS step_0"
    )
    return state, norms[best_index][1] or 0.0


def _solve_least_squares(df: DataFrame, terms: list[str], target: str) -> list[float]:
    """Return the least-squares weights of ``terms`` against ``target``, using the normal equations."""
    inner_products = (
        df.selectExpr("*", f"posexplode(array({', '.join(terms)}, {target}))")
        .groupBy("pos")
        .agg(*(F.expr(f"sum(col * {term})") for term in terms))
    )
    gram = np.zeros((len(terms) + 1, len(terms)))
    for position, *sums in inner_products.collect():
        gram[position] = sums
    return np.linalg.lstsq(gram[:-1], gram[-1])[0].tolist()
