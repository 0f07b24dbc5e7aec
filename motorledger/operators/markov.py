"""The stationary distribution of a random walk with restarts (personalised PageRank).

Solved by Jacobi iteration. Each iteration is one join and one aggregation, materialized once. The
sums needed by the next iteration are collected as observed metrics during that write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when, zeroifnull

from motorledger.operators.joins import lookup
from motorledger.operators.scratch import materialize


def stationary_distribution(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float = 1e-11
) -> DataFrame:
    """Compute each node's stationary probability as ``share``.

    Each node distributes a ``damping`` fraction of its share along its outgoing edges. The remainder,
    or the whole share for a dangling node, restarts according to the ``entry`` distribution.

    Args:
        nodes: Every ``node`` with its restart probability ``entry``; these must sum to 1.
        edges: One row per directed edge from ``node`` to ``other``, with a positive ``weight``.
        damping: The damping factor, strictly between 0 and 1 to guarantee convergence.
        tolerance: Iteration stops once the L1 change in the shares is at most this value.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    is_self_loop = col("node") == col("other")
    weight = col("weight")
    visits = col("visits")
    out_weights = edges.groupBy("node").agg(
        F.sum(weight).alias("total"), F.sum(when(is_self_loop, weight)).alias("staying")
    )
    probability = (damping * weight / col("total")).alias("chance")
    transitions = materialize(
        lookup(edges.where(~is_self_loop), out_weights, "node").select(
            "node", "other", probability
        )
    )
    static_cols = {
        "restart": when(isnull("total"), 1.0).otherwise(1 - damping),
        # Expected steps per arrival. Solving self-loops in closed form saves most iterations.
        "dwell": 1 / (1 - damping * zeroifnull(col("staying") / col("total"))),
    }
    state = (
        lookup(nodes, out_weights, "node")
        .withColumns(static_cols)
        .select("node", "entry", *static_cols)
    )
    state = state.withColumns({"share": lit(0.0), "visits": col("entry")})

    metrics = (
        F.sum(visits),
        F.sum(visits * col("restart")),
        F.sum(F.abs(visits - col("share"))),
    )
    while True:
        observation = Observation()
        state = materialize(state.observe(observation, *metrics))
        total_mass, restart_mass, delta = observation.get.values()
        state = state.withColumn("share", visits / (total_mass or 1))
        if not delta or delta <= tolerance:
            return state.select("node", "entry", "share")
        edge_inflows = transitions.join(state, "node").selectExpr(
            "other AS node", "share * chance AS inflow"
        )
        restart_inflows = state.withColumn(
            "inflow", col("entry") * (restart_mass / total_mass)
        )
        state = (
            restart_inflows.unionByName(edge_inflows, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("entry", *static_cols, "share", "inflow")
                ]
            )
            .withColumn("visits", col("inflow") * col("dwell"))
        )
