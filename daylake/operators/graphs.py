"""Connected components and PageRank implemented as iterative joins.

Each iteration is checkpointed to shared storage, which truncates the query plan and lets a job
resume from its last iteration after losing executors.
"""

from __future__ import annotations

from itertools import count
from math import inf

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from daylake.operators.joins import join_lookup
from daylake.sources.storage import ScratchDir

_STEPS_PER_ITERATION = 6
_CONVERGENCE_METRICS = {
    "total": "sum(score)",
    "change": "max(abs(score - before))",
    "ratio": (
        "try_divide(sum((score - before) * (before - earlier)), sum(pow(before - earlier, 2)))"
    ),
    "jump": "avg(jump_chance * score)",
    "jump_change": "avg(jump_chance * (score - before))",
}


def _checkpoint_iteration(
    scratch: ScratchDir, iteration: int, df: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Replace the previous checkpoint with ``df``, collecting SQL metrics during the write."""
    observation = Observation()
    observed = df.observe(
        observation, *(F.expr(sql).alias(name) for name, sql in metric_exprs.items())
    )
    checkpointed = scratch.save(observed, f"pass-{iteration}")
    scratch.remove(scratch.path(f"pass-{iteration - 1}"))
    return checkpointed, observation.get


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its connected component.

    ``edges`` has columns ``high`` and ``low``, with ``high > low``. This uses the alternating star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge
    count never grows, and the iteration count is logarithmic in the length of the longest chain.
    """
    scratch = ScratchDir(edges.sparkSession, "components")
    edges = scratch.save(edges.select("high", "low").distinct(), "pass-0")
    for iteration in count(1):
        updated_edges = _small_star(_large_star(edges))
        edges, metrics = _checkpoint_iteration(
            scratch, iteration, updated_edges, moved="count_if(moved)"
        )
        if not metrics["moved"]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return join_lookup(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    updated_edges = join_lookup(
        edges, _find_min_neighbours(edges), ["high"]
    ).selectExpr(
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low <> least AS moved",
    )
    return updated_edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` to within a relative ``tolerance``.

    ``edges`` has ``source``, ``target`` and a positive ``weight``. The walk teleports to a random
    node with probability ``1 - damping``, and always teleports from a dangling node.

    If a step changes no score by more than a fraction ``e`` of the per-node teleport mass, every
    score has a relative error of at most ``e``, or about ``2e`` after normalizing to sum to 1.
    This bound is the convergence criterion, so the number of iterations is not fixed.

    Score deltas decay almost geometrically, so Aitken extrapolation is applied between iterations,
    which halves the iteration count. It is applied only while the deltas keep halving, so it
    cannot prevent the underlying power iteration from converging.
    """
    scratch = ScratchDir(nodes.sparkSession, "page-rank")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = scratch.save(
        _compute_transition_weights(edges, out_weights, damping), "shares"
    )
    initial_state = nodes.join(
        out_weights, F.col("node") == F.col("source"), "left"
    ).selectExpr(
        "node", f"if(outflow IS NULL, 1, 1 - {damping}D) AS jump_chance", "1D AS score"
    )
    state, metrics = _checkpoint_iteration(
        scratch, 0, initial_state, jump="avg(jump_chance)"
    )
    if (teleport_mass := metrics["jump"]) is None:
        return state.select("node", "score")
    min_delta = inf
    for iteration in count(1):
        state, metrics = _checkpoint_iteration(
            scratch,
            iteration,
            _run_power_iteration(state, transitions, teleport_mass),
            **_CONVERGENCE_METRICS,
        )
        if metrics["change"] <= teleport_mass * tolerance / (2 + tolerance):
            return state.select(
                "node", (F.col("score") / metrics["total"]).alias("score")
            )
        decay_ratio = (
            min(metrics["ratio"], damping) if metrics["change"] < min_delta / 2 else 0.0
        )
        min_delta = min(min_delta, metrics["change"])
        extrapolation_factor = decay_ratio / (1 - decay_ratio)
        state = state.withColumn(
            "score", F.expr(f"score + {extrapolation_factor}D * (score - before)")
        )
        teleport_mass = metrics["jump"] + extrapolation_factor * metrics["jump_change"]


def _compute_transition_weights(
    edges: DataFrame, out_weights: DataFrame, damping: float
) -> DataFrame:
    """Compute each edge's damped transition probability as ``share``."""
    transition_weight = (damping * F.col("weight") / F.col("outflow")).alias("share")
    return join_lookup(edges, out_weights, ["source"]).select(
        "source", "target", transition_weight
    )


def _run_power_iteration(
    state: DataFrame, transitions: DataFrame, teleport_mass: float
) -> DataFrame:
    """Run several power iteration steps in one plan, keeping each node's last three scores.

    The three columns apply the same update, offset by one step each, so no step is computed twice.
    """
    score_columns = ("score", "before", "earlier")
    sum_exprs = [F.sum(name).alias(name) for name in ("jump_chance", *score_columns)]
    scores = state
    for step in range(1, _STEPS_PER_ITERATION + 1):
        active_columns, pending_columns = score_columns[:step], score_columns[step:]
        base_exprs = [f"{teleport_mass}D AS {name}" for name in active_columns] + [
            f"score AS {name}" for name in pending_columns
        ]
        contributions = transitions.join(scores, F.expr("source = node")).selectExpr(
            "target AS node", *(f"share * {name} AS {name}" for name in active_columns)
        )
        base_scores = state.selectExpr("node", "jump_chance", *base_exprs)
        scores = (
            base_scores.unionByName(contributions, allowMissingColumns=True)
            .groupBy("node")
            .agg(*sum_exprs)
        )
    return scores
