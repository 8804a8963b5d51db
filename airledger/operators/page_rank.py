"""Weighted PageRank on an edge list with the columns ``src``, ``dst`` and ``weight``.

Edges and scores stay distributed, and each iteration collects one small fixed-size matrix. State
is written to shared storage between iterations to truncate the lineage and survive executor loss.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.numbers import total
from airledger.operators.frames import union_all
from airledger.operators.joins import lookup_join
from airledger.scratch import materialize

# Each iteration runs twelve propagation steps as the stages of a single query.
_RESIDUAL_COLUMNS = [f"residual_{step}" for step in range(13)]
_LAST_STEP_WEIGHTS = np.eye(len(_RESIDUAL_COLUMNS))[-1]


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``.

    Every node starts with a residual of 1. Each step adds the residuals to the scores and propagates
    them along the edges with damping. Mass lost at dangling nodes would be redistributed uniformly,
    like the initial residuals, so normalizing the scores to sum to 1 accounts for it.

    Each iteration runs several steps and keeps the combination that minimizes the residual
    (reduced-rank extrapolation), which roughly halves the number of shuffles. Once no residual
    exceeds ``tolerance``, each score's relative error is at most about ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    transitions = materialize(_build_transitions(edges, damping), "flows")
    initial_values = {"score": F.lit(0.0), "residual": F.lit(1.0)}
    state = (
        transitions.filter(F.col("is_loop")).select("src").withColumns(initial_values)
    )
    while True:
        steps_df = materialize(_propagate_residuals(transitions, state), "graph-state")
        # The last step is always a candidate and always shrinks the residuals, ensuring convergence.
        candidates = [
            _weighted_state(weights)
            for weights in (_least_squares_weights(steps_df), _LAST_STEP_WEIGHTS)
        ]
        candidate_metrics = steps_df.agg(*map(_convergence_metrics, candidates)).first()
        metrics, best_state = min(
            zip(candidate_metrics, candidates), key=lambda pair: pair[0].left
        )
        state = steps_df.select("src", best_state.alias("best")).select("src", "best.*")
        if not metrics.left or metrics.worst <= tolerance:
            return state.select("src", F.col("score") / F.lit(metrics.mass)).toDF(
                "node", "score"
            )


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Return each edge's damped transition probability (``share``), plus a self-loop per node.

    The zero-weight self-loop preserves a node's state across a step, even with no incoming edges.
    """
    endpoints = union_all(
        [edges.select("src", "weight"), edges.select(F.col("dst").alias("src"))]
    )
    nodes = endpoints.groupBy("src").agg(F.sum("weight").alias("outflow"))
    probability = damping * F.col("weight") / F.col("outflow")
    transitions = lookup_join(edges, nodes, "src", "inner").select(
        "src", "dst", probability, F.lit(False)
    )
    self_loops = nodes.select("src", "src", F.lit(0.0), F.lit(True))
    return union_all(
        df.toDF("src", "dst", "share", "is_loop") for df in (transitions, self_loops)
    )


def _propagate_residuals(transitions: DataFrame, state: DataFrame) -> DataFrame:
    """Return each node's starting score, and its ``_RESIDUAL_COLUMNS`` before and after each step."""
    carried_cols = {"score": "score"} | dict(
        zip(_RESIDUAL_COLUMNS, _RESIDUAL_COLUMNS[1:])
    )
    agg_exprs = [
        F.max(F.when(F.col("is_loop"), F.col(old))).alias(new)
        for new, old in carried_cols.items()
    ]
    agg_exprs.append(
        F.sum(F.col("share") * F.col(_RESIDUAL_COLUMNS[-1])).alias(
            _RESIDUAL_COLUMNS[-1]
        )
    )
    state = state.select(
        "src", "score", *(F.col("residual").alias(name) for name in _RESIDUAL_COLUMNS)
    )
    for _ in _RESIDUAL_COLUMNS[1:]:
        # Each step's output is already partitioned by the next join key, so a step is one shuffle.
        joined_df = transitions.join(state.hint("shuffle_hash"), "src")
        state = joined_df.groupBy(F.col("dst").alias("src")).agg(*agg_exprs)
    return state


def _least_squares_weights(steps_df: DataFrame) -> np.ndarray:
    """Solve for the step weights that sum to 1 and minimize the sum of squared residuals."""
    dot_products = (
        steps_df.select(F.posexplode(F.array(*_RESIDUAL_COLUMNS)), *_RESIDUAL_COLUMNS)
        .groupBy("pos")
        .agg(
            F.array(*(F.sum(F.col("col") * F.col(name)) for name in _RESIDUAL_COLUMNS))
        )
    )
    gram_matrix = np.zeros((len(_RESIDUAL_COLUMNS), len(_RESIDUAL_COLUMNS)))
    for step, gram_row in dot_products.collect():
        gram_matrix[step] = gram_row
    # Each basis vector moves weight from the last step to another, which keeps the sum at 1.
    basis = np.eye(len(_RESIDUAL_COLUMNS))[:-1] - _LAST_STEP_WEIGHTS
    projected_gram = basis @ gram_matrix
    coefficients, *_ = np.linalg.lstsq(
        projected_gram @ basis.T, -projected_gram @ _LAST_STEP_WEIGHTS, rcond=1e-14
    )
    return _LAST_STEP_WEIGHTS + coefficients @ basis


def _weighted_state(weights: np.ndarray) -> Column:
    """Return a node's ``score`` and ``residual`` as a weighted mean over the steps."""

    def weighted_sum(coefficients: np.ndarray) -> Column:
        return sum(
            F.col(name) * coef
            for name, coef in zip(_RESIDUAL_COLUMNS, coefficients.tolist())
        )

    score = F.col("score") + weighted_sum(1 - weights.cumsum())
    return F.struct(score.alias("score"), weighted_sum(weights).alias("residual"))


def _convergence_metrics(state: Column) -> Column:
    abs_residual = F.abs(state["residual"])
    return F.struct(
        total(abs_residual).alias("left"),
        F.max(abs_residual).alias("worst"),
        F.sum(state["score"]).alias("mass"),
    )
