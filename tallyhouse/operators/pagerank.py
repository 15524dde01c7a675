"""Weighted PageRank, accelerated by reduced-rank extrapolation (Sidi, 2008)."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyhouse.operators.joins import repeated_join, salted_join
from tallyhouse.sources.workspace import checkpoint

STEPS_PER_CYCLE = 10
# A node's residual after each step of a cycle, and the differences between consecutive residuals.
WAVE_COLUMNS = [f"wave_{step}" for step in range(STEPS_PER_CYCLE + 1)]
WAVE_DELTA_EXPRS = [
    f"({column} - {next_column})"
    for column, next_column in zip(WAVE_COLUMNS, WAVE_COLUMNS[1:])
]


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the ``score`` of each ``node`` from distinct edges with ``source``, ``target`` and a positive ``weight``.

    Teleportation is uniform, and dangling nodes distribute their score evenly. Scores are therefore proportional to
    the expected visits of random walks that start once at every node and stop instead of teleporting, so no step
    needs a global sum. Iterates until the residual (``pending``) bounds the total score error within ``tolerance``.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = salted_join(edges, out_weights, ["source"]).select(
        col("source").alias("node"),
        "target",
        (damping * col("weight") / col("outgoing")).alias("share"),
    )
    # A self-loop with a null share preserves each node's own columns across a step.
    links = checkpoint(
        transitions.unionByName(
            nodes.select("node", col("node").alias("target")), allowMissingColumns=True
        )
    )

    state = nodes.selectExpr("node", "0D AS visits", "1D AS pending")
    residual_norm = float(links.count())
    total_visits = 1.0
    with repeated_join(links, ["node"]) as join_links:
        while 2 * residual_norm > tolerance * (1 - damping) * total_visits:
            state, residual_norm, total_visits = _run_cycle(state, join_links)
    return state.select("node", (col("visits") / total_visits).alias("score"))


def _run_cycle(
    state: DataFrame, join_links: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, float, float]:
    """Run one cycle of iterations, then extrapolate. Return the new state, its L1 residual norm and total visits."""
    state = state.withColumnRenamed("pending", WAVE_COLUMNS[0])
    passthrough_aggs = [
        expr(f"sum(if(share IS NULL, {name}, 0)) AS {name}")
        for name in ["visits", *WAVE_COLUMNS]
    ]
    for step, (column, next_column) in enumerate(zip(WAVE_COLUMNS, WAVE_COLUMNS[1:])):
        incoming_mass = expr(f"coalesce(sum(share * {column}), 0) AS {next_column}")
        state = (
            join_links(state)
            .groupBy(expr("target AS node"))
            .agg(*passthrough_aggs[: step + 2], incoming_mass)
        )
    state = checkpoint(state)

    # Plain iteration always converges, so fall back to it when extrapolation leaves a larger residual.
    candidates = [
        _extrapolation_sql(weights)
        for weights in (_fit_extrapolation_weights(state), [0.0] * STEPS_PER_CYCLE)
    ]
    sums = state.selectExpr(
        *[
            f"array(sum(abs({residual_sql})), sum({visits_sql}))"
            for visits_sql, residual_sql in candidates
        ]
    ).first()
    (residual_norm, total_visits), (visits_sql, residual_sql) = min(
        zip(sums, candidates)
    )
    return (
        state.selectExpr(
            "node", f"{visits_sql} AS visits", f"{residual_sql} AS pending"
        ),
        residual_norm,
        total_visits,
    )


def _extrapolation_sql(weights: list[float]) -> tuple[str, str]:
    """Build SQL for the extrapolated visits and residual, scaling each step's residual but the last by ``1 + weight``."""
    added_visits = " + ".join(
        f"{1 + weight!r}D * {column}" for column, weight in zip(WAVE_COLUMNS, weights)
    )
    correction = " + ".join(
        f"{weight!r}D * {delta}" for delta, weight in zip(WAVE_DELTA_EXPRS, weights)
    )
    return f"visits + {added_visits}", f"{WAVE_COLUMNS[-1]} - ({correction})"


def _fit_extrapolation_weights(state: DataFrame) -> list[float]:
    """Fit the extrapolation weights that minimize the residual, using least squares on a small Gram matrix."""
    terms = [*WAVE_DELTA_EXPRS, WAVE_COLUMNS[-1]]
    upper_indices = np.triu_indices(len(terms))
    sums = state.selectExpr(
        *[f"sum({terms[row]} * {terms[column]})" for row, column in zip(*upper_indices)]
    ).first()
    gram = np.zeros((len(terms), len(terms)))
    gram[upper_indices] = gram.T[upper_indices] = list(sums)
    norms = np.sqrt(np.diag(gram)[:-1])
    norms[norms == 0] = 1
    scaled_weights, *_ = np.linalg.lstsq(
        gram[:-1, :-1] / np.outer(norms, norms), gram[:-1, -1] / norms, rcond=1e-13
    )
    return (scaled_weights / norms).tolist()
