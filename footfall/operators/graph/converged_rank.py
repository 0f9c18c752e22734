"""PageRank iterated until every user's rank is within a guaranteed error bound.

The converged ranks are proportional to the solution of ``score = 1 + d * incoming``, where d is
the damping factor. This formulation has no dangling mass to redistribute, so several iterations
run as a single Spark job between convergence checks.

If an iteration changes every score by at most ``a + s * score``, the relative error of each score
is at most ``a + s * L``. L is the mean length of the paths contributing to a score, which for N
users is less than ``log(N) / log(1/d) + 1 / (1-d)``.
"""

from collections.abc import Iterable
from math import log

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.graph.blocks import (
    Arrays,
    Tile,
    block_metric,
    aggregate_messages,
    message,
)
from footfall.operators.graph.pagerank import DAMPING, RankGraph
from footfall.plans.scratch import Checkpoint

# Extrapolating over six steps cancels the error from cycles of length 1, 2, 3 and 6.
_STEPS_PER_CHECK = 6


class NotConvergedError(RuntimeError):
    """Raised when the ranks do not converge within the maximum number of iterations."""


class _Iteration:
    """PageRank iteration callbacks that operate on a block of ``score, out_degree`` arrays."""

    def __init__(self, users: int, damping: float) -> None:
        self._damping = damping
        self._path_length = log(max(users, 1)) / -log(damping) + 1 / (1 - damping)

    def start(self, block_size: int, columns: Arrays) -> Arrays:
        """Initialize a block with uniform scores."""
        out_degree = columns["out_degree"][np.argsort(columns["slot"])]
        return {
            "score": np.full(block_size, 1 / (1 - self._damping)),
            "out_degree": out_degree,
        }

    def send(self, state: Arrays, tile: Tile) -> Arrays | None:
        """Send each followee its weighted share of the follower's damped score."""
        transition_prob = tile.weight / state["out_degree"][tile.near]
        return message(
            tile.far, self._damping * state["score"][tile.near] * transition_prob
        )

    def advance(self, state: Arrays, inbox: Iterable[Arrays]) -> Arrays:
        """Aggregate incoming messages into the next iteration's scores."""
        score = aggregate_messages(np.ones(len(state["score"])), inbox)
        return {"score": score, "out_degree": state["out_degree"]}

    def extrapolate(self, previous: Arrays, inbox: Iterable[Arrays]) -> Arrays:
        """Advance one iteration and cancel the slowest-decaying error component.

        That component comes from closed cycles, whose decay rate is known. This is the power
        extrapolation method of Haveliwala, Kamvar, Klein, Manning and Golub (2003).
        """
        updated = self.advance(previous, inbox)
        decay = self._damping**_STEPS_PER_CHECK
        extrapolated = (updated["score"] - decay * previous["score"]) / (1 - decay)
        return updated | {"score": np.maximum(extrapolated, 1.0)}

    def compare(self, previous: Arrays, inbox: Iterable[Arrays]) -> Arrays:
        """Advance one iteration and report total score, total absolute change and maximum error."""
        updated = self.advance(previous, inbox)
        score = updated["score"]
        delta = np.abs(updated["score"] - previous["score"])
        max_error = 2 * np.max(delta / (1 + score / self._path_length), initial=0.0)
        return updated | {"figures": np.array([score.sum(), delta.sum(), max_error])}


def converged_pagerank(
    edges: DataFrame,
    tolerance: float = 1e-3,
    max_iterations: int = 300,
    damping: float = DAMPING,
) -> DataFrame:
    """Return ``user_id, rank`` for every user, with a relative error of at most ``tolerance``.

    Raises:
        NotConvergedError: if the ranks do not converge within ``max_iterations``.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, not at {damping}")
    graph = RankGraph.from_edges(edges)
    iteration = _Iteration(graph.users.count, damping)
    total = F.sum(block_metric(0))
    normalization_error = F.try_divide(F.sum(block_metric(1)), total) * (
        damping / (1 - damping)
    )
    error = F.coalesce(F.max(block_metric(2)) + normalization_error, F.lit(0.0))
    with graph.blocks() as blocks:
        initial = Checkpoint(
            blocks.pack(graph.index.rows.drop("user_id"), iteration.start)
        ).rows
        scores, checkpoint = initial, None
        for check_index in range(max_iterations // (_STEPS_PER_CHECK + 1)):
            updated = scores
            for _ in range(_STEPS_PER_CHECK - 1):
                updated = blocks.step(
                    updated, iteration.send, initial, iteration.advance
                )
            # Extrapolating once is enough. By the second check, the fast-decaying error is gone.
            last_step = (
                (scores, iteration.extrapolate)
                if check_index == 1
                else (initial, iteration.advance)
            )
            checkpoint = Checkpoint(
                blocks.step(updated, iteration.send, *last_step), replacing=checkpoint
            )
            with_metrics = blocks.step(
                checkpoint.rows, iteration.send, checkpoint.rows, iteration.compare
            )
            checkpoint = Checkpoint(
                with_metrics, replacing=checkpoint, total=total, error=error
            )
            scores = checkpoint.rows
            if checkpoint.metrics["error"] <= tolerance:
                rank = F.col("score") / checkpoint.metrics["total"]
                user_scores = graph.index.rows.join(
                    blocks.unpack(scores, "score double"), "node"
                )
                return user_scores.select("user_id", rank.alias("rank"))
    raise NotConvergedError(
        f"ranks are not within {tolerance} after {max_iterations} iterations"
    )
