"""PageRank with a fixed number of iterations.

In each iteration, every ranked user distributes their rank evenly across their outgoing edges,
including duplicates and self-loops. With N users and damping factor d, a user's new rank is

    (1 - d) / N + d * (received + dangling mass / N)

where the dangling mass is the total rank of users with no outgoing edges. By default, a user who
receives no contributions is dropped permanently, which restricts the ranking to users whose
followers are still ranked. With ``keep_all_vertices``, all users are kept and the ranks sum to 1.

Edges are partitioned once, before the loop. Each iteration shuffles one row per user, plus each
task's partial sums. The dangling mass is collected as a metric while the ranks are checkpointed.
It adds the same amount to every rank in the next iteration, so it can be applied as a correction
afterwards, allowing two iterations to share one checkpoint.

On large graphs, the partial sums approach one row per edge. It is then cheaper to index the users
and iterate on ``blocks``, which shuffles the sums without their ids.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.numeric import sum_or_zero, sum_where
from footfall.operators.graph.blocks import (
    Arrays,
    BlockGraph,
    Tile,
    block_metric,
    aggregate_messages,
    message,
)
from footfall.operators.graph.degrees import degrees
from footfall.operators.graph.edges import PAIR_COLUMNS, weighted_pairs
from footfall.operators.graph.numbering import numbered_pairs, translate
from footfall.plans.joins import PartitionedRows, fits_broadcast
from footfall.plans.ordering import with_position
from footfall.plans.scratch import Checkpoint, materialize

DAMPING = 0.85
ITERATIONS = 10


class RankGraph:
    """Loop-invariant PageRank inputs, built from ``follower, followee, weight`` rows.

    If the raw ``edges`` behind these rows are provided, the indexed graph is built directly from
    them, without evaluating the weighted rows.

    Attributes:
        pair_count: an upper bound on the number of pairs.
        users: ``user_id, out_degree``.
    """

    def __init__(
        self, weighted_edges: DataFrame, edges: DataFrame | None = None
    ) -> None:
        self._weighted = weighted_edges.select(*PAIR_COLUMNS, "weight")
        self._edges = edges
        if edges is None:
            rows = self.pairs.toDF(*PAIR_COLUMNS, "weight")
        else:
            rows = edges.selectExpr(*PAIR_COLUMNS, "1L AS weight")
        endpoints = rows.select(
            "weight", F.posexplode(F.array(*PAIR_COLUMNS)).alias("at", "user_id")
        )
        is_outgoing = F.col("at") == 0
        user_stats = Checkpoint(
            endpoints.groupBy("user_id").agg(
                sum_where(is_outgoing, F.col("weight")).alias("out_degree"),
                F.count_if(is_outgoing).alias("count"),
                F.count_if(~is_outgoing).alias("count_in"),
            ),
            pairs=sum_or_zero(F.col("count")),
        )
        self.users = user_stats.select("user_id", "out_degree")
        self._sizes = user_stats.rows.select("user_id", "count", "count_in")
        self.pair_count = user_stats.metrics["pairs"]

    @classmethod
    def from_edges(cls, edges: DataFrame) -> "RankGraph":
        """Build a graph in which each pair is weighted by its number of occurrences."""
        return cls(weighted_pairs(edges), edges)

    @cached_property
    def pairs(self) -> DataFrame:
        """The materialized pairs as ``user_id, followee, weight``."""
        return materialize(self._weighted).withColumnRenamed("follower", "user_id")

    def fingerprint(self) -> int | None:
        """Return an order-independent checksum of the weighted pairs."""
        return self.pairs.agg(F.bit_xor(F.xxhash64(*self.pairs.columns))).first()[0]

    def out_links(self) -> PartitionedRows:
        """Return the pairs, partitioned for repeated joins on the follower."""
        return PartitionedRows(
            self.pairs, "user_id", sizes=self._sizes.drop("count_in")
        )

    @cached_property
    def index(self) -> Checkpoint:
        """The users with zero-based node ids, as ``user_id, out_degree, node``."""
        numbered = with_position(self.users.rows, [], ["user_id"])
        return Checkpoint(
            numbered.selectExpr("user_id", "out_degree", "position - 1 AS node")
        )

    def arcs(self) -> DataFrame:
        """Return the pairs as ``node, peer, weight``, using the node ids from ``index``."""
        nodes = self.index.select("user_id", "node")
        if self._edges is not None:
            return numbered_pairs(self._edges, nodes, self._sizes)
        arcs = translate(self.pairs, nodes, "user_id", "followee", sizes=self._sizes)
        return arcs.toDF("node", "peer", "weight")

    def blocks(self, value_bytes: int = 8) -> BlockGraph:
        """Return the ``arcs``, partitioned into blocks for iterative processing."""
        return BlockGraph(self.arcs(), self.users.count, self.pair_count, value_bytes)


def join_ranks(out_links: PartitionedRows, ranks: DataFrame) -> DataFrame:
    """Inner join each pair with its follower's ``out_degree`` and ``rank``."""
    return out_links.join(ranks.select("user_id", "out_degree", "rank"))


def contributions(out_links: PartitionedRows, ranks: DataFrame) -> DataFrame:
    """Return the rank contributed along each pair as ``follower, followee, contribution``."""
    return join_ranks(out_links, ranks).selectExpr(
        "user_id AS follower", "followee", "rank * weight / out_degree AS contribution"
    )


def _dangling_mass() -> Column:
    return sum_where(F.col("out_degree") == 0, F.col("rank"))


def dangling_mass(ranks: DataFrame) -> DataFrame:
    """Return one row with the total rank of users who have no outgoing edges."""
    return ranks.agg(_dangling_mass().alias("dangling_mass"))


class RankSummary(NamedTuple):
    """Metrics for one iteration. ``rank_change`` is the total absolute change, if available."""

    round_number: int
    ranked_users: int
    total_rank: float
    dangling_mass: float
    rank_change: float | None = None


def _build_rank_block(
    out_degree: np.ndarray, rank: np.ndarray, is_ranked: np.ndarray, *change: float
) -> Arrays:
    """Build a block of ranks with its ``RankSummary`` metrics. Unranked users have rank 0."""
    metrics = np.array(
        [is_ranked.sum(), rank.sum(), rank[out_degree == 0].sum(), *change]
    )
    return {
        "out_degree": out_degree,
        "rank": rank,
        "ranked": is_ranked,
        "figures": metrics,
    }


def _init_rank_block(size: int, rows: Arrays) -> Arrays:
    out_degree, rank, is_ranked = (
        np.zeros(size, dtype) for dtype in (np.int64, float, bool)
    )
    slots = rows["slot"]
    out_degree[slots], rank[slots], is_ranked[slots] = (
        rows["out_degree"],
        rows["rank"],
        True,
    )
    return _build_rank_block(out_degree, rank, is_ranked)


def _send_ranks(own: Arrays, tile: Tile) -> Arrays | None:
    is_ranked = own["ranked"][tile.near]
    src, dst, weight = (values[is_ranked] for values in tile)
    return message(dst, own["rank"][src] * weight / own["out_degree"][src])


def _update_rank_block(
    base: float, damping: float, keep_all: bool, own: Arrays, inbox: Iterable[Arrays]
) -> Arrays:
    received = np.zeros(len(own["rank"]))
    is_ranked = np.full(len(own["rank"]), keep_all)
    for msg in inbox:
        aggregate_messages(received, [msg])
        is_ranked[np.cumsum(msg["gaps"])] = True
    rank = np.where(is_ranked, base + damping * received, 0.0)
    return _build_rank_block(
        own["out_degree"], rank, is_ranked, np.abs(rank - own["rank"]).sum()
    )


def block_iterations(
    blocks: BlockGraph,
    start_ranks: DataFrame,
    iterations: int,
    uniform_rank: float,
    damping: float = DAMPING,
    keep_all_vertices: bool = False,
) -> Iterator[tuple[RankSummary, DataFrame]]:
    """Yield a summary and ``node, out_degree, rank`` for ``start_ranks`` and for each iteration.

    Each DataFrame is valid only until the next one is requested.
    """
    metric_exprs = {
        name: F.sum(block_metric(i)) for i, name in enumerate(RankSummary._fields[1:])
    }
    state, checkpoint = (
        blocks.pack(start_ranks.select("node", "out_degree", "rank"), _init_rank_block),
        None,
    )
    for iteration in range(iterations + 1):
        checkpoint = Checkpoint(state, replacing=checkpoint, **metric_exprs)
        ranked_users, total, mass, change = (
            checkpoint.metrics[name] for name in metric_exprs
        )
        slots = blocks.unpack(
            checkpoint.rows, "out_degree long, rank double, ranked boolean"
        )
        ranks = slots.filter("ranked").drop("ranked")
        yield RankSummary(iteration, int(ranked_users), total, mass, change), ranks
        base = (1 - damping + damping * mass) * uniform_rank
        receive = partial(_update_rank_block, base, damping, keep_all_vertices)
        state = blocks.step(checkpoint.rows, _send_ranks, checkpoint.rows, receive)


@dataclass(frozen=True)
class PageRank:
    """PageRank on one graph. Ranks are DataFrames of ``user_id, out_degree, rank``.

    ``num_vertices`` overrides N, for a graph that is part of a larger population.
    """

    graph: RankGraph
    damping: float = DAMPING
    keep_all_vertices: bool = False
    num_vertices: int | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1:
            raise ValueError(
                f"damping must be at least 0 and below 1, not {self.damping}"
            )

    @property
    def even_share(self) -> float:
        """The uniform rank, 1 / N."""
        return 1 / (self.num_vertices or self.graph.users.count or 1)

    def initial_ranks(self) -> DataFrame:
        """Return every user with an initial rank of 1 / N."""
        return self.graph.users.rows.withColumn("rank", F.lit(self.even_share))

    def step(
        self, out_links: PartitionedRows, ranks: DataFrame, mass: float
    ) -> DataFrame:
        """Run one iteration, given the dangling mass of ``ranks``.

        Adds a ``received`` column with each user's total contributions. Unranked users have a null
        ``rank``, and a row with a null id collects the dangling mass. User degrees are unioned with
        the contributions, so ``ranks`` is read only once and steps can be chained.
        """
        contrib_expr = (
            "if(out_degree = 0, rank, rank * weight / out_degree) AS contribution"
        )
        contribs = out_links.join(ranks, "right").selectExpr(
            "followee AS user_id", contrib_expr
        )
        totals = (
            self.graph.users.rows.unionByName(contribs, allowMissingColumns=True)
            .groupBy("user_id")
            .agg(
                F.max("out_degree").alias("out_degree"),
                F.sum("contribution").alias("received"),
            )
        )
        received = F.coalesce(
            "received", F.lit(0.0 if self.keep_all_vertices else None)
        )
        rank = (
            1 - self.damping + self.damping * mass
        ) * self.even_share + self.damping * received
        return totals.withColumn("rank", F.when(F.col("user_id").isNotNull(), rank))

    def run(
        self,
        iterations: int = ITERATIONS,
        start_ranks: DataFrame | None = None,
        report: Callable[[RankSummary], None] | None = None,
    ) -> DataFrame:
        """Iterate from ``start_ranks`` or uniform ranks, passing each summary to ``report``."""
        if iterations > 1 and not fits_broadcast(self.graph.users):
            with self.graph.blocks() as blocks:
                return self._run_on_blocks(blocks, iterations, start_ranks, report)
        with self.graph.out_links() as out_links:
            return self.run_on(out_links, iterations, start_ranks, report)

    def _run_on_blocks(
        self,
        blocks: BlockGraph,
        iterations: int,
        start_ranks: DataFrame | None,
        report: Callable[[RankSummary], None] | None,
    ) -> DataFrame:
        index = self.graph.index.rows
        if start_ranks is None:
            ranks = index.withColumn("rank", F.lit(self.even_share))
        else:
            ranks = start_ranks.join(index.select("user_id", "node"), "user_id")
        params = self.even_share, self.damping, self.keep_all_vertices
        for summary, latest_ranks in block_iterations(
            blocks, ranks, iterations, *params
        ):
            if report:
                report(summary)
        return index.join(latest_ranks.drop("out_degree"), "node").select(
            "user_id", "out_degree", "rank"
        )

    def run_on(
        self,
        out_links: PartitionedRows,
        iterations: int,
        start_ranks: DataFrame | None = None,
        report: Callable[[RankSummary], None] | None = None,
    ) -> DataFrame:
        """Like ``run``, but on pre-partitioned pairs that the caller owns and can reuse."""
        ranks = self.initial_ranks() if start_ranks is None else start_ranks
        metric_exprs = {
            "ranked_users": F.count("rank"),
            "total_rank": sum_or_zero(F.col("rank")),
            "dangling_mass": _dangling_mass(),
        }
        summary = RankSummary(0, *ranks.agg(*metric_exprs.values()).first())
        if report:
            report(summary)
            metric_exprs["rank_change"] = sum_or_zero(
                F.expr("abs(coalesce(rank, 0) - previous_rank)")
            )
        metric_exprs["previous_mass"] = sum_where(
            F.col("user_id").isNull(), F.col("received")
        )
        metric_exprs["dangling_users"] = F.count(
            F.when(F.col("out_degree") == 0, F.col("rank"))
        )
        iteration = 0
        mass = summary.dangling_mass
        checkpoint = None
        while iteration < iterations:
            if not report and iteration + 1 < iterations:
                # The intermediate dangling mass is not known yet. Use 0 and correct for it below.
                ranks = filter_ranked(self.step(out_links, ranks, mass))
                mass = 0.0
                iteration += 1
            step_result = self.step(out_links, ranks, mass)
            if report:
                previous_ranks = ranks.selectExpr("user_id", "rank AS previous_rank")
                step_result = step_result.join(previous_ranks, "user_id", "left")
            checkpoint = Checkpoint(step_result, replacing=checkpoint, **metric_exprs)
            iteration += 1
            metrics = dict(checkpoint.metrics)
            correction = (
                self.damping * (metrics.pop("previous_mass") - mass) * self.even_share
            )
            mass = metrics["dangling_mass"] + metrics.pop("dangling_users") * correction
            ranks = filter_ranked(checkpoint.rows).withColumn(
                "rank", F.col("rank") + correction
            )
            if report:
                report(RankSummary(iteration, **metrics))
        return ranks


def filter_ranked(step_result: DataFrame) -> DataFrame:
    """Filter the output of ``PageRank.step`` to users who have a rank."""
    # Filtering on the id as well lets a chained step skip computing the null-id row.
    ranked = step_result.filter("rank IS NOT NULL AND user_id IS NOT NULL")
    return ranked.select("user_id", "out_degree", "rank")


def uniform_ranks(edges: DataFrame) -> DataFrame:
    """Return PageRank's initial ranks, for callers that do not need to iterate."""
    users = Checkpoint(degrees(edges).select("user_id", "out_degree"))
    return users.rows.withColumn("rank", F.lit(1 / (users.count or 1)))


def pagerank(
    edges: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    *,
    keep_all_vertices: bool = False,
    num_vertices: int | None = None,
) -> DataFrame:
    """Return ``user_id, rank`` after a fixed number of PageRank iterations."""
    ranker = PageRank(
        RankGraph.from_edges(edges), damping, keep_all_vertices, num_vertices
    )
    return ranker.run(iterations).select("user_id", "rank")


def refresh_ranks(
    graph: RankGraph, old_ranks: DataFrame, iterations: int = 5
) -> DataFrame:
    """Warm-start PageRank on an updated graph and return ``user_id, old_rank, rank``.

    Existing users start from ``old_ranks`` (``user_id, rank``) and new users from 1 / N, normalized
    to sum to 1. This is close to convergence, so a few iterations suffice. All users are kept.
    """
    ranker = PageRank(graph, keep_all_vertices=True)
    previous_ranks = old_ranks.select("user_id", F.col("rank").alias("old_rank"))
    initial_rank = F.coalesce("old_rank", F.lit(ranker.even_share))
    users = Checkpoint(
        graph.users.rows.join(previous_ranks, "user_id", "left"),
        total=F.sum(initial_rank),
    )
    start_ranks = users.rows.withColumn(
        "rank", initial_rank / users.metrics["total"]
    ).drop("old_rank")
    ranks = ranker.run(iterations, start_ranks)
    return users.rows.join(ranks, "user_id").select("user_id", "old_rank", "rank")
