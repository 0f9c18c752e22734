"""PageRank jobs with persistent state, for resumable runs and incremental updates."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.graph.blocks import BlockGraph
from footfall.operators.graph.changes import apply_changes, valid_changes
from footfall.operators.graph.edges import PAIR_COLUMNS, weighted_pairs
from footfall.operators.graph.pagerank import (
    ITERATIONS,
    PageRank,
    RankGraph,
    block_iterations,
    dangling_mass,
    pagerank,
    filter_ranked,
    refresh_ranks,
)
from footfall.plans.joins import fits_broadcast
from footfall.sources.files import require_path_absent
from footfall.sources.stored import SnapshotTable
from footfall.sources.text import read_tsv, write_tsv


def _compute_edge_checksum(edges: DataFrame) -> str:
    """Compute an order-independent, duplicate-sensitive checksum without shuffling the edges."""
    return str(
        edges.agg(F.sum(F.xxhash64(*PAIR_COLUMNS).cast("decimal(28)"))).first()[0]
    )


class ResumablePageRank:
    """A PageRank run that checkpoints every iteration so that a later run can resume it.

    A large graph is indexed and tiled once. The tiles are saved with the state, ranks are then
    keyed by ``node``, and later runs read the edges only to verify their checksum.
    """

    def __init__(self, spark: SparkSession, state_path: str) -> None:
        self.state = SnapshotTable(spark, state_path)
        self._index = SnapshotTable(spark, f"{self.state.path}/index")
        self._arcs = SnapshotTable(spark, f"{self.state.path}/arcs")

    def completed(self) -> int:
        """Return the number of the last fully checkpointed iteration."""
        return self.state.properties().get("iteration", 0)

    def advance(self, edges: DataFrame, through: int = ITERATIONS) -> DataFrame:
        """Run the remaining iterations up to ``through`` and return ``user_id, rank``."""
        completed = self.completed()
        if completed > through:
            raise ValueError(f"{self.state.path} is already at iteration {completed}")
        if metadata := self.state.properties().get("numbered"):
            if metadata["checksum"] != _compute_edge_checksum(edges):
                raise ValueError(f"{self.state.path} was saved for another graph")
            return self._advance_on_blocks(metadata, completed, through)
        ranker = PageRank(RankGraph.from_edges(edges))
        if (
            not completed
            and ranker.graph.users.count
            and not fits_broadcast(ranker.graph.users)
        ):
            return self._advance_on_blocks(
                self._save_graph(ranker.graph, edges), completed, through
            )
        fingerprint = ranker.graph.fingerprint()
        if completed and self.state.properties()["graph"] != fingerprint:
            raise ValueError(f"{self.state.path} was saved for another graph")
        ranks = self.state.read() if completed else ranker.initial_ranks()
        with ranker.graph.out_links() as out_links:
            for iteration in range(completed + 1, through + 1):
                new_ranks = ranker.step(
                    out_links, ranks, dangling_mass(ranks).first()[0]
                )
                self.state.replace(
                    filter_ranked(new_ranks), iteration=iteration, graph=fingerprint
                )
                ranks = self.state.read()
        return ranks.select("user_id", "rank")

    def _save_graph(self, graph: RankGraph, edges: DataFrame) -> dict:
        """Save the indexed graph and return the metadata to store with each checkpoint."""
        self._index.replace(graph.index.rows)
        blocks = graph.blocks()
        self._arcs.replace(blocks.tiles(), block_count=blocks.block_count)
        return {
            "checksum": _compute_edge_checksum(edges),
            "users": graph.users.count,
            "pairs": graph.pair_count,
        }

    def _saved_blocks(self, metadata: dict) -> BlockGraph:
        args = self._arcs.read(), metadata["users"], metadata["pairs"]
        block_count = self._arcs.properties().get("block_count")
        # Backward compatibility: earlier versions stored one row per arc instead of tiles.
        return (
            BlockGraph.from_tiles(*args, block_count)
            if block_count
            else BlockGraph(*args)
        )

    def _advance_on_blocks(
        self, metadata: dict, completed: int, through: int
    ) -> DataFrame:
        index = self._index.read()
        uniform_rank = 1 / metadata["users"]
        ranks = (
            self.state.read()
            if completed
            else index.withColumn("rank", F.lit(uniform_rank))
        )
        if completed < through:
            with self._saved_blocks(metadata) as blocks:
                steps = block_iterations(
                    blocks, ranks, through - completed, uniform_rank
                )
                for iteration, (_, new_ranks) in enumerate(
                    islice(steps, 1, None), completed + 1
                ):
                    self.state.replace(
                        new_ranks, iteration=iteration, numbered=metadata
                    )
            ranks = self.state.read()
        return index.join(ranks.select("node", "rank"), "node").select(
            "user_id", "rank"
        )

    def finish(
        self, edges: DataFrame, output_path: str, iterations: int = ITERATIONS
    ) -> DataFrame:
        """Complete the run, write ``id<TAB>rank`` lines and return the written ranks."""
        require_path_absent(edges.sparkSession, output_path)
        ranks = self.advance(edges, iterations)
        write_tsv(ranks, output_path)
        return read_tsv(edges.sparkSession, output_path, ranks.schema)


class RankTable:
    """A stored table of all users' ranks, updated incrementally as the graph changes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = SnapshotTable(spark, path)

    def compute(self, edges: DataFrame, iterations: int = ITERATIONS) -> None:
        """Compute PageRank from scratch and overwrite the table."""
        self.table.replace(pagerank(edges, iterations, keep_all_vertices=True))

    def refresh(
        self, edges: DataFrame, change_feed: DataFrame, iterations: int = 5
    ) -> DataFrame:
        """Apply ``change_feed`` to ``edges`` and update the stored ranks.

        Returns the updated table: ``user_id, old_rank, rank``.
        """
        graph = RankGraph(
            apply_changes(weighted_pairs(edges), valid_changes(change_feed))
        )
        self.table.replace(refresh_ranks(graph, self.table.read(), iterations))
        return self.table.read()
