"""Jobs that load and update typed tables for the follower graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.graph.changes import (
    CHANGE_ORDER,
    as_initial_follows,
    follow_history,
    last_changes,
    rejected_changes,
    valid_changes,
)
from footfall.operators.graph.edges import (
    PAIR_COLUMNS,
    malformed_edge_lines,
    pairs,
    parse_edges,
    weighted_pairs,
)
from footfall.operators.graph.numbering import translate, user_index
from footfall.plans.joins import broadcast_if_small
from footfall.plans.ordering import explode_positions
from footfall.plans.scratch import Checkpoint, materialize, temporary
from footfall.sources.files import require_path_absent
from footfall.sources.stored import KeyedTable, SnapshotTable, bucket_by_hash
from footfall.sources.tables import write_parquet


def load_edge_table(
    lines: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Store ``follower, followee, weight`` and quarantine malformed lines; return the table."""
    spark = lines.sparkSession
    SnapshotTable(spark, quarantine_path).replace(malformed_edge_lines(lines))
    table = SnapshotTable(spark, table_path)
    table.replace(weighted_pairs(parse_edges(lines)))
    return table.read()


def write_indexed_graph(edges: DataFrame, output_path: str) -> DataFrame:
    """Write the ``users`` index and all ``edges`` as index pairs; return the user index."""
    require_path_absent(edges.sparkSession, output_path)
    # Joins cannot spread identical rows across partitions, so aggregate duplicate edges into
    # weights first and explode them afterwards.
    weighted_edges = materialize(weighted_pairs(edges))
    index = Checkpoint(user_index(weighted_edges))
    indexed_edges = explode_positions(
        translate(weighted_edges, index, *PAIR_COLUMNS), F.col("weight")
    )
    write_parquet(indexed_edges.select(*PAIR_COLUMNS), f"{output_path}/edges")
    return write_parquet(index.rows, f"{output_path}/users")


def write_follow_history(
    edges: DataFrame, change_feed: DataFrame, table_path: str
) -> DataFrame:
    """Write the validity intervals of each follow pair; return the stored table."""
    table = SnapshotTable(edges.sparkSession, table_path)
    table.replace(follow_history(pairs(edges), valid_changes(change_feed)))
    return table.read()


class FollowTable:
    """A table of follow pairs that stores the latest change for each pair.

    Unfollowed pairs are kept as tombstones so that an older, late-arriving follow cannot restore
    them. A merge reads only the buckets containing affected pairs and writes only those pairs.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark, path, PAIR_COLUMNS, bucket_by_hash(*PAIR_COLUMNS)
        )

    def create(self, edges: DataFrame) -> None:
        """Initialize the table from ``edges`` if it does not exist."""
        if not self.table.exists():
            self.table.upsert(as_initial_follows(pairs(edges)))

    def read(self) -> DataFrame:
        """Return ``follower, followee, last_changed_at`` for active follows."""
        active_follows = self.table.read().filter("is_follow")
        return active_follows.select(
            *PAIR_COLUMNS, F.col("changed_at").alias("last_changed_at")
        )

    def news(self, latest_changes: Checkpoint) -> DataFrame:
        """Return the ``last_changes`` rows that are newer than the stored state.

        The added ``held`` column indicates whether the follow was active before the change.
        """
        changed_pairs = broadcast_if_small(latest_changes.select(*PAIR_COLUMNS))
        bucket_rows = self.table.read(self.table.buckets_of(latest_changes.rows))
        matched_rows = bucket_rows.join(changed_pairs, PAIR_COLUMNS, "left_semi")
        stored_state = matched_rows.select(
            *PAIR_COLUMNS,
            F.struct(*CHANGE_ORDER).alias("stored"),
            F.col("is_follow").alias("held"),
        )
        is_newer = F.col("stored").isNull() | (
            F.struct(*CHANGE_ORDER) > F.col("stored")
        )
        updates = latest_changes.rows.join(stored_state, PAIR_COLUMNS, "left").filter(
            is_newer
        )
        return updates.drop("stored").fillna(False, ["held"])

    def record(self, updates: DataFrame) -> None:
        """Upsert the updates returned by ``news``."""
        self.table.upsert(updates.drop("held"))

    def merge(self, change_feed: DataFrame, quarantine_path: str) -> None:
        """Apply the valid changes from a change feed and quarantine the rest."""
        SnapshotTable(change_feed.sparkSession, quarantine_path).replace(
            rejected_changes(change_feed)
        )
        with temporary(last_changes(valid_changes(change_feed))) as latest_changes:
            self.record(self.news(latest_changes))
