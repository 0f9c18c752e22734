"""Live follower counts from a stream of edge lines or of follow and unfollow events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from footfall.jobs.graph_tables import FollowTable
from footfall.operators.graph.changes import (
    last_changes,
    rejected_changes,
    valid_changes,
)
from footfall.operators.graph.degrees import TOP_FOLLOWED, follower_counts
from footfall.operators.graph.edges import parse_edges
from footfall.plans.joins import broadcast_if_small
from footfall.plans.ordering import top_rows
from footfall.plans.scratch import Checkpoint, temporary
from footfall.sources.stored import KeyedTable, SnapshotTable, bucket_by_hash
from footfall.streaming.job import StreamJob, is_batch_committed


class LiveTopFollowed(StreamJob):
    """Maintain the ``k`` most-followed users from a stream with one edge per ``line``.

    Output columns: ``position, followee, count``.
    """

    def __init__(self, spark: SparkSession, path: str, k: int = TOP_FOLLOWED) -> None:
        super().__init__(spark, path)
        self.table = SnapshotTable(spark, f"{self.path}/top")
        self._k = k

    def read(self) -> DataFrame:
        return self.table.read()

    def _writers(self, source: DataFrame) -> list[DataStreamWriter]:
        return [self._on_updates(follower_counts(parse_edges(source)), self._publish)]

    def _publish(self, updates: DataFrame, _: int) -> None:
        # Counts never decrease, so only the previous top k and the updated users are candidates.
        if self.table.exists():
            updates = self.table.read().drop("position").unionByName(updates)
        counts = updates.groupBy("followee").agg(F.max("count").alias("count"))
        self.table.replace(top_rows(counts, self._k, F.desc("count"), "followee"))


class LiveFollowerCounts(StreamJob):
    """Maintain follower counts from a stream of changes, tolerating late and duplicate events.

    Output columns: ``followee, start_followers, followers``.

    Any pair may change at any time, so the state is as large as the graph and is stored in a
    ``FollowTable`` instead of on the executors. Invalid changes go to ``<path>/rejected``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.pairs = FollowTable(spark, f"{self.path}/pairs")
        self.table = KeyedTable(
            spark, f"{self.path}/counts", ["followee"], bucket_by_hash("followee")
        )

    def create(self, edges: DataFrame) -> None:
        """Store the initial graph if it does not exist. Must be called before the first batch."""
        self.pairs.create(edges)
        if not self.table.exists():
            counts = follower_counts(self.pairs.read()).select(
                "followee", "count", "count"
            )
            self.table.upsert(counts.toDF("followee", "start_followers", "followers"))

    def read(self) -> DataFrame:
        return self.table.read()

    def _writers(self, source: DataFrame) -> list[DataStreamWriter]:
        return [
            self._on_updates(valid_changes(source), self._apply),
            self._appending(rejected_changes(source), "rejected"),
        ]

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        # Write counts first: a retried batch sees the same updates only until the pairs are stored.
        with temporary(last_changes(changes)) as latest, temporary(
            self.pairs.news(latest)
        ) as updates:
            if not is_batch_committed(self.table, batch_id):
                self.table.upsert(self._new_counts(updates), batch=batch_id)
            self.pairs.record(updates.rows)

    def _new_counts(self, updates: Checkpoint) -> DataFrame:
        affected_followees = broadcast_if_small(updates.select("followee"))
        follower_delta = F.col("is_follow").cast("long") - F.col("held").cast("long")
        return (
            self.table.read(self.table.buckets_of(updates.rows))
            .join(affected_followees, "followee", "left_semi")
            .union(updates.rows.select("followee", F.lit(0), follower_delta))
            .groupBy("followee")
            .agg(
                *(F.sum(name).alias(name) for name in ("start_followers", "followers"))
            )
        )
