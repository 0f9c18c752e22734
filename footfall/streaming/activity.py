"""Streaming detection of bursts, sessions and follow-backs in follow and unfollow events.

Lateness is determined by each change's ``received_at``, regardless of the micro-batch it arrives
in. Changes that are too late or invalid are written to ``<path>/rejected``. All others are
processed regardless of arrival order, so there is no watermark or executor state. Deduplicated
changes are stored in a table partitioned by day, and each batch reads only the surrounding days.
"""

from abc import abstractmethod
from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.dates import epoch_micros, timedelta_to_micros, interval_literal
from footfall.operators.graph.changes import (
    CHANGE_ORDER,
    merge_sessions,
    rejected_changes,
    partial_sessions,
    valid_changes,
)
from footfall.operators.graph.edges import PAIR_COLUMNS, is_self_loop
from footfall.plans.joins import broadcast_if_small, pairing_join, skew_join
from footfall.plans.scratch import Checkpoint, scratch_scope
from footfall.sources.stored import DELETED, KeyedTable, bucket_by_day
from footfall.streaming.job import StreamJob, is_batch_committed

MAX_DELAY = timedelta(hours=24)


def _format_duration(duration: timedelta) -> str:
    return f"{timedelta_to_micros(duration)} microseconds"


def _read_surrounding_rows(
    table: KeyedTable, df: DataFrame, margin: timedelta
) -> DataFrame:
    """Read the daily buckets within ``margin`` of ``df``, which must have the table's columns."""
    if not table.exists():
        return df.limit(0)
    days = ceil(margin / timedelta(days=1))
    offsets = range(-days, days + 1)
    return table.read(
        {day + offset for day in table.buckets_of(df) for offset in offsets}
    )


class _ActivityJob(StreamJob):
    """Base class for jobs that derive ``table`` from valid changes received within ``max_delay``."""

    table: KeyedTable

    def __init__(self, spark: SparkSession, path: str, max_delay: timedelta) -> None:
        super().__init__(spark, path)
        self.changes = KeyedTable(
            spark, f"{self.path}/changes", CHANGE_ORDER, bucket_by_day("changed_at")
        )
        self._max_delay = max_delay

    def read(self) -> DataFrame:
        return self.table.read()

    @abstractmethod
    def _update(self, new_changes: DataFrame, batch_id: int) -> None:
        """Upsert the results affected by previously unseen changes, recording ``batch_id``."""

    def _writers(self, source: DataFrame) -> list[DataStreamWriter]:
        on_time_changes = valid_changes(source, self._max_delay).drop("received_at")
        return [
            self._on_updates(on_time_changes, self._apply),
            self._appending(rejected_changes(source, self._max_delay), "rejected"),
        ]

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        # Write results first: a retried batch treats changes as new only until they are stored.
        with scratch_scope(self.spark):
            incoming = Checkpoint(changes.distinct())
            stored_ids = _read_surrounding_rows(
                self.changes, incoming.rows, timedelta(0)
            ).select("change_id")
            incoming_ids = broadcast_if_small(incoming.select("change_id"))
            duplicate_ids = stored_ids.join(incoming_ids, "change_id", "left_semi")
            new_changes = Checkpoint(
                incoming.rows.join(duplicate_ids, "change_id", "left_anti")
            )
            if not is_batch_committed(self.table, batch_id):
                self._update(new_changes.rows, batch_id)
            if new_changes.count:
                self.changes.upsert(new_changes.rows)

    def _with_context(self, new_changes: DataFrame, margin: timedelta) -> DataFrame:
        """Union new changes with stored changes within ``margin``, adding an ``is_new`` flag."""
        stored = _read_surrounding_rows(self.changes, new_changes, margin).withColumn(
            "is_new", F.lit(False)
        )
        return stored.unionByName(new_changes.withColumn("is_new", F.lit(True)))


class LiveFollowBursts(_ActivityJob):
    """Detect follower spikes, stored as alerts of ``followee, window_start, followers, follows``.

    An alert is written as soon as a sliding window has ``min_followers`` distinct followers. Every
    window affected by a subsequent change is recomputed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_delay: timedelta = MAX_DELAY,
        *,
        min_followers: int = 10,
        length: timedelta = timedelta(hours=1),
        slide: timedelta = timedelta(minutes=15),
    ) -> None:
        super().__init__(spark, path, max_delay)
        key = ["followee", "window_start"]
        self.table = KeyedTable(
            spark, f"{self.path}/alerts", key, bucket_by_day("window_start")
        )
        self._min_followers = min_followers
        self._length = length
        self._window = F.window(
            "changed_at", _format_duration(length), _format_duration(slide)
        )

    def _in_windows(self, changes: DataFrame) -> DataFrame:
        windowed = changes.filter("is_follow").select(*PAIR_COLUMNS, self._window)
        return windowed.select(
            *PAIR_COLUMNS, F.col("window.start").alias("window_start")
        )

    def _update(self, new_changes: DataFrame, batch_id: int) -> None:
        key = self.table.key
        affected_windows = Checkpoint(
            self._in_windows(new_changes).select(*key).distinct()
        )
        follows = self._in_windows(self._with_context(new_changes, self._length))
        counts_per_follower = follows.groupBy(*key, "follower").count()
        alerts = (
            skew_join(
                counts_per_follower,
                affected_windows,
                key,
                "left_semi",
                skewed_like=follows,
            )
            .groupBy(*key)
            .agg(F.count("*").alias("followers"), F.sum("count").alias("follows"))
            .filter(F.col("followers") >= self._min_followers)
        )
        self.table.upsert(alerts, batch=batch_id)


class LiveFollowSessions(_ActivityJob):
    """Sessionize each follower's changes, splitting on inactivity longer than ``gap``.

    Output columns: ``follower, session_start, session_end, follows, unfollows``.

    Spark's session windows emit a session only after the watermark passes it, a day too late to
    stop mass following. This job merges each batch into the stored sessions immediately.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_delay: timedelta = MAX_DELAY,
        *,
        gap: timedelta = timedelta(minutes=30),
    ) -> None:
        super().__init__(spark, path, max_delay)
        key = ["follower", "session_start"]
        self.table = KeyedTable(
            spark, f"{self.path}/sessions", key, bucket_by_day("session_start")
        )
        self._gap = gap

    def _update(self, new_changes: DataFrame, batch_id: int) -> None:
        batch_sessions = Checkpoint(partial_sessions(new_changes, self._gap))
        # The longest session so far bounds the lookback needed to find sessions still open.
        max_duration_micros = self.table.properties().get("longest_micros", 0)
        margin = timedelta(microseconds=max_duration_micros) + 2 * self._gap
        followers = broadcast_if_small(batch_sessions.select("follower"))
        stored_sessions = _read_surrounding_rows(
            self.table, batch_sessions.rows, margin
        )
        candidates = stored_sessions.join(followers, "follower", "left_semi")
        merged = merge_sessions(candidates.unionByName(batch_sessions.rows), self._gap)
        # A stored session's key is stale if it now starts earlier or merged into the previous one.
        joined = merged.join(candidates.select(*self.table.key), self.table.key, "full")
        duration_micros = epoch_micros(F.col("session_end")) - epoch_micros(
            F.col("session_start")
        )
        updates = Checkpoint(
            joined.withColumn(DELETED, F.col("session_end").isNull()),
            longest_micros=F.greatest(
                F.max(duration_micros), F.lit(max_duration_micros)
            ),
        )
        self.table.upsert(updates.rows, batch=batch_id, **updates.metrics)


class LiveFollowBacks(_ActivityJob):
    """Detect follows reciprocated ``within`` a time limit, storing both changes in one row.

    Each match is written once, by the batch containing whichever of its changes arrives last.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_delay: timedelta = MAX_DELAY,
        *,
        within: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(spark, path, max_delay)
        self.table = KeyedTable(
            spark, f"{self.path}/matches", ["change_id", "back_change_id"]
        )
        self._within = within

    def _update(self, new_changes: DataFrame, batch_id: int) -> None:
        pair_key = F.struct(
            F.least(*PAIR_COLUMNS).alias("one"),
            F.greatest(*PAIR_COLUMNS).alias("other"),
        )
        affected_pairs = Checkpoint(
            new_changes.select(pair_key.alias("couple")).distinct()
        )
        context = self._with_context(new_changes, self._within).filter(
            F.col("is_follow") & ~is_self_loop()
        )
        candidates = skew_join(
            context.withColumn("couple", pair_key),
            affected_pairs,
            "couple",
            "left_semi",
        )
        follows = Checkpoint(candidates.drop("couple")).rows
        # A follow-back falls in the same time bucket as the original follow or in the next one.
        time_bucket = F.floor(
            epoch_micros(F.col("changed_at")) / timedelta_to_micros(self._within)
        )
        initial_follows = follows.withColumn(
            "stretch", F.explode(F.array(time_bucket, time_bucket + 1))
        )
        follow_backs = follows.withColumn("stretch", time_bucket).selectExpr(
            "stretch",
            "followee AS follower",
            "follower AS followee",
            "change_id AS back_change_id",
            "changed_at AS back_changed_at",
            "is_new AS back_is_new",
        )
        matches = (
            pairing_join(initial_follows, follow_backs, [*PAIR_COLUMNS, "stretch"])
            .filter("(is_new OR back_is_new) AND back_changed_at > changed_at")
            .filter(
                F.col("back_changed_at")
                <= F.col("changed_at") + interval_literal(self._within)
            )
            .select(*self.table.key, *PAIR_COLUMNS, "changed_at", "back_changed_at")
        )
        self.table.upsert(matches, batch=batch_id)
