"""Recommend accounts to follow, using follow probabilities estimated from past follows.

Candidates are generated for three reasons:

* ``friends``: the user's followees follow the account; more such followees raise the score;
* ``follow_back``: the account follows the user; fewer unreciprocated followers raise the score;
* ``popular``: the account is gaining followers overall.

For each reason and strength, the model stores a conversion rate: the fraction of candidates in the
initial graph that were followed during the training period. An account's score is the maximum over
its reasons. The overall top k is therefore contained in the top candidates of each reason, so no
other accounts need to be scored.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.graph.edges import PAIR_COLUMNS, links
from footfall.operators.graph.numbering import NumberedGraph, translate
from footfall.operators.graph.suggestions import suggest_nodes
from footfall.plans.joins import skew_join, with_group_totals
from footfall.plans.ordering import explode_positions, top_per_group, with_position
from footfall.plans.scratch import Checkpoint, materialize

_ARC = ["node", "peer"]
_BUCKET = ["reason", "strength"]
# Smoothing prior: add this many negative examples per bucket so small buckets are not overrated.
_PRIOR_CHANCES = 20


def _log2_bucket(count: str) -> Column:
    return F.ceil(F.log2(count))


def _personalized_candidates(follows: Checkpoint, suggestions: DataFrame) -> DataFrame:
    """Return ``node, peer, reason, strength`` for ``friends`` and ``follow_back`` candidates."""
    friends = suggestions.select(*_ARC, F.lit("friends"), _log2_bucket("via_count"))
    unreciprocated = Checkpoint(
        follows.rows.toDF("peer", "node").join(follows.rows, _ARC, "left_anti")
    )
    with_counts = with_group_totals(unreciprocated, "node", F.count("*").alias("count"))
    follow_backs = with_counts.select(
        *_ARC, F.lit("follow_back"), -_log2_bucket("count")
    )
    return friends.union(follow_backs).toDF(*_ARC, *_BUCKET)


class FollowRecommender:
    """Follow recommender trained on ``edges`` and the valid ``changes`` before ``test_from``.

    Attributes:
        rates: ``reason, strength, score`` for the personalized reasons; at most about 100 rows.
    """

    def __init__(
        self, edges: DataFrame, changes: DataFrame, test_from: date, k: int = 10
    ) -> None:
        self._k = k
        self._graph = NumberedGraph(edges)
        follows = changes.filter("is_follow")
        is_train = F.col("changed_at").cast("date") < test_from
        self._held_out = follows.filter(~is_train)
        initial_links = self._graph.links
        self._taken = Checkpoint(
            self._new_links(follows.filter(is_train), initial_links)
        )
        self._known = Checkpoint(initial_links.rows.unionByName(self._taken.rows))
        self._suggested = materialize(suggest_nodes(initial_links, k))
        self._wanted = materialize(self._positions_wanted())
        self.rates = materialize(self._learn_rates())
        self._appeal = materialize(self._learn_appeal())
        self._best = materialize(self._recommend())

    def recommendations(self) -> DataFrame:
        """Return ``user_id, position, recommended_id, score``, excluding previous followees."""
        top_k = self._best.select("node", "position", "peer", "score")
        with_user_ids = self._graph.with_ids(top_k, *_ARC)
        return with_user_ids.toDF("user_id", "position", "recommended_id", "score")

    def appeal(self) -> DataFrame:
        """Return ``user_id, score``: each account's popularity-based follow probability."""
        return self._graph.with_ids(self._appeal, "peer").toDF("user_id", "score")

    def held_out_hits(self) -> DataFrame:
        """Count held-out follows and the top-k hits of the model and a most-followed baseline."""
        targets = materialize(self._new_links(self._held_out, self._known))
        follower_counts = self._counted(self._graph.links.rows, "score")
        # Only users with a held-out follow can score a hit, so limit the baseline to them.
        test_users = self._wanted.join(
            targets.select("node").distinct(), "node", "left_semi"
        )
        baseline = self._top(self._heads(follower_counts, test_users))
        with_hits = targets.join(self._best.select(*_ARC, "score"), _ARC, "left").join(
            baseline.select(*_ARC, "position"), _ARC, "left"
        )
        return with_hits.agg(
            F.count("*").alias("targets"),
            F.count("score").alias("model_hits"),
            F.count("position").alias("most_followed_hits"),
        )

    def _new_links(self, follows: DataFrame, existing: Checkpoint) -> DataFrame:
        indexed_links = translate(
            links(follows), self._graph.index, *PAIR_COLUMNS
        ).toDF(*_ARC)
        return indexed_links.join(existing.rows, _ARC, "left_anti")

    def _counted(self, arcs: DataFrame, output_column: str) -> DataFrame:
        """Return the in-degree in ``arcs`` of every user, keyed by ``peer``."""
        in_degrees = arcs.groupBy("peer").agg(F.count("*").alias(output_column))
        return (
            self._graph.index.select(peer="node")
            .rows.join(in_degrees, "peer", "left")
            .fillna(0)
        )

    def _learn_rates(self) -> DataFrame:
        positives = self._taken.rows.withColumn("taken", F.lit(True))
        buckets = (
            _personalized_candidates(self._graph.links, self._suggested)
            .join(positives, _ARC, "left")
            .groupBy(*_BUCKET)
            .agg((F.count("taken") / (F.count("*") + _PRIOR_CHANCES)).alias("share"))
        )
        # A running maximum keeps scores monotonic in strength within each reason.
        score = F.max("share").over(Window.partitionBy("reason").orderBy("strength"))
        return buckets.select(*_BUCKET, score.alias("score"))

    def _learn_appeal(self) -> DataFrame:
        """Score popularity as the mean of observed and expected new followers, per non-follower.

        The expected number is proportional to the account's initial follower count.
        """
        initial_links = self._graph.links
        new_followers = self._counted(self._taken.rows, "new")
        counts = self._counted(initial_links.rows, "old").join(new_followers, "peer")
        expected = F.col("old") * (
            max(self._taken.count, 1) / max(initial_links.count, 1)
        )
        non_followers = self._graph.index.count - F.col("old")
        return counts.select(
            "peer", ((F.col("new") + expected) / 2 / non_followers).alias("score")
        )

    def _positions_wanted(self) -> DataFrame:
        """Return the global ranking depth each user needs to find k accounts not yet followed."""
        out_degrees = self._counted(self._known.rows.toDF("peer", "node"), "followed")
        return out_degrees.select(
            F.col("peer").alias("node"), (F.col("followed") + 1 + self._k).alias("last")
        )

    def _heads(self, scores: DataFrame, users: DataFrame) -> DataFrame:
        """Return ``node, peer, score`` for at least each user's top k accounts not yet followed."""
        max_depth = self._wanted.agg(F.max("last")).scalar()
        ranking = with_position(scores, [], [F.desc("score"), "peer"])
        top_ranked = Checkpoint(ranking.filter(F.col("position") <= max_depth))
        # Only the few followed accounts within a user's ranking depth need to be excluded.
        ranked_follows = skew_join(
            self._known.rows, top_ranked.select("peer", "position"), "peer"
        )
        within_depth = ranked_follows.join(users, "node").filter("position <= last")
        excluded = materialize(within_depth.select(*_ARC))
        required_depth = F.coalesce("count", F.lit(0)) + 1 + self._k
        exclusion_counts = users.join(excluded.groupBy("node").count(), "node", "left")
        user_depths = materialize(
            exclusion_counts.select("node", required_depth.alias("last"))
        )
        candidates = skew_join(
            explode_positions(user_depths, F.col("last")), top_ranked, "position"
        )
        eligible = candidates.filter("node != peer").join(excluded, _ARC, "left_anti")
        return eligible.select(*_ARC, "score")

    def _top(self, scored: DataFrame) -> DataFrame:
        return top_per_group(scored, self._k, "node", F.desc("score"), "peer")

    def _suggested_now(self) -> DataFrame:
        """Refresh the suggestions, recomputing them only for users with new training follows."""
        active_users = Checkpoint(self._taken.rows.select("node").distinct())
        unchanged = self._suggested.join(active_users.rows, "node", "left_anti")
        return unchanged.unionByName(
            suggest_nodes(self._known, self._k, only=active_users)
        )

    def _recommend(self) -> DataFrame:
        # A strength unseen in training falls back to the score of the next lower observed one.
        rates = F.broadcast(self.rates.withColumnRenamed("strength", "needed"))
        personalized = _personalized_candidates(
            self._known, self._suggested_now()
        ).join(rates, "reason")
        candidate_dfs = [
            personalized.filter("strength >= needed"),
            self._heads(self._appeal, self._wanted),
        ]
        scored = reduce(
            DataFrame.union, (df.select(*_ARC, "score") for df in candidate_dfs)
        )
        return self._top(scored.groupBy(*_ARC).agg(F.max("score").alias("score")))
