"""Find accounts with similar audiences (follower sets) using an exact set-similarity join.

Candidates are pruned with the PPJoin filters (Xiao, Wang, Lin and Yu, 2008) and the bitmap filter
(Sandes, Teodoro and Melo, 2020), none of which produce false negatives. Accounts with identical
audiences, of which a link farm can have thousands, are deduplicated so that only one
representative enters the join.

Followers are encoded as integers, and audiences up to a size limit are stored as a single array.
Larger audiences keep one row per member, so that no task has to hold one in memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.graph.components import connected_labels
from footfall.operators.graph.degrees import degrees
from footfall.operators.graph.edges import PAIR_COLUMNS, is_self_loop
from footfall.operators.graph.numbering import with_row_index
from footfall.plans.joins import (
    broadcast_if_small,
    counting_join,
    pairing_join,
    skew_join,
    with_group_totals,
)
from footfall.plans.ordering import with_position
from footfall.plans.scratch import Checkpoint, materialize

MIN_AUDIENCE = 5
# Maximum size of an audience stored as a single array.
MAX_LISTED = 4096
# Followers with more outgoing edges than this are high-degree. For all other followers, account
# pairs are generated locally without a join.
MAX_PAIRED = 64

_OTHER = ["other", "other_size", "other_signature", "other_remain"]
_SIGNATURE_WORDS = 4
# Prevents floating-point rounding from rejecting a value that lies exactly on a bound.
_SLACK = 1 - 1e-12


def _fingerprint_aggregates() -> list[Column]:
    """Return aggregates for audience size, bitmap signature (a bit flip per member) and digest."""
    bit_index = f"pmod(xxhash64(follower), {64 * _SIGNATURE_WORDS})"
    signature_words = [
        F.expr(
            f"bit_xor(if({bit_index} div 64 = {word}, shiftleft(1L, int({bit_index} % 64)), 0L))"
        )
        for word in range(_SIGNATURE_WORDS)
    ]
    digest_words = (F.bit_xor(F.xxhash64(F.lit(seed), "follower")) for seed in range(2))
    return [
        F.count("*").alias("size"),
        F.array(*signature_words).alias("signature"),
        F.array(*digest_words).alias("digest"),
    ]


def _build_audiences(
    edges: DataFrame, min_audience: int
) -> tuple[Checkpoint, DataFrame, Column]:
    """Build each account's audience, with followers indexed by ascending out-degree.

    Returns:
        A tuple of each account's fingerprint and sorted ``members`` (null above ``MAX_LISTED``),
        ``follower, followee, position`` rows for the members of those oversized audiences, and a
        predicate that matches high-degree followers.
    """
    edges = edges.select(*PAIR_COLUMNS).filter(~is_self_loop())
    # These degrees include duplicate edges, but any follower ordering yields the same matches.
    is_low_degree = F.col("out_degree").between(1, MAX_PAIRED)
    degree_counts = Checkpoint(degrees(edges), quiet=F.count_if(is_low_degree))
    out_degrees = degree_counts.select(
        follower="user_id", followees="out_degree"
    ).rows.filter("followees > 0")
    follower_index = Checkpoint(
        with_row_index(out_degrees, "number", "followees", "follower")
    )
    indexed_edges = counting_join(edges, follower_index, "follower", out_degrees)
    follows = Checkpoint(
        indexed_edges.selectExpr("number AS follower", "followee", "followees")
    )
    in_degrees = degree_counts.select(followee="user_id", count="in_degree").rows

    def filter_follows(audiences: Checkpoint, how: str) -> DataFrame:
        filtered = skew_join(follows.rows, audiences, "followee", how, sizes=in_degrees)
        return filtered.select(*follows.rows.columns)

    def find_oversized(audiences: DataFrame) -> Checkpoint:
        return Checkpoint(
            audiences.filter(F.col("count") > MAX_LISTED).select("followee")
        )

    oversized = find_oversized(
        filter_follows(find_oversized(in_degrees), "left_semi")
        .groupBy("followee")
        .count()
    )
    large_members = with_position(
        filter_follows(oversized, "left_semi"), ["followee"], ["followees", "follower"]
    )
    large_members = materialize(large_members.select(*PAIR_COLUMNS, "position"))
    # Repartition first to shuffle one integer per link instead of a partially aggregated signature.
    grouped = (
        filter_follows(oversized, "left_anti")
        .repartition("followee")
        .groupBy("followee")
    )
    small_audiences = grouped.agg(
        *_fingerprint_aggregates(),
        F.sort_array(F.collect_list("follower")).alias("members"),
    )
    large_audiences = large_members.groupBy("followee").agg(*_fingerprint_aggregates())
    accounts = small_audiences.unionByName(large_audiences, allowMissingColumns=True)
    accounts = Checkpoint(
        accounts.filter(F.col("size") >= min_audience), replacing=follows
    )
    return accounts, large_members, F.col("follower") >= degree_counts.metrics["quiet"]


def _is_candidate_pair(min_jaccard: float) -> Column:
    total_size = F.col("size") + F.col("other_size")
    min_overlap = total_size * (_SLACK * min_jaccard / (1 + min_jaccard))
    hamming_distance = sum(
        F.bit_count(F.col("signature")[word].bitwiseXOR(F.col("other_signature")[word]))
        for word in range(_SIGNATURE_WORDS)
    )
    return (
        F.expr("size < other_size OR (size = other_size AND followee < other)")
        & (F.least("remain", "other_remain") >= min_overlap)
        & (total_size - hamming_distance >= 2 * min_overlap)
    )


class _AudienceSimilarityJoin:
    """Set-similarity self-join over deduplicated audiences.

    With members sorted by ascending out-degree, two similar audiences must share a member in their
    prefixes, so only the prefixes are joined. An account that follows half the graph sorts last in
    every audience and generates no candidate pairs.

    Attributes:
        twins: ``followee, first, size`` for every account that meets the minimum audience size,
            where ``first`` is the representative of all accounts with an identical audience.
        smaller: prefix rows with a high-degree ``follower``, used to match a ``followee`` against
            audiences of equal or larger size.
        larger: prefix rows with a high-degree ``follower``, used to match an ``other`` against
            audiences of equal or smaller size.
    """

    def __init__(self, edges: DataFrame, min_jaccard: float, min_audience: int) -> None:
        if not 0 < min_jaccard <= 1:
            raise ValueError(
                f"min_jaccard must be above 0 and at most 1, not {min_jaccard}"
            )
        self._min_jaccard = min_jaccard
        accounts, large_members, is_high_degree = _build_audiences(edges, min_audience)
        digests = accounts.select("followee", "size", "digest")
        grouped = with_group_totals(digests, "digest", F.min("followee").alias("first"))
        self.twins = Checkpoint(grouped.select("followee", "first", "size"))
        duplicates = Checkpoint(
            self.twins.rows.filter("followee != first").select("followee")
        )
        deduplicated = accounts.rows.join(
            broadcast_if_small(duplicates), "followee", "left_anti"
        )
        representatives = Checkpoint(deduplicated.drop("digest"))
        accounts.discard()
        self._lists = representatives.select("followee", "members")
        small_members = representatives.rows.select(
            "*", F.posexplode("members").alias("at", "follower")
        )
        near_limit_members = small_members.filter(
            F.col("size") >= _SLACK * min_jaccard * MAX_LISTED
        )
        self._large_follows = large_members.select(*PAIR_COLUMNS).union(
            near_limit_members.select(*PAIR_COLUMNS)
        )

        large_audiences = Checkpoint(representatives.rows.filter("members IS NULL"))
        enriched = skew_join(large_members, large_audiences, "followee").withColumn(
            "at", F.col("position") - 1
        )
        members = small_members.unionByName(enriched.drop("position")).selectExpr(
            *PAIR_COLUMNS, "size", "signature", "size - at AS remain"
        )
        remaining_fraction = F.col("remain") / F.col("size")
        prefixes = members.filter(remaining_fraction >= _SLACK * min_jaccard)
        # The smaller audience of a match needs a higher overlap fraction, so its prefix is shorter.
        self._leads_smaller = remaining_fraction >= _SLACK * 2 * min_jaccard / (
            1 + min_jaccard
        )
        self._quiet = prefixes.filter(~is_high_degree)
        high_degree_rows = materialize(prefixes.filter(is_high_degree))
        self.smaller = high_degree_rows.filter(self._leads_smaller)
        self.larger = high_degree_rows.toDF("follower", *_OTHER)

    def matches(self, raw_candidates: DataFrame) -> DataFrame:
        """Verify candidates from a join of ``smaller`` and ``larger`` against the Jaccard threshold.

        Returns:
            ``followee, other, common_followers, jaccard`` for each matching pair.
        """
        key_cols = ["followee", "other", "size", "other_size"]
        filtered = raw_candidates.filter(_is_candidate_pair(self._min_jaccard))
        is_large = F.col("other_size") > MAX_LISTED
        candidates = Checkpoint(
            filtered.select(*key_cols).distinct(), large=F.count_if(is_large)
        )
        small_candidates = candidates.rows.filter(~is_large)
        other_lists = self._lists.select(other="followee", other_members="members")
        with_members = skew_join(small_candidates, self._lists, "followee")
        with_members = skew_join(
            with_members, other_lists, "other", skewed_like=small_candidates
        )
        overlap = F.size(F.array_intersect("members", "other_members")).cast("long")
        overlap_counts = with_members.select(
            *key_cols, overlap.alias("common_followers")
        )
        if candidates.metrics["large"]:
            follows = self._large_follows
            common_followers = pairing_join(
                follows, candidates.rows.filter(is_large), "followee"
            ).join(
                follows.toDF("follower", "other"), ["follower", "other"], "left_semi"
            )
            overlap_counts = overlap_counts.union(
                common_followers.groupBy(*key_cols).count()
            )
        jaccard = "common_followers / (size + other_size - common_followers) AS jaccard"
        scored = overlap_counts.selectExpr(
            "followee", "other", "common_followers", jaccard
        )
        return scored.filter(F.col("jaccard") >= self._min_jaccard)

    def with_quiet_meetings(self, candidates: DataFrame) -> DataFrame:
        """Append all candidate pairs generated by low-degree followers."""
        accounts = F.collect_list(F.struct(*self._quiet.columns[1:])).alias("accounts")
        grouped = self._quiet.repartition("follower").groupBy("follower").agg(accounts)
        smaller = grouped.select("*", F.inline("accounts")).filter(self._leads_smaller)
        paired = smaller.select("*", F.inline("accounts").alias(*_OTHER))
        return candidates.unionByName(paired.drop("accounts"))

    def meetings_with_the_largest(self) -> DataFrame:
        """Pair each row of ``smaller`` with the same follower's largest account in ``larger``."""
        other_account = F.struct(
            "other_size", "other", "other_signature", "other_remain"
        )
        largest = self.larger.groupBy("follower").agg(
            F.max(other_account).alias("largest")
        )
        largest_by_follower = Checkpoint(largest.select("follower", "largest.*"))
        return skew_join(self.smaller, largest_by_follower, "follower")

    def meetings_between(self, labels: Checkpoint) -> DataFrame:
        """Return candidate pairs whose accounts are in different ``node, label`` components.

        Accounts that share a follower's most frequent label are never joined to each other.
        """

        def add_labels(df: DataFrame, account_col: str) -> DataFrame:
            joined = skew_join(
                df, labels.select("label", **{account_col: "node"}), account_col, "left"
            )
            return materialize(
                joined.withColumn("label", F.coalesce("label", account_col))
            )

        smaller = add_labels(self.smaller, "followee")
        larger = add_labels(self.larger, "other")
        label_counts = larger.groupBy("follower", "label").count().groupBy("follower")
        top_labels = Checkpoint(
            label_counts.agg(F.max_by("label", "count").alias("commonest"))
        )
        smaller = skew_join(smaller, top_labels, "follower").selectExpr(
            *smaller.columns, "label = commonest AS inside"
        )
        larger = skew_join(larger, top_labels, "follower").selectExpr(
            *self.larger.columns,
            "label AS other_label",
            "explode(if(label = commonest, array(false), array(false, true))) AS inside",
        )
        return pairing_join(smaller, larger, ["follower", "inside"]).filter(
            "label != other_label"
        )


def similar_audiences(
    edges: DataFrame, min_jaccard: float = 0.5, min_audience: int = MIN_AUDIENCE
) -> DataFrame:
    """Return ``user_a < user_b, common_followers, jaccard`` for all pairs meeting ``min_jaccard``."""
    similarity_join = _AudienceSimilarityJoin(edges, min_jaccard, min_audience)
    audience_groups = similarity_join.twins.rows
    self_matches = audience_groups.filter("followee != first").selectExpr(
        "first", "first", "size", "1D"
    )
    candidates = pairing_join(
        similarity_join.smaller, similarity_join.larger, "follower"
    )
    cross_matches = similarity_join.matches(
        similarity_join.with_quiet_meetings(candidates)
    )
    matches = materialize(
        cross_matches.union(self_matches.toDF(*cross_matches.columns).distinct())
    )
    left_accounts = audience_groups.selectExpr("first AS followee", "followee AS one")
    right_accounts = audience_groups.selectExpr("first AS other", "followee AS another")
    expanded = pairing_join(
        materialize(pairing_join(matches, left_accounts, "followee")),
        right_accounts,
        "other",
    )
    return expanded.filter("followee != other OR one < another").select(
        F.least("one", "another").alias("user_a"),
        F.greatest("one", "another").alias("user_b"),
        "common_followers",
        "jaccard",
    )


def link_farms(
    edges: DataFrame, min_jaccard: float = 0.5, min_size: int = 3
) -> DataFrame:
    """Return ``user_id, farm, farm_size`` for connected components of the audience similarity graph.

    Each component is identified by its smallest id. It is a candidate for spam review, not proof
    of spam. Pairs within a farm are not enumerated: a linear first pass connects most of its
    accounts, and the full pass then compares only accounts that are not yet connected.
    """
    similarity_join = _AudienceSimilarityJoin(edges, min_jaccard, MIN_AUDIENCE)

    def build_match_edges(candidates: DataFrame) -> DataFrame:
        return similarity_join.matches(candidates).selectExpr(
            "followee AS node", "other AS peer"
        )

    initial_candidates = similarity_join.with_quiet_meetings(
        similarity_join.meetings_with_the_largest()
    )
    labels = connected_labels(Checkpoint(build_match_edges(initial_candidates)))
    known_edges = labels.rows.union(
        similarity_join.twins.rows.select("followee", "first")
    )
    all_edges = (
        build_match_edges(similarity_join.meetings_between(labels))
        .union(known_edges)
        .filter("node != peer")
    )
    farms = connected_labels(Checkpoint(all_edges))
    farm_id = F.min("node").alias("farm")
    farm_size = F.count("*").alias("farm_size")
    large_farms = with_group_totals(farms, "label", farm_id, farm_size).filter(
        F.col("farm_size") >= min_size
    )
    return large_farms.selectExpr("node AS user_id", "farm", "farm_size")
