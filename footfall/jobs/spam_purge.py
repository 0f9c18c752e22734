"""Job that removes accounts labelled as spam from an edge list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.graph.degrees import rank_by_followers
from footfall.operators.graph.edges import PAIR_COLUMNS, split_edge_lines
from footfall.plans.joins import skew_join
from footfall.plans.scratch import Checkpoint, materialize, temporary
from footfall.sources.files import require_path_absent
from footfall.sources.text import read_edge_lines, write_edge_lines


def purge_spam(
    spark: SparkSession, input_path: str, labels: DataFrame, output_path: str
) -> DataFrame:
    """Split an edge list into ``kept`` and ``removed`` directories, leaving each line unchanged.

    An edge is removed if either endpoint has ``is_spam`` set in ``labels``. Malformed lines are
    skipped. Returns ``followee, old_count, new_count, old_position, new_position`` for every
    non-spam followee. Old positions are ranked over all followees, including spam accounts.
    """
    require_path_absent(spark, output_path)
    edges = split_edge_lines(read_edge_lines(spark, input_path)).filter(
        "followee IS NOT NULL"
    )
    spam_users = Checkpoint(
        labels.filter("is_spam").select("user_id", "is_spam").distinct()
    )
    flagged_edges = edges
    for join_key in PAIR_COLUMNS:
        spam_flags = spam_users.select(
            **{join_key: "user_id", f"spam_{join_key}": "is_spam"}
        )
        flagged_edges = skew_join(
            flagged_edges, spam_flags, join_key, "left", skewed_like=edges
        )
    is_non_spam = F.expr("spam_follower IS NULL AND spam_followee IS NULL")
    with temporary(flagged_edges.drop("follower")) as checkpoint:
        write_edge_lines(checkpoint.rows.filter(is_non_spam), f"{output_path}/kept")
        write_edge_lines(checkpoint.rows.filter(~is_non_spam), f"{output_path}/removed")
        counts = materialize(
            checkpoint.rows.groupBy("followee", "spam_followee").agg(
                F.count("*").alias("old"), F.count_if(is_non_spam).alias("new")
            )
        )

    def rank_followees(df: DataFrame, count_col: str) -> DataFrame:
        ranked_df = rank_by_followers(
            df.select("followee", F.col(count_col).alias("count"))
        )
        return ranked_df.toDF("followee", f"{count_col}_count", f"{count_col}_position")

    non_spam_df = counts.filter("spam_followee IS NULL")
    joined_df = rank_followees(counts, "old").join(
        rank_followees(non_spam_df, "new"), "followee"
    )
    return joined_df.select(
        "followee", "old_count", "new_count", "old_position", "new_position"
    )
