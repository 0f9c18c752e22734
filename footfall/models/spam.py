"""Predict the probability that an account is spam from follower graph features."""

from datetime import date
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.numeric import safe_divide, sum_or_zero
from footfall.operators.graph.degrees import user_degrees
from footfall.operators.graph.edges import is_self_loop, pairs
from footfall.plans.joins import skew_join
from footfall.plans.ordering import with_range_slices, with_running_totals
from footfall.plans.scratch import Checkpoint, materialize

_USER_FEATURES = [
    "log_followers",
    "log_followees",
    "log_mutuals",
    "returned",
    "returns",
]
_NEIGHBOUR_TYPES = ["followers", "followees"]


class SpamScores(NamedTuple):
    """Scores (``user_id, split, is_spam, score``) and the model (None without training data)."""

    scores: DataFrame
    model: PipelineModel | None


def _build_user_profiles(
    distinct_edges: DataFrame, train_labels: DataFrame
) -> DataFrame:
    """Build per-user degree and reciprocity features, with the training label as ``label``."""
    followers, followees, mutuals = map(F.col, ["followers", "followees", "mutuals"])
    return (
        user_degrees(distinct_edges)
        .join(train_labels, "user_id", "left")
        .select(
            "user_id",
            F.col("is_spam").cast("double").alias("label"),
            F.log1p(followers).alias("log_followers"),
            F.log1p(followees).alias("log_followees"),
            F.log1p(mutuals).alias("log_mutuals"),
            (mutuals / (followees + 1)).alias("returned"),
            (mutuals / (followers + 1)).alias("returns"),
        )
    )


def _neighbour_features(neighbour_type: str) -> list[Column]:
    """Return aggregate expressions over the profiles of a user's followers or followees."""

    def neighbour_col(name: str) -> Column:
        return F.when(F.col("side") == neighbour_type, F.col(name))

    spam_ratio = F.sum(neighbour_col("label")) / (F.count(neighbour_col("label")) + 1)
    non_spam_ratio = F.sum(1 - neighbour_col("label")) / (
        F.count(neighbour_col("label")) + 1
    )
    return [
        *(
            F.avg(neighbour_col(name)).alias(f"{neighbour_type}_{name}")
            for name in _USER_FEATURES
        ),
        spam_ratio.alias(f"{neighbour_type}_spam"),
        non_spam_ratio.alias(f"{neighbour_type}_clean"),
    ]


def spam_features(edges: DataFrame, train_labels: DataFrame) -> DataFrame:
    """Return ``user_id, label`` and features for every user, given ``user_id, is_spam`` labels.

    Features cover the user's own degrees and aggregates over their neighbours. Only other users'
    labels contribute, so a user's own label never leaks into their features.
    """
    distinct_edges = materialize(pairs(edges))
    links = distinct_edges.filter(~is_self_loop())
    profiles = Checkpoint(_build_user_profiles(distinct_edges, train_labels))
    neighbours = links.select("followee", "follower", F.lit("followers")).union(
        links.select("follower", "followee", F.lit("followees"))
    )
    aggregates = (
        skew_join(neighbours.toDF("owner", "user_id", "side"), profiles, "user_id")
        .groupBy(F.col("owner").alias("user_id"))
        .agg(
            *(
                feature
                for side in _NEIGHBOUR_TYPES
                for feature in _neighbour_features(side)
            )
        )
    )
    return profiles.rows.join(aggregates, "user_id", "left").fillna(
        0.0, aggregates.columns[1:]
    )


def _predict_probability(model: PipelineModel) -> Column:
    """Express the prediction as a column, so Spark compiles it without serializing the model."""
    assembler, regression = model.stages
    weights = zip(assembler.getInputCols(), regression.coefficients.toArray().tolist())
    margin = (
        sum(F.col(name) * weight for name, weight in weights) + regression.intercept
    )
    return 1 / (1 + F.exp(-margin))


def score_spam(edges: DataFrame, labels: DataFrame, test_start: date) -> SpamScores:
    """Score every user with a logistic regression trained on labels from before ``test_start``.

    ``labels`` has one ``user_id, is_spam, reviewed_at`` row per user. Later labels are held out
    as the test split and do not affect the scores. Without training labels, every score is 0.5.
    """
    split = F.when(F.col("reviewed_at").cast("date") < test_start, "train").otherwise(
        "test"
    )
    split_labels = labels.filter(F.col("is_spam").isNotNull()).select(
        "user_id", split.alias("split"), "is_spam"
    )
    features = Checkpoint(
        spam_features(edges, split_labels.filter("split = 'train'")),
        examples=F.count("label"),
    )
    model = None
    if features.metrics["examples"]:
        feature_cols = [
            name for name in features.rows.columns if name not in ("user_id", "label")
        ]
        stages = [
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            LogisticRegression(regParam=0.01, maxIter=30),
        ]
        model = Pipeline(stages=stages).fit(features.rows.dropna(subset="label"))
    score = F.lit(0.5) if model is None else _predict_probability(model)
    predictions = features.rows.select("user_id", score.alias("score"))
    scores = predictions.join(split_labels, "user_id", "left").fillna("none", ["split"])
    return SpamScores(scores.select("user_id", "split", "is_spam", "score"), model)


def evaluate_spam_scores(scores: DataFrame) -> DataFrame:
    """Return the class counts and the area under the ROC curve (``auc``) for the test split."""
    positives = F.col("spam")
    negatives = F.col("others")
    counts = (
        scores.filter("split = 'test'")
        .groupBy("score")
        .agg(
            F.count_if("is_spam").alias("spam"),
            F.count_if(~F.col("is_spam")).alias("others"),
        )
    )
    cumulative = with_running_totals(
        with_range_slices(counts, "score"), [], ["score"], beaten=negatives
    )
    u_statistic = F.sum(positives * (F.col("beaten") - negatives / 2))
    return cumulative.agg(
        sum_or_zero(positives).alias("spam_users"),
        sum_or_zero(negatives).alias("other_users"),
        safe_divide(
            u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
    )
