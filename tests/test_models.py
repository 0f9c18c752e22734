"""Check that the models beat their baselines on held-out data without data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import product

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans

from footfall.jobs import training
from footfall.models.clusters import ClusteringError, cluster_series
from footfall.models.forecast import backtest
from footfall.models.recommender import FollowRecommender
from footfall.models.spam import score_spam
from footfall.operators.graph.changes import valid_changes
from footfall.sources.tables import ACCOUNT_LABELS
from tests import brute_force
from tests.odd_data import generate_planted_communities
from tests.support import (
    assert_rows,
    make_changes_df,
    make_edges_df,
    make_df,
    collect_rows,
    make_series_df,
)

DAYS = np.arange(30)


def read_quality_metrics(spark, folder):
    return spark.read.parquet(f"{folder}/quality").first()


def make_varied_series():
    rng = np.random.default_rng(0)
    series = {}
    for n in range(80):
        weekly = np.where(DAYS % 7 == n % 7, 1 + n % 3, 1)
        trend = np.exp(DAYS * rng.normal(0, 0.02))
        series[f"T{n}"] = (
            (2e4 * weekly * trend * rng.lognormal(0, 0.2, 30)).astype(int).tolist()
        )
    return series | {"Once": [2**40] + [0] * 29, "Negative": [10**6] + [-5] * 29}


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, tmp_path):
    series = make_varied_series()
    output_path = str(tmp_path / "out")
    forecasts = collect_rows(
        training.train_forecast(make_series_df(spark, series), output_path)
    )
    assert len(forecasts) == 7 * len(series) and all(
        0 <= row[2] < np.inf for row in forecasts
    )
    predicted, actual, naive = np.log1p(
        np.array([row[2:] for row in forecasts]).clip(0)
    ).T
    errors = [np.abs(estimate - actual).mean() for estimate in (predicted, naive)]
    assert errors[0] < 0.95 * errors[1]
    assert read_quality_metrics(spark, output_path)[1:] == pytest.approx(errors)
    altered_series = {title: views[:23] + [7] * 7 for title, views in series.items()}
    rerun = backtest(
        make_series_df(spark, altered_series | {"Late": [0] * 29 + [10**6]})
    )
    assert_rows(
        rerun.select(rerun.columns[:3]), [row[:3] for row in forecasts], tolerance=1e-6
    )


def test_forecast_of_constant_series_is_constant(spark):
    forecasts = backtest(make_series_df(spark, {"Flat": [5000] * 30}))
    assert_rows(forecasts.select("forecast_views"), [(5000.0,)] * 7)


def test_clusters_are_consistent_and_deterministic(spark, tmp_path):
    series = make_varied_series()
    series["Tripled"] = [3 * views for views in series["T0"]]
    result = training.train_clusters(
        make_series_df(spark, series), str(tmp_path / "out")
    )
    titles, _, clusters, distances = map(np.array, zip(*collect_rows(result)))
    vectors = np.array([series[title] for title in titles], dtype=float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert set(clusters) == set(range(8))
    assert clusters[titles == "T0"] == clusters[titles == "Tripled"]
    centroids = np.array(
        [vectors[clusters == cluster].mean(axis=0) for cluster in range(8)]
    )
    saved_centroids = sorted(
        collect_rows(spark.read.parquet(str(tmp_path / "out" / "centres")))
    )
    assert np.allclose([row[2] for row in saved_centroids], centroids)
    assert np.allclose(
        np.linalg.norm(vectors[:, None] - centroids, axis=2).min(axis=1), distances
    )
    shuffled = make_series_df(spark, dict(reversed(series.items()))).repartition(3)
    assert_rows(cluster_series(shuffled).assignments, collect_rows(result))


def test_fewer_distinct_vectors_than_clusters(spark):
    result = cluster_series(
        make_series_df(spark, {"A": [1, 2], "B": [2, 4]})
    ).assignments
    assert_rows(result, [("A", 3, 0, 0.0), ("B", 6, 0, 0.0)])


def test_persistently_empty_cluster_raises(spark, monkeypatch):
    def make_kmeans_with_one_fewer_cluster(k, **kwargs):
        return KMeans(k=k - 1, **kwargs)

    monkeypatch.setattr(
        "footfall.models.clusters.KMeans", make_kmeans_with_one_fewer_cluster
    )
    with pytest.raises(ClusteringError, match="2 of 3 clusters"):
        cluster_series(
            make_series_df(spark, {"A": [1, 2], "B": [2, 1], "C": [1, 1]}), k=3
        )


def test_spam_scores_separate_held_out_accounts(spark, tmp_path):
    rng = random.Random(1)
    edges = generate_planted_communities(rng, circles=20, size=10)
    humans = brute_force.users(edges)
    bots = [f"bot{n}" for n in range(80)]
    edges += [
        (bot, followee) for bot in bots for followee in rng.sample(humans + bots, 6)
    ]

    def make_labels_df(flip_test_labels):
        rows = [
            ("unknown", True, datetime(2018, 3, 9)),
            (humans[0], None, datetime(2018, 3, 9)),
        ]
        for n, user in enumerate(humans[2:] + bots):
            is_test = n % 2 == 1
            reviewed_at = (
                datetime(2018, 3, 29) if is_test else datetime(2018, 3, 28, 23, 59)
            )
            rows.append(
                (user, (user in bots) != (is_test and flip_test_labels), reviewed_at)
            )
        return make_df(spark, ACCOUNT_LABELS.schema, rows)

    edges_df = make_edges_df(spark, [*edges, ("", "")])
    output_path = str(tmp_path / "out")
    scores = collect_rows(
        training.train_spam_model(edges_df, make_labels_df(False), output_path)
    )
    assert Counter(row[1] for row in scores) == {"train": 139, "test": 139, "none": 3}
    spam_scores = [row[3] for row in scores if row[1:3] == ("test", True)]
    non_spam_scores = [row[3] for row in scores if row[1:3] == ("test", False)]
    auc = np.mean(
        [(a > b) + (a == b) / 2 for a, b in product(spam_scores, non_spam_scores)]
    )
    assert auc > 0.9 and read_quality_metrics(spark, output_path).auc == pytest.approx(
        auc
    )
    assert PipelineModel.load(f"{output_path}/model").stages
    flipped = score_spam(
        edges_df, make_labels_df(True), training.TEST_START_DATE
    ).scores
    assert_rows(
        flipped.select("user_id", "score"), [row[::3] for row in scores], tolerance=1e-6
    )


@pytest.mark.parametrize("verdict", [True, False])
def test_spam_scores_with_single_class_labels(spark, verdict):
    labels = make_df(
        spark, ACCOUNT_LABELS.schema, [("a", verdict, datetime(2018, 3, 9))]
    )
    scores = score_spam(
        make_edges_df(spark, ["ab"]), labels, training.TEST_START_DATE
    ).scores
    assert_rows(
        scores.select("user_id", "score"),
        [("a", float(verdict)), ("b", float(verdict))],
    )


def test_recommendations_beat_most_followed_baseline(spark, tmp_path):
    rng = random.Random(2)
    edges = generate_planted_communities(rng, circles=15, size=16)
    users = brute_force.users(edges)
    edges += [("glutton", user) for user in users[3:]] + [("alone", "alone")]
    new_edges = [
        (user, f"{user.split('-')[0]}-{rng.randrange(16)}") for user in users * 3
    ]
    train_edges = [*new_edges[:480], ("stranger", users[0])]
    test_edges = new_edges[480:]
    train_feed = [(n, 0, 0, "follow", edge) for n, edge in enumerate(train_edges)]
    test_feed = [
        (-n - 1, 1440, 1440, "follow", edge) for n, edge in enumerate(test_edges)
    ]
    edges_df = make_edges_df(spark, edges)
    test_from = date(2018, 3, 12)
    output_path = str(tmp_path / "out")
    changes_df = make_changes_df(spark, train_feed + test_feed)
    result = training.train_recommender(edges_df, changes_df, output_path, test_from)

    followees = brute_force.followees(edges + train_edges)
    recs_by_user = defaultdict(list)
    for user, *rec in sorted(collect_rows(result)):
        recs_by_user[user].append(rec)
    assert sorted(recs_by_user) == brute_force.users(edges)
    for user, recs in recs_by_user.items():
        positions, accounts, scores = zip(*recs)
        candidates = set(recs_by_user) - followees[user] - {user}
        assert positions == tuple(range(1, min(10, len(candidates)) + 1))
        assert len(candidates & set(accounts)) == len(accounts)
        assert list(scores) == sorted(scores, reverse=True)
    hits = sum(
        (user, rec[1]) in test_edges
        for user, recs in recs_by_user.items()
        for rec in recs
    )
    metrics = read_quality_metrics(spark, output_path)
    assert metrics.model_hits == hits > 5 * metrics.most_followed_hits
    train_only_model = FollowRecommender(
        edges_df, valid_changes(make_changes_df(spark, train_feed)), test_from
    )
    assert_rows(train_only_model.recommendations(), collect_rows(result))
