"""Training jobs that write their results, models and holdout metrics to a new directory."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from footfall.functions.dates import REPORT_PERIOD, Period
from footfall.models.clusters import cluster_series
from footfall.models.forecast import backtest, backtest_errors
from footfall.models.recommender import FollowRecommender
from footfall.models.spam import score_spam, evaluate_spam_scores
from footfall.operators.graph.changes import valid_changes
from footfall.sources.files import require_path_absent
from footfall.sources.tables import write_parquet

TEST_START_DATE = date(2018, 3, 29)

_log = logging.getLogger(__name__)


def _report_metrics(metrics_df: DataFrame, output_path: str) -> None:
    metrics = write_parquet(metrics_df, f"{output_path}/quality").first()
    _log.info("held-out quality of %s: %s", output_path, metrics.asDict())


def train_forecast(
    series: DataFrame, output_path: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Write ``forecasts`` and ``quality`` for the period's last week; return the forecasts."""
    require_path_absent(series.sparkSession, output_path)
    forecasts = write_parquet(backtest(series, period), f"{output_path}/forecasts")
    _report_metrics(backtest_errors(forecasts), output_path)
    return forecasts


def train_clusters(series: DataFrame, output_path: str, k: int = 8) -> DataFrame:
    """Write cluster ``centres`` and per-title ``assignments``; return the assignments."""
    require_path_absent(series.sparkSession, output_path)
    clustering = cluster_series(series, k)
    write_parquet(clustering.centres, f"{output_path}/centres")
    return write_parquet(clustering.assignments, f"{output_path}/assignments")


def train_spam_model(
    edges: DataFrame,
    labels: DataFrame,
    output_path: str,
    test_start: date = TEST_START_DATE,
) -> DataFrame:
    """Write the ``model``, per-user ``scores`` and ``quality`` metrics; return the scores."""
    require_path_absent(edges.sparkSession, output_path)
    result = score_spam(edges, labels, test_start)
    if result.model is None:
        _log.warning(
            "no user was reviewed before %s, so there is no model to save", test_start
        )
    else:
        result.model.save(f"{output_path}/model")
    scores = write_parquet(result.scores, f"{output_path}/scores")
    _report_metrics(evaluate_spam_scores(scores), output_path)
    return scores


def train_recommender(
    edges: DataFrame,
    change_feed: DataFrame,
    output_path: str,
    test_start: date = TEST_START_DATE,
) -> DataFrame:
    """Write the ``model``, ``quality`` and ``recommendations``; return the recommendations."""
    require_path_absent(edges.sparkSession, output_path)
    recommender = FollowRecommender(edges, valid_changes(change_feed), test_start)
    write_parquet(recommender.rates, f"{output_path}/model/rates")
    write_parquet(recommender.appeal(), f"{output_path}/model/appeal")
    _report_metrics(recommender.held_out_hits(), output_path)
    return write_parquet(
        recommender.recommendations(), f"{output_path}/recommendations"
    )
