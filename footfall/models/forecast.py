"""Forecast next week's daily views.

A single linear model is shared by all articles. It works in log space, so high- and low-traffic
articles contribute equally, and predicts each day's deviation from last week's median using the
previous two weeks. It minimizes absolute error, making it robust to spikes in the training data.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import REPORT_PERIOD, Period
from footfall.functions.numeric import array_sum
from footfall.operators.pageviews.series import POPULARITY_THRESHOLD, DAYS_PER_WEEK
from footfall.plans.scratch import Checkpoint, materialize

_LOOKBACK_DAYS = 2 * DAYS_PER_WEEK
_IRLS_ITERATIONS = 4
# Lower bound on absolute residuals, which keeps the IRLS weights finite.
_ERROR_FLOOR = 0.1
# Week-over-week log changes are clipped to this; larger ones are one-off events, not trends.
_MAX_TREND = 0.5
# The logarithm of the largest 64-bit count.
_MAX_LOG_VIEWS = 43.7
# The initial coefficients predict last week's median plus day-of-week seasonality.
_INITIAL_COEFFICIENTS = [1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]


def _log_views(views: Column) -> Column:
    return F.log1p(F.greatest(views, F.lit(0)))


def _clip(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _week_median(values: Column) -> Column:
    return F.sort_array(values)[DAYS_PER_WEEK // 2]


def _build_features(histories: DataFrame) -> DataFrame:
    """Build ``day``, ``level`` and ``features`` for each of the seven days from ``origin``."""
    last_week = F.slice("history", F.col("origin") - DAYS_PER_WEEK + 1, DAYS_PER_WEEK)
    week_before = F.slice(
        "history", F.col("origin") - _LOOKBACK_DAYS + 1, DAYS_PER_WEEK
    )
    weekly_changes = F.zip_with(last_week, week_before, lambda new, old: new - old)
    forecast_days = histories.withColumns(
        {
            "level": _week_median(last_week),
            "old_level": _week_median(week_before),
            "trend": _clip(_week_median(weekly_changes), -_MAX_TREND, _MAX_TREND),
            "latest": _clip(weekly_changes[DAYS_PER_WEEK - 1], -_MAX_TREND, _MAX_TREND),
        }
    ).withColumn(
        "day", F.explode(F.sequence("origin", F.col("origin") + DAYS_PER_WEEK - 1))
    )
    level = F.col("level")
    lag7_deviation = F.col("history")[F.col("day") - DAYS_PER_WEEK] - level
    lag14_deviation = F.col("history")[F.col("day") - _LOOKBACK_DAYS] - F.col(
        "old_level"
    )
    # Day-of-week seasonality is the part of the deviation common to both weeks.
    seasonality = F.sort_array(F.array(lag7_deviation, lag14_deviation, F.lit(0.0)))[1]
    level_increase = F.greatest(level - F.col("old_level"), F.lit(0.0))
    features = F.array(
        seasonality,
        lag7_deviation,
        lag14_deviation,
        "trend",
        "latest",
        level_increase,
        F.lit(1.0),
    )
    return forecast_days.withColumn("features", features)


def _predict(coefficients: list[float]) -> Column:
    return sum(
        F.col("features")[i] * coefficient for i, coefficient in enumerate(coefficients)
    )


def _fit_irls(histories: DataFrame, train_days: int) -> list[float]:
    """Fit by iteratively reweighted least squares over all rolling origins in the training days."""
    origins = F.explode(F.sequence(F.lit(_LOOKBACK_DAYS), F.lit(train_days - 1)))
    examples = _build_features(histories.select("history", origins.alias("origin")))
    label = F.col("history")[F.col("day")] - F.col("level")
    training = materialize(
        examples.filter(F.col("day") < train_days).select(
            "features", label.alias("label")
        )
    )
    regression = LinearRegression(weightCol="weight", regParam=1e-4, solver="normal")
    predictors = array_to_vector(F.slice("features", 1, len(_INITIAL_COEFFICIENTS) - 1))
    coefficients = _INITIAL_COEFFICIENTS
    for _ in range(_IRLS_ITERATIONS):
        abs_residual = F.abs(F.col("label") - _predict(coefficients))
        weight = 1 / F.greatest(abs_residual, F.lit(_ERROR_FLOOR))
        model = regression.fit(
            training.withColumns({"weight": weight, "features": predictors})
        )
        coefficients = [*model.coefficients.toArray().tolist(), model.intercept]
    return coefficients


def forecast_next_week(series: DataFrame, train_period: Period) -> DataFrame:
    """Return ``forecast_views`` per series and ``view_date`` for the week after ``train_period``.

    ``train_period`` must start on the first day of the series. Values of ``daily_views`` after
    that period are ignored.
    """
    if train_period.days <= _LOOKBACK_DAYS:
        raise ValueError(
            f"learning needs more than {_LOOKBACK_DAYS} days, not {train_period.days}"
        )
    history = F.transform(F.slice("daily_views", 1, train_period.days), _log_views)
    histories = Checkpoint(series.withColumn("history", history))
    coefficients = (
        _fit_irls(histories.rows, train_period.days)
        if histories.count
        else _INITIAL_COEFFICIENTS
    )
    log_forecast = _clip(F.col("level") + _predict(coefficients), 0.0, _MAX_LOG_VIEWS)
    return _build_features(
        histories.rows.withColumn("origin", F.lit(train_period.days))
    ).select(
        *series.columns,
        train_period.date_at(F.col("day")).alias("view_date"),
        F.expm1(log_forecast).alias("forecast_views"),
    )


def backtest(
    series: DataFrame,
    period: Period = REPORT_PERIOD,
    threshold: int = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Forecast the period's last week for the titles that were popular before it.

    Each row also includes ``actual_views`` and the seasonal naive baseline ``last_week_views``.
    """
    train_period = Period(period.start, period.days - DAYS_PER_WEEK)
    popular_series = series.filter(
        array_sum(F.slice("daily_views", 1, train_period.days)) > threshold
    )
    day_index = period.index_of(F.col("view_date"))
    return forecast_next_week(popular_series, train_period).select(
        "title",
        "view_date",
        "forecast_views",
        F.col("daily_views")[day_index].alias("actual_views"),
        F.col("daily_views")[day_index - DAYS_PER_WEEK].alias("last_week_views"),
    )


def backtest_errors(forecasts: DataFrame) -> DataFrame:
    """Return the log-space mean absolute error of the model and the seasonal naive baseline."""

    def log_mae(column: str) -> Column:
        return F.avg(
            F.abs(_log_views(F.col(column)) - _log_views(F.col("actual_views")))
        )

    return forecasts.agg(
        F.count("*").alias("forecasts"),
        log_mae("forecast_views").alias("model_error"),
        log_mae("last_week_views").alias("last_week_error"),
    )
