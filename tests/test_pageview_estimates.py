"""Compare sketches, similarity search and the traffic classifier with exact results."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from footfall.functions.dates import Period
from footfall.operators.pageviews import similarity, sketches
from footfall.operators.pageviews.automation import automated_traffic
from tests.support import assert_rows, make_df, collect_rows, make_series_df, settings

START_DATE = date(2018, 3, 8)


def make_pageviews_df(spark, rows):
    """Build a cleaned pageviews DataFrame from ``(hours since START_DATE, title, views)`` rows."""
    records = [
        (START_DATE + timedelta(days=hour // 24), hour % 24, *rest)
        for hour, *rest in rows
    ]
    return make_df(
        spark, "view_date date, view_hour int, title string, views bigint", records
    )


def test_distinct_titles_over_days_weeks_and_ranges(spark):
    titles = {1: range(6000), 2: range(4000, 9000), 9: range(8990, 9010)}
    rows = [
        (24 * day, f"T{n}", 0) for day, title_ids in titles.items() for n in title_ids
    ]
    daily = sketches.title_sketches(make_pageviews_df(spark, rows * 2))
    trend = sorted(
        collect_rows(sketches.distinct_title_trend(daily, Period(START_DATE, 18)))
    )
    assert len(trend) == 18
    for day, (view_date, *estimates) in enumerate(trend):
        windows = [range(start, day + 1) for start in (day, day - 6, 0)]
        exact = [
            len({n for d in window for n in titles.get(d, [])}) for window in windows
        ]
        assert view_date == START_DATE + timedelta(days=day)
        assert estimates == pytest.approx(exact, rel=0.03)
    period_estimate = (
        sketches.distinct_titles(daily, Period(START_DATE, 3)).first().titles
    )
    assert period_estimate == pytest.approx(9000, rel=0.03)


def test_quantiles_are_input_values_within_rank_error(spark):
    # Values this large would lose precision if cast to double.
    values = [2**60 + n for n in range(40_000)]
    rows = [(0, f"T{value}", value) for value in values] + [
        (24, "Lone", -2),
        (25, "Lone", -1),
    ]
    first_day, second_day = sorted(
        collect_rows(sketches.view_quantiles(make_pageviews_df(spark, rows)))
    )
    assert first_day[1] == len(values) and second_day[1:] == (1, -3, -3, -3)
    for estimate, quantile in zip(first_day[2:], (0.5, 0.9, 0.99)):
        assert (
            abs(values.index(estimate) + 1 - quantile * len(values))
            <= 0.001 * len(values) + 1
        )


def test_heavy_hitter_error_bounds_hold_when_summaries_overflow(spark):
    rng = random.Random(0)
    rows = [(0, f"Tail{n}", rng.randrange(1, 40)) for n in range(20_000)]
    rows += [(0, f"Head\0{n}", n) for n in range(1, 30) for _ in range(300)]
    rows += [(0, "Head\x0029", -5000), (24, "Vast", 2**62 + 1), (48, "Nothing", 0)]
    rng.shuffle(rows)
    exact = Counter()
    for hour, title, views in rows:
        exact[title] += views if hour == 0 and views > 0 else 0
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}):
        *first_day_rows, second_day_row = sorted(
            collect_rows(sketches.heavy_titles(make_pageviews_df(spark, rows)))
        )
    assert second_day_row[1:] == ("Vast", 2**62 + 1, 2**62 + 1)
    total = exact.total()
    assert {row[1] for row in first_day_rows} >= {
        title for title in exact if exact[title] >= 0.01 * total
    }
    for _, title, estimate, day_views in first_day_rows:
        assert day_views == total and exact[title] >= 0.008 * total
        assert 0 <= exact[title] - estimate <= 0.002 * total


@pytest.mark.parametrize("shipped", [similarity.SHIPPED_PIVOTS, 32])
def test_similar_series_has_high_recall_with_skewed_cells(spark, monkeypatch, shipped):
    monkeypatch.setattr(similarity, "SHIPPED_PIVOTS", shipped)
    monkeypatch.setattr(similarity, "TILE_SIDE", 64)
    views = np.random.default_rng(0).integers(0, 1000, (900, 30))
    views[600:] = views[0]
    exact_corr = np.corrcoef(views)
    np.fill_diagonal(exact_corr, -2)
    series = make_series_df(
        spark, {"flat": [5] * 30, **dict(enumerate(views.tolist()))}
    )
    matches = [
        (int(a), int(b), r)
        for a, b, r in collect_rows(similarity.similar_series(series))
    ]
    assert Counter(a for a, _ in {row[:2] for row in matches}) == dict.fromkeys(
        range(900), 5
    )
    assert all(r == pytest.approx(exact_corr[a, b]) for a, b, r in matches)
    fifth_best = np.sort(exact_corr)[:, -5]
    assert np.mean([r >= fifth_best[a] - 0.01 for a, _, r in matches]) >= 0.9


def test_similar_series_returns_all_pairs_for_small_input(spark):
    series = make_series_df(
        spark, {"up": [2**60, 2**60 + 1, 2**60 + 2], "down": [1, 0, -1]}
    )
    assert_rows(
        similarity.similar_series(series), [("up", "down", -1.0), ("down", "up", -1.0)]
    )


def test_automated_traffic_and_outliers_are_distinguished_from_organic_spikes(spark):
    flood_hour = 50
    rows = [(hour, "Steady", 1500) for hour in range(100)]
    rows += [(60 + n, "Event", 80_000 >> n) for n in range(8)]
    rows += [(hour, "Glitch", 10) for hour in range(5)] + [
        (9, "Glitch", 2**32),
        (9, "Glitch", -4),
    ]
    rows += [(hour, "Borderline", 5000) for hour in range(20)]
    rows += [
        (flood_hour, title, 2)
        for title in ["Borderline", *map("Page{}".format, range(300))]
    ]
    assert_rows(
        automated_traffic(make_pageviews_df(spark, rows)),
        [
            ("Steady", 150_000, 0, 0, 0, 150_000, "popular"),
            ("Event", 159_375, 0, 0, 0, 159_375, "popular"),
            ("Glitch", 2**32 + 46, 0, -4, 2**32 - 10, 60, "inflated"),
            ("Borderline", 100_002, 2, 0, 0, 100_000, "inflated"),
            *((f"Page{n}", 2, 2, 0, 0, 0, "ordinary") for n in range(300)),
        ],
    )


def test_repeated_anomalies_do_not_mask_each_other(spark):
    baseline = dict.fromkeys(range(200), 3)
    titles = {
        "Three_glitches": baseline | dict.fromkeys([10, 50, 90], 2**32),
        "Shrinking_glitches": baseline | {10: 2**32, 12: 2**30, 14: 2**29, 16: 2**28},
        "Flat_crawl": baseline | dict.fromkeys(range(20, 29), 60_000) | {29: 20_000},
        "Nothing_but_a_crawl": dict.fromkeys([20, 21, 22], 60_000),
        "Event": baseline | {30 + n: int(60_000 * 0.7**n) + 3 for n in range(40)},
        "Slow_event": baseline | {30 + n: int(20_000 * 0.95**n) + 3 for n in range(90)},
        "Steady": {hour: 50_000 + hour % 24 * 2000 for hour in range(200)},
    }
    rows = [
        (hour, title, views)
        for title, hourly in titles.items()
        for hour, views in hourly.items()
    ]
    result = automated_traffic(make_pageviews_df(spark, rows)).select(
        "title", "organic_views", "verdict"
    )
    anomalous_titles = list(titles)[:3]
    organic_titles = list(titles)[4:]
    expected = [(title, 600, "inflated") for title in anomalous_titles]
    expected += [
        (title, sum(titles[title].values()), "popular") for title in organic_titles
    ]
    assert_rows(result, [*expected, ("Nothing_but_a_crawl", 0, "inflated")])
