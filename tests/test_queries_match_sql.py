"""Tests that every query with reference SQL matches the result of running that SQL in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from footfall.queries.catalog import all_queries
from tests.odd_data import write_edge_case_data
from tests.support import (
    TABLES,
    assert_matches_sql,
    make_df,
    collect_rows,
    sample_data_dir,
)

QUERIES = all_queries()


def _get_reference_sql(query_name):
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(import_module(module_name), query_name.upper(), None)
        if find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if _get_reference_sql(name)]

END_TO_END_JOBS = [name for name in QUERIES_WITH_SQL if name.endswith("_job")]

# Queries whose iterations, statistics or persisted tables must handle empty input.
EMPTY_INPUT_QUERIES = """
    pageview_report_job graph_summary_job graph_quality_audit pageview_filter_funnel log_hour_audit
    pageview_daily_load traffic_concentration pagerank_round_trace weak_components audience_cover
    strong_components core_numbers modularity_communities approx_betweenness approx_similar_series
    series_clusters pageview_forecast spam_account_scores report_by_rule_set title_completion_job
    link_farms topic_hops follow_origins stream_follow_sessions
""".split()


@pytest.fixture(scope="module")
def odd_data(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_data(spark, data_dir)
    return data_dir


@pytest.fixture(scope="module")
def no_data(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for table in TABLES:
        make_df(spark, table.schema, []).write.parquet(
            f"{data_dir}/{table.name}.parquet"
        )
    return data_dir


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_large_data_plans_match_sql_on_edge_cases(spark, as_if_large, odd_data, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_data), odd_data, _get_reference_sql(name)
    )


@pytest.mark.parametrize("name", END_TO_END_JOBS)
def test_jobs_match_sql_on_sample_data(spark, name):
    data_dir = sample_data_dir("sf0.001")
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, _get_reference_sql(name)
    )


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_queries_handle_empty_tables(spark, no_data, name):
    result_df = QUERIES[name](spark, no_data)
    if sql := _get_reference_sql(name):
        assert_matches_sql(result_df, no_data, sql)
    else:
        assert collect_rows(result_df) == []
