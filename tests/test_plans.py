"""Tests for shared query plan utilities and the physical plans of the main reports."""

from collections import Counter
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from footfall.operators.graph.pagerank import PageRank, RankGraph, filter_ranked
from footfall.plans import ordering
from footfall.plans.joins import PartitionedRows, pairing_join, skew_join
from footfall.plans.scratch import Checkpoint, repeat, scratch_path, scratch_scope
from footfall.queries import articles, followers
from tests.support import (
    assert_rows,
    make_edges_df,
    make_df,
    physical_plan,
    collect_rows,
    sample_data_dir,
    settings,
)


@pytest.fixture
def skewed(spark):
    """Return 600 rows, two thirds of which have key 0."""
    return spark.range(600).selectExpr("if(id < 400, 0, id) AS key", "id")


@pytest.fixture
def even_keys(spark):
    return Checkpoint(spark.range(0, 600, 2).selectExpr("id AS key", "-id AS value"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_large, skewed, even_keys, how):
    expected = collect_rows(skewed.join(even_keys.rows, "key", how))
    assert_rows(skew_join(skewed, even_keys, "key", how), expected)


def test_skew_join_distributes_hot_key_across_partitions(
    as_if_large, skewed, even_keys
):
    joined_df = skew_join(skewed, even_keys, "key").select(
        "key", F.spark_partition_id()
    )
    rows_per_partition = Counter(
        partition_id for key, partition_id in collect_rows(joined_df) if key == 0
    )
    assert len(rows_per_partition) > 2 and max(rows_per_partition.values()) < 250


def test_skew_join_broadcasts_only_below_size_threshold(spark, skewed, even_keys):
    assert even_keys.size_bytes == 300 * 16
    assert "SortMergeJoin" not in physical_plan(
        skew_join(skewed, even_keys, "key", "left")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "SortMergeJoin" in physical_plan(
            skew_join(skewed, even_keys, "key", "left")
        )


def test_partitioned_rows_are_not_reshuffled(spark, as_if_large, skewed, even_keys):
    with PartitionedRows(skewed, "key") as partitioned:
        joined_df = partitioned.join(even_keys.rows)
        assert physical_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
        assert_rows(joined_df, collect_rows(skewed.join(even_keys.rows, "key")))
    assert "InMemoryTableScan" not in physical_plan(partitioned.join(even_keys.rows))


def test_small_partitioned_rows_do_not_use_all_shuffle_partitions(
    spark, skewed, even_keys
):
    shuffle_conf = {"spark.sql.shuffle.partitions": "2000"}
    with settings(spark, shuffle_conf), PartitionedRows(skewed, "key") as partitioned:
        assert ", 2000)" not in physical_plan(partitioned.join(even_keys.rows))


def test_running_totals_and_lag_span_range_slices(as_if_large, skewed):
    df = skewed.withColumn("key", F.sign("key").cast("int"))
    sliced_df = ordering.with_range_slices(df, "key", "id")
    assert (
        sliced_df.filter("key = 0").select(ordering.SLICE_COLUMN).distinct().count() > 1
    )
    totals_df = ordering.with_running_totals(
        sliced_df, ["key"], ["id"], total=F.col("id")
    )
    result_df = ordering.with_previous(totals_df, ["key"], ["id"], "id", "before")
    expected = [
        row
        for group in (range(400), range(400, 600))
        for row in zip(group, accumulate(group), [None, *group])
    ]
    assert_rows(result_df.select("id", "total", "before"), expected)


def test_explode_positions_has_no_gaps_across_blocks(spark):
    lengths = {"a": 1, "b": 4096, "c": 9000}
    df = make_df(spark, "name string, last bigint", lengths.items())
    expected = [
        (name, i + 1) for name, length in lengths.items() for i in range(length)
    ]
    assert_rows(ordering.explode_positions(df, F.col("last")).drop("last"), expected)


def test_repeat_keeps_only_final_checkpoint_in_checkpoint_dir(spark):
    run_dir = Path(scratch_path(spark, "probe")).parent
    assert run_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(run_dir.glob("*"))
    result = repeat(lambda df: df.selectExpr("id * 2 AS id"), spark.range(2), 5, 2)
    assert_rows(result.rows, [(0,), (32,)])
    assert len(set(run_dir.glob("*")) - paths_before) == 1


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert scratch_path(make_fake_session("local[2]"), "table").startswith("file://")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(make_fake_session("yarn"), "table")


def test_report_decodes_once_shuffles_once_and_avoids_python_udfs(spark):
    plan = physical_plan(articles.filter_popular(spark, sample_data_dir("sf0.001")))
    assert plan.count("UrlCodec.decode") == 1
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan and "Python" not in plan
    assert "GreaterThanOrEqual(file_name,pageviews-20180308)" in plan


def test_top_k_queries_apply_limit_before_shuffle(spark):
    data_dir = sample_data_dir("sf0.001")
    assert "TakeOrderedAndProject" in physical_plan(
        followers.top_followed(spark, data_dir)
    )
    assert "100, Partial" in physical_plan(articles.daily_top_articles(spark, data_dir))


def test_pairing_join_distributes_high_fanout_key_across_partitions(spark):
    left_df = spark.range(3000).selectExpr("if(id < 200, 0, id) AS key", "id AS one")
    right_df = left_df.toDF("key", "other")
    joined_rows = collect_rows(
        pairing_join(left_df, right_df, "key").select("*", F.spark_partition_id())
    )
    assert sorted(row[:3] for row in joined_rows) == sorted(
        collect_rows(left_df.join(right_df, "key"))
    )
    rows_per_partition = Counter(
        partition_id for key, *_, partition_id in joined_rows if key == 0
    )
    assert (
        len(rows_per_partition) > 2
        and max(rows_per_partition.values()) < 0.6 * 200 * 200
    )


def test_scratch_scope_deletes_only_its_own_checkpoints(spark):
    outer_checkpoint = Checkpoint(spark.range(3))
    with scratch_scope(spark):
        (scoped_file,) = Checkpoint(spark.range(3).coalesce(1)).rows.inputFiles()
    assert (
        not Path(scoped_file.removeprefix("file:")).exists()
        and outer_checkpoint.rows.count() == 3
    )


def test_pagerank_iteration_shuffles_ranks_and_sums_once_each(spark):
    pagerank = PageRank(RankGraph.from_edges(make_edges_df(spark, ["ab", "bc"])))
    with pagerank.graph.out_links() as out_links:
        plan = physical_plan(pagerank.step(out_links, pagerank.initial_ranks(), 0.0))
    assert plan.count("ENSURE_REQUIREMENTS") == 2 and plan.count("Join") == 1


def test_two_chained_pagerank_iterations_join_edges_only_twice(spark):
    pagerank = PageRank(RankGraph.from_edges(make_edges_df(spark, ["ab", "bc", "ca"])))
    with pagerank.graph.out_links() as out_links:
        first_step_df = filter_ranked(
            pagerank.step(out_links, pagerank.initial_ranks(), 0.0)
        )
        second_step_df = pagerank.step(out_links, first_step_df, 0.0)
        second_step_df.collect()
    executed_plan = physical_plan(second_step_df).partition("\n+- == Initial Plan ==")[
        0
    ]
    assert executed_plan.count("SortMergeJoin") == 2


def test_adjacency_lists_scan_once_and_preaggregate_duplicates(spark):
    plan = physical_plan(followers.adjacency_lists(spark, sample_data_dir("sf0.001")))
    assert (
        plan.count("FileScan") == 1 and "partial_count" in plan and "Join" not in plan
    )


def test_traffic_rollup_excludes_titles_from_expand(spark):
    plan = physical_plan(
        articles.domain_traffic_rollup(spark, sample_data_dir("sf0.001"))
    )
    [expand_node] = [line for line in plan.splitlines() if "Expand" in line]
    assert "title#" not in expand_node


def test_large_compressible_table_is_not_broadcast(spark):
    checkpoint = Checkpoint(
        spark.range(2000).selectExpr("id AS key", "repeat('x', 10000) AS text")
    )
    joined_df = skew_join(
        spark.range(2_000_000).selectExpr("id AS key"), checkpoint, "key"
    )
    assert "BroadcastHashJoin" not in physical_plan(joined_df)
    assert_rows(joined_df.select("key"), [(key,) for key in range(2000)])
