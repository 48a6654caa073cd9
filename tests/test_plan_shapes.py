"""Tests that physical plans scale: shuffle counts, predicate pushdown and skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat, when, xxhash64

from poolflow.operators import joins, valuation
from poolflow.plans import features, pools, routes, stablecoins, swap_logs
from poolflow.plans.expected_sql import load_expected_sql
from poolflow.sources import scratch
from tests.comparison import assert_matches_sql


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def nothing_is_small(set_conf, monkeypatch):
    """Simulate large tables by disabling broadcast joins and lowering the skew threshold to 2 KB."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "query",
    [features.pool_feature_view, features.export_labels, features.latest_pool_features],
)
def test_features_share_one_shuffle_and_sort_of_metrics(spark, odd_dir, query):
    plan = get_final_plan(query(spark, odd_dir))
    num_input_tables = 2  # One shuffle and one sort each for metrics and pools.
    assert plan.count("Exchange hashpartitioning") == num_input_tables
    assert plan.count(" Sort [") == num_input_tables


@pytest.mark.usefixtures("nothing_is_small")
def test_filters_and_projections_are_pushed_down(spark, odd_dir):
    events_plan = get_final_plan(swap_logs.pool_swap_events(spark, odd_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(block_number", events_plan)
    assert "payload" not in events_plan
    history_plan = get_final_plan(features.pool_history(spark, odd_dir))
    assert len(re.findall(r"PushedFilters: .*EqualTo\(pool_address", history_plan)) == 2
    assert "tx_hash" not in get_final_plan(
        stablecoins.stablecoin_labels(spark, odd_dir)
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_only_routed_logs_are_deduplicated(spark, odd_dir):
    plan_above_join, plan_below_join = get_final_plan(
        routes.routed_logs(spark, odd_dir)
    ).split("LeftSemi")
    dedup_pattern = r"Aggregate\(keys?=\[[^\]]*log_index"
    assert re.search(dedup_pattern, plan_above_join) and not re.search(
        dedup_pattern, plan_below_join
    )


def test_eth_swaps_are_scanned_and_shuffled_once_even_if_blocks_are_split(
    spark, odd_dir, monkeypatch
):
    original_write = scratch._write_and_read
    plans = []

    def record_plan_and_write(df, path):
        plans.append(get_final_plan(df))
        return original_write(df, path)

    monkeypatch.setattr(scratch, "_write_and_read", record_plan_and_write)
    monkeypatch.setattr(valuation, "LOGS_PER_STRETCH", 2)
    volume_df = pools.daily_volume_usd(spark, odd_dir)
    (swaps_plan,) = [
        plan for plan in [*plans, get_final_plan(volume_df)] if "log_index" in plan
    ]
    assert len(re.findall(r"FileScan parquet \[[^\]]*log_index", swaps_plan)) == 1
    assert swaps_plan.count("Exchange hashpartitioning(block_number") == 1
    assert not re.search(r"partitioning\(.*tx_hash", swaps_plan)
    assert_matches_sql(volume_df, load_expected_sql("daily_volume_usd"), odd_dir)


@pytest.mark.usefixtures("nothing_is_small")
def test_skew_aware_join_splits_hot_key_between_aggregations(spark, set_conf):
    set_conf({"spark.sql.shuffle.partitions": "32"})
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000).alias("key")
    facts_df = spark.range(60_000, numPartitions=8).select(
        skewed_key, xxhash64("id").alias("value")
    )
    key_counts_df = facts_df.groupBy("key").count()

    def aggregate_by_key(joined_df):
        return joined_df.groupBy("key").agg(F.max("value"), F.max("count"))

    baseline_df = aggregate_by_key(facts_df.join(key_counts_df, "key"))
    skew_aware_df = aggregate_by_key(
        joins.skew_aware_join(facts_df, key_counts_df, ["key"])
    )
    assert "skew=true" not in get_final_plan(baseline_df)
    assert "skew=true" in get_final_plan(skew_aware_df)
    assert sorted(skew_aware_df.collect()) == sorted(baseline_df.collect())


def test_dimension_is_broadcast_only_within_size_limit(spark, set_conf, monkeypatch):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 10_000)
    for width, is_broadcast in ((10, True), (1000, False)):
        dimension_df = spark.range(100).withColumn("text", repeat(lit("x"), width))
        joined_df = joins.Dimension.measure(dimension_df).join(spark.range(1000), "id")
        assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == is_broadcast


@pytest.mark.usefixtures("nothing_is_small", "many_partitions")
@pytest.mark.parametrize(
    "query",
    [pools.daily_volume_usd, routes.routed_swap_extract, features.daily_growth_ranking],
)
def test_results_match_sql_with_broadcast_disabled(spark, odd_dir, query):
    assert_matches_sql(
        query(spark, odd_dir), load_expected_sql(query.__name__), odd_dir
    )
