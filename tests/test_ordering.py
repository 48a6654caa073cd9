"""Positions, ranks, fills and splits across several ranges, against plain Python."""

from random import Random
from statistics import mean

import pytest
from pyspark.sql.functions import avg, col, lit, month

from poolflow.operators import ordering, splits
from poolflow.plans.features import export_random_split
from poolflow.sources.tables import create_local_df
from tests.comparison import assert_rows_equal, assert_frames_equal, connect_duckdb
from tests.made_up import day

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_positions_run_through_a_dominant_group(spark):
    keys = Random(1).sample(range(10_000), 900)
    rows = [("hot" if key % 3 else f"group{key % 7}", key) for key in keys]
    placed = ordering.with_position(
        create_local_df(spark, rows, "g string, k int"), ["k"], ["g"]
    )
    members = {group: sorted(k for g, k in rows if g == group) for group, _ in rows}
    assert_rows_equal(
        placed, [(g, k, members[g].index(k) + 1, len(members[g])) for g, k in rows]
    )


def test_ties_share_the_mean_of_their_places(spark):
    scores = [
        3.0,
        1.0,
        3.0,
        2.0,
        *Random(2).choices([0.0] * 60 + list(range(-99, 0)), k=500),
    ]
    table = create_local_df(
        spark, enumerate(map(float, scores)), "id int, score double"
    )
    ranked = ordering.with_mean_rank(table, "rank", "score").select("id", "rank")
    places = list(enumerate(sorted(scores, reverse=True), start=1))
    expected = [
        mean(place for place, other in places if other == score) for score in scores
    ]
    assert expected[:4] == [1.5, 4, 1.5, 3]
    assert_rows_equal(ranked, enumerate(expected))


def test_values_are_carried_across_ranges_that_have_none(spark):
    values = {40: 1.5, 41: 2.5, 700: 0.5}
    table = create_local_df(
        spark, [(k, values.get(k)) for k in range(999, -1, -1)], "k int, v double"
    )
    expected = enumerate([None] * 40 + [1.5] + [2.5] * 659 + [0.5] * 300)
    assert_rows_equal(ordering.forward_fill(table, "v", ["k"]), expected)


def create_pool_days_df(spark, pools: int, dates: int):
    rows = [
        (f"pool{pool}", day(offset)) for pool in range(pools) for offset in range(dates)
    ]
    return create_local_df(spark, rows, "pool_address string, swap_date date")


def training_rows(split) -> list:
    return sorted(
        split.filter("split = 'train'").select("swap_date", "pool_address").collect()
    )


@pytest.mark.parametrize(
    ("dates", "training_dates"), [(1, 1), (2, 1), (4, 3), (5, 4), (15, 12)]
)
def test_date_split_keeps_at_least_one_training_date(spark, dates, training_dates):
    trained = training_rows(
        splits.split_by_dates(create_pool_days_df(spark, 1, dates), "swap_date")
    )
    assert [row.swap_date for row in trained] == [
        day(offset) for offset in range(training_dates)
    ]


@pytest.mark.parametrize(
    ("dates", "method", "size"), [(1, "rows", 2), (6, "rows", 14), (7, "dates", 15)]
)
def test_short_periods_are_split_by_rows(spark, dates, method, size):
    rows = create_pool_days_df(spark, 3, dates)
    split = splits.split_within_periods(rows, "swap_date", lit("all"))
    assert {row.method for row in split.collect()} == {method}
    assert (
        training_rows(split)
        == sorted(rows.select("swap_date", "pool_address").collect())[:size]
    )


def test_random_split_depends_on_the_seed_and_not_on_row_order(spark):
    rows = create_pool_days_df(spark, 9, 11)
    keys = ["pool_address", "swap_date"]
    split = splits.split_randomly(rows, keys, seed=1)
    assert len(training_rows(split)) == 79
    assert_frames_equal(splits.split_randomly(rows.repartition(5), keys, seed=1), split)
    assert training_rows(splits.split_randomly(rows, keys, seed=2)) != training_rows(
        split
    )


def test_export_split_is_exact_and_unrelated_to_month_and_count(spark, sample_dir):
    split = export_random_split(spark, sample_dir)
    with connect_duckdb(sample_dir) as database:
        exported = database.sql(
            "SELECT pool_address, metric_date, tx_count "
            "FROM daily_metrics JOIN pools USING (pool_address)"
        ).fetchall()
    assert_rows_equal(split.drop("split"), exported)
    assert split.filter("split = 'train'").count() == len(exported) * 4 // 5
    share = avg((col("split") == "train").cast("int"))
    for group in (month("metric_date"), col("tx_count") > 10):
        assert all(
            0.73 < row[1] < 0.87 for row in split.groupBy(group).agg(share).collect()
        )
