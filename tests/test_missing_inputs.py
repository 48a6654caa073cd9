"""Tests for distinguishing missing features from 0 and for training on pools with date gaps."""

import pytest
from pyspark.sql.functions import col, exp, lit, log

from poolflow.jobs import models
from poolflow.ml import examples, gaps, growth
from poolflow.ml.growth import Recipe
from poolflow.ml.learners import Regressor, StopRule
from poolflow.ml.registry import ModelRegistry
from poolflow.sources.scratch import materialize
from poolflow.sources.tables import Tables, create_local_df
from tests.comparison import assert_rows_equal, assert_frames_equal
from tests.made_up import address, day, make_metric_row


def build_metric_history(tables: Tables):
    return examples.with_fee(tables.daily_metrics, tables.pools)


@pytest.mark.parametrize(
    ("learner", "stop"), [("huber", None), ("boosted_trees", StopRule(max_rounds=2))]
)
def test_missing_lag_differs_from_zero_before_and_after_reload(
    spark, out, learner, stop
):
    rows = [
        (lag, None, 0.0 if lag is None else 0.8, "train")
        for lag in [None, 0.0, 1.0] * 30
    ]
    schema = "lag double, never_seen double, target double, split string"
    labeled_df = create_local_df(spark, [*rows, (0.0, 5.0, 0.8, "holdout")], schema)
    fitted = Regressor.fit(
        labeled_df, ["lag", "never_seen"], learner, stop, marks_missing=True
    )
    reloaded = Regressor.load(out, fitted.save(out))

    assert_frames_equal(reloaded.predict(labeled_df), fitted.predict(labeled_df))
    predictions = dict(
        reloaded.predict(labeled_df).select("lag", "prediction").collect()
    )
    assert predictions[None] == pytest.approx(0, abs=0.02) and predictions[0.0] > 0.4


def test_complete_pools_have_same_features_in_both_feature_tables(spark, learnable_dir):
    history_df = build_metric_history(Tables(spark, learnable_dir))
    contract_dictionary = examples.build_contract_dictionary(history_df)
    gap_features_df = gaps.feature_table(history_df, contract_dictionary, 3).filter(
        "contract >= 0"
    )
    assert_frames_equal(
        gap_features_df, examples.feature_table(history_df, contract_dictionary, 3)
    )


def test_features_use_observed_dates_as_time_steps_without_lookahead(tables_of):
    # No pool has a row for day 2, so day 3 is the time step after day 1.
    metric_rows = [
        make_metric_row(address(1), offset, 0) for offset in (0, 1, 3, 4, 5, 6)
    ]
    metric_rows += [
        make_metric_row(address(2), offset, 2**offset - 1) for offset in (1, 3, 5, 6)
    ]
    history_df = build_metric_history(tables_of(daily_metrics=metric_rows))
    contract_dictionary = examples.build_contract_dictionary(history_df)
    features_df = materialize(gaps.feature_table(history_df, contract_dictionary, 2))

    columns = "growth_rate", "lag_1", "lag_2", "rolling_mean_3d"
    log2_columns = (col(name) / log(lit(2)) for name in columns)
    log2_growth_df = features_df.filter("contract < 0").select(
        "day_number", *log2_columns
    )
    expected = [
        (1, *[None] * 4),
        (2, 2, *[None] * 3),
        (3, None, None, 2, 2),
        (4, 1, None, None, 2),
    ]
    assert_rows_equal(log2_growth_df, expected)
    up_to_cutoff = col("metric_date") <= day(4)
    assert_frames_equal(
        gaps.feature_table(history_df.filter(up_to_cutoff), contract_dictionary, 2),
        features_df.filter(up_to_cutoff),
    )
    targets_df = gaps.with_targets(features_df, [2]).filter("contract < 0")
    assert_rows_equal(targets_df.select("metric_date", exp("target")), [(day(3), 4)])


def test_gap_model_ranks_incomplete_pools_without_overwriting_default_model(
    spark, tables_of, out
):
    days_by_pool = {1: range(8), 2: (0, 1, 2, 5, 6, 7), 3: [7], 4: range(5)}
    metric_rows = [
        make_metric_row(address(p), d, p * d % 5)
        for p, days in days_by_pool.items()
        for d in days
    ]
    history_df = build_metric_history(tables_of(daily_metrics=metric_rows))
    registry = ModelRegistry(spark, out)
    models.train(history_df, registry, max_lag=2, recipe=Recipe("least_squares"))
    config = Recipe("least_squares", with_gaps=True)
    train_result = models.train(history_df, registry, max_lag=2, recipe=config)

    for with_gaps, expected_pools in [(False, [1]), (True, [1, 2, 3])]:
        report = models.predict(
            history_df, registry, max_lag=2, with_gaps=with_gaps
        ).report
        assert sorted(report["top_pools"]) == list(map(address, expected_pools))
    examples_df = growth.TrainingSet(history_df, [1], 2, with_gaps=True).examples
    assert_frames_equal(
        growth.score_examples(examples_df, registry.load(1, 2, with_gaps=True)),
        train_result.rows,
    )
