"""Tests for model training, lookahead leakage, persistence and the nightly pipeline."""

from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_add, when

from poolflow.errors import InvalidInputError, NotFoundError
from poolflow.jobs import models
from poolflow.jobs.nightly import run_nightly
from poolflow.ml import count_forecasts, growth
from poolflow.ml.examples import get_model_input_columns, with_fee
from poolflow.ml.growth import Recipe
from poolflow.ml.learners import Regressor, StopRule
from poolflow.ml.registry import ModelRegistry, load_dictionary
from poolflow.sources.datasets import read_latest_dataset
from poolflow.sources.tables import Tables, create_local_df
from poolflow.sources.warehouse import Warehouse
from tests import made_up
from tests.comparison import assert_rows_equal, assert_frames_equal
from tests.made_up import address, day, make_metric_row
from tests.model_checks import huber_loss


def perturb_tx_counts_from(df, start_date):
    perturbed_count = when(col("metric_date") >= start_date, col("tx_count") * 50 + 7)
    return df.withColumn("tx_count", perturbed_count.otherwise(col("tx_count")))


@pytest.fixture(scope="module")
def history(spark, learnable_dir):
    tables = Tables(spark, learnable_dir)
    return with_fee(tables.daily_metrics, tables.pools)


@pytest.fixture(scope="module")
def training(history):
    return growth.TrainingSet(history, [1], 7)


@pytest.mark.parametrize(
    "recipe",
    [
        Recipe(),
        Recipe(with_signals=True),
        Recipe("boosted_trees", StopRule(patience=4)),
    ],
)
def test_trained_model_beats_zero_growth_baseline_and_reloads(
    spark, training, out, recipe
):
    model = training.fit(1, 7, recipe)
    registry = ModelRegistry(spark, out)
    assert (model.regressor.inputs == get_model_input_columns(7)) != recipe.with_signals
    assert model.scores["huber"] == pytest.approx(
        min(model.regressor.course["losses"]), rel=1e-4
    )
    scored_df = model.regressor.predict(training.examples)
    holdout_pdf = scored_df.where("split = 'holdout'").toPandas()
    assert model.scores["huber"] == pytest.approx(
        huber_loss(holdout_pdf.prediction - holdout_pdf.target)
    )
    assert model.scores["huber"] < 0.85 * huber_loss(holdout_pdf.target)

    registry.save(model)
    assert_frames_equal(
        registry.load(1, 7).regressor.predict(training.examples), scored_df
    )


def test_top_pools_follow_growth_rank(spark, history, training, out):
    registry = ModelRegistry(spark, out)
    registry.save(training.fit(1, 7))
    result = models.predict(history, registry)
    ranked_pools = [
        row.pool_address for row in result.rows.orderBy("growth_rank").collect()
    ]
    assert list(result.report["top_pools"]) == ranked_pools[:5]
    top_pools_df = growth.top_pools(result.rows, 10).select(
        "growth_rank", "pool_address"
    )
    assert_rows_equal(top_pools_df, enumerate(ranked_pools[:10], start=1))


@pytest.mark.parametrize(("holdout_shift", "is_robust"), [(0, True), (10, False)])
def test_huber_downweights_outliers_while_holdout_loss_improves(
    spark, holdout_shift, is_robust
):
    x_values = [Random(seed).random() for seed in range(200)]
    rows = [
        (x, x + (100 if n % 10 == 0 else 0), "train") for n, x in enumerate(x_values)
    ]
    rows += [(x, x + holdout_shift, "holdout") for x in x_values[:20]]
    examples_df = create_local_df(spark, rows, "x double, target double, split string")
    scored_df = Regressor.fit(examples_df, ["x"], "huber").predict(examples_df)
    bias = scored_df.agg(avg(col("prediction") - col("x"))).first()[0]
    assert bias == pytest.approx(0 if is_robust else 10, abs=0.2)


def test_predictions_extrapolate_beyond_training_targets(spark):
    rows = [
        (n / 10, n / 10, "train" if n < 30 else "holdout") for n in (*range(30), 40, 80)
    ]
    examples_df = create_local_df(spark, rows, "x double, target double, split string")
    scored_df = (
        Regressor.fit(examples_df, ["x"])
        .predict(examples_df.where("x > 3"))
        .orderBy("x")
    )
    assert [row.prediction for row in scored_df.collect()] == pytest.approx(
        [4, 8], rel=0.01
    )


def test_early_stopping_respects_patience():
    early_stopping = StopRule(patience=2, max_rounds=6)
    loss_histories = (
        [],
        [3],
        [3, 4],
        [3, 4, 3],
        [3, 4, 2.999],
        [6, 5, 4, 3, 2],
        [6, 5, 4, 3, 2, 1],
    )
    assert [early_stopping.rounds_due(losses) for losses in loss_histories] == [
        2,
        2,
        1,
        0,
        2,
        1,
        0,
    ]
    assert [early_stopping.best_round(losses) for losses in loss_histories] == [
        0,
        1,
        1,
        1,
        3,
        5,
        6,
    ]


def test_reaching_max_rounds_is_reported(training, caplog):
    regressor = training.fit(
        1, 7, Recipe("boosted_trees", StopRule(max_rounds=2))
    ).regressor
    assert (regressor.course["last_round"], regressor.course["hit_round_limit"]) == (
        2,
        True,
    )
    assert len(regressor.model.stages) - 1 == regressor.course["best_round"]
    assert "limit of 2 rounds" in caplog.text


def test_patience_does_not_affect_per_round_loss(training):
    configs = (
        Recipe("boosted_trees", StopRule(patience, max_rounds=4))
        for patience in (1, 10)
    )
    low_patience_losses, high_patience_losses = (
        training.fit(1, 7, config).regressor.course["losses"] for config in configs
    )
    assert len(low_patience_losses) > 2 and low_patience_losses == pytest.approx(
        high_patience_losses[: len(low_patience_losses)], rel=1e-9
    )


def test_retraining_preserves_other_models_and_scores_unseen_pools(
    spark, tables_of, out, stop_once_at
):
    def build_history(*pool_ids: int):
        metric_rows = [
            make_metric_row(address(pool_id), offset, 5)
            for pool_id in pool_ids
            for offset in range(4)
        ]
        tables = tables_of(daily_metrics=metric_rows)
        return with_fee(tables.daily_metrics, tables.pools)

    registry = ModelRegistry(spark, out)
    models.train(build_history(2, 3), registry, horizon=1)
    models.train(build_history(1, 2, 3), registry, horizon=7)
    stop_once_at("card.json")
    with pytest.raises(InterruptedError):
        models.train(build_history(1, 2, 3), registry, horizon=1)

    scored_df = models.predict(build_history(1, 2, 3), registry, horizon=1).rows
    expected = [(address(1), -1, 2.0), (address(2), 0, 2.0), (address(3), 1, 2.0)]
    assert_rows_equal(
        scored_df.select("pool_address", "contract", "growth_rank"), expected
    )
    catalog_df = registry.catalog().select("horizon", "train_rows", "huber")
    assert_rows_equal(catalog_df, [(1, 5, 0.0), (7, 0, None)])


def test_missing_artifacts_and_invalid_parameters_raise_clear_errors(
    spark, history, out
):
    with pytest.raises(NotFoundError, match="train it first"):
        models.predict(history, ModelRegistry(spark, out))
    with pytest.raises(NotFoundError, match="dictionary"):
        load_dictionary(spark, out, 7)
    with pytest.raises(InvalidInputError, match="at least 1"):
        models.train(history, ModelRegistry(spark, out), horizon=0)


def test_backtest_has_no_lookahead(history):
    backtest_df = growth.backtest(history)
    first_date_of_fold = F.min(when(col("fold") == 3, col("metric_date")))
    second_date_of_fold = backtest_df.agg(date_add(first_date_of_fold, 1)).first()[0]
    is_before_cutoff = col("metric_date") < second_date_of_fold
    perturbed_backtest_df = growth.backtest(
        perturb_tx_counts_from(history, second_date_of_fold)
    )
    assert_frames_equal(
        perturbed_backtest_df.where(is_before_cutoff),
        backtest_df.where(is_before_cutoff).drop("target"),
    )


def test_count_forecasts_do_not_leak_test_period_data(spark, learnable_dir):
    tables = Tables(spark, learnable_dir)
    forecast_df = count_forecasts.forecast_week_ahead(
        tables.daily_metrics, tables.pools
    )
    second_date = forecast_df.agg(date_add(F.min("metric_date"), 1)).first()[0]
    perturbed_metrics_df = perturb_tx_counts_from(tables.daily_metrics, second_date)
    is_before_cutoff = col("metric_date") < second_date
    assert_frames_equal(
        count_forecasts.forecast_week_ahead(perturbed_metrics_df, tables.pools).where(
            is_before_cutoff
        ),
        forecast_df.where(is_before_cutoff).drop("target"),
    )


def test_nightly_pipeline_recovers_from_interrupted_training(
    spark, tables_of, out, stop_once_at
):
    complete_pool = address(1)
    unregistered_pool = address(2)
    incomplete_pool = address(3)
    logs = [
        made_up.v3_swap(pool, made_up.get_block_number(0), tx)
        for tx, pool in enumerate(
            [complete_pool, complete_pool, unregistered_pool, incomplete_pool]
        )
    ]
    tables = tables_of(
        raw_logs=logs,
        block_headers=made_up.make_block_headers(logs),
        pool_contracts=[made_up.make_contract_row(unregistered_pool)],
        pools=[
            made_up.make_pool_row(complete_pool),
            made_up.make_pool_row(incomplete_pool),
        ],
        daily_metrics=[
            make_metric_row(pool, -d, d)
            for pool in (complete_pool, unregistered_pool)
            for d in (1, 2, 3)
        ],
    )
    run_time = datetime(2025, 1, 2, tzinfo=UTC)
    stop_once_at("card.json")
    with pytest.raises(InterruptedError):
        run_nightly(tables, out, run_time=run_time)
    ranked_df = run_nightly(tables, out, run_time=run_time).rows

    actual_df = ranked_df.select(
        "pool_address",
        "prediction_date",
        "tx_count",
        "tx_count_cumulative",
        "day_number",
    )
    assert_rows_equal(
        actual_df,
        [(complete_pool, day(0), 2, 8, 4), (unregistered_pool, day(0), 1, 7, 4)],
    )
    assert sum(row.growth_rank for row in ranked_df.collect()) == 3
    stored_df = Warehouse(spark, f"{out}/warehouse").daily_metrics.read()
    assert stored_df.count() == 9
    assert_frames_equal(
        read_latest_dataset(spark, f"{out}/export"), stored_df.drop("updated_at")
    )
