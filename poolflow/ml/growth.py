"""Training, scoring and backtesting for the pool swap growth model.

A *history* is a DataFrame of `pool_address`, `metric_date`, `tx_count` and `fee_percentage`: either
the stored metrics joined with pool fees, or the exported dataset.
"""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expm1, floor, isnull, lit

from poolflow.errors import InvalidInputError
from poolflow.functions.text import short_address
from poolflow.ml import gaps, signals
from poolflow.ml.evaluation import error_metrics, huber_loss
from poolflow.ml.examples import (
    DEFAULT_MAX_LAG,
    build_contract_dictionary,
    feature_table,
    get_model_input_columns,
    index_pools,
    with_holdout_split,
    with_targets,
)
from poolflow.ml.learners import DEFAULT_LEARNER, Regressor, StopRule
from poolflow.ml.registry import GrowthModel
from poolflow.operators.features import (
    latest_date,
    get_latest_rows,
    pool_history_window,
)
from poolflow.operators.ordering import with_mean_rank
from poolflow.session import run_concurrently
from poolflow.sources.scratch import materialize


class Recipe(NamedTuple):
    """Training options: the learner and an optional override of its early stopping rule.

    `with_signals` adds the features from `poolflow.ml.signals` to those in the feature table.
    `marks_missing` uses mean imputation with missing-value indicators instead of filling with 0.
    `with_gaps` implies `marks_missing` and trains on all pools instead of only the complete ones.
    """

    learner: str = DEFAULT_LEARNER
    stop: StopRule | None = None
    with_signals: bool = False
    marks_missing: bool = False
    with_gaps: bool = False


def _build_signal_columns() -> dict[str, Column]:
    return signals.levels(
        col("tx_transform"), pool_history_window()
    ) | signals.one_hot_weekdays("metric_date")


def _build_features(
    history_df: DataFrame, dictionary: DataFrame, max_lag: int, with_gaps: bool
) -> DataFrame:
    build_table = gaps.feature_table if with_gaps else feature_table
    return build_table(history_df, dictionary, max_lag).withColumns(
        _build_signal_columns()
    )


class TrainingSet:
    """Examples for the given horizons, built once and shared by all lag depths up to `max_lag`.

    Includes only complete pools unless `with_gaps` is set.
    """

    def __init__(
        self,
        history_df: DataFrame,
        horizons: Sequence[int],
        max_lag: int,
        with_gaps: bool = False,
    ):
        if min(horizons) < 1 or max_lag < 1:
            raise InvalidInputError("the horizon and the lag depth must be at least 1")
        self.with_gaps = with_gaps
        all_pools_df = history_df.select("pool_address").distinct()
        self.dictionary = (
            index_pools(all_pools_df)
            if with_gaps
            else build_contract_dictionary(history_df)
        )
        self.pool_count = self.dictionary.count()
        features_df = _build_features(history_df, self.dictionary, max_lag, with_gaps)
        if with_gaps:
            examples_df = gaps.with_holdout(
                materialize(gaps.with_targets(features_df, horizons))
            )
        else:
            examples_df = with_holdout_split(
                with_targets(features_df, horizons), self.pool_count
            )
        self.examples = materialize(examples_df)

    def fit(self, horizon: int, max_lag: int, config: Recipe = Recipe()) -> GrowthModel:
        """Train one model and evaluate it on the holdout set against a zero-growth baseline."""
        examples_df = self.examples.filter(col("horizon") == horizon)
        regressor = _fit(examples_df, max_lag, config)
        holdout_metrics_df = regressor.predict(
            examples_df.filter(col("split") == "holdout")
        ).agg(
            F.count("*").alias("holdout_rows"),
            avg(huber_loss(col("target"))).alias("baseline_huber"),
            *error_metrics(col("prediction") - col("target")),
        )
        scores = {
            "train_rows": regressor.train_rows,
            **holdout_metrics_df.collect()[0].asDict(),
        }
        return GrowthModel(
            horizon, max_lag, regressor, self.dictionary, scores, self.with_gaps
        )


def _fit(examples_df: DataFrame, max_lag: int, config: Recipe) -> Regressor:
    input_columns = [
        *get_model_input_columns(max_lag),
        *(_build_signal_columns() if config.with_signals else ()),
    ]
    marks_missing = config.marks_missing or config.with_gaps
    return Regressor.fit(
        examples_df, input_columns, config.learner, config.stop, marks_missing
    )


def score_examples(examples_df: DataFrame, model: GrowthModel) -> DataFrame:
    """Return each example's `split`, `target` and `prediction`.

    Models trained `with_gaps` add two columns to measure the effect of missing-value handling:
    `missing_growths` counts null growth features, and `zero_filled_prediction` is the prediction
    with those nulls replaced by 0.
    """
    scored_df = model.regressor.predict(examples_df)
    base_columns = "pool_address", "metric_date", "split", "target"
    if not model.with_gaps:
        return scored_df.select(*base_columns, "prediction")
    growth_columns = gaps.get_growth_input_columns(model.max_lag)
    null_count = sum(isnull(name).cast("int") for name in growth_columns)
    scored_df = scored_df.withColumn("missing_growths", null_count).withColumnRenamed(
        "prediction", "own"
    )
    return model.regressor.predict(scored_df.fillna(0.0, growth_columns)).select(
        *(*base_columns, "missing_growths", col("own").alias("prediction")),
        col("prediction").alias("zero_filled_prediction"),
    )


def rank_latest_day(history_df: DataFrame, model: GrowthModel) -> DataFrame:
    """Return each complete pool's `prediction` and `growth_rank` for the latest date.

    Models trained `with_gaps` rank every pool with a row on that date, even without earlier rows.
    """
    latest_df = get_latest_rows(
        _build_features(history_df, model.dictionary, model.max_lag, model.with_gaps)
    )
    if model.with_gaps:
        latest_df = latest_df.filter(col("metric_date") == latest_date(history_df))
    scored_df = model.regressor.predict(latest_df).select(
        "pool_address",
        "contract",
        col("metric_date").alias("prediction_date"),
        "tx_count",
        "tx_count_cumulative",
        "day_number",
        "fee_percentage",
        "prediction",
    )
    return with_mean_rank(materialize(scored_df), "growth_rank", "prediction")


def top_pools(ranked_df: DataFrame, count: int) -> DataFrame:
    """Return the top `count` pools from `rank_latest_day`, formatted for the dashboard."""
    top_df = ranked_df.orderBy(desc("prediction"), "pool_address").limit(count)
    return top_df.select(
        "pool_address",
        short_address(col("pool_address")).alias("short_address"),
        floor("growth_rank").cast("int").alias("growth_rank"),
        col("prediction").alias("predicted_growth_rate"),
        F.round(100 * expm1("prediction"), 2).alias("growth_percent"),
        col("tx_count").alias("current_tx_count"),
        "fee_percentage",
        "prediction_date",
        ranked_df.select(F.count("*")).scalar().alias("total_pools"),
    )


def backtest(
    history_df: DataFrame,
    num_folds: int = 4,
    dates_per_fold: int = 7,
    max_lag: int = DEFAULT_MAX_LAG,
    config: Recipe = Recipe(),
) -> DataFrame:
    """Run a walk-forward backtest on the latest dates, training each fold only on earlier ones."""
    training_set = TrainingSet(history_df, [1], max_lag)
    days_after = col("days_after")

    def run_fold(fold: int) -> DataFrame:
        cutoff_offset = (num_folds - fold + 1) * dates_per_fold
        shifted_df = training_set.examples.withColumn(
            "days_after", days_after - cutoff_offset
        )
        train_df = with_holdout_split(
            shifted_df.filter(days_after >= 0), training_set.pool_count
        )
        test_df = shifted_df.filter(days_after.between(-dates_per_fold, -1))
        scored_df = (
            _fit(train_df, max_lag, config)
            .predict(test_df)
            .withColumn("fold", lit(fold))
        )
        return scored_df.select(
            "pool_address", "metric_date", "fold", "target", "prediction"
        )

    fold_tasks = [partial(run_fold, fold) for fold in range(1, num_folds + 1)]
    return reduce(
        DataFrame.union, run_concurrently(history_df.sparkSession, fold_tasks)
    )
