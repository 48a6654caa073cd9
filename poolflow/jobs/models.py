"""Jobs that train, list and apply growth models. See `poolflow.ml.growth` for the history input."""

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from poolflow.jobs.result import JobResult, finish_job
from poolflow.ml import growth
from poolflow.ml.examples import DEFAULT_HORIZON, DEFAULT_MAX_LAG, HORIZONS, LAG_DEPTHS
from poolflow.ml.growth import Recipe
from poolflow.ml.registry import ModelRegistry
from poolflow.session import run_concurrently

MAX_REPORTED_POOLS = 5


def train(
    history: DataFrame,
    registry: ModelRegistry,
    horizon: int = DEFAULT_HORIZON,
    max_lag: int = DEFAULT_MAX_LAG,
    recipe: Recipe = Recipe(),
) -> JobResult:
    """Train one model, save it with its pool dictionary, and return its scored examples."""
    training_set = growth.TrainingSet(history, [horizon], max_lag, recipe.with_gaps)
    model = training_set.fit(horizon, max_lag, recipe)
    scored_examples = growth.score_examples(training_set.examples, model)
    report = {
        "model_path": registry.save(model),
        **model.scores,
        **model.regressor.course,
    }
    return finish_job("model training", scored_examples, **report)


def train_all(
    history: DataFrame,
    registry: ModelRegistry,
    horizons: Sequence[int] = HORIZONS,
    lag_depths: Sequence[int] = LAG_DEPTHS,
    recipe: Recipe = Recipe(),
) -> JobResult:
    """Train and save a model per horizon and lag depth, and return the full model catalog."""
    training_set = growth.TrainingSet(
        history, horizons, max(lag_depths), recipe.with_gaps
    )

    def train_and_save(horizon: int, max_lag: int) -> str:
        return registry.save(training_set.fit(horizon, max_lag, recipe))

    tasks = [
        partial(train_and_save, *params) for params in product(horizons, lag_depths)
    ]
    paths = run_concurrently(history.sparkSession, tasks)
    return finish_job("model catalog", registry.catalog(), model_paths=paths)


def predict(
    history: DataFrame,
    registry: ModelRegistry,
    horizon: int = DEFAULT_HORIZON,
    max_lag: int = DEFAULT_MAX_LAG,
    with_gaps: bool = False,
) -> JobResult:
    """Rank the latest day's pools with a saved model.

    Only pools with complete data are ranked, unless `with_gaps` selects a gap-tolerant model.
    """
    ranked_pools = growth.rank_latest_day(
        history, registry.load(horizon, max_lag, with_gaps)
    )
    sorted_predictions = ranked_pools.orderBy(
        desc("prediction"), "pool_address"
    ).select("pool_address", "prediction")
    return finish_job(
        "prediction",
        ranked_pools,
        top_pools=dict(sorted_predictions.take(MAX_REPORTED_POOLS)),
    )
