"""Spark ML regressor training on examples with `target` and `split` columns.

Models are fitted on the 'train' rows. The 'holdout' rows are used only for early stopping.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, greatest, lit, when

from poolflow.errors import InvalidInputError
from poolflow.functions.numbers import zero_if_null
from poolflow.ml.evaluation import HUBER_THRESHOLD, huber_loss
from poolflow.ml.missing_inputs import fit_input_stages
from poolflow.sources.scratch import IterationCheckpoint, observe_metrics

log = logging.getLogger(__name__)

DEFAULT_LEARNER = "huber"
BOOSTED_TREES = "boosted_trees"
RIDGE_PENALTY = 0.002
TREE_SETTINGS = {"maxDepth": 4, "minInstancesPerNode": 20, "seed": 0}
# Boosting learning rate: scales each tree's contribution.
STEP_SIZE = 0.3


@dataclass(frozen=True)
class StopRule:
    """Stop after `patience` rounds without a holdout loss improvement, or at `max_rounds`.

    A round improves on the best loss so far if its relative decrease exceeds `tolerance`. The model
    from the best round is kept.
    """

    patience: int = 10
    max_rounds: int = 100
    tolerance: float = 0.0

    def __post_init__(self) -> None:
        if min(self.patience, self.max_rounds) < 1:
            raise InvalidInputError(
                "the patience and the round limit must be at least 1"
            )

    def best_round(self, losses: Sequence[float]) -> int:
        """Return the 1-based round that first reached the best loss, or 0 if `losses` is empty."""
        best = 0
        for round_number, loss in enumerate(losses, start=1):
            if not best or loss < losses[best - 1] * (1 - self.tolerance):
                best = round_number
        return best

    def rounds_due(self, losses: Sequence[float]) -> int:
        """Return the number of rounds remaining if the loss does not improve again."""
        return min(self.best_round(losses) + self.patience, self.max_rounds) - len(
            losses
        )


class FitResult(NamedTuple):
    """The model from the best round and the mean holdout Huber loss of every round."""

    model: Model | None
    losses: list[float]


def _is_holdout() -> Column:
    return col("split") == "holdout"


def _with_feature_vector(df: DataFrame, input_columns: Sequence[str]) -> DataFrame:
    # Fill null features, such as lags before a pool's first day, with 0 so no rows are dropped.
    vector = array_to_vector(
        array(*(zero_if_null(col(name).cast("double")) for name in input_columns))
    )
    size_metadata = {"ml_attr": {"num_attrs": len(input_columns)}}
    return df.select("*", vector.alias("features", metadata=size_metadata))


def _huber_weight(error: Column) -> Column:
    """Return the sample weight that gives squared loss the Huber loss gradient at this error."""
    return HUBER_THRESHOLD / greatest(F.abs(error), lit(HUBER_THRESHOLD))


def _holdout_loss(error: Column) -> Column:
    return zero_if_null(avg(when(_is_holdout(), huber_loss(error))))


def _fit_ridge(examples: DataFrame) -> Model:
    """Fit ridge regression in a single pass; only the normal equations are sent to the solver."""
    # `LinearRegression` gives the same model, but rescans the data to compute a summary.
    regression = GeneralizedLinearRegression(
        family="gaussian", labelCol="target", weightCol="weight", regParam=RIDGE_PENALTY
    )
    return regression.fit(examples.filter(~_is_holdout()))


def _fit_least_squares(examples: DataFrame, _stop: StopRule) -> FitResult:
    return FitResult(_fit_ridge(examples), [])


def _fit_huber(examples: DataFrame, stop: StopRule) -> FitResult:
    """Minimise Huber loss using iteratively reweighted least squares (IRLS)."""
    models, losses, weighted_df = [], [], examples
    error = col("prediction") - col("target")
    while stop.rounds_due(losses):
        models.append(_fit_ridge(weighted_df))
        scored_df = models[-1].transform(examples)
        losses.append(
            scored_df.filter(_is_holdout()).agg(_holdout_loss(error)).collect()[0][0]
        )
        weighted_df = scored_df.withColumn("weight", _huber_weight(error)).drop(
            "prediction"
        )
    return FitResult(models[stop.best_round(losses) - 1], losses)


def _fit_boosted_trees(examples: DataFrame, stop: StopRule) -> FitResult:
    """Run gradient boosting, fitting one regression tree per round to Huber-weighted residuals.

    Spark's `GBTRegressor` supports neither Huber loss nor patience. The stopping rule affects only
    the number of rounds, not the tree fitted in each.
    """
    estimator = DecisionTreeRegressor(
        labelCol="target", weightCol="weight", **TREE_SETTINGS
    )
    trees = []
    losses = []
    checkpoint = IterationCheckpoint()
    while stop.rounds_due(losses):
        prediction_column = f"tree{len(trees)}"
        weighted_df = examples.withColumn("weight", _huber_weight(col("target")))
        trees.append(
            estimator.setPredictionCol(prediction_column).fit(
                weighted_df.filter(~_is_holdout())
            )
        )
        residual = (col("target") - STEP_SIZE * col(prediction_column)).alias("target")
        residuals_df = (
            trees[-1].transform(examples).select("features", residual, "split")
        )
        residuals_df, observation = observe_metrics(
            residuals_df, loss=_holdout_loss(col("target"))
        )
        examples = checkpoint.replace(residuals_df)
        losses.append(observation.get["loss"])

    selected_trees = trees[: stop.best_round(losses)]
    sum_expr = " + ".join(tree.getPredictionCol() for tree in selected_trees)
    ensemble_sql = f"SELECT *, {STEP_SIZE}D * ({sum_expr}) AS prediction FROM __THIS__"
    return FitResult(
        PipelineModel([*selected_trees, SQLTransformer(statement=ensemble_sql)]), losses
    )


class Learner(NamedTuple):
    """A learner's fit function, the class that loads its models and its default stopping rule."""

    fit: Callable[[DataFrame, StopRule], FitResult]
    model_class: type
    stop: StopRule


# IRLS converges, so stop at the first round that does not improve by more than the tolerance.
CONVERGENCE_STOP_RULE = StopRule(patience=1, tolerance=1e-5)

LEARNERS = {
    DEFAULT_LEARNER: Learner(
        _fit_huber, GeneralizedLinearRegressionModel, CONVERGENCE_STOP_RULE
    ),
    "least_squares": Learner(
        _fit_least_squares, GeneralizedLinearRegressionModel, CONVERGENCE_STOP_RULE
    ),
    BOOSTED_TREES: Learner(_fit_boosted_trees, PipelineModel, StopRule()),
}


@dataclass(frozen=True)
class Regressor:
    """A fitted model and its input columns. Without training rows it has no model and predicts 0.

    `course` is the training history: `losses`, `best_round`, `last_round`, and whether training
    `hit_round_limit` before early stopping. Null features are filled with 0 unless `marks_missing`
    is set, in which case the model is a pipeline that first imputes and flags them.
    """

    learner: str
    inputs: list[str]
    train_rows: int
    course: dict
    model: Model | None
    marks_missing: bool = False

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        input_columns: Sequence[str],
        learner: str = DEFAULT_LEARNER,
        stop: StopRule | None = None,
        marks_missing: bool = False,
    ) -> "Regressor":
        """Fit one of the `LEARNERS`. Materialize `examples` first, as it is scanned repeatedly."""
        if learner not in LEARNERS:
            raise InvalidInputError(f"the learner must be one of {', '.join(LEARNERS)}")
        stop, train_rows = (
            stop or LEARNERS[learner].stop,
            examples.filter(~_is_holdout()).count(),
        )

        def fit_learner(assembled_df: DataFrame) -> FitResult:
            columns = "features", "target", "split", lit(1.0).alias("weight")
            return LEARNERS[learner].fit(assembled_df.select(*columns), stop)

        if not train_rows:
            model, losses = None, []
        elif marks_missing:
            preprocessor = fit_input_stages(
                examples.filter(~_is_holdout()), input_columns
            )
            model, losses = fit_learner(preprocessor.transform(examples))
            model = PipelineModel([*preprocessor.stages, model])
        else:
            model, losses = fit_learner(_with_feature_vector(examples, input_columns))

        best_round = stop.best_round(losses)
        if hit_limit := len(losses) == stop.max_rounds < best_round + stop.patience:
            log.warning("training ended at its limit of %d rounds", stop.max_rounds)
        training_history = {
            "losses": losses,
            "best_round": best_round,
            "last_round": len(losses),
            "hit_round_limit": hit_limit,
        }
        return cls(
            learner,
            list(input_columns),
            train_rows,
            training_history,
            model,
            marks_missing,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column. Values may fall outside the range of the training targets."""
        if self.model is None:
            return df.withColumn("prediction", lit(0.0))
        prepared_df = (
            df if self.marks_missing else _with_feature_vector(df, self.inputs)
        )
        return self.model.transform(prepared_df).select(*df.columns, "prediction")

    def save(self, path: str) -> dict:
        """Save the fitted model, if any, and return the metadata required by `load`."""
        if self.model is not None:
            self.model.save(path)
        return {name: value for name, value in vars(self).items() if name != "model"}

    @classmethod
    def load(cls, path: str, metadata: dict) -> "Regressor":
        """Load a regressor from `path` using the metadata returned by `save`."""
        learner, input_columns, train_rows = (
            metadata[k] for k in ("learner", "inputs", "train_rows")
        )
        marks_missing = metadata.get("marks_missing", False)
        model_class = PipelineModel if marks_missing else LEARNERS[learner].model_class
        model = model_class.load(path) if train_rows else None
        return cls(
            learner,
            input_columns,
            train_rows,
            metadata.get("course", {}),
            model,
            marks_missing,
        )
