"""Versioned storage for growth models and pool dictionaries.

Each training run is saved as a new version, `growth_model_<horizon>_<lag depth>/<version>`, with
its own pool dictionary, so retraining one model cannot reindex the pools of another. The model card
is written last as a commit marker, so an interrupted run never shadows the previous version. Models
trained on all pools are stored separately, in `growth_model_with_gaps_<horizon>_<lag depth>`.
"""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from poolflow.errors import NotFoundError
from poolflow.ml.learners import Regressor
from poolflow.sources.storage import Storage
from poolflow.sources.stored_table import StoredTable
from poolflow.sources.tables import create_local_df

MODEL_PREFIX = "growth_model_"
MODEL_CARD_FILE = "card.json"
CATALOG_SCHEMA = """
    horizon int, max_lag int, train_rows bigint, holdout_rows bigint, baseline_huber double,
    huber double, mae double, rmse double, model_path string"""


@dataclass(frozen=True)
class GrowthModel:
    """A regressor for growth `horizon` rows ahead, with its pool dictionary and holdout `scores`."""

    horizon: int
    max_lag: int
    regressor: Regressor
    dictionary: DataFrame
    scores: dict
    with_gaps: bool = False


def _get_dictionary_table(
    spark: SparkSession, folder: str, max_lag: int
) -> StoredTable:
    schema = "pool_address string, contract bigint"
    return StoredTable(spark, f"{folder}/contracts_{max_lag}", schema)


def save_dictionary(dictionary: DataFrame, folder: str, max_lag: int) -> None:
    """Save the pool dictionary for the given lag depth."""
    _get_dictionary_table(dictionary.sparkSession, folder, max_lag).replace(dictionary)


def load_dictionary(spark: SparkSession, folder: str, max_lag: int) -> DataFrame:
    """Load the pool dictionary for the given lag depth."""
    table = _get_dictionary_table(spark, folder, max_lag)
    if not table.version:
        raise NotFoundError(
            f"there is no pool dictionary for lag depth {max_lag} in {folder}"
        )
    return table.read()


class ModelRegistry:
    """A registry of versioned growth models stored under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self._spark = spark
        self._storage = Storage(spark)

    def save(self, model: GrowthModel) -> str:
        """Save the model as a new version for its horizon and lag depth, and return its path."""
        folder = self._folder(model.horizon, model.max_lag, model.with_gaps)
        existing_versions = [int(entry.name) for entry in self._storage.entries(folder)]
        path = f"{folder}/{max(existing_versions, default=0) + 1:06d}"
        save_dictionary(model.dictionary, path, model.max_lag)
        card = {
            "horizon": model.horizon,
            "max_lag": model.max_lag,
            "regressor": model.regressor.save(f"{path}/model"),
            "scores": model.scores,
        }
        self._storage.create_text(
            f"{path}/{MODEL_CARD_FILE}", json.dumps(card, indent=2)
        )
        return path

    def load(self, horizon: int, max_lag: int, with_gaps: bool = False) -> GrowthModel:
        """Load the latest model version for the given horizon, lag depth and `with_gaps` setting."""
        folder = self._folder(horizon, max_lag, with_gaps)
        path = self._newest(folder)
        if path is None:
            raise NotFoundError(
                f"there is no model for horizon {horizon} and lag depth {max_lag} at {folder}; "
                "train it first"
            )
        card = self._card(path)
        dictionary = load_dictionary(self._spark, path, max_lag)
        if card["scores"]["train_rows"] and not self._storage.exists(f"{path}/model"):
            raise NotFoundError(
                f"the model files are missing from {path}; train it again"
            )
        regressor = Regressor.load(f"{path}/model", card["regressor"])
        return GrowthModel(
            horizon, max_lag, regressor, dictionary, card["scores"], with_gaps
        )

    def catalog(self) -> DataFrame:
        """List the latest version of each saved model with its holdout metrics."""
        columns = StructType.fromDDL(CATALOG_SCHEMA).names
        rows = []
        for name, folder in self._storage.entries(self.root):
            if name.startswith(MODEL_PREFIX) and (path := self._newest(folder)):
                card = self._card(path)
                record = {**card, **card["scores"], "model_path": path}
                rows.append([record[column] for column in columns])
        return create_local_df(self._spark, rows, CATALOG_SCHEMA)

    def _folder(self, horizon: int, max_lag: int, with_gaps: bool) -> str:
        return f"{self.root}/{MODEL_PREFIX}{'with_gaps_' if with_gaps else ''}{horizon}_{max_lag}"

    def _newest(self, folder: str) -> str | None:
        version_paths = (
            entry.path for entry in reversed(self._storage.entries(folder))
        )
        return next(
            (
                path
                for path in version_paths
                if self._storage.exists(f"{path}/{MODEL_CARD_FILE}")
            ),
            None,
        )

    def _card(self, path: str) -> dict:
        return json.loads(self._storage.read_text(f"{path}/{MODEL_CARD_FILE}"))
