"""The SQL interface for analysts: two views and a lookup function."""

from datetime import date

from pyspark.sql import DataFrame

from poolflow.functions.text import ASCII_WHITESPACE
from poolflow.jobs.result import JobResult, finish_job
from poolflow.operators import features
from poolflow.sources.csv_layout import CsvLayout, Field

FEATURE_VIEW = "v_pool_features"
TRAINING_VIEW = "v_training_data"
CURRENT_VIEW = "v_current_pool_features"
LOOKUP_FUNCTION = "get_pool_features"
TRAINING_FILE = "training_data.csv"


def _register_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df


def register_feature_view(metrics: DataFrame, pools: DataFrame) -> DataFrame:
    """Register the features of every pool and day as `v_pool_features`."""
    return _register_view(features.build_feature_view(metrics, pools), FEATURE_VIEW)


def register_training_view(
    metrics: DataFrame, pools: DataFrame, today: date | None = None
) -> DataFrame:
    """Register the recent features and their targets as `v_training_data`."""
    return _register_view(
        features.build_training_view(metrics, pools, today), TRAINING_VIEW
    )


def register_lookup(metrics: DataFrame, pools: DataFrame) -> DataFrame:
    """Register the `get_pool_features(address)` table function and return the view it queries."""
    current_features = _register_view(
        features.get_current_features(metrics, pools), CURRENT_VIEW
    )
    escaped_whitespace = "".join(
        f"\\u{ord(character):04x}" for character in ASCII_WHITESPACE
    )
    metrics.sparkSession.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {LOOKUP_FUNCTION}(address STRING) RETURNS TABLE
        RETURN SELECT * FROM {CURRENT_VIEW}
               WHERE pool_address = lower(btrim(address, '{escaped_whitespace}'))
        """)
    return current_features


def register_all(
    metrics: DataFrame, pools: DataFrame, today: date | None = None
) -> None:
    """Register both views and the lookup function in the session."""
    register_feature_view(metrics, pools)
    register_training_view(metrics, pools, today)
    register_lookup(metrics, pools)


def export_training_view(
    metrics: DataFrame, pools: DataFrame, output_dir: str, today: date | None = None
) -> JobResult:
    """Register the training view and write it as CSV, sorted by pool and date."""
    view = register_training_view(metrics, pools, today)
    layout = CsvLayout(*(Field(*column) for column in view.dtypes))
    path = layout.write(
        view.orderBy("pool_address", "metric_date"), output_dir, TRAINING_FILE
    )
    return finish_job("training view export", view, path=path)
