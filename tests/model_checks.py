"""Assertions for the output of queries that train a model.

Expected rows and targets are defined in SQL. Predictions have no exact expected values, but must be
finite, be ranked consistently and, given enough training data, beat a naive baseline on held-out rows.
"""

import numpy as np
import pytest
from pyspark.sql import DataFrame
from tests.comparison import assert_rows_equal, connect_duckdb

LATEST_DAY_SQL = "FROM {} QUALIFY metric_date = max(metric_date) OVER ()"


def huber_loss(errors) -> float:
    abs_errors = np.abs(errors)
    return np.where(
        abs_errors <= 0.9, abs_errors**2 / 2, 0.9 * (abs_errors - 0.45)
    ).mean()


def collect_finite_predictions(result_df: DataFrame):
    result_pdf = result_df.toPandas()
    assert np.isfinite(result_pdf.prediction).all()
    return result_pdf


def assert_ranked(result_df: DataFrame) -> None:
    result_pdf = collect_finite_predictions(result_df)
    assert list(result_pdf.growth_rank) == list(
        result_pdf.prediction.rank(ascending=False)
    )


EXAMPLES_WITH_GAPS_SQL = """
    WITH levels AS (
        SELECT pool_address, metric_date, ln(tx_count + 1.0) AS x,
               dense_rank() OVER (ORDER BY metric_date) AS step
        FROM daily_metrics
    ), growths AS (
        SELECT now.pool_address, now.step, now.x - before.x AS growth
        FROM levels now
        JOIN levels before ON before.pool_address = now.pool_address AND before.step = now.step - 1
    )
    SELECT own.pool_address, metric_date,
           if(row_number() OVER (ORDER BY metric_date DESC, own.pool_address DESC)
              <= ceil(count(*) OVER () / 10), 'holdout', 'train'),
           growth,
           8 - (SELECT count(*) FROM growths g WHERE g.pool_address = own.pool_address
                AND g.step BETWEEN own.step - 7 AND own.step)
    FROM levels own
    JOIN growths next ON next.pool_address = own.pool_address AND next.step = own.step + 1"""


def assert_gap_predictions(
    result_df: DataFrame, data_dir: str, has_enough_data: bool
) -> None:
    with connect_duckdb(data_dir) as connection:
        assert_rows_equal(
            result_df.select(result_df.columns[:5]),
            connection.sql(EXAMPLES_WITH_GAPS_SQL).fetchall(),
        )
    result_pdf = collect_finite_predictions(result_df)
    differs = result_pdf.prediction != result_pdf.zero_filled_prediction
    assert np.isfinite(result_pdf.zero_filled_prediction).all()
    assert not differs[result_pdf.missing_growths == 0].any()
    if has_enough_data:
        holdout = result_pdf.query("split == 'holdout'")
        assert differs.any() and huber_loss(
            holdout.prediction - holdout.target
        ) < 0.9 * huber_loss(holdout.target)
