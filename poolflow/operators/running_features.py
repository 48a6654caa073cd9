"""Incremental updates of running features from changed counts and each pool's latest rows.

A changed count affects its pool's features from that day on, and the targets of the seven preceding
rows. Those rows look back a further six rows. Earlier rows contribute only their row count and sum,
which can be derived from the oldest retained row. A pool's *tail* (its latest rows) can therefore
replace its full history, unless a change is too far back.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lead, lit, min_by, when

from poolflow.functions.numbers import zero_if_null
from poolflow.operators.features import (
    TARGET_HORIZONS,
    DAYS_PER_WEEK,
    pool_history_window,
    with_analyst_features,
)
from poolflow.operators.metrics import METRIC_KEY

TARGETS = {f"target_tx_{horizon}d_ahead": horizon for horizon in TARGET_HORIZONS}
LOOKAHEAD_ROWS = max(TARGET_HORIZONS)
CONTEXT_ROWS = LOOKAHEAD_ROWS + DAYS_PER_WEEK - 1
# Counts that arrive up to two weeks late can still be processed from the tail.
TAIL_ROWS = CONTEXT_ROWS + 1 + 2 * DAYS_PER_WEEK


def with_zero_offsets(counts: DataFrame) -> DataFrame:
    """Add zero offsets so that full histories can be passed to `compute_running_features`."""
    return counts.withColumns(dict.fromkeys(("skipped_rows", "skipped_swaps"), lit(0)))


def compute_running_features(counts: DataFrame) -> DataFrame:
    """Compute analyst features and the targets 3 and 7 rows ahead for each pool's latest rows.

    `skipped_rows` and `skipped_swaps` are the row count and swap total of the earlier history.
    """
    history_window = pool_history_window()
    return with_analyst_features(counts).withColumns(
        {
            "tx_count_cumulative": col("tx_count_cumulative") + col("skipped_swaps"),
            "days_since_start": col("days_since_start") + col("skipped_rows"),
            **{
                name: lead("tx_count", horizon).over(history_window)
                for name, horizon in TARGETS.items()
            },
        }
    )


def merge_changes_into_tails(tails: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge new counts and each row's `change` into the tails, keeping only changed pools.

    Each row also gets its pool's `first_change` date and a `too_deep` flag, which is set when that
    change is too far back to recompute from the tail.
    """
    pool_window = Window.partitionBy("pool_address")
    metric_date = col("metric_date")
    is_changed = _is_changed()
    updates = changes.select(*METRIC_KEY, "change", col("tx_count").alias("new_count"))
    prior_swap_count = col("tx_count_cumulative") - col("tx_count")
    merged_columns = {
        "tx_count": when(is_changed, col("new_count")).otherwise(col("tx_count")),
        "first_change": F.min(when(is_changed, metric_date)).over(pool_window),
        "skipped_rows": zero_if_null(F.min("days_since_start").over(pool_window) - 1),
        "skipped_swaps": zero_if_null(
            min_by(prior_swap_count, "days_since_start").over(pool_window)
        ),
    }
    context_row_count = count_if(metric_date < col("first_change")).over(pool_window)
    return (
        tails.join(updates, list(METRIC_KEY), "full")
        .select(
            *METRIC_KEY,
            "change",
            *(column.alias(name) for name, column in merged_columns.items()),
        )
        .dropna(subset="first_change")
        .withColumn(
            "too_deep", (col("skipped_rows") > 0) & (context_row_count < CONTEXT_ROWS)
        )
    )


def _is_changed() -> Column:
    return col("change").isNotNull()


def with_change_impact_flags(features: DataFrame) -> DataFrame:
    """Flag rows affected by their pool's `first_change` (`affects`) and tail rows (`in_tail`)."""
    lookahead_date, tail_lead_date = (
        lead("metric_date", n).over(pool_history_window())
        for n in (LOOKAHEAD_ROWS, TAIL_ROWS)
    )
    is_affected = coalesce(lookahead_date >= col("first_change"), lit(True))
    return features.withColumns(
        {"affects": is_affected, "in_tail": tail_lead_date.isNull()}
    )
