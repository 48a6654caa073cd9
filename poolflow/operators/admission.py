"""Row-level validation for the analysts' SQL tables, with a reason for each rejected row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, when

from poolflow.functions.decimal_text import is_amount
from poolflow.functions.labels import POOL_TYPES
from poolflow.operators.joins import Dimension

LOADED = "loaded"
MAX_SYMBOL_LENGTH = 20


def with_validation_outcomes(
    pools: DataFrame, metrics: DataFrame, swaps: DataFrame
) -> dict[str, DataFrame]:
    """Return the three tables by name, adding `outcome`: the first failed rule, or 'loaded'.

    Pools can fail 'pool_type' or 'symbol_length'. Metrics and swaps can fail 'unknown_pool' or
    'rejected_pool', and swaps also fail 'amount' if either amount is not an integer.
    """
    longest_symbol_length = greatest(length("token0_symbol"), length("token1_symbol"))
    pools = pools.withColumn(
        "outcome",
        when(~col("pool_type").isin(*POOL_TYPES).eqNullSafe(True), "pool_type")
        .when(longest_symbol_length > MAX_SYMBOL_LENGTH, "symbol_length")
        .otherwise(LOADED),
    )
    is_loaded = (col("outcome") == LOADED).alias("pool_is_loaded")
    pool_dim = Dimension.measure(pools.select("pool_address", is_loaded))
    pool_is_loaded = col("pool_is_loaded")
    orphan_reason = when(pool_is_loaded.isNull(), "unknown_pool").when(
        ~pool_is_loaded, "rejected_pool"
    )
    has_invalid_amount = ~is_amount(col("amount0")) | ~is_amount(col("amount1"))

    child_tables = {
        "daily_metrics": (metrics, orphan_reason),
        "stored_swaps": (swaps, orphan_reason.when(has_invalid_amount, "amount")),
    }
    return {"pools": pools} | {
        name: pool_dim.join(df, "pool_address", "left").select(
            *df.columns, rejection_reason.otherwise(LOADED).alias("outcome")
        )
        for name, (df, rejection_reason) in child_tables.items()
    }
