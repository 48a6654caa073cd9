"""Warehouse constraint checks that count violations, since Parquet can't enforce constraints."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from poolflow.functions.labels import POOL_TYPES
from poolflow.functions.numbers import zero_if_null
from poolflow.sources.tables import Tables

MAX_SYMBOL_LENGTH = 20


def count_violations(df: DataFrame, is_violation: Column) -> DataFrame:
    """Return a single row with the number of rows checked and the number of violations."""
    return df.agg(count("*"), count_if(is_violation))


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Count checked rows and rows with a null in any of the given columns."""
    return count_violations(df, reduce(or_, (isnull(column) for column in columns)))


def check_foreign_key(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Count checked rows and rows whose non-null key has no parent. Joins only one row per key."""
    parent_keys = parent_df.select(key, lit(True).alias("_known"))
    orphan_count = when(isnotnull(key) & isnull("_known"), col("count"))
    key_counts = df.groupBy(key).count().join(parent_keys, key, "left")
    return key_counts.agg(
        zero_if_null(F.sum("count")), zero_if_null(F.sum(orphan_count))
    )


def check_unique(df: DataFrame, *key_columns: str) -> DataFrame:
    """Count checked rows and duplicates beyond each key's first row. Keys with nulls are exempt."""
    has_null_key = reduce(or_, (isnull(column) for column in key_columns))
    duplicate_count = when(~has_null_key, col("count") - 1)
    return (
        df.groupBy(*key_columns)
        .count()
        .agg(zero_if_null(F.sum("count")), zero_if_null(F.sum(duplicate_count)))
    )


def constraint_report(tables: Tables) -> DataFrame:
    """Return one row per rule with its counts of checked rows and violations."""
    pools = tables.pools
    swap_files = tables.swap_files
    counts_by_rule = {
        "pool_type": count_violations(pools, ~col("pool_type").isin(*POOL_TYPES)),
        "metric_pool": check_foreign_key(tables.daily_metrics, pools, "pool_address"),
        "swap_pool": check_foreign_key(tables.stored_swaps, pools, "pool_address"),
        "file_pool": check_foreign_key(swap_files, pools, "pool_address"),
        "file_required": check_not_null(
            swap_files, "block_number", "tx_hash", "pool_address", "swap_date"
        ),
        "file_unique": check_unique(swap_files, "tx_hash", "pool_address"),
        "info_required": check_not_null(tables.pool_info, "token0", "token1", "fee"),
        "symbol_length": count_violations(
            tables.token_contracts, length("symbol") > MAX_SYMBOL_LENGTH
        ),
    }
    rule_results = (
        counts.select(lit(rule), "*") for rule, counts in counts_by_rule.items()
    )
    return reduce(DataFrame.union, rule_results).toDF(
        "rule", "checked_rows", "violations"
    )
