"""The analytics warehouse: pools, metrics and swaps as named SQL tables, with their views.

Pools and metrics are bucketed identically by pool, so the feature view joins them without a
shuffle and a single-pool query reads one bucket. Swaps are bucketed by transaction to avoid skew,
since one pool can account for a third of them.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from poolflow.functions.decimal_text import exact_sum, is_amount
from poolflow.jobs import views
from poolflow.jobs.result import JobResult, finish_job
from poolflow.operators.admission import LOADED, with_validation_outcomes
from poolflow.operators.metrics import METRIC_KEY
from poolflow.sources.catalog_tables import (
    BucketedData,
    CatalogTables,
    compute_num_buckets,
)
from poolflow.sources.scratch import materialize_with_metrics
from poolflow.sources.tables import Tables
from poolflow.sources.warehouse import SWAP_KEY

DEFAULT_DATABASE = "analytics"
QUARANTINE = "quarantine"
# The column summed for each table, used with the row count to verify that a load is complete.
CONTROL_COLUMNS = {
    "pools": "fee_tier",
    "daily_metrics": "tx_count",
    "stored_swaps": "amount0",
}


def get_sql_tables(
    spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE
) -> CatalogTables:
    """Return the SQL tables stored in a warehouse folder."""
    return CatalogTables(spark, f"{folder}/sql_tables", database)


def _build_quarantine_rows(table_name: str, validated_df: DataFrame) -> DataFrame:
    """Return a table's rejected rows, each packed into a struct column named after the table."""
    row_struct = struct(*validated_df.drop("outcome").columns)
    return validated_df.filter(col("outcome") != LOADED).select(
        lit(table_name).alias("table_name"),
        "outcome",
        xxhash64(row_struct).alias("row_hash"),
        row_struct.alias(table_name),
    )


def compute_control_totals(catalog: CatalogTables) -> DataFrame:
    """Compute `row_count` and exact `control_total` of the written data by table, pool and outcome."""

    def select_control_values(table_name: str, column: str) -> DataFrame:
        rejected_df = catalog[QUARANTINE].filter(col("table_name") == table_name)
        loaded_df = catalog[table_name].withColumn("outcome", lit(LOADED))
        value = col(column).cast("string")
        return loaded_df.unionByName(
            rejected_df.select(f"{table_name}.*", "outcome")
        ).select(
            lit(table_name).alias("table_name"),
            *("pool_address", "outcome", when(is_amount(value), value).alias("value")),
        )

    control_values = reduce(
        DataFrame.union,
        (select_control_values(*item) for item in CONTROL_COLUMNS.items()),
    )
    return control_values.groupBy("table_name", "pool_address", "outcome").agg(
        F.count("*").alias("row_count"), exact_sum(col("value")).alias("control_total")
    )


def register_warehouse(catalog: CatalogTables, today: date | None = None) -> list[str]:
    """Register the loaded tables, both views and the feature lookup function in the session."""
    table_names = catalog.attach()
    views.register_all(catalog["daily_metrics"], catalog["pools"], today)
    return [
        *table_names,
        views.FEATURE_VIEW,
        views.TRAINING_VIEW,
        views.LOOKUP_FUNCTION,
    ]


def load_warehouse(tables: Tables, catalog: CatalogTables) -> JobResult:
    """Load the three stored tables, replacing any previous load, and quarantine rejected rows.

    The previous load remains in place until all four outputs are fully written. The result rows
    come from `compute_control_totals`.
    """
    metrics = tables.read("daily_metrics", "metric_id bigint")
    swaps = tables.stored_swaps
    validated_dfs = with_validation_outcomes(tables.pools, metrics, swaps)
    num_pool_buckets = compute_num_buckets(metrics.count())
    num_swap_buckets = compute_num_buckets(swaps.count())
    bucket_specs = {
        "pools": (["pool_address"], num_pool_buckets),
        "daily_metrics": (METRIC_KEY, num_pool_buckets),
        "stored_swaps": (SWAP_KEY, num_swap_buckets),
    }
    outputs = {
        name: BucketedData(
            df.filter(col("outcome") == LOADED).drop("outcome"), *bucket_specs[name]
        )
        for name, df in validated_dfs.items()
    }
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    rejected_df = reduce(
        union_by_name, (_build_quarantine_rows(*item) for item in validated_dfs.items())
    )
    outputs[QUARANTINE] = BucketedData(
        rejected_df, ["row_hash"], max(num_pool_buckets, num_swap_buckets)
    )
    table_names = catalog.replace(outputs)
    views.register_all(catalog["daily_metrics"], catalog["pools"])

    is_loaded = col("outcome") == LOADED
    row_count = col("row_count")
    totals, counts = materialize_with_metrics(
        compute_control_totals(catalog),
        loaded_rows=F.sum(when(is_loaded, row_count)),
        quarantined_rows=F.sum(when(~is_loaded, row_count)),
    )
    report = {name: count or 0 for name, count in counts.items()}
    return finish_job("warehouse load", totals, tables=table_names, **report)
