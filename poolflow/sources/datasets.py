"""Readers and writers for the 25-column feature datasets used by modellers and the dashboard."""

from datetime import date
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from poolflow.errors import InvalidInputError, NotFoundError
from poolflow.sources.csv_layout import CsvLayout, Field, read_header
from poolflow.sources.scratch import materialize
from poolflow.sources.storage import Storage

DATASET_LAYOUT = CsvLayout(
    Field("pool_address", heading="poolAddress"),
    Field("date", "date"),
    Field("tx_count", "bigint"),
    Field("unique_users", "bigint"),
    Field("pool_name"),
    Field("token0_symbol", heading="token0Symbol"),
    Field("token1_symbol", heading="token1Symbol"),
    Field("fee", "int"),
    Field("fee_percentage", "double"),
    Field("pool_type", heading="poolType"),
    Field("tx_count_3d_avg", "double"),
    Field("tx_count_7d_avg", "double"),
    Field("tx_count_7d_std", "double"),
    Field("tx_count_cumulative", "bigint"),
    Field("days_since_start", "int"),
    Field("day_number", "int"),
    Field("tx_growth_rate", "double"),
    Field("target_tx_3d_ahead", "bigint"),
    Field("target_tx_3d_avg_ahead", "double"),
    Field("target_tx_7d_ahead", "bigint"),
    Field("target_tx_7d_avg_ahead", "double"),
    Field("stablecoin_pair_type"),
    Field("activity_level"),
    Field("pool_maturity"),
    Field("volatility_level"),
)

# Datasets written by the daily export. Each has a dated copy and a `latest` copy.
FULL_EXPORT = "pool_dataset"
TRAINING_EXPORT = "pool_training_data"
TEST_EXPORT = "pool_test_data"
LATEST_SUFFIX = "latest"

# A Parquet copy of the latest full dataset, clustered by pool for dashboard lookups.
POOL_HISTORIES_NAME = "pool_histories.parquet"
HISTORY_SCHEMA = """
    pool_address string, pool_name string, metric_date date, tx_count bigint, unique_users bigint,
    tx_count_cumulative bigint, token0_symbol string, token1_symbol string, fee_percentage double,
    pool_type string, shelf bigint"""
NUM_HISTORY_BUCKETS = 16
# An extra bucket (`shelf` partition) duplicates the latest day's rows for all pools.
LATEST_DAY_BUCKET = NUM_HISTORY_BUCKETS


def get_export_name(dataset: str, suffix: date | str) -> str:
    """Return the file name for a dated or `latest` copy of an exported dataset."""
    return f"{dataset}_{suffix}.csv"


def write_dataset(rows: DataFrame, date_column: str, folder: str, name: str) -> str:
    """Write a dataset, preserving row order across its part files, and return its path."""
    return DATASET_LAYOUT.write(
        rows.withColumnRenamed(date_column, "date"), folder, name
    )


def validate_dataset(spark: SparkSession, path: str) -> None:
    """Raise unless `path` holds a fully written dataset with the expected header."""
    header = read_header(Storage(spark), path)
    if header is None:
        raise NotFoundError(f"there is no finished dataset at {path}; export it first")
    if missing := [
        heading
        for heading in DATASET_LAYOUT.headings
        if heading not in header.split(",")
    ]:
        raise InvalidInputError(
            f"the dataset at {path} lacks the columns {', '.join(missing)}"
        )
    if header != DATASET_LAYOUT.header:
        raise InvalidInputError(
            f"the dataset at {path} must have the header {DATASET_LAYOUT.header}"
        )


def read_dataset(spark: SparkSession, path: str, date_column: str) -> DataFrame:
    """Read a dataset after checking it with `validate_dataset`."""
    validate_dataset(spark, path)
    # Use a null marker that never occurs, so that only unquoted empty fields are read as null.
    df = DATASET_LAYOUT.read(spark, [path], multiLine="true", nullValue="\0")
    return df.withColumnRenamed("date", date_column)


def read_latest_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Read the full dataset from the most recent daily export in `folder`.

    Falls back to the newest complete dated copy if the `latest` copy is missing or incomplete.
    """
    storage = Storage(spark)
    path = f"{folder}/{get_export_name(FULL_EXPORT, LATEST_SUFFIX)}"
    if not storage.is_complete(path):
        dated_pattern = get_export_name(FULL_EXPORT, "????-??-??")
        dated_paths = (
            entry_path
            for name, entry_path in storage.entries(folder)
            if fnmatchcase(name, dated_pattern)
        )
        path = max(filter(storage.is_complete, dated_paths), default=path)
    return read_dataset(spark, path, "metric_date")


def read_latest_history(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the latest dataset's growth model columns so the CSV is parsed only once."""
    columns = "pool_address", "metric_date", "tx_count", "fee_percentage"
    return materialize(read_latest_dataset(spark, folder).select(*columns))


def _history_bucket(address: Column) -> Column:
    return pmod(xxhash64(address), NUM_HISTORY_BUCKETS)


def write_histories(dataset: DataFrame, latest_day: str | None, folder: str) -> str:
    """Write a dataset partitioned by pool hash bucket, as files with disjoint pool ranges."""
    path = f"{folder}/{POOL_HISTORIES_NAME}"
    cluster_columns = ("shelf", "pool_address")
    latest_day_bucket = when(
        col("metric_date") == lit(latest_day).cast("date"), LATEST_DAY_BUCKET
    )
    buckets = array(_history_bucket(col("pool_address")), latest_day_bucket)
    bucketed_df = dataset.withColumn("shelf", explode(buckets)).dropna(subset="shelf")
    clustered_df = bucketed_df.to(
        StructType.fromDDL(HISTORY_SCHEMA)
    ).repartitionByRange(*cluster_columns)
    writer = clustered_df.sortWithinPartitions(
        *cluster_columns, "metric_date"
    ).write.partitionBy("shelf")
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return path


def _read_history_bucket(spark: SparkSession, folder: str, bucket: Column) -> DataFrame:
    """Read one bucket, or the full CSV dataset if the Parquet copy is missing or being replaced."""
    path = f"{folder}/{POOL_HISTORIES_NAME}"
    if not Storage(spark).is_complete(path):
        return read_latest_dataset(spark, folder)
    histories = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    return histories.filter(col("shelf") == bucket).drop("shelf")


def read_pool_history(spark: SparkSession, folder: str, address: str) -> DataFrame:
    """Read one pool's rows from the latest export, pruning other partitions and row groups."""
    bucket_df = _read_history_bucket(spark, folder, _history_bucket(lit(address)))
    return bucket_df.filter(col("pool_address") == address)


def read_recent_days(spark: SparkSession, folder: str) -> DataFrame:
    """Read all rows for the latest export's last day; the CSV fallback includes earlier days too."""
    return _read_history_bucket(spark, folder, lit(LATEST_DAY_BUCKET))
