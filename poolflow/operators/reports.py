"""Summary reports: rankings, distributions and coverage."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc,
    explode,
    lit,
    percentile,
    size,
    sort_array,
    split,
    struct,
    when,
    year,
)

from poolflow.days import days_between
from poolflow.functions.labels import LABEL_COLUMNS
from poolflow.functions.numbers import zero_if_null, percent, integer_divide
from poolflow.operators.features import in_last_days, latest_date, with_pool_info
from poolflow.operators.ordering import get_top_rows
from poolflow.sources.swap_files import parse_file_date, daily_file_name_column
from poolflow.sources.tables import create_local_df


def top_pools(
    metrics: DataFrame, days: int, count: int, today: date | None = None
) -> DataFrame:
    """Return the top pools by swap count, looking back `days` days from `today`."""
    totals = (
        metrics.filter(in_last_days(metrics, days, today))
        .groupBy("pool_address")
        .agg(F.sum("tx_count").alias("total_txs"))
    )
    return get_top_rows(totals, count, [desc("total_txs"), "pool_address"])


def busiest_pools(swaps: DataFrame, count: int) -> DataFrame:
    """Return the top pools by swap count, with totals across all pools added to each row."""
    pool_totals = swaps.groupBy("pool_address").agg(F.count("*").alias("tx_count"))
    total_swaps = F.sum("tx_count")
    pool_count = F.count("*")
    overall_stats = struct(
        total_swaps.alias("total_swaps"),
        pool_count.alias("active_pools"),
        integer_divide(2 * total_swaps + pool_count, 2 * pool_count).alias(
            "avg_tx_per_pool"
        ),
    )
    top_pools = get_top_rows(pool_totals, count, [desc("tx_count"), "pool_address"])
    return top_pools.withColumn(
        "_all", pool_totals.select(overall_stats).scalar()
    ).select(*top_pools.columns, "_all.*")


def compute_pool_type_distribution(pools: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compute the count and percentage of pools and stored pool-days for each pool type."""
    type_counts = (
        pools.join(metrics.groupBy("pool_address").count(), "pool_address", "left")
        .groupBy("pool_type")
        .agg(
            F.count("*").alias("pool_count"),
            zero_if_null(F.sum("count")).alias("pool_days"),
        )
    )
    totals = struct(
        F.sum("pool_count").alias("pools"), F.sum("pool_days").alias("days")
    )
    return type_counts.withColumn("_all", type_counts.select(totals).scalar()).select(
        "pool_type",
        "pool_count",
        percent(col("pool_count"), col("_all.pools")).alias("pool_percent"),
        "pool_days",
        percent(col("pool_days"), col("_all.days")).alias("pool_day_percent"),
    )


def compute_label_distribution(dataset: DataFrame) -> DataFrame:
    """Compute the row count and percentage per label value. Unlabeled rows count in the total."""
    # The labels have low cardinality, so there are fewer than a thousand combinations.
    combinations = dataset.groupBy(*LABEL_COLUMNS).count()
    total = combinations.select(F.sum("count")).scalar()
    return (
        combinations.unpivot("count", list(LABEL_COLUMNS), "feature", "label")
        .dropna(subset="label")
        .groupBy("feature", "label")
        .agg(F.sum("count").alias("pool_days"))
        .withColumn("pool_day_percent", percent(col("pool_days"), total))
    )


def _aggregate_by_pool_name(pool_days: DataFrame, pool_info: DataFrame) -> DataFrame:
    pool_totals = pool_days.groupBy("pool_address").agg(
        F.count("*").alias("days"), F.sum("tx_count").alias("swaps")
    )
    return (
        with_pool_info(pool_totals, pool_info)
        .groupBy("pool_name")
        .agg(
            F.sum("days").alias("pool_days"),
            (F.sum("swaps") / F.sum("days")).alias("avg_tx"),
            F.sum("swaps").alias("total_tx"),
        )
    )


def top_names_by_pool_days(
    pool_days: DataFrame, pool_info: DataFrame, count: int
) -> DataFrame:
    """Return the top pool names by number of pool-days, with their average daily swap count."""
    name_stats = _aggregate_by_pool_name(pool_days, pool_info).select(
        "pool_name", "pool_days", col("avg_tx").alias("avg_daily_tx")
    )
    return get_top_rows(name_stats, count, [desc("pool_days"), "pool_name"])


def top_names_by_swap_count(
    pool_days: DataFrame, pool_info: DataFrame, count: int
) -> DataFrame:
    """Return the top pool names by total swap count."""
    name_stats = _aggregate_by_pool_name(pool_days, pool_info)
    return get_top_rows(name_stats, count, [desc("total_tx"), "pool_name"])


def get_distinct_token_pairs(swap_files: DataFrame, pool_info: DataFrame) -> DataFrame:
    """Count pools with a dated swap per unordered token pair, parsed from the pool name."""
    active_pools = (
        swap_files.dropna(subset="swap_date").select("pool_address").distinct()
    )
    pair = array_join(sort_array(split("pool_name", "/")), "/")
    return (
        pool_info.filter(col("pool_name").contains("/"))
        .join(active_pools, "pool_address", "left_semi")
        .groupBy(pair.alias("pair"))
        .agg(F.count("*").alias("pool_count"))
    )


def summarize_dataset(split_days: DataFrame, date_column: str) -> DataFrame:
    """Summarize size, date range and mean and median `tx_count` for 'full' and for each split.

    The median is exact but needs little memory: it keeps one counter per distinct `tx_count`, and
    n swaps can produce at most sqrt(2n) distinct counts.
    """
    exploded = split_days.withColumn("dataset", explode(array(lit("full"), "split")))
    pool_counts = exploded.groupBy("dataset").agg(
        count_distinct("pool_address").alias("pool_count")
    )
    # Pre-aggregate by date and count with a hash aggregate before the slower exact aggregates run.
    histogram = exploded.groupBy("dataset", date_column, "tx_count").count()
    row_count = F.sum("count")
    summary = histogram.groupBy("dataset").agg(
        row_count.alias("pool_days"),
        size(collect_set(date_column)).cast("bigint").alias("day_count"),
        F.min(date_column).alias("first_date"),
        F.max(date_column).alias("last_date"),
        (F.sum(col("tx_count") * col("count")) / row_count).alias("mean_tx"),
        percentile("tx_count", 0.5, col("count")).alias("median_tx"),
    )
    return summary.join(pool_counts, "dataset").select(
        "dataset", "pool_days", "pool_count", *summary.columns[2:]
    )


def with_pool_display_name(df: DataFrame, pool_info: DataFrame) -> DataFrame:
    """Add `pool_name`, falling back to the pool address when the name is missing."""
    joined = df.join(
        pool_info.select("pool_address", "pool_name"), "pool_address", "left"
    )
    return joined.select(
        *df.columns, coalesce("pool_name", "pool_address").alias("pool_name")
    )


def summarize_swap_counts(
    swaps: DataFrame, pool_info: DataFrame, names: int
) -> DataFrame:
    """Count swaps per date (section 'date') and for the top `names` pool names (section 'pool')."""
    date_totals = swaps.dropna(subset="swap_date").groupBy("swap_date").count()
    pool_totals = swaps.dropna(subset="pool_address").groupBy("pool_address").count()
    top_names = (
        with_pool_display_name(pool_totals, pool_info)
        .groupBy("pool_name")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), "pool_name")
        .limit(names)
    )
    return (
        date_totals.select(lit("date"), col("swap_date").cast("string"), "count")
        .union(top_names.select(lit("pool"), "pool_name", "count"))
        .toDF("section", "label", "tx_count")
    )


def compute_file_coverage(
    swap_files: DataFrame,
    start_date: date,
    end_date: date,
    file_names: Sequence[str] = (),
) -> DataFrame:
    """Report coverage status and counts for each expected date and extra file in the same years.

    A file listed in `file_names` covers its date even if it is empty.
    """
    spark = swap_files.sparkSession
    file_name = col("file_name")
    file_date = col("file_date")
    file_stats = (
        swap_files.groupBy(file_name)
        .agg(F.count("*").alias("rows"), count_distinct("pool_address").alias("pools"))
        .join(
            create_local_df(spark, zip(file_names), "file_name string"),
            "file_name",
            "full",
        )
        .withColumn("file_date", parse_file_date(file_name))
        .filter(
            (file_name == daily_file_name_column(file_date))
            & year(file_date).between(start_date.year, end_date.year)
        )
    )
    expected_dates = create_local_df(
        spark, zip(days_between(start_date, end_date)), "file_date date"
    )
    status = when(file_name.isNull(), "missing").when(
        file_date.between(start_date, end_date), "covered"
    )
    return expected_dates.join(file_stats, "file_date", "full").select(
        file_date,
        status.otherwise("extra").alias("status"),
        zero_if_null("rows").alias("tx_count"),
        zero_if_null("pools").alias("pool_count"),
    )


def build_pool_directory(enriched_metrics: DataFrame) -> DataFrame:
    """List the pools present on the latest date. The input must include the export's metadata."""
    latest_metrics = enriched_metrics.filter(
        col("metric_date") == latest_date(enriched_metrics)
    )
    return latest_metrics.select(
        "pool_address",
        "metric_date",
        "pool_name",
        "token0_symbol",
        "token1_symbol",
        "fee_percentage",
        "pool_type",
        "tx_count",
        latest_metrics.select(F.count("*")).scalar().alias("total_pools"),
    )


def get_pool_history(dataset: DataFrame, address: str) -> DataFrame:
    """Return one pool's rows from the exported dataset in chronological order."""
    return (
        dataset.filter(col("pool_address") == address)
        .select(
            "pool_address",
            "pool_name",
            "metric_date",
            "tx_count",
            "unique_users",
            "tx_count_cumulative",
        )
        .orderBy("metric_date")
    )
