"""Weekly user cohorts per pool, used to distinguish new users from returning users."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, trunc

from poolflow.operators.features import DAYS_PER_WEEK
from poolflow.operators.metrics import explode_swap_users

COHORT_KEY = ("pool_address", "cohort_week")


def compute_user_retention(swaps: DataFrame) -> DataFrame:
    """Compute retention per pool and `weeks_later`, with users grouped by their first active week.

    Users include both senders and recipients, and weeks are identified by their Monday. Weeks in
    which a cohort has no active users are omitted. Swaps are deduplicated map-side by pool, user
    and week, so each window partition has at most one row per week, even for hot pools or routers.
    """
    week = trunc("metric_date", "week").alias("week")
    user_weeks = (
        explode_swap_users(swaps).select("pool_address", "user", week).distinct()
    )
    first_week = F.min("week").over(Window.partitionBy("pool_address", "user"))
    weeks_later = (
        (datediff("week", "cohort_week") / DAYS_PER_WEEK)
        .cast("int")
        .alias("weeks_later")
    )
    active_counts = (
        user_weeks.withColumn("cohort_week", first_week)
        .groupBy(*COHORT_KEY, weeks_later)
        .count()
    )
    # Every member is active in the cohort's first week, so the maximum count is the cohort size.
    cohort_size = F.max("count").over(Window.partitionBy(*COHORT_KEY))
    return active_counts.select(
        *(*COHORT_KEY, "weeks_later", cohort_size.alias("cohort_users")),
        col("count").alias("active_users"),
        (col("count") / cohort_size).alias("retention"),
    )
