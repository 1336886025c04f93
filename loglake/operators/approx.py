"""Cheap skew and cardinality estimates over the full history.

These size the hot keys before a join or a sessionisation: how many users a
day holds, how events spread over users, and which users are heavy enough to
skew a partition.  Each is one or two grouped aggregates with bounded state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.functions.times import utc_day
from loglake.operators.cleaning import with_clean_logs

# Relative standard deviation of the HyperLogLog++ distinct-user sketches.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the users.
QUANTILE_ACCURACY = 10_000


def approx_daily_distinct_users(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users per UTC day (HyperLogLog++), at least 1 per listed day."""
    return (
        clean.where(F.col("timestamp").isNotNull())
        .groupBy(utc_day("timestamp").alias("day"))
        .agg(F.greatest(F.approx_count_distinct("user_id", rsd), F.lit(1)).cast("bigint").alias("users_estimate"))
    )


def user_volumes(clean: DataFrame) -> DataFrame:
    """Rows per user, aggregated map-side first so a hot user costs one row per task."""
    return clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))


def approx_user_volume_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Users, the 50th/90th/99th percentile of rows per user, and the exact maximum."""
    q = F.percentile_approx("rows", [0.5, 0.9, 0.99], accuracy)
    return user_volumes(clean).agg(
        F.count(F.lit(1)).alias("users"),
        q.alias("q"),
        F.max("rows").alias("max_rows"),
    ).select(
        "users",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
        F.col("max_rows").cast("bigint").alias("max_rows"),
    )


def approx_heavy_users(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Users holding at least ``share`` of all clean rows, with their row counts.

    Per-user counts come from one partially aggregated shuffle; the total is a
    scalar subquery over those counts, whose shuffle Spark reuses, so no row
    of the data passes through the driver.  The counts are exact, well inside
    the tolerance of a heavy-hitter report.
    """
    volumes = user_volumes(clean)
    total = volumes.agg(F.sum("rows")).scalar()
    return volumes.where(F.col("rows") >= total * F.lit(share)).select(
        "user_id", F.col("rows").alias("rows_estimate")
    )


# Reference SQL (DuckDB): exact values, which lie inside every allowed error.
APPROX_DAILY_DISTINCT_USERS_SQL = with_clean_logs("""
SELECT CAST(timestamp AS DATE) AS day, count(DISTINCT user_id) AS users_estimate
FROM clean_logs WHERE timestamp IS NOT NULL GROUP BY 1
""")

APPROX_HEAVY_USERS_SQL = with_clean_logs("""
SELECT user_id, count(*) AS rows_estimate FROM clean_logs GROUP BY user_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM clean_logs)
""")
