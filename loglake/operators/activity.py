"""Activity profiles over the clean log records.

Users are compared exactly (' u1', 'u1' and 'U1' are three users), days and
hours are UTC, and every count is a grouped aggregate with map-side partial
aggregation, so a service account holding a large share of all rows never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglake.functions.parsing import status_class
from loglake.functions.times import utc_day, utc_hour
from loglake.operators.cleaning import with_clean_logs


def status_partition_counts(clean: DataFrame) -> DataFrame:
    """Rows and errors per status_code, null as its own group."""
    return clean.groupBy("status_code").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_error").alias("errors")
    )


def error_rate_by_action(clean: DataFrame) -> DataFrame:
    """Rows, errors and their ratio per lower-cased action (null is one group)."""
    return (
        clean.groupBy("action")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_error").alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("rows"))
    )


def hourly_error_counts(clean: DataFrame) -> DataFrame:
    """Rows, errors and distinct users per UTC hour of event time."""
    return (
        clean.where(F.col("timestamp").isNotNull())
        .groupBy(utc_hour("timestamp").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if("is_error").alias("errors"),
            F.countDistinct("user_id").alias("users"),
        )
    )


def daily_active_users(clean: DataFrame) -> DataFrame:
    """Distinct users and rows per UTC day of event time."""
    return (
        clean.where(F.col("timestamp").isNotNull())
        .groupBy(utc_day("timestamp").alias("day"))
        .agg(F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("rows"))
    )


def user_activity_summary(clean: DataFrame) -> DataFrame:
    """Per user: rows, errors, distinct actions, first and last event, files seen."""
    return clean.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("is_error").alias("errors"),
        F.countDistinct("action").alias("actions"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.countDistinct("file_key").alias("files"),
    )


def top_error_users(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most errors (ties by user_id), ranked from 1.

    The limit is the feature of this report.  Spark plans it as a per-task
    top-k followed by a merge of at most k rows per task.
    """
    per_user = (
        clean.groupBy("user_id")
        .agg(F.count_if("is_error").alias("errors"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("errors") > 0)
    )
    order = [F.col("errors").desc(), F.col("user_id").asc()]
    top = per_user.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "user_id", "errors", "rows"
    )


def status_class_mix(clean: DataFrame) -> DataFrame:
    """Rows, errors and share of all clean rows per status class.

    The share's denominator is summed over the aggregated classes (at most
    seven rows), so the data is scanned once.
    """
    return (
        clean.groupBy(status_class("status_code").alias("class"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_error").alias("errors"))
        .withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))
    )


def action_status_rollup(clean: DataFrame) -> DataFrame:
    """Counts per (action, status_code), subtotals per action and a grand total.

    A single ROLLUP: one scan, partial aggregation of all three levels on the
    map side.  ``level`` tells a null group value from a subtotal.
    """
    level = (
        F.when(F.grouping_id() == 0, F.lit("action_status"))
        .when(F.grouping_id() == 1, F.lit("action"))
        .otherwise(F.lit("total"))
    )
    return clean.rollup("action", "status_code").agg(
        level.alias("level"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if("is_error").alias("errors"),
    ).select("level", "action", "status_code", "rows", "errors")


def new_users_by_day(clean: DataFrame) -> DataFrame:
    """Users seen for the first time on each UTC day of event time."""
    first = (
        clean.where(F.col("timestamp").isNotNull())
        .groupBy("user_id")
        .agg(F.min("timestamp").alias("first_ts"))
    )
    return first.groupBy(utc_day("first_ts").alias("day")).agg(F.count(F.lit(1)).alias("new_users"))


def user_retention_cohorts(clean: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many are active on each later day.

    Rows are reduced to one per user and day before they meet the users'
    first days, so a heavy user weighs no more than any other.
    """
    active = clean.where(F.col("timestamp").isNotNull()).groupBy("user_id", utc_day("timestamp").alias("day")).agg(F.lit(1))
    first = active.groupBy("user_id").agg(F.min("day").alias("cohort_day"))
    by_day = active.join(first, "user_id").groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_after")).agg(
        F.count(F.lit(1)).alias("users"))
    whole = by_day.where("days_after = 0").select("cohort_day", F.col("users").alias("all_users"))
    return by_day.join(whole, "cohort_day").select("cohort_day", "days_after", "users", (F.col("users") / F.col("all_users")).alias("retention"))


def user_sessions(clean: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Split each user's events into sessions broken by more than ``gap_seconds`` of silence.

    A row starts a session when it comes more than the gap after the user's
    previous row; equal timestamps stay together; repeated rows each count.

    Two stages, so a user holding a large share of all rows never becomes one
    task:

    1. time is cut into buckets as long as the gap.  Rows of one bucket always
       belong to one session, so each (user, bucket) is a plain aggregate,
       mostly summed up before the shuffle;
    2. these segments are merged per user: one continues the previous one when
       it starts within the gap of that one's end.

    Stage 2 grows with the time a user spans, not with the user's row count.
    """
    gap = gap_seconds * 1_000_000
    segments = (
        clean.where(F.col("timestamp").isNotNull())
        .select("user_id", F.unix_micros("timestamp").alias("t"), "is_error")
        .groupBy("user_id", F.expr(f"t - pmod(t, {max(gap, 1)}L)").alias("bucket"))
        .agg(
            F.min("t").alias("segment"),
            F.max("t").alias("last_t"),
            F.count(F.lit(1)).alias("events"),
            F.count_if("is_error").alias("errors"),
        )
    )
    by_user = Window.partitionBy("user_id").orderBy("segment")
    starts_session = F.col("prev_last_t").isNull() | (F.col("segment") - F.col("prev_last_t") > gap)
    return (
        segments.withColumn("prev_last_t", F.lag("last_t").over(by_user))
        .withColumn(
            "session",
            F.sum(starts_session.cast("int")).over(by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
        .groupBy("user_id", "session")
        .agg(
            F.min("segment").alias("start_t"),
            F.max("last_t").alias("end_t"),
            F.sum("events").alias("events"),
            F.sum("errors").alias("errors"),
        )
        .select(
            "user_id",
            F.timestamp_micros("start_t").alias("session_start"),
            F.timestamp_micros("end_t").alias("session_end"),
            "events",
            "errors",
        )
    )


def error_bursts(clean: DataFrame, factor: float = 2.0, min_errors: int = 5) -> DataFrame:
    """UTC hours whose error rate is at least ``factor`` times their day's rate.

    Incident triage: an hour qualifies with at least ``min_errors`` errors and
    errors/rows >= factor * (day's errors / day's rows).  The day totals are a
    window over the hourly aggregate (at most 24 rows per day), so the data
    is scanned and shuffled once.  The comparison is made on products of
    counts, so it is exact.
    """
    hourly = (
        clean.where(F.col("timestamp").isNotNull())
        .groupBy(utc_hour("timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_error").alias("errors"))
    )
    day = Window.partitionBy(utc_day("hour"))
    return (
        hourly.select("*", F.sum("rows").over(day).alias("day_rows"), F.sum("errors").over(day).alias("day_errors"))
        .where(
            (F.col("errors") >= min_errors)
            & (F.col("errors") * F.col("day_rows") >= F.lit(factor) * F.col("day_errors") * F.col("rows"))
        )
        .select(
            "hour",
            "rows",
            "errors",
            (F.col("errors") / F.col("rows")).alias("error_rate"),
            (F.col("day_errors") / F.col("day_rows")).alias("day_error_rate"),
        )
    )


# Reference SQL (DuckDB) over the view log_records.
STATUS_PARTITION_COUNTS_SQL = with_clean_logs("""
SELECT status_code, count(*) AS rows, count(*) FILTER (WHERE is_error) AS errors
FROM clean_logs GROUP BY status_code
""")

ERROR_RATE_BY_ACTION_SQL = with_clean_logs("""
SELECT action, count(*) AS rows, count(*) FILTER (WHERE is_error) AS errors,
       (count(*) FILTER (WHERE is_error))::DOUBLE / count(*) AS error_rate
FROM clean_logs GROUP BY action
""")

HOURLY_ERROR_COUNTS_SQL = with_clean_logs("""
SELECT date_trunc('hour', timestamp) AS hour, count(*) AS rows,
       count(*) FILTER (WHERE is_error) AS errors, count(DISTINCT user_id) AS users
FROM clean_logs WHERE timestamp IS NOT NULL GROUP BY 1
""")

DAILY_ACTIVE_USERS_SQL = with_clean_logs("""
SELECT CAST(timestamp AS DATE) AS day, count(DISTINCT user_id) AS users, count(*) AS rows
FROM clean_logs WHERE timestamp IS NOT NULL GROUP BY 1
""")

USER_ACTIVITY_SUMMARY_SQL = with_clean_logs("""
SELECT user_id, count(*) AS rows, count(*) FILTER (WHERE is_error) AS errors,
       count(DISTINCT action) AS actions, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       count(DISTINCT file_key) AS files
FROM clean_logs GROUP BY user_id
""")

TOP_ERROR_USERS_SQL = with_clean_logs("""
SELECT CAST(row_number() OVER (ORDER BY errors DESC, user_id ASC) AS INTEGER) AS rank, user_id, errors, rows
FROM (SELECT user_id, count(*) FILTER (WHERE is_error) AS errors, count(*) AS rows
      FROM clean_logs GROUP BY user_id HAVING count(*) FILTER (WHERE is_error) > 0)
ORDER BY errors DESC, user_id ASC LIMIT 10
""")

STATUS_CLASS_MIX_SQL = with_clean_logs("""
SELECT class, count(*) AS rows, count(*) FILTER (WHERE is_error) AS errors,
       count(*)::DOUBLE / (SELECT count(*) FROM clean_logs) AS share
FROM (SELECT *, CASE WHEN status_code IS NULL THEN 'missing'
                     WHEN status_code BETWEEN 100 AND 599 THEN CAST(status_code // 100 AS VARCHAR) || 'xx'
                     ELSE 'invalid' END AS class FROM clean_logs)
GROUP BY class
""")

ACTION_STATUS_ROLLUP_SQL = with_clean_logs("""
SELECT 'action_status' AS level, action, status_code, count(*) AS rows,
       count(*) FILTER (WHERE is_error) AS errors FROM clean_logs GROUP BY action, status_code
UNION ALL
SELECT 'action', action, NULL, count(*), count(*) FILTER (WHERE is_error) FROM clean_logs GROUP BY action
UNION ALL
SELECT 'total', NULL, NULL, count(*), count(*) FILTER (WHERE is_error) FROM clean_logs
""")

NEW_USERS_BY_DAY_SQL = with_clean_logs("""
SELECT CAST(first_ts AS DATE) AS day, count(*) AS new_users
FROM (SELECT user_id, min(timestamp) AS first_ts FROM clean_logs WHERE timestamp IS NOT NULL GROUP BY user_id)
GROUP BY 1
""")

USER_SESSIONS_SQL = with_clean_logs("""
SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE is_error) AS errors
FROM (
  SELECT *, sum(CASE WHEN prev IS NULL OR timestamp - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY timestamp RANGE UNBOUNDED PRECEDING) AS session_no
  FROM (SELECT *, lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS prev
        FROM clean_logs WHERE timestamp IS NOT NULL))
GROUP BY user_id, session_no
""")

ERROR_BURSTS_SQL = with_clean_logs("""
SELECT hour, rows, errors, errors::DOUBLE / rows AS error_rate, day_errors::DOUBLE / day_rows AS day_error_rate
FROM (
  SELECT *, sum(rows) OVER (PARTITION BY CAST(hour AS DATE)) AS day_rows,
            sum(errors) OVER (PARTITION BY CAST(hour AS DATE)) AS day_errors
  FROM (SELECT date_trunc('hour', timestamp) AS hour, count(*) AS rows,
               count(*) FILTER (WHERE is_error) AS errors
        FROM clean_logs WHERE timestamp IS NOT NULL GROUP BY 1))
WHERE errors >= 5 AND errors * day_rows >= 2.0 * day_errors * rows
""")

USER_RETENTION_COHORTS_SQL = with_clean_logs("""
, active AS (SELECT DISTINCT user_id, CAST(timestamp AS DATE) AS day FROM clean_logs WHERE timestamp IS NOT NULL),
cohorts AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS cohort_day FROM active)
SELECT *, users::DOUBLE / first_value(users) OVER (PARTITION BY cohort_day ORDER BY days_after) AS retention
FROM (SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_after, count(*) AS users FROM cohorts GROUP BY ALL)
""")
