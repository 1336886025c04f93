"""Data-quality reports over the raw and clean log lines.

All of them are grouped aggregates: Spark aggregates partially on the map side
before the shuffle, so a hot key (a service account holding a large share of
the rows, one file carrying most lines) costs one partial row per task, not a
skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.functions.keys import landing_stamp
from loglake.functions.times import hours_between
from loglake.functions.parsing import error_flag, parse_status, parse_timestamp
from loglake.operators.cleaning import readable_records, with_clean_logs

_RECORD_FIELDS = ("timestamp", "user_id", "action", "status_code")


def file_quality_report(records: DataFrame) -> DataFrame:
    """One line per readable landing file: rows read, kept, dropped, errors and nulls."""
    readable = readable_records(records)
    status = parse_status("status_code")
    kept = F.col("user_id").isNotNull()
    return (
        readable.groupBy("file_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(kept).alias("kept"),
            F.count_if(kept & error_flag(status)).alias("errors"),
            F.count_if(kept & status.isNull()).alias("null_status"),
            F.count_if(kept & parse_timestamp("timestamp").isNull()).alias("null_timestamp"),
        )
        .select("file_key", "rows", "kept", (F.col("rows") - F.col("kept")).alias("dropped"),
                "errors", "null_status", "null_timestamp")
    )


def duplicate_log_ids(clean: DataFrame) -> DataFrame:
    """Event ids on two or more clean rows, with their row, file and variant counts.

    Most ids are unique, so repeated ids are found first from the id column
    alone; only their rows are compared by file and content.
    """
    variant = F.struct(*[F.col(c) for c in _RECORD_FIELDS])
    repeated = clean.groupBy("log_id").agg(F.count(F.lit(1)).alias("rows")).where("log_id is not null and rows >= 2")
    return (
        clean.join(repeated.select("log_id"), "log_id", "left_semi")
        .groupBy("log_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("file_key").alias("files"),
            F.countDistinct(variant).alias("variants"),
        )
    )


def exact_duplicate_records(clean: DataFrame) -> DataFrame:
    """Clean records repeated exactly (nulls equal), with the number of copies."""
    keys = ["log_id", *_RECORD_FIELDS]
    return (
        clean.groupBy(*keys)
        .agg(F.first("is_error").alias("is_error"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(*keys, "is_error", "copies")
    )


def distinct_clean_logs(clean: DataFrame) -> DataFrame:
    """The clean records with exact repeats collapsed to one (nulls equal)."""
    keys = ["log_id", *_RECORD_FIELDS]
    return clean.groupBy(*keys).agg(F.first("is_error").alias("is_error"))


def cross_file_repeats(records: DataFrame) -> DataFrame:
    """Raw lines (as text, nulls equal) found in two or more readable files."""
    keys = ["log_id", *_RECORD_FIELDS]
    return (
        readable_records(records)
        .groupBy(*keys)
        .agg(F.countDistinct("file_key").alias("files"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("files") >= 2)
    )


def unusual_status_codes(clean_raw: DataFrame) -> DataFrame:
    """Present status texts that do not parse or lie outside 100..599."""
    return (
        clean_raw.where(
            F.col("raw_status_code").isNotNull()
            & (F.col("status_code").isNull() | ~F.col("status_code").between(100, 599))
        )
        .groupBy(F.col("raw_status_code").alias("status_text"))
        .agg(
            F.first("status_code").alias("status_code"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if("is_error").alias("errors"),
        )
    )


def suspicious_user_ids(clean: DataFrame) -> DataFrame:
    """Kept user values that look empty or malformed: blank, the text NULL, padded."""
    user = F.col("user_id")
    kind = (
        F.when(user.rlike(r"^ +\z"), F.lit("blank"))
        .when(F.lower(user) == "null", F.lit("null_text"))
        .when(user.startswith(" ") | user.endswith(" "), F.lit("padded"))
    )
    return (
        clean.select("user_id", kind.alias("kind"))
        .where(F.col("kind").isNotNull())
        .groupBy("user_id", "kind")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def action_spelling_variants(clean_raw: DataFrame) -> DataFrame:
    """For each lower-cased action, the raw spellings merged into it.

    Spellings are first reduced to distinct (action, spelling) pairs, so the
    per-action list only ever holds distinct texts.
    """
    pairs = (
        clean_raw.where(F.col("action").isNotNull())
        .groupBy("action", "raw_action")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return pairs.groupBy("action").agg(
        F.sum("rows").alias("rows"),
        F.array_sort(F.collect_list("raw_action")).alias("spellings"),
    )


def late_records(clean: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Clean rows whose event time lies more than ``threshold_hours`` before the landing stamp."""
    stamped = clean.where(F.col("timestamp").isNotNull()).select(
        "file_key", "line_no", "timestamp", landing_stamp("file_key").alias("landing_stamp")
    )
    lag_hours = hours_between("landing_stamp", "timestamp")
    return (
        stamped.where(F.col("landing_stamp").isNotNull())
        .withColumn("lag_hours", lag_hours)
        .where(F.col("lag_hours") > threshold_hours)
    )


def file_time_coverage(clean: DataFrame) -> DataFrame:
    """Event-time range of each file's clean rows, set against its landing stamp."""
    return (
        clean.groupBy("file_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("timestamp").alias("timed_rows"),
            F.min("timestamp").alias("first_event"),
            F.max("timestamp").alias("last_event"),
        )
        .withColumn("landing_stamp", landing_stamp("file_key"))
    )


def landing_batch_summary(clean: DataFrame) -> DataFrame:
    """Files, rows, errors and users of the files that share one landing stamp."""
    stamped = clean.withColumn("landing_stamp", landing_stamp("file_key")).where(
        F.col("landing_stamp").isNotNull()
    )
    return stamped.groupBy("landing_stamp").agg(
        F.countDistinct("file_key").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if("is_error").alias("errors"),
        F.countDistinct("user_id").alias("users"),
    )


# Reference SQL (DuckDB) over views log_records, lake_objects, upload_requests, drain_runs.
_STAMP_SQL = r"""(CASE WHEN regexp_matches({k}, '(\d{{8}}_\d{{6}})\.[^.]*$')
  THEN try_strptime(regexp_extract({k}, '(\d{{8}}_\d{{6}})\.[^.]*$', 1), '%Y%m%d_%H%M%S') END)"""


def stamp_sql(key: str) -> str:
    """DuckDB expression: the landing stamp of a key, as a naive UTC timestamp."""
    return _STAMP_SQL.format(k=key)


FILE_QUALITY_REPORT_SQL = with_clean_logs(r"""
SELECT r.file_key, count(*) AS rows, count(c.line_no) AS kept, count(*) - count(c.line_no) AS dropped,
       count(*) FILTER (WHERE c.is_error) AS errors,
       count(*) FILTER (WHERE c.line_no IS NOT NULL AND c.status_code IS NULL) AS null_status,
       count(*) FILTER (WHERE c.line_no IS NOT NULL AND c.timestamp IS NULL) AS null_timestamp
FROM log_records r LEFT JOIN clean_logs c USING (file_key, line_no)
WHERE starts_with(r.file_key, 'raw/logs/') AND ends_with(r.file_key, '.csv')
  AND NOT regexp_matches(substr(r.file_key, 10), '(^|/)[_.]')
GROUP BY r.file_key
""")

DUPLICATE_LOG_IDS_SQL = with_clean_logs("""
SELECT log_id, count(*) AS rows, count(DISTINCT file_key) AS files,
       count(DISTINCT (timestamp, user_id, action, status_code)) AS variants
FROM clean_logs WHERE log_id IS NOT NULL GROUP BY log_id HAVING count(*) >= 2
""")

EXACT_DUPLICATE_RECORDS_SQL = with_clean_logs("""
SELECT log_id, timestamp, user_id, action, status_code, any_value(is_error) AS is_error, count(*) AS copies
FROM clean_logs GROUP BY log_id, timestamp, user_id, action, status_code HAVING count(*) >= 2
""")

DISTINCT_CLEAN_LOGS_SQL = with_clean_logs("""
SELECT log_id, timestamp, user_id, action, status_code, any_value(is_error) AS is_error
FROM clean_logs GROUP BY log_id, timestamp, user_id, action, status_code
""")

CROSS_FILE_REPEATS_SQL = r"""
SELECT log_id, timestamp, user_id, action, status_code, count(DISTINCT file_key) AS files, count(*) AS rows
FROM log_records
WHERE starts_with(file_key, 'raw/logs/') AND ends_with(file_key, '.csv')
  AND NOT regexp_matches(substr(file_key, 10), '(^|/)[_.]')
GROUP BY log_id, timestamp, user_id, action, status_code
HAVING count(DISTINCT file_key) >= 2
"""

UNUSUAL_STATUS_CODES_SQL = with_clean_logs("""
SELECT r.status_code AS status_text, any_value(c.status_code) AS status_code, count(*) AS rows,
       count(*) FILTER (WHERE c.is_error) AS errors
FROM clean_logs c JOIN log_records r USING (file_key, line_no)
WHERE r.status_code IS NOT NULL AND (c.status_code IS NULL OR c.status_code NOT BETWEEN 100 AND 599)
GROUP BY r.status_code
""")

SUSPICIOUS_USER_IDS_SQL = with_clean_logs("""
SELECT user_id, kind, count(*) AS rows FROM (
  SELECT user_id,
    CASE WHEN regexp_matches(user_id, '^ +$') THEN 'blank'
         WHEN lower(user_id) = 'null' THEN 'null_text'
         WHEN starts_with(user_id, ' ') OR ends_with(user_id, ' ') THEN 'padded' END AS kind
  FROM clean_logs) WHERE kind IS NOT NULL GROUP BY user_id, kind
""")

ACTION_SPELLING_VARIANTS_SQL = with_clean_logs("""
SELECT c.action, count(*) AS rows, list_sort(list(DISTINCT r.action)) AS spellings
FROM clean_logs c JOIN log_records r USING (file_key, line_no)
WHERE c.action IS NOT NULL GROUP BY c.action
""")

LATE_RECORDS_SQL = with_clean_logs(f"""
SELECT file_key, line_no, timestamp, landing_stamp,
       epoch_us(landing_stamp - timestamp) / 3600e6 AS lag_hours
FROM (SELECT *, {stamp_sql('file_key')} AS landing_stamp FROM clean_logs WHERE timestamp IS NOT NULL)
WHERE landing_stamp IS NOT NULL AND epoch_us(landing_stamp - timestamp) > 24 * 3600e6
""")

FILE_TIME_COVERAGE_SQL = with_clean_logs(f"""
SELECT file_key, count(*) AS rows, count(timestamp) AS timed_rows, min(timestamp) AS first_event,
       max(timestamp) AS last_event, {stamp_sql('file_key')} AS landing_stamp
FROM clean_logs GROUP BY file_key
""")

LANDING_BATCH_SUMMARY_SQL = with_clean_logs(f"""
SELECT landing_stamp, count(DISTINCT file_key) AS files, count(*) AS rows,
       count(*) FILTER (WHERE is_error) AS errors, count(DISTINCT user_id) AS users
FROM (SELECT *, {stamp_sql('file_key')} AS landing_stamp FROM clean_logs)
WHERE landing_stamp IS NOT NULL GROUP BY landing_stamp
""")
