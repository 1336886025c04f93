"""Cleaning log lines: the core transform of the lake.

A clean record is a line that carries a user, with its action lower-cased and
an ``is_error`` flag added.  The same three column rules run on a typed batch
scan, on a file stream and on a table of raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.functions.keys import is_pending_key
from loglake.functions.parsing import error_flag, normalize_action, parse_status, parse_timestamp
from loglake.schema import CLEAN_COLUMNS, LOG_FIELDS


def normalize_actions(df: DataFrame) -> DataFrame:
    """Lower-case ``action`` in place (no trimming; null stays null)."""
    return df.withColumn("action", normalize_action("action"))


def flag_errors(df: DataFrame) -> DataFrame:
    """Append ``is_error``: status_code >= 400, false when null; never null."""
    return df.withColumn("is_error", error_flag("status_code"))


def require_user(df: DataFrame) -> DataFrame:
    """Drop rows whose ``user_id`` is null, and no others."""
    return df.where(F.col("user_id").isNotNull())


def clean(typed: DataFrame) -> DataFrame:
    """Clean typed log records: lower-case actions, flag errors, require a user.

    Extra leading columns (such as file_key, line_no) are carried through.
    """
    return typed.transform(normalize_actions).transform(flag_errors).transform(require_user)


def readable_records(records: DataFrame) -> DataFrame:
    """Lines of the files a landing scan can read: '.csv' keys under raw/logs/
    with no path segment starting with '_' or '.'."""
    return records.where(is_pending_key("file_key"))


def typed_records(records: DataFrame) -> DataFrame:
    """Raw lines with timestamp and status_code parsed; keyed by (file_key, line_no)."""
    return records.select(
        "file_key",
        "line_no",
        "log_id",
        parse_timestamp("timestamp").alias("timestamp"),
        "user_id",
        "action",
        parse_status("status_code").alias("status_code"),
    )


def clean_logs(records: DataFrame) -> DataFrame:
    """Clean records of every readable landing file, keyed by (file_key, line_no)."""
    return clean(typed_records(readable_records(records))).select("file_key", "line_no", *CLEAN_COLUMNS)


def clean_with_raw(records: DataFrame) -> DataFrame:
    """Clean records alongside the raw text of the fields they were parsed from.

    Adds raw_timestamp, raw_action and raw_status_code, for audits that set a
    cleaned value against the text it came from.
    """
    readable = readable_records(records).select(
        "*",
        F.col("timestamp").alias("raw_timestamp"),
        F.col("action").alias("raw_action"),
        F.col("status_code").alias("raw_status_code"),
    )
    typed = readable.select(
        "file_key",
        "line_no",
        "log_id",
        parse_timestamp("timestamp").alias("timestamp"),
        "user_id",
        "action",
        parse_status("status_code").alias("status_code"),
        "raw_timestamp",
        "raw_action",
        "raw_status_code",
    )
    return clean(typed)


def normalized_actions(records: DataFrame) -> DataFrame:
    """Every raw line with its action lower-cased: file_key, line_no, action."""
    return records.select("file_key", "line_no", normalize_action("action").alias("action"))


def flagged_errors(records: DataFrame) -> DataFrame:
    """Every raw line with its parsed status and error flag."""
    status = parse_status("status_code")
    return records.select("file_key", "line_no", status.alias("status_code"), error_flag(status).alias("is_error"))


def records_with_user(records: DataFrame) -> DataFrame:
    """Raw lines that carry a user: file_key, line_no, user_id unchanged."""
    return require_user(records).select("file_key", "line_no", "user_id")


def rejected_rows(records: DataFrame) -> DataFrame:
    """Lines of readable files that cleaning drops for want of a user, raw text kept.

    Together with :func:`clean_logs` it covers every readable line exactly once.
    """
    return readable_records(records).where(F.col("user_id").isNull()).select(
        "file_key", "line_no", "log_id", "timestamp", "action", "status_code"
    )


def field_parse_failures(records: DataFrame) -> DataFrame:
    """Kept lines whose timestamp or status text is present but does not parse.

    One row per (line, field); the raw text is reported unchanged.
    """
    kept = require_user(readable_records(records))
    failures = F.array(
        F.when(
            F.col("timestamp").isNotNull() & parse_timestamp("timestamp").isNull(),
            F.struct(F.lit("timestamp").alias("field"), F.col("timestamp").alias("raw_value")),
        ),
        F.when(
            F.col("status_code").isNotNull() & parse_status("status_code").isNull(),
            F.struct(F.lit("status_code").alias("field"), F.col("status_code").alias("raw_value")),
        ),
    )
    return (
        kept.select("file_key", "line_no", F.explode(F.filter(failures, lambda f: f.isNotNull())).alias("f"))
        .select("file_key", "line_no", "f.field", "f.raw_value")
    )


def repeated_header_rows(records: DataFrame) -> DataFrame:
    """Lines equal, field by field and case-sensitively, to the header line."""
    cond = F.lit(True)
    for name in LOG_FIELDS:
        cond = cond & (F.col(name) == F.lit(name))
    return records.where(cond).select("file_key", "line_no")


# Reference SQL (DuckDB) for the clean records, over a view named log_records.
# Other reference queries start from it as a common table expression.
CLEAN_LOGS_SQL = r"""
SELECT file_key, line_no, log_id, ts AS timestamp, user_id, lower(action) AS action,
       status AS status_code, coalesce(status >= 400, false) AS is_error
FROM (
  SELECT *,
    CASE WHEN regexp_matches(timestamp, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?$')
      THEN try_cast(
        regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
        coalesce(nullif(regexp_extract(timestamp, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)', 1), ''), '00:00:00') ||
        coalesce(nullif(replace(regexp_extract(timestamp, '(Z|[+-]\d{2}:\d{2})$', 1), 'Z', '+00:00'), ''), '+00:00')
        AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END AS ts,
    CASE WHEN regexp_matches(status_code, '^-?[0-9]+$') THEN try_cast(status_code AS INTEGER) END AS status
  FROM log_records
  WHERE starts_with(file_key, 'raw/logs/') AND ends_with(file_key, '.csv')
    AND NOT regexp_matches(substr(file_key, 10), '(^|/)[_.]')
) WHERE user_id IS NOT NULL
"""


def with_clean_logs(sql: str) -> str:
    """Prefix a reference query with the clean records as CTE ``clean_logs``."""
    return f"WITH clean_logs AS ({CLEAN_LOGS_SQL})\n{sql}"


NORMALIZE_ACTION_SQL = "SELECT file_key, line_no, lower(action) AS action FROM log_records"

FLAG_ERRORS_SQL = r"""
SELECT file_key, line_no, status_code, coalesce(status_code >= 400, false) AS is_error
FROM (SELECT file_key, line_no,
        CASE WHEN regexp_matches(status_code, '^-?[0-9]+$') THEN try_cast(status_code AS INTEGER) END AS status_code
      FROM log_records)
"""

REQUIRE_USER_SQL = "SELECT file_key, line_no, user_id FROM log_records WHERE user_id IS NOT NULL"

REJECTED_ROWS_SQL = r"""
SELECT file_key, line_no, log_id, timestamp, action, status_code FROM log_records
WHERE user_id IS NULL AND starts_with(file_key, 'raw/logs/') AND ends_with(file_key, '.csv')
  AND NOT regexp_matches(substr(file_key, 10), '(^|/)[_.]')
"""

FIELD_PARSE_FAILURES_SQL = with_clean_logs(r"""
SELECT r.file_key, r.line_no, 'timestamp' AS field, r.timestamp AS raw_value
FROM log_records r JOIN clean_logs c USING (file_key, line_no)
WHERE r.timestamp IS NOT NULL AND c.timestamp IS NULL
UNION ALL
SELECT r.file_key, r.line_no, 'status_code' AS field, r.status_code AS raw_value
FROM log_records r JOIN clean_logs c USING (file_key, line_no)
WHERE r.status_code IS NOT NULL AND c.status_code IS NULL
""")

REPEATED_HEADER_ROWS_SQL = """
SELECT file_key, line_no FROM log_records
WHERE log_id = 'log_id' AND timestamp = 'timestamp' AND user_id = 'user_id'
  AND action = 'action' AND status_code = 'status_code'
"""
