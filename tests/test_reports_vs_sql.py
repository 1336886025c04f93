"""Every report over the tables against its reference SQL, run by DuckDB.

Run on a regular scale and on the odd tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from loglake import jobs
from loglake.operators import activity, approx, cleaning, lake, quality, uploads

TABLES = ("log_records", "lake_objects", "upload_requests", "drain_runs", "drain_manifests")

REPORTS = {
    "archive_integrity": (jobs.archive_integrity, lake.ARCHIVE_INTEGRITY_SQL),
    "user_retention_cohorts": (jobs.user_retention_cohorts, activity.USER_RETENTION_COHORTS_SQL),
    "clean_logs": (jobs.clean_logs, cleaning.CLEAN_LOGS_SQL),
    "normalize_action": (jobs.normalize_action, cleaning.NORMALIZE_ACTION_SQL),
    "flag_errors": (jobs.flag_errors, cleaning.FLAG_ERRORS_SQL),
    "require_user": (jobs.require_user, cleaning.REQUIRE_USER_SQL),
    "rejected_rows": (jobs.rejected_rows, cleaning.REJECTED_ROWS_SQL),
    "field_parse_failures": (jobs.field_parse_failures, cleaning.FIELD_PARSE_FAILURES_SQL),
    "repeated_header_rows": (jobs.repeated_header_rows, cleaning.REPEATED_HEADER_ROWS_SQL),
    "file_quality_report": (jobs.file_quality_report, quality.FILE_QUALITY_REPORT_SQL),
    "duplicate_log_ids": (jobs.duplicate_log_ids, quality.DUPLICATE_LOG_IDS_SQL),
    "exact_duplicate_records": (jobs.exact_duplicate_records, quality.EXACT_DUPLICATE_RECORDS_SQL),
    "distinct_clean_logs": (jobs.distinct_clean_logs, quality.DISTINCT_CLEAN_LOGS_SQL),
    "cross_file_repeats": (jobs.cross_file_repeats, quality.CROSS_FILE_REPEATS_SQL),
    "unusual_status_codes": (jobs.unusual_status_codes, quality.UNUSUAL_STATUS_CODES_SQL),
    "suspicious_user_ids": (jobs.suspicious_user_ids, quality.SUSPICIOUS_USER_IDS_SQL),
    "action_spelling_variants": (jobs.action_spelling_variants, quality.ACTION_SPELLING_VARIANTS_SQL),
    "late_records": (jobs.late_records, quality.LATE_RECORDS_SQL),
    "file_time_coverage": (jobs.file_time_coverage, quality.FILE_TIME_COVERAGE_SQL),
    "landing_batch_summary": (jobs.landing_batch_summary, quality.LANDING_BATCH_SUMMARY_SQL),
    "status_partition_counts": (jobs.status_partition_counts, activity.STATUS_PARTITION_COUNTS_SQL),
    "error_rate_by_action": (jobs.error_rate_by_action, activity.ERROR_RATE_BY_ACTION_SQL),
    "hourly_error_counts": (jobs.hourly_error_counts, activity.HOURLY_ERROR_COUNTS_SQL),
    "daily_active_users": (jobs.daily_active_users, activity.DAILY_ACTIVE_USERS_SQL),
    "user_activity_summary": (jobs.user_activity_summary, activity.USER_ACTIVITY_SUMMARY_SQL),
    "top_error_users": (jobs.top_error_users, activity.TOP_ERROR_USERS_SQL),
    "status_class_mix": (jobs.status_class_mix, activity.STATUS_CLASS_MIX_SQL),
    "action_status_rollup": (jobs.action_status_rollup, activity.ACTION_STATUS_ROLLUP_SQL),
    "new_users_by_day": (jobs.new_users_by_day, activity.NEW_USERS_BY_DAY_SQL),
    "user_sessions": (jobs.user_sessions, activity.USER_SESSIONS_SQL),
    "error_bursts": (jobs.error_bursts, activity.ERROR_BURSTS_SQL),
    "landing_progress_by_day": (jobs.landing_progress_by_day, lake.LANDING_PROGRESS_BY_DAY_SQL),
    "approx_heavy_users": (jobs.approx_heavy_users, approx.APPROX_HEAVY_USERS_SQL),
    "landing_manifest": (jobs.landing_manifest, lake.PENDING_FILES_SQL),
    "pending_file_count": (jobs.pending_file_count, lake.PENDING_FILE_COUNT_SQL),
    "archive_key": (jobs.archive_key, lake.ARCHIVE_KEYS_SQL),
    "landing_backlog_by_day": (jobs.landing_backlog_by_day, lake.LANDING_BACKLOG_BY_DAY_SQL),
    "unread_listed_files": (jobs.unread_listed_files, lake.UNREAD_LISTED_FILES_SQL),
    "landing_arrival_lag": (jobs.landing_arrival_lag, lake.LANDING_ARRIVAL_LAG_SQL),
    "archive_retry_reconcile": (jobs.archive_retry_reconcile, lake.ARCHIVE_RETRY_RECONCILE_SQL),
    "processed_partition_sizes": (jobs.processed_partition_sizes, lake.PROCESSED_PARTITION_SIZES_SQL),
    "drain_schedule_replay": (jobs.drain_schedule_replay, lake.DRAIN_SCHEDULE_REPLAY_SQL),
    "pending_wait_times": (jobs.pending_wait_times, lake.PENDING_WAIT_TIMES_SQL),
    "landing_key": (jobs.landing_key, uploads.LANDING_KEYS_SQL),
    "landing_key_collisions": (jobs.landing_key_collisions, uploads.LANDING_KEY_COLLISIONS_SQL),
    "upload_batch_summary": (jobs.upload_batch_summary, uploads.UPLOAD_BATCH_SUMMARY_SQL),
}

SCALES = ("sf0.01", "odd")


def normalise(value):
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def sorted_rows(rows):
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)


def same(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-6):
                    return False
            elif u != v:
                return False
    return True


@pytest.fixture(scope="module", params=SCALES)
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_reference_sql(spark, tables, name):
    folder, con = tables
    job, sql = REPORTS[name]
    got = sorted_rows(job(spark, folder).collect())
    want = sorted_rows(con.execute(sql).fetchall())
    assert same(got, want), f"{name}: {len(got)} rows vs {len(want)} expected"


def test_top_error_users_is_ranked(spark, data_root):
    rows = jobs.top_error_users(spark, f"{data_root}/sf0.01").orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.errors, r.user_id) for r in rows]
    assert keys == sorted(keys)
