"""One function per named report over the lake's tables.

Each takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``log_records.parquet``, ``lake_objects.parquet``, ``upload_requests.parquet``,
``drain_runs.parquet`` and ``drain_manifests.parquet``, and returns a lazy DataFrame.  Nothing is
collected: the caller decides whether to show, write or count the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglake.operators import activity, approx, cleaning, lake, quality, uploads
from loglake.sources.tables import read_drain_manifests, read_drain_runs, read_lake_objects, read_log_records, read_upload_requests


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_logs(read_log_records(spark, tables_dir))


def _clean_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_with_raw(read_log_records(spark, tables_dir))


def _manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake.pending_files(read_lake_objects(spark, tables_dir))


# Cleaning and its parts ----------------------------------------------------

def clean_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records of every readable landing file, keyed by (file_key, line_no)."""
    return _clean(spark, tables_dir)


def normalize_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line's action lower-cased in place."""
    return cleaning.normalized_actions(read_log_records(spark, tables_dir))


def flag_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line's parsed status and error flag."""
    return cleaning.flagged_errors(read_log_records(spark, tables_dir))


def require_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that carry a user."""
    return cleaning.records_with_user(read_log_records(spark, tables_dir))


def field_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept lines whose timestamp or status text is present but unreadable."""
    return cleaning.field_parse_failures(read_log_records(spark, tables_dir))


def repeated_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header lines repeated inside landing files."""
    return cleaning.repeated_header_rows(read_log_records(spark, tables_dir))


# Quality --------------------------------------------------------------------

def file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One data-quality line per readable landing file."""
    return quality.file_quality_report(read_log_records(spark, tables_dir))


def duplicate_log_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids found on more than one clean row."""
    return quality.duplicate_log_ids(_clean(spark, tables_dir))


def exact_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records that repeat exactly, with their copy counts."""
    return quality.exact_duplicate_records(_clean(spark, tables_dir))


def distinct_clean_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean records with exact repeats collapsed."""
    return quality.distinct_clean_logs(_clean(spark, tables_dir))


def cross_file_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that appear in more than one landing file."""
    return quality.cross_file_repeats(read_log_records(spark, tables_dir))


def unusual_status_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status texts that are unreadable or outside 100..599."""
    return quality.unusual_status_codes(_clean_raw(spark, tables_dir))


def suspicious_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept user values that look blank, null or padded."""
    return quality.suspicious_user_ids(_clean(spark, tables_dir))


def action_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw spellings merged by lower-casing, per action."""
    return quality.action_spelling_variants(_clean_raw(spark, tables_dir))


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows more than a day older than their file's landing stamp."""
    return quality.late_records(_clean(spark, tables_dir))


def file_time_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-time range per file against its landing stamp."""
    return quality.file_time_coverage(_clean(spark, tables_dir))


def landing_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and clean rows per landing stamp."""
    return quality.landing_batch_summary(_clean(spark, tables_dir))


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that cleaning drops for want of a user, raw text kept."""
    return cleaning.rejected_rows(read_log_records(spark, tables_dir))


# Activity -------------------------------------------------------------------

def status_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and errors per status code."""
    return activity.status_partition_counts(_clean(spark, tables_dir))


def error_rate_by_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error share per lower-cased action."""
    return activity.error_rate_by_action(_clean(spark, tables_dir))


def hourly_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, errors and users per UTC hour."""
    return activity.hourly_error_counts(_clean(spark, tables_dir))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users and rows per UTC day."""
    return activity.daily_active_users(_clean(spark, tables_dir))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user activity profile."""
    return activity.user_activity_summary(_clean(spark, tables_dir))


def top_error_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten users with the most errors."""
    return activity.top_error_users(_clean(spark, tables_dir))


def status_class_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of clean rows per status class."""
    return activity.status_class_mix(_clean(spark, tables_dir))


def action_status_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts by action and status with subtotals and a total."""
    return activity.action_status_rollup(_clean(spark, tables_dir))


def new_users_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users first seen on each UTC day."""
    return activity.new_users_by_day(_clean(spark, tables_dir))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user sessions split at 30 minutes of inactivity."""
    return activity.user_sessions(_clean(spark, tables_dir))


def error_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours whose error rate is at least twice their day's."""
    return activity.error_bursts(_clean(spark, tables_dir))


# Skew estimates -------------------------------------------------------------

def approx_daily_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per UTC day."""
    return approx.approx_daily_distinct_users(_clean(spark, tables_dir))


def approx_user_volume_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of rows per user."""
    return approx.approx_user_volume_quantiles(_clean(spark, tables_dir))


def approx_heavy_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users holding at least one percent of all clean rows."""
    return approx.approx_heavy_users(_clean(spark, tables_dir))


# Lake listing -----------------------------------------------------------------

def landing_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files pending in the landing zone."""
    return _manifest(spark, tables_dir)


def pending_file_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of pending files and whether a drain would be idle."""
    return lake.pending_file_count(_manifest(spark, tables_dir))


def archive_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive key of every landing-zone key."""
    return lake.archive_keys(read_lake_objects(spark, tables_dir))


def landing_backlog_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending files and bytes per UTC arrival day."""
    return lake.landing_backlog_by_day(_manifest(spark, tables_dir))


def unread_listed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending files a flat scan would miss."""
    return lake.unread_listed_files(_manifest(spark, tables_dir))


def landing_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay of each pending file after its landing stamp."""
    return lake.landing_arrival_lag(_manifest(spark, tables_dir))


def archive_retry_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending files whose archive copy already exists."""
    return lake.archive_retry_reconcile(_manifest(spark, tables_dir), read_lake_objects(spark, tables_dir))


def processed_partition_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per processed-zone partition."""
    return lake.processed_partition_sizes(read_lake_objects(spark, tables_dir))


def landing_progress_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending against archived landing files per landing day."""
    return lake.landing_progress_by_day(read_lake_objects(spark, tables_dir))


def drain_schedule_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files each scheduled drain run takes, per non-idle run."""
    assigned = lake.assign_files_to_runs(_manifest(spark, tables_dir), read_drain_runs(spark, tables_dir))
    return lake.drain_schedule_replay(assigned)


def pending_wait_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each file waits for the drain run that takes it."""
    assigned = lake.assign_files_to_runs(_manifest(spark, tables_dir), read_drain_runs(spark, tables_dir))
    return lake.pending_wait_times(assigned)


# Uploads --------------------------------------------------------------------

def landing_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing key of every requested source file."""
    return uploads.landing_keys(read_upload_requests(spark, tables_dir))


def landing_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing keys several requested files would share."""
    return uploads.landing_key_collisions(read_upload_requests(spark, tables_dir))


def upload_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload call: files, bytes and collisions."""
    return uploads.upload_batch_summary(read_upload_requests(spark, tables_dir))


def user_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each day's new users that come back on each later day."""
    return activity.user_retention_cohorts(_clean(spark, tables_dir))


def archive_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived files of another size than listed, without a run, or lost."""
    return lake.archive_integrity(read_lake_objects(spark, tables_dir), read_drain_manifests(spark, tables_dir))
