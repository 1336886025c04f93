"""Every table report on a few made-up rows, with its result worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loglake import jobs

A, B, OLD = "raw/logs/app_20240302_000000.csv", "raw/logs/eu/app.csv", "raw/logs/old_20240229_000000.csv"

# All rows below are made up for these tests.
LOG_RECORDS = [
    (A, 2, "a1", "2024-03-01 10:00:00", "u1", "VIEW", "200"),
    (A, 3, "a1", "2024-03-01 10:00:00", "u1", "VIEW", "200"),
    (A, 4, "a2", "2024-03-01T10:30:00Z", "u1", "view", "404"),
    (A, 5, "a3", "2024-03-01T12:30:00+02:00", " u1", " view ", "999"),
    (A, 6, "a4", "n/a", "NULL", None, " 404"),
    (A, 7, "a5", "2024-03-01", None, "view", "500"),
    (B, 2, "a1", "2024-03-01 11:00:00.000001", "u1", "Éxport", None),
    (B, 3, "a1", "2024-03-01 10:00:00", "u1", "VIEW", "200"),
    (B, 4, "log_id", "timestamp", "user_id", "action", "status_code"),
    (OLD, 2, None, "2024-02-27", " ", "view", "503"),
    ("raw/logs/_part_20240302_000000.csv", 2, "h1", "2024-03-01 10:00:00", "u9", "view", "500"),
]
LAKE_OBJECTS = [
    ("raw/logs/", 0, "2024-03-01 00:00:00"),
    ("raw/logs/a_20240302_000000.csv", 10, "2024-03-02 00:00:01.5"),
    ("raw/logs/eu/b.csv", 20, "2024-03-02 05:00:00"),
    ("raw/logs/C.CSV", 5, "2024-03-02 05:00:00"),
    ("raw/logs/_x/d.csv", 5, "2024-03-02 05:00:00"),
    ("raw/logs/.e.csv", 5, "2024-03-02 05:00:00"),
    ("raw/logs/zero.csv", 0, "2024-03-02 05:00:00"),
    ("archive/logs/eu/b.csv", 19, "2024-03-01 00:00:00"),
    ("archive/logs/x.csv", 7, "2024-03-01 00:00:00"),
    ("processed/logs_parquet/status_code=200/p.parquet", 100, "2024-03-01 00:00:00"),
    ("processed/logs_parquet/status_code=200/q.parquet", 50, "2024-03-01 00:00:00"),
    ("processed/logs_parquet/_SUCCESS", 0, "2024-03-01 00:00:00"),
]
UPLOAD_REQUESTS = [
    (1, "x/a.b.csv", "2024-03-10 02:30:00.9", 5),
    (1, "y/a.b.csv", "2024-03-10 02:30:00.9", 6),
    (2, "x/.hid", "2024-03-10 03:00:00", 1),
    (2, "noext", "2024-03-10 03:00:00", 1),
    (2, "x/a.csv.gz", "2024-03-10 03:00:00", 1),
]
DRAIN_RUNS = [(1, "2024-03-02 00:00:01.5"), (2, "2024-03-02 06:00:00")]
DRAIN_MANIFESTS = [
    ("raw/logs/eu/b.csv", 1, 20, "2024-03-01 00:00:00"),
    ("raw/logs/gone.csv", 1, 4, "2024-03-01 00:00:00"),
]

TABLES = {
    "log_records": (LOG_RECORDS, "file_key string, line_no int, log_id string, timestamp string, user_id string, action string, status_code string"),
    "lake_objects": (LAKE_OBJECTS, "object_key string, size_bytes long, modified_at string"),
    "upload_requests": (UPLOAD_REQUESTS, "request_id long, source_path string, requested_at string, size_bytes long"),
    "drain_runs": (DRAIN_RUNS, "run_id long, started_at string"),
    "drain_manifests": (DRAIN_MANIFESTS, "object_key string, run_id long, size_bytes long, modified_at string"),
}
INSTANTS = {"modified_at", "requested_at", "started_at"}

TEN, HALF_PAST, ELEVEN = "2024-03-01 10:00:00", "2024-03-01 10:30:00", "2024-03-01 11:00:00.000001"
LATE = "2024-02-27 00:00:00"

EXPECTED = {
    "clean_logs": [
        (A, 2, "a1", TEN, "u1", "view", 200, False),
        (A, 3, "a1", TEN, "u1", "view", 200, False),
        (A, 4, "a2", HALF_PAST, "u1", "view", 404, True),
        (A, 5, "a3", HALF_PAST, " u1", " view ", 999, True),
        (A, 6, "a4", None, "NULL", None, None, False),
        (B, 2, "a1", ELEVEN, "u1", "éxport", None, False),
        (B, 3, "a1", TEN, "u1", "view", 200, False),
        (B, 4, "log_id", None, "user_id", "action", None, False),
        (OLD, 2, None, LATE, " ", "view", 503, True),
    ],
    "status_partition_counts": [(200, 3, 0), (404, 1, 1), (503, 1, 1), (999, 1, 1), (None, 3, 0)],
    "error_rate_by_action": [
        ("view", 5, 2, 0.4), (" view ", 1, 1, 1.0), ("éxport", 1, 0, 0.0), ("action", 1, 0, 0.0), (None, 1, 0, 0.0)],
    "hourly_error_counts": [(TEN, 5, 2, 2), ("2024-03-01 11:00:00", 1, 0, 1), (LATE, 1, 1, 1)],
    "daily_active_users": [("2024-03-01", 2, 6), ("2024-02-27", 1, 1)],
    "user_activity_summary": [
        ("u1", 5, 1, 2, TEN, ELEVEN, 2), (" u1", 1, 1, 1, HALF_PAST, HALF_PAST, 1), ("NULL", 1, 0, 0, None, None, 1),
        ("user_id", 1, 0, 1, None, None, 1), (" ", 1, 1, 1, LATE, LATE, 1)],
    "top_error_users": [(1, " ", 1, 1), (2, " u1", 1, 1), (3, "u1", 1, 5)],
    "status_class_mix": [
        ("2xx", 3, 0, 3 / 9), ("4xx", 1, 1, 1 / 9), ("5xx", 1, 1, 1 / 9), ("invalid", 1, 1, 1 / 9), ("missing", 3, 0, 3 / 9)],
    "action_status_rollup": [
        ("action_status", "view", 200, 3, 0), ("action_status", "view", 404, 1, 1), ("action_status", "view", 503, 1, 1),
        ("action_status", " view ", 999, 1, 1), ("action_status", "éxport", None, 1, 0),
        ("action_status", "action", None, 1, 0), ("action_status", None, None, 1, 0),
        ("action", "view", None, 5, 2), ("action", " view ", None, 1, 1), ("action", "éxport", None, 1, 0),
        ("action", "action", None, 1, 0), ("action", None, None, 1, 0), ("total", None, None, 9, 3)],
    "new_users_by_day": [("2024-03-01", 2), ("2024-02-27", 1)],
    # half an hour of silence is no break, a microsecond more is
    "user_sessions": [
        ("u1", TEN, HALF_PAST, 4, 1), ("u1", ELEVEN, ELEVEN, 1, 0), (" u1", HALF_PAST, HALF_PAST, 1, 1), (" ", LATE, LATE, 1, 1)],
    "field_parse_failures": [
        (A, 6, "timestamp", "n/a"), (A, 6, "status_code", " 404"),
        (B, 4, "timestamp", "timestamp"), (B, 4, "status_code", "status_code")],
    "file_quality_report": [(A, 6, 5, 1, 2, 1, 1), (B, 3, 3, 0, 0, 2, 1), (OLD, 1, 1, 0, 1, 0, 0)],
    "file_time_coverage": [
        (A, 5, 4, TEN, HALF_PAST, "2024-03-02 00:00:00"), (B, 3, 2, TEN, ELEVEN, None),
        (OLD, 1, 1, LATE, LATE, "2024-02-29 00:00:00")],
    "repeated_header_rows": [(B, 4)],
    "duplicate_log_ids": [("a1", 4, 2, 2)],
    "exact_duplicate_records": [("a1", TEN, "u1", "view", 200, False, 3)],
    "distinct_clean_logs": [
        ("a1", TEN, "u1", "view", 200, False), ("a1", ELEVEN, "u1", "éxport", None, False),
        ("a2", HALF_PAST, "u1", "view", 404, True), ("a3", HALF_PAST, " u1", " view ", 999, True),
        ("a4", None, "NULL", None, None, False), ("log_id", None, "user_id", "action", None, False),
        (None, LATE, " ", "view", 503, True)],
    "late_records": [(OLD, 2, LATE, "2024-02-29 00:00:00", 48.0)],
    "landing_batch_summary": [("2024-03-02 00:00:00", 1, 5, 2, 3), ("2024-02-29 00:00:00", 1, 1, 1, 1)],
    "cross_file_repeats": [("a1", TEN, "u1", "VIEW", "200", 2, 3)],
    "unusual_status_codes": [("999", 999, 1, 1), (" 404", None, 1, 0), ("status_code", None, 1, 0)],
    "suspicious_user_ids": [(" ", "blank", 1), ("NULL", "null_text", 1), (" u1", "padded", 1)],
    "action_spelling_variants": [
        ("view", 5, ["VIEW", "view"]), (" view ", 1, [" view "]), ("éxport", 1, ["Éxport"]), ("action", 1, ["action"])],
    "landing_manifest": [
        ("raw/logs/a_20240302_000000.csv", 10, "2024-03-02 00:00:01.5"), ("raw/logs/eu/b.csv", 20, "2024-03-02 05:00:00")],
    "pending_file_count": [(2, False)],
    "unread_listed_files": [("raw/logs/eu/b.csv", 20, "2024-03-02 05:00:00")],
    "landing_backlog_by_day": [("2024-03-02", 2, 30, 20)],
    "landing_arrival_lag": [("raw/logs/a_20240302_000000.csv", "2024-03-02 00:00:00", "2024-03-02 00:00:01.5", 1.5)],
    "archive_retry_reconcile": [
        ("raw/logs/eu/b.csv", "archive/logs/eu/b.csv", 20, 19, "2024-03-02 05:00:00", "2024-03-01 00:00:00", False)],
    "archive_integrity": [
        ("raw/logs/eu/b.csv", "archive/logs/eu/b.csv", "size_differs", 1, 20, 19),
        ("raw/logs/x.csv", "archive/logs/x.csv", "no_run", None, None, 7),
        ("raw/logs/gone.csv", "archive/logs/gone.csv", "lost", 1, 4, None)],
    "processed_partition_sizes": [("200", 2, 150)],
    # a run takes a file that arrived at the very instant it started
    "pending_wait_times": [
        ("raw/logs/a_20240302_000000.csv", 1, "2024-03-02 00:00:01.5", "2024-03-02 00:00:01.5", 0.0),
        ("raw/logs/eu/b.csv", 2, "2024-03-02 05:00:00", "2024-03-02 06:00:00", 3600.0)],
    "landing_key": [
        (1, "x/a.b.csv", "raw/logs/a.b_20240310_023000.csv"), (1, "y/a.b.csv", "raw/logs/a.b_20240310_023000.csv"),
        (2, "x/.hid", "raw/logs/.hid_20240310_030000"), (2, "noext", "raw/logs/noext_20240310_030000"),
        (2, "x/a.csv.gz", "raw/logs/a.csv_20240310_030000.gz")],
    "landing_key_collisions": [("raw/logs/a.b_20240310_023000.csv", 2, 1)],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, (rows, schema) in TABLES.items():
        table = spark.createDataFrame(rows, schema)
        instants = {c: F.col(c).cast("timestamp") for c in table.columns if c in INSTANTS}
        table.withColumns(instants).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_the_rows_worked_out_by_hand(spark, tables, name):
    report = getattr(jobs, name)(spark, tables)
    shown = report.select([F.col(c).cast("string") if t in ("timestamp", "date") else F.col(c) for c, t in report.dtypes])
    assert sorted(map(tuple, shown.collect()), key=repr) == sorted(EXPECTED[name], key=repr)
