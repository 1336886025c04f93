"""Readers for the tables a log lake is described by.

* ``log_records``      one row per data line of a landing CSV file, raw text.
* ``lake_objects``     a listing of the lake: object_key, size_bytes, modified_at.
* ``upload_requests``  local files named in upload calls.
* ``drain_runs``       the start instants of the ingest job.
* ``drain_manifests``  the landing files that each of its runs listed.

Each reader selects its columns explicitly so the Parquet scan reads only
what the caller uses (Catalyst prunes further when a query needs less).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_RECORD_COLUMNS = ("file_key", "line_no", "log_id", "timestamp", "user_id", "action", "status_code")
LAKE_OBJECT_COLUMNS = ("object_key", "size_bytes", "modified_at")
UPLOAD_REQUEST_COLUMNS = ("request_id", "source_path", "requested_at", "size_bytes")
DRAIN_RUN_COLUMNS = ("run_id", "started_at")
DRAIN_MANIFEST_COLUMNS = ("object_key", "run_id", "size_bytes", "modified_at")


def _read(spark: SparkSession, tables_dir: str, name: str, columns: tuple[str, ...]) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").select(*columns)


def read_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "log_records", LOG_RECORD_COLUMNS)


def read_lake_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "lake_objects", LAKE_OBJECT_COLUMNS)


def read_upload_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "upload_requests", UPLOAD_REQUEST_COLUMNS)


def read_drain_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "drain_runs", DRAIN_RUN_COLUMNS)


def read_drain_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "drain_manifests", DRAIN_MANIFEST_COLUMNS)
