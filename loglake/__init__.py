"""loglake: a Spark-native log lake.

Raw application-log CSV files land in ``raw/logs/`` under batch-stamped names.
loglake lists what is pending, reads it with a fixed schema, cleans it
(lower-cased actions, an error flag, rows without a user dropped), writes
Parquet partitioned by ``status_code`` and archives the originals.  A
Structured Streaming mode takes each new file exactly once.  Around that core
it offers reports over the raw lines, the lake listing and the upload
requests: data quality, duplicates, activity profiles, sessions and skew
estimates.

Layout:

* ``loglake.functions``  column expressions shared by batch, stream and table
  paths (parsing, normalisation, object keys, landing stamps).
* ``loglake.sources``    readers: tables of raw lines, the CSV landing zone,
  listings of the lake.
* ``loglake.operators``  DataFrame -> DataFrame transforms and reports, plus
  the executor-side file transfer jobs (land, archive).
* ``loglake.plans``      composite batch dataflows (ETL, drain, backfill).
* ``loglake.streaming``  incremental ingest and running aggregates.
* ``loglake.jobs``       one function per named query, taking
  ``(spark, tables_dir)``.
"""

from loglake.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, LOG_SCHEMA, RAW_TEXT_SCHEMA, Zones
from loglake.operators.cleaning import clean, clean_logs
from loglake.operators.transfer import archive_files, land_files, land_matching
from loglake.streaming.ingest import ingest_new

__all__ = [
    "CLEAN_COLUMNS",
    "CLEAN_SCHEMA",
    "LOG_SCHEMA",
    "RAW_TEXT_SCHEMA",
    "Zones",
    "archive_files",
    "clean",
    "clean_logs",
    "ingest_new",
    "land_files",
    "land_matching",
]
