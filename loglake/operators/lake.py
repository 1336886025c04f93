"""Reports over a listing of the lake (object_key, size_bytes, modified_at).

The listing comes from :func:`loglake.sources.listing.list_objects` on a live
lake or from a stored listing table; the reports do not care which.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglake.functions.keys import (
    ARCHIVE_PREFIX,
    RAW_PREFIX,
    archive_key,
    is_pending_key,
    landing_stamp,
    processed_partition,
)
from loglake.functions.times import seconds_between, utc_day


def pending_files(listing: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """The manifest of files waiting in the landing zone: key, size_bytes, modified_at.

    CSV files (case-sensitive '.csv') at any depth below the prefix, not
    empty, with no path segment starting with '_' or '.'.  Empty means there
    is nothing to do.
    """
    return listing.where(is_pending_key("object_key", prefix) & (F.col("size_bytes") > 0)).select(
        F.col("object_key").alias("key"), "size_bytes", "modified_at"
    )


def pending_file_count(manifest: DataFrame) -> DataFrame:
    """One row: the number of pending files and whether a drain has nothing to do."""
    return manifest.agg(F.count(F.lit(1)).alias("pending")).withColumn("idle", F.col("pending") == 0)


def archive_keys(listing: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """Each landing-zone key with its archive key."""
    return listing.where(F.col("object_key").startswith(prefix)).select(
        F.col("object_key").alias("key"), archive_key("object_key").alias("archive_key")
    )


def landing_backlog_by_day(manifest: DataFrame) -> DataFrame:
    """Pending files, bytes and the largest file per UTC day of arrival."""
    return manifest.groupBy(utc_day("modified_at").alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.max("size_bytes").alias("largest"),
    )


def unread_listed_files(manifest: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """Pending files in subfolders, which a flat ``raw/logs/*.csv`` scan would not read."""
    rest = F.substring(F.col("key"), len(prefix) + 1, 1 << 30)
    return manifest.where(F.instr(rest, "/") > 0)


def landing_arrival_lag(manifest: DataFrame) -> DataFrame:
    """Seconds between the stamp in each pending file's name and its arrival."""
    return (
        manifest.withColumn("landing_stamp", landing_stamp("key"))
        .where(F.col("landing_stamp").isNotNull())
        .select(
            "key",
            "landing_stamp",
            "modified_at",
            seconds_between("modified_at", "landing_stamp").alias("lag_seconds"),
        )
    )


def archive_integrity(listing: DataFrame, manifests: DataFrame) -> DataFrame:
    """Faults that interrupted moves left in the archive, one row per landing key.

    ``no_run``: an archived file that no run listed; ``size_differs``: one of
    another size than last listed; ``lost``: a listed file that is neither
    archived nor still in the landing zone.
    """
    raw, archived = F.col("object_key").startswith(RAW_PREFIX), F.col("object_key").startswith(ARCHIVE_PREFIX)
    present = (
        listing.where((archived & ~F.col("object_key").endswith("/")) | raw)
        .select(F.regexp_replace("object_key", f"^{ARCHIVE_PREFIX}", RAW_PREFIX).alias("key"), raw.alias("landing"), "size_bytes")
        .groupBy("key").agg(F.bool_or("landing").alias("landing"), F.max(F.when(~F.col("landing"), F.col("size_bytes"))).alias("archive_size"))
    )
    listed = manifests.where(raw).groupBy(F.col("object_key").alias("key")).agg(
        F.max("run_id").alias("run_id"), F.max_by("size_bytes", "run_id").alias("landing_size"))
    issue = (
        F.when(F.col("archive_size").isNotNull() & F.col("run_id").isNull(), "no_run")
        .when(F.col("archive_size") != F.col("landing_size"), "size_differs")
        .when(F.col("archive_size").isNull() & F.col("landing").isNull(), "lost")
    )
    return (
        present.join(listed, "key", "full").withColumn("issue", issue).where("issue is not null")
        .select("key", archive_key("key").alias("archive_key"), "issue", "run_id", "landing_size", "archive_size")
    )


def archive_retry_reconcile(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Pending files whose archive copy already exists, left by an interrupted move."""
    archived = listing.where(F.col("object_key").startswith(ARCHIVE_PREFIX)).select(
        F.col("object_key").alias("archive_key"),
        F.col("size_bytes").alias("archive_size"),
        F.col("modified_at").alias("archive_modified_at"),
    )
    return (
        manifest.select(
            "key",
            archive_key("key").alias("archive_key"),
            F.col("size_bytes").alias("raw_size"),
            F.col("modified_at").alias("raw_modified_at"),
        )
        .join(archived, "archive_key")
        .select(
            "key",
            "archive_key",
            "raw_size",
            "archive_size",
            "raw_modified_at",
            "archive_modified_at",
            (F.col("raw_size") == F.col("archive_size")).alias("same_size"),
        )
    )


def processed_partition_sizes(listing: DataFrame) -> DataFrame:
    """Files and bytes per status_code folder of the processed zone."""
    return (
        listing.select(processed_partition("object_key").alias("partition"), "size_bytes")
        .where(F.col("partition").isNotNull())
        .groupBy("partition")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"))
    )


def landing_progress_by_day(listing: DataFrame) -> DataFrame:
    """Per UTC day of landing stamp: files and bytes still pending against those archived.

    Pending files follow the manifest rule below ``raw/logs/``; archived ones
    the same rule below ``archive/logs/``.  Keys without a valid stamp are
    left out.  Shows how far the drain is behind, day by day, from one scan
    of the listing.
    """
    non_empty = F.col("size_bytes") > 0
    state = (
        F.when(is_pending_key("object_key", RAW_PREFIX) & non_empty, F.lit("pending"))
        .when(is_pending_key("object_key", ARCHIVE_PREFIX) & non_empty, F.lit("archived"))
    )
    pending = F.col("state") == "pending"
    archived = F.col("state") == "archived"
    return (
        listing.select(state.alias("state"), utc_day(landing_stamp("object_key")).alias("day"), "size_bytes")
        .where(F.col("state").isNotNull() & F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count_if(pending).alias("pending_files"),
            F.coalesce(F.sum(F.when(pending, F.col("size_bytes"))), F.lit(0)).alias("pending_bytes"),
            F.count_if(archived).alias("archived_files"),
            F.coalesce(F.sum(F.when(archived, F.col("size_bytes"))), F.lit(0)).alias("archived_bytes"),
        )
    )


def assign_files_to_runs(manifest: DataFrame, runs: DataFrame) -> DataFrame:
    """Give each pending file the first run that starts at or after its arrival.

    This is an as-of join.  Each run owns the interval (previous start, its
    start]; the intervals are cut into UTC days and the files join them on the
    day of arrival, an equi-join followed by a range check, so neither side
    is broadcast blindly nor compared all against all.  A file arriving before
    the first run is matched on the first run's day.  Files arriving after the
    last run get no row.
    """
    ordered = Window.orderBy("started_at", "run_id")
    intervals = runs.select(
        "run_id", "started_at", F.lag("started_at").over(ordered).alias("after")
    )
    first_day = runs.agg(F.min(utc_day("started_at"))).scalar()
    days = intervals.select(
        "run_id",
        "started_at",
        "after",
        F.explode(
            F.sequence(utc_day(F.coalesce("after", "started_at")), utc_day("started_at"))
        ).alias("day"),
    )
    files = manifest.withColumn("day", F.greatest(utc_day("modified_at"), first_day))
    return files.join(days, "day").where(
        (F.col("after").isNull() | (F.col("modified_at") > F.col("after")))
        & (F.col("modified_at") <= F.col("started_at"))
    ).drop("day", "after")


def drain_schedule_replay(assigned: DataFrame) -> DataFrame:
    """Files, bytes and arrival range of every scheduled run that took files."""
    return assigned.groupBy("run_id", "started_at").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.min("modified_at").alias("first_arrival"),
        F.max("modified_at").alias("last_arrival"),
    )


def pending_wait_times(assigned: DataFrame) -> DataFrame:
    """How long each file waited for the run that took it."""
    return assigned.select(
        "key",
        "run_id",
        "modified_at",
        "started_at",
        seconds_between("started_at", "modified_at").alias("wait_seconds"),
    )


# Reference SQL (DuckDB) over the views lake_objects and drain_runs.
PENDING_FILES_SQL = r"""
SELECT object_key AS key, size_bytes, modified_at AT TIME ZONE 'UTC' AS modified_at FROM lake_objects
WHERE starts_with(object_key, 'raw/logs/') AND ends_with(object_key, '.csv') AND size_bytes > 0
  AND NOT regexp_matches(substr(object_key, 10), '(^|/)[_.]')
"""


def with_pending(sql: str) -> str:
    """Prefix a reference query with the manifest as CTE ``pending``."""
    return f"WITH pending AS ({PENDING_FILES_SQL})\n{sql}"


PENDING_FILE_COUNT_SQL = with_pending("SELECT count(*) AS pending, count(*) = 0 AS idle FROM pending")

ARCHIVE_KEYS_SQL = """
SELECT object_key AS key, 'archive/logs/' || substr(object_key, 10) AS archive_key
FROM lake_objects WHERE starts_with(object_key, 'raw/logs/')
"""

LANDING_BACKLOG_BY_DAY_SQL = with_pending("""
SELECT CAST(modified_at AS DATE) AS day, count(*) AS files, sum(size_bytes) AS bytes, max(size_bytes) AS largest
FROM pending GROUP BY 1
""")

UNREAD_LISTED_FILES_SQL = with_pending("SELECT * FROM pending WHERE contains(substr(key, 10), '/')")

LANDING_ARRIVAL_LAG_SQL = with_pending(r"""
SELECT key, landing_stamp, modified_at, epoch_us(modified_at - landing_stamp) / 1e6 AS lag_seconds
FROM (SELECT *, CASE WHEN regexp_matches(key, '(\d{8}_\d{6})\.[^.]*$')
        THEN try_strptime(regexp_extract(key, '(\d{8}_\d{6})\.[^.]*$', 1), '%Y%m%d_%H%M%S') END AS landing_stamp
      FROM pending)
WHERE landing_stamp IS NOT NULL
""")

ARCHIVE_RETRY_RECONCILE_SQL = with_pending("""
SELECT p.key, a.object_key AS archive_key, p.size_bytes AS raw_size, a.size_bytes AS archive_size,
       p.modified_at AS raw_modified_at, a.modified_at AT TIME ZONE 'UTC' AS archive_modified_at,
       p.size_bytes = a.size_bytes AS same_size
FROM pending p JOIN lake_objects a ON a.object_key = 'archive/logs/' || substr(p.key, 10)
""")

PROCESSED_PARTITION_SIZES_SQL = """
SELECT regexp_extract(object_key, '^processed/logs_parquet/status_code=([^/]+)/', 1) AS partition,
       count(*) AS files, sum(size_bytes) AS bytes
FROM lake_objects WHERE regexp_matches(object_key, '^processed/logs_parquet/status_code=[^/]+/')
GROUP BY 1
"""

_ASSIGNED_SQL = """
SELECT p.*, r.run_id, r.started_at FROM pending p
JOIN (SELECT run_id, started_at AT TIME ZONE 'UTC' AS started_at FROM drain_runs) r
  ON r.run_id = (SELECT d.run_id FROM drain_runs d
                 WHERE d.started_at AT TIME ZONE 'UTC' >= p.modified_at
                 ORDER BY d.started_at, d.run_id LIMIT 1)
"""

DRAIN_SCHEDULE_REPLAY_SQL = with_pending(f"""
SELECT run_id, started_at, count(*) AS files, sum(size_bytes) AS bytes,
       min(modified_at) AS first_arrival, max(modified_at) AS last_arrival
FROM ({_ASSIGNED_SQL}) GROUP BY run_id, started_at
""")

PENDING_WAIT_TIMES_SQL = with_pending(f"""
SELECT key, run_id, modified_at, started_at, epoch_us(started_at - modified_at) / 1e6 AS wait_seconds
FROM ({_ASSIGNED_SQL})
""")

LANDING_PROGRESS_BY_DAY_SQL = r"""
SELECT CAST(stamp AS DATE) AS day,
       count(*) FILTER (WHERE state = 'pending') AS pending_files,
       coalesce(sum(size_bytes) FILTER (WHERE state = 'pending'), 0) AS pending_bytes,
       count(*) FILTER (WHERE state = 'archived') AS archived_files,
       coalesce(sum(size_bytes) FILTER (WHERE state = 'archived'), 0) AS archived_bytes
FROM (
  SELECT size_bytes,
    CASE WHEN regexp_matches(object_key, '(\d{8}_\d{6})\.[^.]*$')
      THEN try_strptime(regexp_extract(object_key, '(\d{8}_\d{6})\.[^.]*$', 1), '%Y%m%d_%H%M%S') END AS stamp,
    CASE WHEN size_bytes > 0 AND ends_with(object_key, '.csv') AND starts_with(object_key, 'raw/logs/')
              AND NOT regexp_matches(substr(object_key, 10), '(^|/)[_.]') THEN 'pending'
         WHEN size_bytes > 0 AND ends_with(object_key, '.csv') AND starts_with(object_key, 'archive/logs/')
              AND NOT regexp_matches(substr(object_key, 14), '(^|/)[_.]') THEN 'archived' END AS state
  FROM lake_objects)
WHERE state IS NOT NULL AND stamp IS NOT NULL
GROUP BY 1
"""

ARCHIVE_INTEGRITY_SQL = """
WITH archived AS (
  SELECT 'raw/logs/' || substr(object_key, 14) AS key, size_bytes AS archive_size FROM lake_objects
  WHERE starts_with(object_key, 'archive/logs/') AND NOT ends_with(object_key, '/')),
listed AS (
  SELECT object_key AS key, run_id, size_bytes AS landing_size FROM drain_manifests
  WHERE starts_with(object_key, 'raw/logs/') QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY run_id DESC) = 1)
SELECT key, 'archive/logs/' || substr(key, 10) AS archive_key,
  CASE WHEN run_id IS NULL THEN 'no_run' WHEN archive_size IS NULL THEN 'lost' ELSE 'size_differs' END AS issue,
  run_id, landing_size, archive_size
FROM archived FULL JOIN listed USING (key)
WHERE run_id IS NULL OR archive_size <> landing_size
   OR archive_size IS NULL AND key NOT IN (SELECT object_key FROM lake_objects)
"""
