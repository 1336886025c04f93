"""Moving and copying lake objects on the executors.

Landing requested files and archiving processed ones are per-file side
effects.  They run as ``mapInPandas`` tasks spread over the cluster, one
report row per file, and each file's steps are idempotent so a retried task
(a lost executor, a speculative copy) finishes the work instead of repeating
or corrupting it:

* a move within one local file system is a rename, within one object store a
  copy on the server; no content passes through a worker;
* other bytes go to a hidden temporary name in the target folder (a name
  starting with '.', which no Spark scan lists) and are renamed into place,
  so a scan never sees half a file;
* a target is replaced, never deleted first, and a source is deleted only
  after its copy is in place with the same size, so attempts may overlap;
* "source gone, target present" counts as done.

The functions given to ``mapInPandas`` are defined inside the job functions
and use only pyarrow, pandas and the standard library, so executors need
nothing of this package on their path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions.keys import archive_key as archive_key_expr
from loglake.functions.keys import landing_key
from loglake.schema import Zones
from loglake.session import work_dir
from loglake.sources.listing import list_objects

# How the error of a file begins that is neither at its source nor at its target.
SOURCE_MISSING = "source not found"

TRANSFER_REPORT_SCHEMA = "tag string, src string, dst string, status string, error string"


def arrow_uri(uri: str) -> str:
    """The form of a lake URI that ``pyarrow.fs`` understands."""
    if uri.startswith("s3a://") or uri.startswith("s3n://"):
        return "s3://" + uri[6:]
    if uri.startswith("file:"):
        return uri[len("file:"):].replace("///", "/", 1) if uri.startswith("file:///") else uri[len("file:"):]
    return uri


def _spread(df: DataFrame, spark: SparkSession, files: int) -> DataFrame:
    """Spread per-file work over the cluster: at most four tasks per core, never more tasks than files."""
    slots = max(1, spark.sparkContext.defaultParallelism) * 4
    return df.repartition(max(1, min(files, slots)))


def transfer(
    spark: SparkSession,
    pairs: DataFrame,
    src_root: str,
    dst_root: str,
    keep_source: bool,
    purpose: str,
    files: int | None = None,
) -> DataFrame:
    """Copy (``keep_source``) or move each ``src`` key to its ``dst`` key.

    ``pairs`` has columns src and dst, keys relative to the two roots, and
    optionally ``tag`` (carried into the report to tell rows apart) and
    ``error`` (rows with one are reported as failed without being touched).
    ``files`` is the number of pairs when the caller knows it (it sizes the
    tasks; otherwise it is counted).  Returns the frozen report (tag, src,
    dst, status, error), status 'landed'/'moved' or 'failed'.  The report is
    written below the checkpoint root before it is returned, so later actions
    read it instead of running the transfers again.
    """
    src_base = arrow_uri(src_root.rstrip("/"))
    dst_base = arrow_uri(dst_root.rstrip("/"))
    done_status, missing = "landed" if keep_source else "moved", SOURCE_MISSING
    for optional in ("tag", "error"):
        if optional not in pairs.columns:
            pairs = pairs.withColumn(optional, F.lit(None).cast("string"))
    pairs = pairs.select(F.col("tag").cast("string"), "src", "dst", "error")

    def run(batches):
        import hashlib
        import posixpath
        import uuid

        import pandas as pd
        from pyarrow import fs as pafs

        src_fs, src_path = pafs.FileSystem.from_uri(src_base)
        dst_fs, dst_path = pafs.FileSystem.from_uri(dst_base)

        def size(filesystem, path):
            info = filesystem.get_file_info(path)
            return info.size if info.type == pafs.FileType.File else None

        def one(src, dst):
            source = posixpath.join(src_path, src)
            target = posixpath.join(dst_path, dst)
            source_size = size(src_fs, source)
            if source_size is None:
                if not keep_source and size(dst_fs, target) is not None:
                    return done_status, None
                return "failed", f"{missing}: {src}"
            folder, name = posixpath.split(target)
            dst_fs.create_dir(folder, recursive=True)
            if not keep_source and src_fs.equals(dst_fs):
                if isinstance(dst_fs, pafs.LocalFileSystem):
                    dst_fs.move(source, target)
                    return done_status, None
                if isinstance(dst_fs, pafs.S3FileSystem | pafs.GcsFileSystem):
                    dst_fs.copy_file(source, target)
                    if size(dst_fs, target) != source_size:
                        return "failed", f"copy of {src} is incomplete"
                    src_fs.delete_file(source)
                    return done_status, None
            if keep_source and size(dst_fs, target) is not None:
                same = size(dst_fs, target) == source_size and digest(src_fs, source) == digest(dst_fs, target)
                return (done_status, None) if same else ("failed", f"another file already has the key {dst}")
            temporary = posixpath.join(folder, f".{name}.{uuid.uuid4().hex}.part")
            with dst_fs.open_output_stream(temporary, compression=None) as writer:
                for chunk in chunks(src_fs, source):
                    writer.write(chunk)
            if size(dst_fs, temporary) != source_size:
                dst_fs.delete_file(temporary)
                return "failed", f"copy of {src} is incomplete"
            dst_fs.move(temporary, target)
            if not keep_source:
                src_fs.delete_file(source)
            return done_status, None

        def chunks(filesystem, path):
            with filesystem.open_input_stream(path, compression=None) as reader:
                while chunk := reader.read(8 << 20):
                    yield chunk

        def digest(filesystem, path):
            found = hashlib.sha256()
            for chunk in chunks(filesystem, path):
                found.update(chunk)
            return found.digest()

        def already_moved(src, dst):
            """Another attempt may have finished the move meanwhile."""
            return not keep_source and size(src_fs, posixpath.join(src_path, src)) is None and (
                size(dst_fs, posixpath.join(dst_path, dst)) is not None)

        for batch in batches:
            statuses, errors = [], []
            for src, dst, error in zip(batch["src"], batch["dst"], batch["error"]):
                if error is not None and not pd.isna(error):
                    statuses.append("failed")
                    errors.append(error)
                    continue
                try:
                    status, message = one(src, dst)
                except Exception as exc:  # one failure must not stop the other files
                    status, message = "failed", f"{type(exc).__name__}: {exc}"
                    if already_moved(src, dst):
                        status, message = done_status, None
                statuses.append(status)
                errors.append(message)
            yield pd.DataFrame(
                {"tag": batch["tag"], "src": batch["src"], "dst": batch["dst"], "status": statuses, "error": errors}
            )

    if files is None:
        files = pairs.count()
    report_path = work_dir(spark, purpose)
    _spread(pairs, spark, files).mapInPandas(run, TRANSFER_REPORT_SCHEMA).write.parquet(report_path)
    return spark.read.schema(TRANSFER_REPORT_SCHEMA).parquet(report_path)


def archive_files(spark: SparkSession, manifest: DataFrame, zones: Zones, files: int | None = None) -> DataFrame:
    """Move every file of a frozen manifest to its archive key, bytes unchanged.

    Returns one row per manifest file: key, archive_key, status ('moved' or
    'failed'), error.  Running it again on the same manifest after a partial
    failure completes the move; files already moved count as moved.
    """
    pairs = manifest.select(F.col("key").alias("src"), archive_key_expr("key").alias("dst"))
    report = transfer(spark, pairs, zones.root, zones.root, keep_source=False, purpose="archive-report", files=files)
    return report.select(F.col("src").alias("key"), F.col("dst").alias("archive_key"), "status", "error")


def land_files(spark: SparkSession, requests: DataFrame, source_root: str, zones: Zones) -> DataFrame:
    """Copy each requested source file into the landing zone under its stamped key.

    ``requests`` has request_id, source_path and requested_at.  An optional
    column ``source_folder`` names a request's own folder below
    ``source_root``, so that requests may hold different files under one path;
    the key doesn't depend on it.  Files whose
    landing key another requested file shares would overwrite each other, so
    all of them fail and none lands; every other file is copied byte for
    byte and its source stays in place.  One row per requested file:
    request_id, source_path, key, status ('landed' or 'failed'), error.
    """
    folder = [F.col("source_folder")] if "source_folder" in requests.columns else []
    keyed = requests.select(
        F.to_json(F.struct(F.col("request_id").cast("bigint").alias("request_id"), "source_path")).alias("tag"),
        F.concat_ws("/", *folder, "source_path").alias("src"),
        landing_key("source_path", "requested_at", zones.raw_prefix).alias("key"),
    )
    sharing = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("sharing"))
    planned = keyed.join(sharing, "key").withColumn(
        "error",
        F.when(
            F.col("sharing") >= 2,
            F.concat(F.lit("landing key shared by "), F.col("sharing").cast("string"), F.lit(" requested files")),
        ),
    )
    pairs = planned.select("tag", "src", F.col("key").alias("dst"), "error")
    report = transfer(spark, pairs, source_root, zones.root, keep_source=True, purpose="landing-report")
    request = F.from_json("tag", "request_id bigint, source_path string")
    return report.select(request.alias("request"), F.col("dst").alias("key"), "status", "error").select(
        "request.*", "key", "status", "error"
    )


def land_matching(
    spark: SparkSession,
    source_root: str,
    pattern: str,
    zones: Zones,
    stamp: dt.datetime | None = None,
    request_id: int = 0,
) -> DataFrame:
    """Land every file directly in ``source_root`` whose name matches ``pattern``.

    All files of the call share one stamp: ``stamp``, or the current instant
    (UTC).  The files are listed by Spark (``binaryFile`` with a name filter,
    no content read) and copied by :func:`land_files`, with its per-file
    report.  No matching file, or a missing folder, gives an empty report and
    touches nothing.
    """
    instant = stamp or dt.datetime.now(dt.timezone.utc)
    source = Zones(source_root)
    listed = list_objects(spark, source, "", recursive=False, name_pattern=pattern)
    requests = listed.select(
        F.lit(request_id).cast("bigint").alias("request_id"),
        F.col("object_key").alias("source_path"),
        F.lit(instant).cast("timestamp").alias("requested_at"),
    )
    return land_files(spark, requests, source_root, zones)
