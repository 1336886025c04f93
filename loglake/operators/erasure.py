"""Erasing one user's records from the whole lake, original files included.

Log files are rewritten on the executors, one at a time: lines of other users
are copied byte for byte into a hidden file beside the original, which it then
replaces in one step.  A run that breaks off has therefore rewritten some files
and left the others, and running it again finishes the work.

The processed zone can't be replaced in one step.  Its remaining rows are
written aside first, and a marker says so.  The next run of the erasure
repeats the replacement if one was cut short.
"""

from __future__ import annotations

import csv
import io
import posixpath
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.operators.transfer import arrow_uri
from loglake.plans.batch import freeze, read_processed, write_processed
from loglake.schema import CLEAN_COLUMNS, LOG_FIELDS, Zones

REPORT = "place string, removed long, kept long"
USER_FIELD = LOG_FIELDS.index("user_id")


def every_file(spark: SparkSession, zones: Zones, prefixes: tuple[str, ...]) -> DataFrame:
    """``key`` of every file below the prefixes, hidden ones included, listed by one task for each prefix."""
    base = arrow_uri(zones.root)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(base)
        for batch in batches:
            folders = [f"{root}/{prefix.rstrip('/')}" for prefix in batch["prefix"]]
            while folders:
                found = files.get_file_info(fs.FileSelector(folders.pop(), allow_not_found=True))
                folders += [f.path for f in found if f.type == fs.FileType.Directory]
                keys = [f.path[len(root) + 1 :] for f in found if f.type == fs.FileType.File]
                yield pd.DataFrame({"key": pd.Series(keys, dtype=object)})

    given = spark.createDataFrame([(p,) for p in prefixes], "prefix string").repartition(len(prefixes))
    return given.mapInPandas(walk, "key string")


def is_of_user(line: bytes, user: str) -> bool:
    """Whether the user field of a CSV line is exactly ``user``."""
    if user.encode() not in line and b'""' not in line:
        return False
    fields = next(csv.reader([line.decode("utf-8", "replace").rstrip("\r\n")]), [])
    return len(fields) > USER_FIELD and fields[USER_FIELD] == user


def erase_from_logs(spark: SparkSession, zones: Zones, user: str) -> DataFrame:
    """Rewrite the log files that hold the user; ``place, removed, kept`` for every log file."""
    base = arrow_uri(zones.root)

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(base)
        atomic = isinstance(files, fs.S3FileSystem | fs.GcsFileSystem)

        def lines(path: str) -> Iterator[tuple[bytes, bool]]:
            with io.BufferedReader(files.open_input_file(path)) as file:
                for number, line in enumerate(file):
                    yield line, number > 0 and is_of_user(line, user)

        for batch in batches:
            rows = []
            for key in batch["key"]:
                path, removed, kept = f"{root}/{key}", 0, 0
                for number, (line, erased) in enumerate(lines(path)):
                    removed += erased
                    kept += number > 0 and not erased and bool(line.strip())
                if removed:
                    folder, name = posixpath.split(path)
                    draft = path if atomic else f"{folder}/.{name}.{uuid.uuid4().hex}.part"
                    with files.open_output_stream(draft, compression=None) as out:
                        for line, erased in lines(path):
                            if not erased:
                                out.write(line)
                    if draft != path:
                        files.move(draft, path)
                rows.append((key, removed, kept))
            yield pd.DataFrame(rows, columns=["place", "removed", "kept"])

    keys = freeze(spark, every_file(spark, zones, (zones.raw_prefix, zones.archive_prefix)), "erasure-files")
    tasks = max(1, min(keys.count(), 4 * spark.sparkContext.defaultParallelism))
    return freeze(spark, keys.repartition(tasks).mapInPandas(rewrite, REPORT), "erasure-report")


class ErasureLog:
    """Replacements of the processed zone that are under way, in ``erasures/`` below the lake root.

    Run ``<id>`` has the remaining rows in ``<id>/``, ``<id>.part`` or
    ``<id>.whole`` once they are complete, and ``<id>.done`` at its end.
    """

    def __init__(self, zones: Zones) -> None:
        self.folder = zones.path("erasures")
        self.files, self.path = fs.FileSystem.from_uri(arrow_uri(self.folder))

    def mark(self, run: str, step: str) -> None:
        self.files.create_dir(self.path, recursive=True)
        self.files.open_output_stream(f"{self.path}/{run}.{step}").close()

    def open(self) -> list[tuple[str, bool]]:
        """Runs whose replacement may be cut short, and whether they replace the whole zone."""
        names = {f.base_name for f in self.files.get_file_info(fs.FileSelector(self.path, allow_not_found=True))}
        return sorted((n.rpartition(".")[0], n.endswith(".whole")) for n in names
                      if n.endswith((".part", ".whole")) and f"{n.rpartition('.')[0]}.done" not in names)


def replace_processed(spark: SparkSession, zones: Zones, log: ErasureLog, run: str, whole: bool) -> None:
    rows = spark.read.parquet(f"{log.folder}/{run}")
    write_processed(rows, zones.processed, whole=whole)
    log.mark(run, "done")


def erase_from_processed(spark: SparkSession, zones: Zones, user: str) -> DataFrame:
    """Remove the user's rows from the processed zone; ``place, removed, kept`` for every partition folder.

    Only folders with the user are written anew, unless one of them holds
    nobody else.
    """
    log = ErasureLog(zones)
    for run, whole in log.open():
        replace_processed(spark, zones, log, run, whole)
    files, path = fs.FileSystem.from_uri(arrow_uri(zones.processed))
    if files.get_file_info(path.rstrip("/")).type != fs.FileType.Directory:
        return spark.createDataFrame([], REPORT)
    rows, own = read_processed(spark, zones.processed), F.coalesce(F.col("user_id") == user, F.lit(False))
    code = F.coalesce(F.col("status_code").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
    found = rows.groupBy("status_code").agg(F.count_if(own).alias("removed"), F.count_if(~own).alias("kept"))
    found = freeze(spark, found, "erasure-report")
    hit = found.where("removed > 0").collect()
    if hit:
        whole = any(r["kept"] == 0 for r in hit)
        touched = F.lit(False)
        for r in hit:
            touched |= F.col("status_code").eqNullSafe(F.lit(r["status_code"]))
        run = uuid.uuid4().hex
        rows.where(~own & (F.lit(whole) | touched)).select(*CLEAN_COLUMNS).write.parquet(f"{log.folder}/{run}")
        log.mark(run, "whole" if whole else "part")
        replace_processed(spark, zones, log, run, whole)
    return found.select(F.concat(F.lit("status_code="), code).alias("place"), "removed", "kept")


def erase_user(spark: SparkSession, zones: Zones, user: str) -> DataFrame:
    """Erase the records of ``user``, compared exactly, from landing zone, archive and processed zone.

    One row per log file and per partition folder of the processed zone:
    ``place``, ``removed`` and ``kept`` (lines or rows; headers don't count).
    Files without the user stay untouched.  Running it again removes nothing.
    """
    return erase_from_logs(spark, zones, user).union(erase_from_processed(spark, zones, user))
