"""Structured Streaming over the landing zone.

The landing zone is read as a file stream: each trigger lists ``raw/logs/``,
takes only the ``*.csv`` files its checkpoint has not recorded yet, cleans
them with the same expressions as the batch job and hands them to a sink.
Runs use ``trigger(availableNow=True)``: take everything pending, stop.  A
scheduler that starts the job every few hours therefore gets process-once
semantics across idle runs, stops and restarts from the checkpoint alone.

Files of any age are taken (``maxFileAge`` is set far beyond any retention),
and new files must have new names: a rewritten file under a name already
taken is not read again, which the stamped landing keys guarantee.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loglake.functions.keys import landing_stamp
from loglake.functions.times import utc_hour
from loglake.operators.cleaning import clean
from loglake.schema import CLEAN_COLUMNS, Zones
from loglake.session import listing_settings, session_settings
from loglake.sources.landing import VISIBLE_CSV, directly_landed, landing_folder_glob, stream_text_lines, type_fields

# Files older than this are still taken: far beyond any retention period.
NO_AGE_LIMIT = "36500d"

# State store for unbounded keyed state (seen ids): RocksDB keeps it on local
# disk with incremental checkpoints instead of in executor memory.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Names of the observed metrics each micro-batch reports.
FILE_METRICS = "landing_files"
RUN_METRICS = "landing_run"

# Files per micro-batch: a large backlog is taken in several bounded batches,
# each committed on its own, instead of one batch over every pending file.
# Spark looks up all files of a batch again for every file of it whose name has
# glob characters, so the work for a backlog grows with this number.
MAX_FILES_PER_TRIGGER = 250

# A run's volumes are summed over the progress updates of all its micro-batches, so none may be dropped.
KEEP_PROGRESS = {"spark.sql.streaming.numRecentProgressUpdates": str(2**31 - 1)}


def run_available(spark: SparkSession, stream: DataStreamWriter, output: str | None = None, **settings: str) -> IngestRun:
    """Take everything pending, stop, and say what the run took."""
    with session_settings(spark, KEEP_PROGRESS | listing_settings(spark) | settings):
        query = stream.trigger(availableNow=True).start(output)
        query.awaitTermination()
        return _summarise(query)


def landing_stream(
    spark: SparkSession,
    zones: Zones,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    **source_options: str,
) -> DataFrame:
    """Raw text lines of new landing files, with the source file path attached.

    ``recursiveFileLookup`` turns off partition inference over each batch's
    file list.  Without it, a batch holding a file whose name has glob
    characters (such as ``[``) lists the batch's other files twice.  Files in
    subfolders are left out by their path.  The source is given the folder, not
    a pattern for its files: those would be looked up one by one at each start.
    """
    options = {"maxFileAge": NO_AGE_LIMIT, "latestFirst": "false", "recursiveFileLookup": "true", "pathGlobFilter": VISIBLE_CSV}
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    options.update(source_options)
    lines = stream_text_lines(spark, landing_folder_glob(zones), **options)
    return lines.withColumn("source_file", F.col("_metadata.file_path")).where(directly_landed("source_file", zones))


def clean_stream(
    spark: SparkSession,
    zones: Zones,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    **source_options: str,
) -> DataFrame:
    """Clean records of new landing files, observed per micro-batch.

    Each micro-batch reports observed metrics: ``landing_files``, the files
    whose lines it read, and ``landing_run``, the clean rows and errors it
    produced.  They are computed inside the same job that writes the batch.
    """
    lines = landing_stream(spark, zones, max_files_per_trigger, **source_options).observe(
        FILE_METRICS, F.size(F.collect_set("source_file")).alias("files")
    )
    cleaned = clean(type_fields(lines))
    return cleaned.observe(
        RUN_METRICS,
        F.count(F.lit(1)).alias("rows"),
        F.count_if("is_error").alias("errors"),
    ).select(*CLEAN_COLUMNS)


@dataclass
class IngestRun:
    """What one run of a streaming job appended, summed over its micro-batches."""

    batches: int = 0
    files: int = 0
    rows: int = 0
    errors: int = 0
    batch_ids: list[int] = field(default_factory=list)


def _summarise(query) -> IngestRun:
    run = IngestRun()
    for progress in query.recentProgress:
        observed = progress.observedMetrics or {}
        if progress.numInputRows == 0 or RUN_METRICS not in observed:
            continue
        run.batches += 1
        run.batch_ids.append(progress.batchId)
        files = observed.get(FILE_METRICS)
        run.files += int(files["files"] or 0) if files is not None else 0
        run.rows += int(observed[RUN_METRICS]["rows"] or 0)
        run.errors += int(observed[RUN_METRICS]["errors"] or 0)
    return run


def ingest_new(
    spark: SparkSession,
    zones: Zones,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    clean_source_archive: str | None = None,
) -> IngestRun:
    """Clean every landing file not taken before and append it to ``output``.

    ``output`` is a Parquet folder of its own, partitioned by status_code,
    written by the file sink: a micro-batch's files become visible only when
    its entry is committed in ``output/_spark_metadata``, so a failed or
    retried batch never shows twice and readers of the folder see each file's
    rows exactly once.  A backlog is taken in micro-batches of at most
    ``max_files_per_trigger`` files.  Returns what this run appended.

    The source keeps listing ``raw/logs/``, so a landing zone that only grows
    makes every trigger list more.  ``clean_source_archive`` (a folder outside
    the landing zone) has Spark move files there once a later batch has
    committed them (the file source's ``cleanSource=archive``).
    """
    cleanup = {"cleanSource": "archive", "sourceArchiveDir": clean_source_archive} if clean_source_archive else {}
    lines = clean_stream(spark, zones, max_files_per_trigger, **cleanup)
    stream = (
        lines.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("status_code")
        .option("checkpointLocation", checkpoint)
    )
    return run_available(spark, stream, output)


def running_status_counts(spark: SparkSession, zones: Zones, output: str, checkpoint: str) -> IngestRun:
    """Keep rows and errors per status_code up to date as files stream in.

    The counts live in the checkpoint's state store; each micro-batch emits
    the complete table and overwrites ``output`` with it, which is idempotent,
    so a retried batch or a restart never double counts.
    """

    def publish(counts: DataFrame, batch_id: int) -> None:
        counts.write.mode("overwrite").parquet(output)

    counts = clean_stream(spark, zones).groupBy("status_code").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_error").alias("errors")
    )
    stream = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return run_available(spark, stream)


def dedup_log_ids(spark: SparkSession, zones: Zones, output: str, checkpoint: str) -> IngestRun:
    """Pass each event id once, however often it is re-sent in later files.

    Rows without an id are dropped.  Every id already passed stays in the
    state store (RocksDB-backed, so it may outgrow executor memory) across
    triggers and restarts; the file sink appends the first row seen per id.
    """
    deduped = clean_stream(spark, zones).where(F.col("log_id").isNotNull()).dropDuplicates(["log_id"])
    stream = (
        deduped.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return run_available(spark, stream, output, **{"spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER})


def hourly_errors_by_landing(
    spark: SparkSession, zones: Zones, output: str, checkpoint: str, lateness_seconds: int = 7200
) -> IngestRun:
    """Hourly rows and errors by event time, without rows that landed too late.

    An hour closes ``lateness_seconds`` after its end.  A row is late if its
    file's landing stamp is past that, whichever files share its micro-batch,
    so a backlog gives the same counts as a trickle.  Files without a stamp
    are never late; rows without a timestamp are left out.  Each micro-batch
    replaces a folder of its own below ``output``, so a retried batch counts
    once; :func:`read_hourly_errors` adds them up.
    """
    hour, landed = utc_hour("timestamp"), landing_stamp("source_file")
    closes = F.unix_seconds(hour) + 3600 + lateness_seconds
    lines = landing_stream(spark, zones).observe(FILE_METRICS, F.size(F.collect_set("source_file")).alias("files"))
    events = (
        clean(type_fields(lines))
        .observe(RUN_METRICS, F.count(F.lit(1)).alias("rows"), F.count_if("is_error").alias("errors"))
        .select(hour.alias("hour"), "is_error", landed.alias("landed"), closes.alias("closes"))
    )
    on_time = F.expr("hour is not null and (landed is null or unix_seconds(landed) < closes)")

    def publish(rows: DataFrame, batch_id: int) -> None:
        rows.groupBy("hour", "closes").agg(
            F.count_if(on_time).alias("rows"), F.count_if(on_time & F.col("is_error")).alias("errors"), F.max("landed").alias("landed")
        ).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    return run_available(spark, events.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint))


def read_hourly_errors(spark: SparkSession, output: str) -> DataFrame:
    """``hour, rows, errors, closed`` over all micro-batches.

    Closed hours change no more.  Late rows aren't counted, but their files'
    landing stamps close hours like any other.
    """
    parts = spark.read.parquet(output)
    latest = parts.agg(F.unix_seconds(F.max("landed")).alias("latest"))
    return (
        parts.groupBy("hour", "closes").agg(F.sum("rows").alias("rows"), F.sum("errors").alias("errors")).where("rows > 0")
        .crossJoin(latest)  # a single row
        .select("hour", "rows", "errors", F.coalesce(F.col("closes") <= F.col("latest"), F.lit(False)).alias("closed"))
    )
