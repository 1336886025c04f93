"""A lasting table with the current version of every event.

Files may bring an event again with other fields.  The version that counts is
the row of the file that arrived last; its key and the line number decide
between rows of files that arrived together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.operators.cleaning import CLEAN_LOGS_SQL
from loglake.schema import CLEAN_SCHEMA
from loglake.sources.published import Commit, PublishedTable

PLACE = ("arrived_at", "file_key", "line_no")

HISTORY_SCHEMA = T.StructType([
    *CLEAN_SCHEMA.fields,
    T.StructField("file_key", T.StringType()), T.StructField("line_no", T.IntegerType()), T.StructField("arrived_at", T.TimestampType()),
])


def latest_versions(rows: DataFrame) -> DataFrame:
    """The latest row of every log_id, whole; all rows of a much repeated id are reduced before the shuffle."""
    fields = [c for c in HISTORY_SCHEMA.names if c not in ("log_id", *PLACE)]
    newest = F.max(F.struct(*PLACE, F.struct(*fields).alias("rest"))).alias("newest")
    return rows.groupBy("log_id").agg(newest).select("log_id", "newest.rest.*", *[f"newest.{c}" for c in PLACE]).select(*HISTORY_SCHEMA.names)


class EventHistory:
    """The history table and, beside it, the rows that can't be matched for want of an id.

    A merge writes the batch's latest versions as a part of its own, so it
    costs as much as the batch, however long the history is.  Reading reduces
    the parts to one row per event; :meth:`compact` does so for good.  Merging
    a batch again, or batches out of order, changes nothing in what is read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = PublishedTable(spark, f"{folder}/events", HISTORY_SCHEMA)
        self.unmatched = PublishedTable(spark, f"{folder}/without_id", HISTORY_SCHEMA)

    def merge(self, batch: DataFrame) -> Commit:
        """Merge clean rows with ``file_key``, ``line_no`` and ``arrived_at``, the time their file arrived.

        Rows are spread by id and line first.  A large file that can't be split
        would otherwise be sorted whole by the task that reads it.
        """
        batch = batch.select(*HISTORY_SCHEMA.names)
        spread = batch.where("log_id is not null").repartition("log_id", "file_key", "line_no")
        for table, rows in (
            (self.unmatched, batch.where("log_id is null")),
            (self.table, latest_versions(spread)),
        ):
            part = table.write_part(rows.write.parquet)
            done = table.publish((*table.commit().parts, part))
        return done

    def read(self) -> DataFrame:
        return latest_versions(self.table.read())

    def read_unmatched(self) -> DataFrame:
        """Rows without an id, each line once, however often its file was merged."""
        return self.unmatched.read().dropDuplicates(["file_key", "line_no"])

    def compact(self) -> Commit:
        """Replace all parts by a single one that holds each event once."""
        return self.table.publish((self.table.write_part(self.read().write.parquet),))


EVENT_HISTORY_SQL = f"""
SELECT c.log_id, c.timestamp, c.user_id, c.action, c.status_code, c.is_error, c.file_key, c.line_no
FROM ({CLEAN_LOGS_SQL}) c JOIN lake_objects o ON o.object_key = c.file_key
WHERE c.log_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.log_id ORDER BY o.modified_at DESC, c.file_key DESC, c.line_no DESC) = 1
"""
