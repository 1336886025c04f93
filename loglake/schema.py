"""Schemas of the log lake and the layout of its zones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The five fields of a landing CSV line, in file order.  Fields bind by
# position, so the header's own names and order are never consulted.
LOG_FIELDS = ("log_id", "timestamp", "user_id", "action", "status_code")

# The raw text of a line: what the file holds, before any parsing.
RAW_TEXT_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in LOG_FIELDS])

# The typed log record.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.StringType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("action", T.StringType(), True),
        T.StructField("status_code", T.IntegerType(), True),
    ]
)

# A clean record: the typed record plus the error flag.
CLEAN_SCHEMA = T.StructType(LOG_SCHEMA.fields + [T.StructField("is_error", T.BooleanType(), True)])
CLEAN_COLUMNS = tuple(f.name for f in CLEAN_SCHEMA.fields)

# Columns of a listing of the lake (one row per object).
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType(), False),
        T.StructField("size_bytes", T.LongType(), False),
        T.StructField("modified_at", T.TimestampType(), False),
    ]
)


@dataclass(frozen=True)
class Zones:
    """The zones of one lake, given by its root URI.

    Keys are always relative to the root, e.g. ``raw/logs/a_20240301_120000.csv``.
    """

    root: str
    raw_prefix: str = "raw/logs/"
    archive_prefix: str = "archive/logs/"
    processed_prefix: str = "processed/logs_parquet/"

    def __post_init__(self) -> None:
        object.__setattr__(self, "root", self.root.rstrip("/"))

    def path(self, key: str) -> str:
        return f"{self.root}/{key}"

    @property
    def raw(self) -> str:
        return self.path(self.raw_prefix)

    @property
    def archive(self) -> str:
        return self.path(self.archive_prefix)

    @property
    def processed(self) -> str:
        return self.path(self.processed_prefix)
