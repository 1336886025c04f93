"""Reading the landing zone: CSV log files with one header line each.

The scan applies a fixed schema and never infers one.  Fields bind by
position; the header line of each file is skipped, and any later line equal
to the header is ordinary data.  Fields are read as text and then typed by
:mod:`loglake.functions.parsing`, so a file and the same lines held in a table
give identical values.  Files are read in the RFC 4180 dialect (``"`` quotes,
``""`` inside a quoted field); an empty field is null, while a field holding a
space or the text ``NULL`` stays text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions.parsing import parse_status, parse_timestamp
from loglake.schema import LOG_FIELDS, RAW_TEXT_SCHEMA, Zones
from loglake.session import listing_settings, session_settings

CSV_OPTIONS = {
    "header": "true",
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": '"',
    "multiLine": "false",
    "encoding": "UTF-8",
    "enforceSchema": "true",
}

# CSV names that don't start with '_' or '.'.  Spark hides most of these itself, but not '_x=1.csv'.
VISIBLE_CSV = "[^_.]*.csv"

_GLOB_CHARS = re.compile(r"([\[\]{}*?\\])")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so a reader takes the path literally."""
    return _GLOB_CHARS.sub(r"\\\1", path)


def read_text_lines(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """The raw text of every data line of the given files or glob patterns."""
    reader = spark.read.schema(RAW_TEXT_SCHEMA).options(**CSV_OPTIONS)
    with session_settings(spark, listing_settings(spark)):
        return reader.csv(paths if isinstance(paths, str) else list(paths))


def read_text_tree(spark: SparkSession, folder: str) -> DataFrame:
    """The raw text lines of every '*.csv' file below ``folder``, at any depth."""
    reader = (
        spark.read.schema(RAW_TEXT_SCHEMA)
        .options(**CSV_OPTIONS)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", VISIBLE_CSV)
    )
    return reader.csv(escape_glob(folder))


def stream_text_lines(spark: SparkSession, pattern: str, **options: str):
    """The same text lines as a file stream: each new file is read once."""
    reader = spark.readStream.schema(RAW_TEXT_SCHEMA).options(**CSV_OPTIONS).options(**options)
    return reader.csv(pattern)


def type_fields(lines: DataFrame) -> DataFrame:
    """Type the five text fields: timestamp and status_code parsed, others kept."""
    passthrough = [c for c in lines.columns if c not in LOG_FIELDS]
    return lines.select(
        *passthrough,
        F.col("log_id"),
        parse_timestamp("timestamp").alias("timestamp"),
        F.col("user_id"),
        F.col("action"),
        parse_status("status_code").alias("status_code"),
    )


def landing_glob(zones: Zones) -> str:
    """The flat landing pattern: ``*.csv`` directly under ``raw/logs/``."""
    return escape_glob(zones.raw) + VISIBLE_CSV


def landing_folder_glob(zones: Zones) -> str:
    """The landing folder as a pattern, so that a stream may start before the folder exists."""
    parent, _, name = zones.raw.rstrip("/").rpartition("/")
    return f"{escape_glob(parent)}/{{{escape_glob(name)}}}"


def directly_landed(path: Column | str, zones: Zones) -> Column:
    """Whether a file path, as Spark reports it, lies directly under the landing zone and not in a subfolder."""
    rest, prefix = F.col(path) if isinstance(path, str) else path, f"/{zones.raw_prefix}"
    if quote(prefix) != prefix:  # reported paths are URLs
        rest = F.url_decode(F.replace(rest, F.lit("+"), F.lit("%2B")))
    for _ in range(zones.raw.count(prefix)):
        rest = F.substr(rest, F.instr(rest, prefix) + F.lit(len(prefix)))
    return ~F.contains(rest, F.lit("/"))


def scan_landing(spark: SparkSession, zones: Zones) -> DataFrame:
    """Typed scan of every CSV file directly under the landing zone.

    Names are matched case-sensitively, subfolders are not entered and files
    whose names start with '_' or '.' are skipped, as Spark's listing does.
    Raises Spark's PATH_NOT_FOUND error when no file matches.
    """
    return type_fields(read_text_lines(spark, landing_glob(zones)))


def scan_keys(spark: SparkSession, zones: Zones, keys: Iterable[str]) -> DataFrame:
    """Typed scan of exactly the given root-relative keys."""
    return type_fields(read_text_lines(spark, [escape_glob(zones.path(k)) for k in keys]))
