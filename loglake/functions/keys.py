"""Object keys of the lake, as Spark column expressions.

Keys are relative to the lake root.  A landing key is
``raw/logs/<base>_<stamp><ext>``; its archive key swaps the leading
``raw/logs/`` for ``archive/logs/``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglake.functions.times import utc_wall_clock

RAW_PREFIX = "raw/logs/"
ARCHIVE_PREFIX = "archive/logs/"
PROCESSED_PREFIX = "processed/logs_parquet/"

# Split of a file name into base and extension: the extension starts at the
# last '.', provided some character other than '.' comes before that dot.
NAME_SPLIT_PATTERN = r"^(.*[^.].*)(\.[^.]*)\z"

# The landing stamp: the fifteen characters yyyyMMdd_HHmmss just before the
# key's final '.'.
STAMP_PATTERN = r"(\d{4})(\d{2})(\d{2})_(\d{2})(\d{2})(\d{2})\.[^.]*\z"

# Stamp format of landing keys (Spark datetime pattern).
STAMP_FORMAT = "yyyyMMdd_HHmmss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """The part of a '/'-separated path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def landing_key(source_path: Column | str, requested_at: Column | str, prefix: str = RAW_PREFIX) -> Column:
    """Landing key of a source file: prefix + base + '_' + UTC stamp + extension."""
    name = file_name(source_path)
    splits = name.rlike(NAME_SPLIT_PATTERN)
    base = F.when(splits, F.regexp_extract(name, NAME_SPLIT_PATTERN, 1)).otherwise(name)
    ext = F.when(splits, F.regexp_extract(name, NAME_SPLIT_PATTERN, 2)).otherwise(F.lit(""))
    # The wall clock's own text: formatting a time without zone would read it in the session's zone.
    clock = utc_wall_clock(_col(requested_at)).cast("string")
    digits = F.translate(F.substring(clock, 1, 19), "-: ", "")
    stamp = F.concat(F.substring(digits, 1, 8), F.lit("_"), F.substring(digits, 9, 6))
    return F.concat(F.lit(prefix), base, F.lit("_"), stamp, ext)


def archive_key(key: Column | str, raw_prefix: str = RAW_PREFIX, archive_prefix: str = ARCHIVE_PREFIX) -> Column:
    """Replace the leading raw prefix, and only that occurrence, by the archive prefix."""
    key = _col(key)
    return F.when(
        key.startswith(raw_prefix),
        F.concat(F.lit(archive_prefix), F.substring(key, len(raw_prefix) + 1, 1 << 30)),
    )


def landing_stamp(key: Column | str) -> Column:
    """The UTC instant stamped in a key's name; null when there is no valid stamp."""
    key = _col(key)
    part = [F.regexp_extract(key, STAMP_PATTERN, i) for i in range(1, 7)]
    iso = F.concat(part[0], F.lit("-"), part[1], F.lit("-"), part[2], F.lit("T"),
                   part[3], F.lit(":"), part[4], F.lit(":"), part[5], F.lit("Z"))
    return F.when(part[0] != "", iso.try_cast("timestamp"))


def _rest(key: Column, prefix: str) -> Column:
    return F.substring(key, len(prefix) + 1, 1 << 30)


def is_pending_key(key: Column | str, prefix: str = RAW_PREFIX) -> Column:
    """A CSV file anywhere under the landing prefix that a scan would not skip.

    The suffix '.csv' is case-sensitive; no path segment below the prefix may
    start with '_' or '.' (Spark's file listing hides such files and folders).
    """
    key = _col(key)
    rest = _rest(key, prefix)
    return (
        key.startswith(prefix)
        & key.endswith(".csv")
        & ~rest.startswith("_")
        & ~rest.startswith(".")
        & ~rest.contains("/_")
        & ~rest.contains("/.")
    )


def is_flat_landing_key(key: Column | str, prefix: str = RAW_PREFIX) -> Column:
    """A pending CSV file directly under the landing prefix (what ``raw/logs/*.csv`` reads)."""
    key = _col(key)
    return is_pending_key(key, prefix) & (F.instr(_rest(key, prefix), "/") == 0)


def processed_partition(key: Column | str, prefix: str = PROCESSED_PREFIX + "status_code=") -> Column:
    """The partition value of a key inside a status_code folder; null elsewhere."""
    key = _col(key)
    value = F.regexp_extract(key, "^" + prefix.replace(".", r"\.") + r"([^/]+)/", 1)
    return F.when(value != "", value)
