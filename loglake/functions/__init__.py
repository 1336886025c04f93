"""Column expressions shared by every loglake job."""

from loglake.functions.keys import (
    archive_key,
    file_name,
    is_flat_landing_key,
    is_pending_key,
    landing_key,
    landing_stamp,
    processed_partition,
)
from loglake.functions.parsing import error_flag, normalize_action, parse_status, parse_timestamp, status_class
from loglake.functions.times import seconds_between, utc_day, utc_hour, utc_wall_clock

__all__ = [
    "archive_key",
    "error_flag",
    "file_name",
    "is_flat_landing_key",
    "is_pending_key",
    "landing_key",
    "landing_stamp",
    "normalize_action",
    "parse_status",
    "parse_timestamp",
    "processed_partition",
    "seconds_between",
    "status_class",
    "utc_day",
    "utc_hour",
    "utc_wall_clock",
]
