"""Field parsing and normalisation of log lines, as Spark column expressions.

Every path that turns raw text into typed values (the table of raw lines, the
batch CSV scan, the file stream) uses these expressions, so they agree by
construction.  All of them are built-in expressions: they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text: a date, optionally 'T' or one space and a time of
# day with up to six fraction digits, which may end in 'Z' or a +-HH:MM offset.
# \z anchors at the very end, so a trailing line break is not accepted either.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}:\d{2})?)?\z"

# Accepted status text: an optional minus sign and ASCII digits, nothing else.
STATUS_PATTERN = r"^-?\d+\z"

# Responses with a status at or above this code are errors (no upper bound).
ERROR_THRESHOLD = 400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str) -> Column:
    """Parse log timestamp text into an instant; null when it does not parse.

    Text without an offset is read as UTC, whatever the session time zone.
    Impossible dates or times (month 13, hour 99) give null.

    One compiled pattern checks the shape.  Text without an offset is cast
    with an explicit 'Z', so no step reads a wall-clock time in the session's
    zone, where its hour may not exist.
    """
    text = _col(text)
    has_zone = text.endswith("Z") | ((F.length(text) > 19) & F.substring(text, -6, 1).isin("+", "-"))
    midnight = F.when(F.length(text) == 10, "T00:00:00").otherwise("")
    instant = F.when(has_zone, text).otherwise(F.concat(text, midnight, F.lit("Z")))
    return F.when(text.rlike(TIMESTAMP_PATTERN), instant.try_cast("timestamp"))


def parse_status(text: Column | str) -> Column:
    """Parse status text into a 32-bit integer; null for anything else.

    ' 404', '404.0', '+404', 'OK' and values outside the int range give null.
    """
    text = _col(text)
    return F.when(text.rlike(STATUS_PATTERN), text.try_cast("int"))


def normalize_action(action: Column | str) -> Column:
    """Lower-case an action by Unicode rules, keeping spaces; null stays null."""
    return F.lower(_col(action))


def error_flag(status_code: Column | str) -> Column:
    """True when the status is ERROR_THRESHOLD or above; false when below or null."""
    return F.coalesce(_col(status_code) >= ERROR_THRESHOLD, F.lit(False))


def status_class(status_code: Column | str) -> Column:
    """'2xx'..'5xx' for codes 100 to 599, 'invalid' for other numbers, 'missing' for null."""
    code = _col(status_code)
    return (
        F.when(code.isNull(), F.lit("missing"))
        .when(code.between(100, 599), F.concat((code / 100).cast("int").cast("string"), F.lit("xx")))
        .otherwise(F.lit("invalid"))
    )
