"""Properties of the column expressions against plain Python references, on generated text."""

from __future__ import annotations

import datetime as dt
import os.path
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglake.functions import landing_key, parse_status, parse_timestamp
from loglake.operators.cleaning import clean

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

STATUS_TEXT = st.one_of(
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.text(alphabet="0123456789 -+.OKabc\n", max_size=12),
    st.just(""),
)


def python_status(text: str):
    if not re.fullmatch(r"-?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


@SETTINGS
@given(st.lists(STATUS_TEXT, min_size=1, max_size=40))
def test_parse_status_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_status("t")).collect()] == [python_status(t) for t in texts]


INSTANTS = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2060, 12, 31))
OFFSETS = st.sampled_from(["", "Z", "+00:00", "+01:00", "-03:00", "+05:30", "-11:45", "+14:00"])


def render(moment: dt.datetime, sep: str, digits: int, offset: str, date_only: bool) -> str:
    if date_only:
        return moment.strftime("%Y-%m-%d") + offset
    text = moment.strftime(f"%Y-%m-%d{sep}%H:%M:%S")
    if digits:
        text += "." + f"{moment.microsecond:06d}"[:digits]
    return text + offset


def python_instant(moment: dt.datetime, digits: int, offset: str, date_only: bool) -> dt.datetime:
    if date_only:
        moment = moment.replace(hour=0, minute=0, second=0, microsecond=0)
    else:
        micro = int(f"{moment.microsecond:06d}"[:digits].ljust(6, "0")) if digits else 0
        moment = moment.replace(microsecond=micro)
    if offset in ("", "Z"):
        return moment
    sign = 1 if offset[0] == "+" else -1
    hours, minutes = int(offset[1:3]), int(offset[4:6])
    return moment - sign * dt.timedelta(hours=hours, minutes=minutes)


@SETTINGS
@given(st.lists(st.tuples(INSTANTS, st.sampled_from(["T", " "]), st.integers(0, 6), OFFSETS, st.booleans()),
                min_size=1, max_size=30))
def test_parse_timestamp_matches_python(spark, cases):
    texts = [render(*case) for case in cases]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_timestamp("t")).collect()]
    # An offset needs a time of day before it.
    want = [None if only and o else python_instant(m, d, o, only) for m, _, d, o, only in cases]
    assert got == want


NAMES = st.text(alphabet="ab.c_ -[]", min_size=1, max_size=10).filter(lambda n: "/" not in n)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["", "dir/", "a/b/"]), NAMES), min_size=1, max_size=30))
def test_landing_key_splits_like_splitext(spark, paths):
    stamp = dt.datetime(2024, 3, 1, 8, 9, 10, tzinfo=dt.timezone.utc)
    sources = [folder + name for folder, name in paths]
    df = spark.createDataFrame([(s, stamp) for s in sources], "source_path string, requested_at timestamp")
    got = [r[0] for r in df.select(landing_key("source_path", "requested_at")).collect()]
    want = []
    for source in sources:
        base, ext = os.path.splitext(source.rsplit("/", 1)[-1])
        want.append(f"raw/logs/{base}_20240301_080910{ext}")
    assert got == want


def test_cleaning_is_idempotent(spark):
    # Made-up log rows for the test, with nulls, padding and mixed case.
    rows = [("a", dt.datetime(2024, 3, 1), "u1", "VIEW", 404), ("b", None, " ", " Éxport ", None),
            ("c", dt.datetime(2024, 3, 2), None, "x", 200), ("d", None, "NULL", None, 999)]
    df = spark.createDataFrame(rows, "log_id string, timestamp timestamp, user_id string, action string, status_code int")
    once = clean(df)
    twice = clean(once.drop("is_error"))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.where(F.col("is_error").isNull()).count() == 0


KEY_PARTS = st.lists(st.text(alphabet="ab_.-[] ", min_size=0, max_size=5), min_size=1, max_size=3)
SUFFIXES = st.sampled_from([".csv", ".CSV", ".txt", ".csv.gz", "", "/"])


def python_pending(key: str) -> bool:
    if not key.startswith("raw/logs/") or not key.endswith(".csv"):
        return False
    return not any(part.startswith(("_", ".")) for part in key[len("raw/logs/"):].split("/"))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["raw/logs/", "archive/logs/", "raw/"]), KEY_PARTS, SUFFIXES),
                min_size=1, max_size=40))
def test_pending_key_rule_matches_python(spark, cases):
    from loglake.functions import is_pending_key

    keys = [prefix + "/".join(parts) + suffix for prefix, parts, suffix in cases]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    assert [r[0] for r in df.select(is_pending_key("k")).collect()] == [python_pending(k) for k in keys]


def python_stamp(key: str):
    match = re.search(r"(\d{8}_\d{6})\.[^.]*\Z", key)
    if not match:
        return None
    try:
        return dt.datetime.strptime(match.group(1), "%Y%m%d_%H%M%S")
    except ValueError:
        return None


STAMPS = st.one_of(
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 12, 31)).map(lambda d: d.strftime("%Y%m%d_%H%M%S")),
    st.from_regex(r"\A\d{8}_\d{6}\Z", fullmatch=True),
)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["raw/logs/a_", "raw/logs/x.y_", "p"]), STAMPS,
                          st.sampled_from([".csv", ".csv.gz", "", ".", ".CSV"])), min_size=1, max_size=30))
def test_landing_stamp_matches_python(spark, cases):
    from loglake.functions import landing_stamp

    keys = [prefix + stamp + suffix for prefix, stamp, suffix in cases]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    assert [r[0] for r in df.select(landing_stamp("k")).collect()] == [python_stamp(k) for k in keys]
