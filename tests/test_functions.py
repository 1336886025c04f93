"""Column expressions: parsing, normalisation, keys and stamps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loglake.functions import (
    archive_key,
    error_flag,
    is_flat_landing_key,
    is_pending_key,
    landing_key,
    landing_stamp,
    normalize_action,
    parse_status,
    parse_timestamp,
    status_class,
    utc_day,
    utc_hour,
)

UTC = dt.timezone.utc


def _one_column(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


TIMESTAMPS = [
    ("2024-03-04 14:21:06.560311", dt.datetime(2024, 3, 4, 14, 21, 6, 560311)),
    ("2024-03-04 14:21:06", dt.datetime(2024, 3, 4, 14, 21, 6)),
    ("2024-03-04T14:21:14Z", dt.datetime(2024, 3, 4, 14, 21, 14)),
    ("2024-03-04T15:21:07+01:00", dt.datetime(2024, 3, 4, 14, 21, 7)),
    ("2024-01-01T10:00:00-03:00", dt.datetime(2024, 1, 1, 13, 0, 0)),
    ("2024-03-04", dt.datetime(2024, 3, 4)),
    ("2024-03-04 14:21:06.5", dt.datetime(2024, 3, 4, 14, 21, 6, 500000)),
    ("2024-03-04Z", None),
    ("2024-03-04+01:00", None),
    ("2024-03-04 14:21:06.560311-03:00", dt.datetime(2024, 3, 4, 17, 21, 6, 560311)),
    ("2024-03-04T14:21:06+25:00", None),
    ("2024-02-29T23:59:59.999999Z", dt.datetime(2024, 2, 29, 23, 59, 59, 999999)),
    ("01/02/2024 10:00", None),
    ("n/a", None),
    ("0", None),
    ("-", None),
    ("unknown", None),
    ("timestamp", None),
    ("2024-13-45 99:99:99", None),
    ("2024-02-30", None),
    (" 2024-03-04", None),
    ("2024-03-04 ", None),
    ("2024-03-04\n", None),
    ("2024-03-04 14:21:06.1234567", None),
    ("2024-03-04T14:21", None),
    ("2024-3-4", None),
    (None, None),
]


def test_parse_timestamp(spark):
    got = _one_column(spark, [t for t, _ in TIMESTAMPS], parse_timestamp)
    want = [w for _, w in TIMESTAMPS]
    assert got == want


def test_parse_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([("2024-03-04 14:21:06",), ("2024-03-04",)], "v string")
        got = [r[0] for r in df.select(F.unix_seconds(parse_timestamp("v"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [
        int(dt.datetime(2024, 3, 4, 14, 21, 6, tzinfo=UTC).timestamp()),
        int(dt.datetime(2024, 3, 4, tzinfo=UTC).timestamp()),
    ]


def test_parse_status(spark):
    values = ["200", "404", "-1", "0", "999", "00200", " 404", "200 ", "404.0", "abc", "OK", "2OO",
              "+404", "2147483647", "2147483648", "-2147483648", "", "404\n", None]
    want = [200, 404, -1, 0, 999, 200, None, None, None, None, None, None,
            None, 2147483647, None, -2147483648, None, None, None]
    assert _one_column(spark, values, parse_status) == want


def test_normalize_action_is_unicode_lower_and_idempotent(spark):
    values = ["VIEW", "View", "vIeW", " view ", "ÉXPORT_CSV", "Éxport_Csv", "AÇÃO", None, " A,B "]
    once = _one_column(spark, values, normalize_action)
    assert once == ["view", "view", "view", " view ", "éxport_csv", "éxport_csv", "ação", None, " a,b "]
    twice = _one_column(spark, once, normalize_action)
    assert twice == once


def test_error_flag_never_null(spark):
    got = _one_column(spark, [399, 400, 404, 503, 999, -1, 0, None], error_flag, "int")
    assert got == [False, True, True, True, True, False, False, False]


def test_status_class(spark):
    got = _one_column(spark, [200, 201, 302, 404, 503, 100, 599, 600, 99, 0, -1, 999, None], status_class, "int")
    assert got == ["2xx", "2xx", "3xx", "4xx", "5xx", "1xx", "5xx", "invalid", "invalid",
                   "invalid", "invalid", "invalid", "missing"]


def test_landing_key_examples(spark):
    stamp = dt.datetime(2024, 2, 1, 12, 0, 0, 987654, tzinfo=UTC)
    sources = ["in/logs.csv", "in/a.b.csv", "in/a.csv.gz", "in/noext", "in/.hid", "x/..a", "x/a..csv",
               "x/name with space.CSV", "x.", "top.csv"]
    want = [
        "raw/logs/logs_20240201_120000.csv",
        "raw/logs/a.b_20240201_120000.csv",
        "raw/logs/a.csv_20240201_120000.gz",
        "raw/logs/noext_20240201_120000",
        "raw/logs/.hid_20240201_120000",
        "raw/logs/..a_20240201_120000",
        "raw/logs/a._20240201_120000.csv",
        "raw/logs/name with space_20240201_120000.CSV",
        "raw/logs/x_20240201_120000.",
        "raw/logs/top_20240201_120000.csv",
    ]
    df = spark.createDataFrame([(s, stamp) for s in sources], "source_path string, requested_at timestamp")
    got = [r[0] for r in df.select(landing_key("source_path", "requested_at")).collect()]
    assert got == want


def test_landing_key_stamp_is_utc_whatever_the_session_zone(spark):
    stamp = dt.datetime(2024, 2, 1, 1, 30, 0, tzinfo=UTC)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([("a/logs.csv", stamp)], "source_path string, requested_at timestamp")
        got = df.select(landing_key("source_path", "requested_at")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == "raw/logs/logs_20240201_013000.csv"


def test_archive_key_replaces_only_the_leading_prefix(spark):
    keys = ["raw/logs/a.csv", "raw/logs/x/raw/logs/a.csv", "raw/logs/Sub Dir/B.CSV", "archive/logs/a.csv"]
    got = _one_column(spark, keys, archive_key)
    assert got == ["archive/logs/a.csv", "archive/logs/x/raw/logs/a.csv", "archive/logs/Sub Dir/B.CSV", None]


def test_landing_stamp(spark):
    keys = [
        "raw/logs/web-p00n0008_20240327_212429.csv",
        "raw/logs/search-p00x0001_20240319_084412.csv.gz",
        "raw/logs/a_20241345_999999.csv",
        "raw/logs/nostamp.csv",
        "raw/logs/noext_20240301_120000",
    ]
    got = _one_column(spark, keys, landing_stamp)
    assert got == [dt.datetime(2024, 3, 27, 21, 24, 29), None, None, None, None]


@pytest.mark.parametrize(
    "key,pending,flat",
    [
        ("raw/logs/a.csv", True, True),
        ("raw/logs/sp ace.csv", True, True),
        ("raw/logs/br[1].csv", True, True),
        ("raw/logs/sub/n.csv", True, False),
        ("raw/logs/b.CSV", False, False),
        ("raw/logs/x.txt", False, False),
        ("raw/logs/_h.csv", False, False),
        ("raw/logs/.d.csv", False, False),
        ("raw/logs/_sub/n.csv", False, False),
        ("raw/logs/sub/.n.csv", False, False),
        ("raw/logs/", False, False),
        ("archive/logs/a.csv", False, False),
        ("raw/logs/a.csv.gz", False, False),
    ],
)
def test_pending_and_flat_keys(spark, key, pending, flat):
    df = spark.createDataFrame([(key,)], "k string")
    row = df.select(is_pending_key("k"), is_flat_landing_key("k")).first()
    assert (row[0], row[1]) == (pending, flat)


def test_utc_day_and_hour(spark):
    ts = dt.datetime(2024, 3, 4, 23, 59, 59, 999999, tzinfo=UTC)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        row = df.select(utc_day("t"), F.unix_seconds(utc_hour("t"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row[0] == dt.date(2024, 3, 4)
    assert row[1] == int(dt.datetime(2024, 3, 4, 23, tzinfo=UTC).timestamp())


def test_hours_that_the_session_zone_skips(spark):
    """02:30 on this day does not exist in New York."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(
            F.unix_seconds(parse_timestamp(F.lit("2024-03-10 02:30:00"))).alias("parsed"),
            landing_key(F.lit("a.csv"), F.timestamp_seconds(F.lit(1710037800))).alias("key"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.parsed == 1710037800 and row.key == "raw/logs/a_20240310_023000.csv"
