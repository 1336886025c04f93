"""Landing, draining and archiving: idle runs, waves, failures and retries."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from loglake.operators.lake import pending_files
from loglake.operators.transfer import land_files, land_matching
from loglake.schema import Zones

HEADER = "log_id,timestamp,user_id,action,status_code\n"


def lines(prefix: str, n: int, status: int = 200, user: str | None = "u1") -> str:
    """Made-up log lines for the test."""
    body = "".join(f"{prefix}{i},2024-03-0{1 + i % 9} 10:00:00,{user or ''},View,{status + i % 2}\n" for i in range(n))
    return HEADER + body


def put(root: str, key: str, text: str | bytes) -> str:
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    mode = "wb" if isinstance(text, bytes) else "w"
    with open(path, mode) as f:
        f.write(text)
    return path


def files_under(root: str, folder: str) -> dict[str, bytes]:
    found = {}
    base = os.path.join(root, folder)
    for here, _, names in os.walk(base):
        for name in names:
            path = os.path.join(here, name)
            with open(path, "rb") as f:
                found[os.path.relpath(path, root).replace(os.sep, "/")] = f.read()
    return found


def test_overlapping_calls_never_replace_a_landed_file(spark, tmp_path):
    zones = Zones(str(tmp_path / "lake"))
    stamp = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    put(str(tmp_path), "one/x.csv", "first")
    put(str(tmp_path), "two/x.csv", "other")
    first, again, other = (land_matching(spark, str(tmp_path / d), "*.csv", zones, stamp).first() for d in ("one", "one", "two"))
    assert (first.status, again.status, other.status) == ("landed", "landed", "failed")
    assert files_under(zones.root, "raw/logs") == {"raw/logs/x_20240301_000000.csv": b"first"}


def test_requests_with_own_folders_land_different_files_of_one_path(spark, tmp_path):
    sources, zones = str(tmp_path / "local"), Zones(str(tmp_path / "lake"))
    put(sources, "monday/in/logs.csv", b"one")
    put(sources, "tuesday/in/logs.csv", b"longer")
    days = [(day, f"{name}day", "in/logs.csv", dt.datetime(2024, 2, day, tzinfo=dt.timezone.utc)) for day, name in ((5, "mon"), (6, "tues"))]
    requests = spark.createDataFrame(days, "request_id long, source_folder string, source_path string, requested_at timestamp")
    report = {(r.request_id, r.source_path, r.status) for r in land_files(spark, requests, sources, zones).collect()}
    assert report == {(5, "in/logs.csv", "landed"), (6, "in/logs.csv", "landed")}
    assert files_under(zones.root, "raw/logs") == {"raw/logs/logs_20240205_000000.csv": b"one", "raw/logs/logs_20240206_000000.csv": b"longer"}


def test_land_files_isolates_failures_and_refuses_collisions(spark, tmp_path):
    sources = str(tmp_path / "local")
    zones = Zones(str(tmp_path / "lake"))
    payload = bytes(range(256)) * 40
    put(sources, "in/logs.csv", payload)
    put(sources, "in/a.csv.gz", payload[:1000])
    put(sources, "x/dup.csv", b"one")
    put(sources, "y/dup.csv", b"two")
    stamp = dt.datetime(2024, 2, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
    requests = spark.createDataFrame(
        [(1, "in/logs.csv", stamp), (1, "in/a.csv.gz", stamp), (1, "in/vanished.csv", stamp),
         (1, "x/dup.csv", stamp), (1, "y/dup.csv", stamp)],
        "request_id long, source_path string, requested_at timestamp",
    )
    report = {r.source_path: r for r in land_files(spark, requests, sources, zones).collect()}
    assert report["in/logs.csv"].status == "landed" and report["in/logs.csv"].error is None
    assert report["in/a.csv.gz"].key == "raw/logs/a.csv_20240201_120000.gz"
    assert report["in/vanished.csv"].status == "failed" and report["in/vanished.csv"].error
    assert report["x/dup.csv"].status == "failed" and report["y/dup.csv"].status == "failed"
    landed = files_under(zones.root, "raw/logs")
    assert landed == {"raw/logs/logs_20240201_120000.csv": payload, "raw/logs/a.csv_20240201_120000.gz": payload[:1000]}
    assert os.path.exists(os.path.join(sources, "in/logs.csv"))


def test_land_matching_stamps_one_call_and_ignores_other_names(spark, tmp_path):
    from loglake.operators.transfer import land_matching

    sources = str(tmp_path / "local")
    zones = Zones(str(tmp_path / "lake"))
    stamp = dt.datetime(2024, 2, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
    assert land_matching(spark, sources, "*.csv", zones, stamp).count() == 0  # no folder: nothing to do
    put(sources, "logs.csv", b"x,y\n")
    put(sources, "a.b.csv", b"1")
    put(sources, "notes.txt", b"skip")
    put(sources, "sub/deep.csv", b"skip")
    report = {r.source_path: (r.key, r.status) for r in land_matching(spark, sources, "*.csv", zones, stamp).collect()}
    assert report == {
        "logs.csv": ("raw/logs/logs_20240201_120000.csv", "landed"),
        "a.b.csv": ("raw/logs/a.b_20240201_120000.csv", "landed"),
    }
    assert sorted(files_under(zones.root, "raw/logs")) == sorted(k for k, _ in report.values())
