"""Process-once streaming ingest and the running aggregates over it."""

from __future__ import annotations

import os
import time

import pytest
from loglake.schema import CLEAN_SCHEMA, Zones
from loglake.streaming import ingest

HEADER = "log_id,timestamp,user_id,action,status_code\n"


def put(root: str, key: str, text: str, age_days: float = 0) -> None:
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)
    if age_days:
        old = time.time() - age_days * 86400
        os.utime(path, (old, old))


def wave(prefix: str, day: int, n: int, hour: int = 10) -> str:
    """Made-up log lines for the test, one of them without a user."""
    rows = [f"{prefix}{i},2024-03-{day:02d} {hour:02d}:{i % 60:02d}:00,u{i % 3},View,{200 if i % 4 else 500}\n"
            for i in range(n)]
    rows.append(f"{prefix}x,2024-03-{day:02d} {hour:02d}:00:00,,view,200\n")
    return HEADER + "".join(rows)


def test_running_status_counts_never_double_count(spark, tmp_path):
    zones = Zones(str(tmp_path / "lake"))
    output, checkpoint = str(tmp_path / "out"), str(tmp_path / "cp")
    put(zones.root, "raw/logs/a.csv", wave("a", 1, 8))
    ingest.running_status_counts(spark, zones, output, checkpoint)
    ingest.running_status_counts(spark, zones, output, checkpoint)
    put(zones.root, "raw/logs/b.csv", wave("b", 2, 8))
    ingest.running_status_counts(spark, zones, output, checkpoint)
    got = {r.status_code: (r.rows, r.errors) for r in spark.read.parquet(output).collect()}
    assert got == {200: (12, 0), 500: (4, 4)}


def test_dedup_passes_each_id_once(spark, tmp_path):
    zones = Zones(str(tmp_path / "lake"))
    output, checkpoint = str(tmp_path / "out"), str(tmp_path / "cp")
    put(zones.root, "raw/logs/a.csv", HEADER + "id1,2024-03-01,u1,view,200\nid2,2024-03-01,u1,view,200\n,2024-03-01,u1,view,200\n")
    ingest.dedup_log_ids(spark, zones, output, checkpoint)
    put(zones.root, "raw/logs/b.csv", HEADER + "id1,2024-03-02,u9,buy,500\nid3,2024-03-01,u1,view,200\n")
    ingest.dedup_log_ids(spark, zones, output, checkpoint)
    rows = spark.read.schema(CLEAN_SCHEMA).parquet(output).collect()
    assert sorted(r.log_id for r in rows) == ["id1", "id2", "id3"]
    assert [r.user_id for r in rows if r.log_id == "id1"] == ["u1"]


@pytest.mark.parametrize("together", [True, False])
def test_hourly_errors_do_not_depend_on_the_batches(spark, tmp_path, together):
    zones = Zones(str(tmp_path / "lake"))
    output, checkpoint = str(tmp_path / "out"), str(tmp_path / "cp")
    files = {
        "a_20240301_110000": "a1,2024-03-01 10:05:00,u1,view,500\na2,2024-03-01 10:55:00,u1,view,200\n",
        "b_20240301_115959": "b1,2024-03-01 10:10:00,u1,view,404\n",
        "c_20240301_120000": "c1,2024-03-01 10:30:00,u1,view,500\nc2,2024-03-01 11:59:00,u1,view,200\n",
    }
    for name, lines in files.items():
        put(zones.root, f"raw/logs/{name}.csv", HEADER + lines)
        if not together:
            ingest.hourly_errors_by_landing(spark, zones, output, checkpoint, lateness_seconds=3600)
    ingest.hourly_errors_by_landing(spark, zones, output, checkpoint, lateness_seconds=3600)
    rows = {r.hour.hour: (r.rows, r.errors, r.closed) for r in ingest.read_hourly_errors(spark, output).collect()}
    assert rows == {10: (3, 2, True), 11: (1, 0, False)}  # c1 landed when its hour was closed


def test_a_file_of_late_rows_closes_hours_without_counting(spark, tmp_path):
    zones, output, checkpoint = Zones(str(tmp_path / "lake")), str(tmp_path / "out"), str(tmp_path / "cp")
    for name in ("a_20240301_103000", "b_20240301_190000"):  # the second lands eight hours late
        put(zones.root, f"raw/logs/{name}.csv", HEADER + f"{name},2024-03-01 10:05:00,u1,view,500\n")
        ingest.hourly_errors_by_landing(spark, zones, output, checkpoint)
    assert [(r.rows, r.errors, r.closed) for r in ingest.read_hourly_errors(spark, output).collect()] == [(1, 1, True)]


def test_a_backlog_is_taken_in_small_batches(spark, lake_root):
    zones = Zones(lake_root)
    os.makedirs(zones.raw)
    for i in range(260):
        with open(f"{zones.raw}n{i}.csv", "w") as f:  # a made-up line for the test
            f.write(f"log_id,timestamp,user_id,action,status_code\n{i},2024-03-01 10:00:00,u1,View,200\n")
    run = ingest.ingest_new(spark, zones, f"{lake_root}/out", f"{lake_root}/checkpoint")
    assert (run.batches, run.files, run.rows) == (2, 260, 260)
