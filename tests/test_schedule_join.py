"""The as-of assignment of pending files to scheduled drain runs, against a brute-force scan."""

from __future__ import annotations

import datetime as dt
import random

from loglake.operators.lake import assign_files_to_runs

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, tzinfo=UTC)


def brute(files, runs):
    ordered = sorted(runs, key=lambda r: (r[1], r[0]))
    out = []
    for key, size, arrived in files:
        for run_id, started in ordered:
            if started >= arrived:
                out.append((key, run_id))
                break
    return sorted(out)


def assigned(spark, files, runs):
    manifest = spark.createDataFrame(files, "key string, size_bytes long, modified_at timestamp")
    schedule = spark.createDataFrame(runs, "run_id long, started_at timestamp")
    return sorted((r.key, r.run_id) for r in assign_files_to_runs(manifest, schedule).collect())


def test_edges(spark):
    runs = [(1, T0 + dt.timedelta(hours=3)), (2, T0 + dt.timedelta(hours=9)),
            (3, T0 + dt.timedelta(days=6, hours=9)),  # a six-day gap
            (4, T0 + dt.timedelta(days=6, hours=9)),  # the same instant as run 3
            (5, T0 + dt.timedelta(days=6, hours=15))]
    files = [
        ("before-first", 1, T0 - dt.timedelta(days=2)),
        ("at-run-1", 1, T0 + dt.timedelta(hours=3)),
        ("just-after-run-1", 1, T0 + dt.timedelta(hours=3, microseconds=1)),
        ("in-the-gap", 1, T0 + dt.timedelta(days=3)),
        ("at-runs-3-and-4", 1, T0 + dt.timedelta(days=6, hours=9)),
        ("after-last", 1, T0 + dt.timedelta(days=7)),
    ]
    got = assigned(spark, files, runs)
    assert got == brute(files, runs)
    assert dict(got) == {"before-first": 1, "at-run-1": 1, "just-after-run-1": 2, "in-the-gap": 3,
                         "at-runs-3-and-4": 3}


def test_random_schedules(spark):
    rng = random.Random(3)
    runs = []
    t = T0
    for run_id in range(1, 60):
        t += dt.timedelta(minutes=rng.choice([1, 30, 360, 360, 360, 60 * 24 * 3]))
        runs.append((run_id, t))
    files = [(f"f{i}", 10, T0 + dt.timedelta(seconds=rng.randint(-86400, int((t - T0).total_seconds()) + 86400)))
             for i in range(400)]
    assert assigned(spark, files, runs) == brute(files, runs)
