"""Sessionisation against a brute-force walk, and the estimates against exact values."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from loglake import jobs
from loglake.operators.activity import user_sessions
from loglake.operators.approx import (
    approx_daily_distinct_users,
    approx_heavy_users,
    approx_user_volume_quantiles,
)
from loglake.operators.cleaning import clean_logs
from loglake.sources.tables import read_log_records

BASE = dt.datetime(2024, 3, 1, 0, 0, 0)
GAP = dt.timedelta(minutes=30)


def brute_sessions(events, gap=GAP):
    out = []
    by_user = {}
    for user, ts, err in events:
        by_user.setdefault(user, []).append((ts, err))
    for user, rows in by_user.items():
        rows.sort()
        start = prev = None
        count = errors = 0
        for ts, err in rows:
            if prev is not None and ts - prev > gap:
                out.append((user, start, prev, count, errors))
                start, count, errors = None, 0, 0
            if start is None:
                start = ts
            count += 1
            errors += int(err)
            prev = ts
        out.append((user, start, prev, count, errors))
    return sorted(out)


def made_up_events():
    """Events made up for the test: a bursty hot user, gaps right at the threshold, padded users."""
    rng = random.Random(7)
    events = []
    t = BASE
    for _ in range(3000):  # one hot user, dense and bursty, crossing many buckets
        t += dt.timedelta(seconds=rng.choice([1, 5, 60, 600, 1799, 1800, 1801, 3600, 7200 * 5]))
        events.append(("hot", t, rng.random() < 0.2))
        if rng.random() < 0.1:
            events.append(("hot", t, False))  # a repeated instant
    edge = BASE + dt.timedelta(days=2)
    events += [
        ("edge", edge, False),
        ("edge", edge + GAP, True),  # exactly the gap: same session
        ("edge", edge + GAP + GAP + dt.timedelta(microseconds=1), False),  # just over: new session
        ("edge", edge + dt.timedelta(days=3), False),  # many empty buckets in between
        ("edge", edge + dt.timedelta(days=3), False),
    ]
    for u in range(40):
        for _ in range(rng.randint(1, 30)):
            events.append((f" u{u}" if u % 5 == 0 else f"u{u}", BASE + dt.timedelta(seconds=rng.randint(0, 86400 * 3)),
                           rng.random() < 0.3))
    return events


@pytest.mark.parametrize("gap_seconds", [0, 60, 1800, 86400 * 7])
def test_sessions_match_a_brute_force_walk(spark, gap_seconds):
    events = made_up_events()
    df = spark.createDataFrame(events, "user_id string, timestamp timestamp, is_error boolean")
    got = sorted(
        (r.user_id, r.session_start, r.session_end, r.events, r.errors)
        for r in user_sessions(df, gap_seconds=gap_seconds).collect()
    )
    assert got == brute_sessions(events, dt.timedelta(seconds=gap_seconds))


def test_null_timestamps_form_no_session(spark):
    df = spark.createDataFrame([("u1", None, True), ("u1", BASE, False)], "user_id string, timestamp timestamp, is_error boolean")
    rows = user_sessions(df).collect()
    assert [(r.events, r.errors) for r in rows] == [(1, 0)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def clean_sf(spark, data_root, request):
    cached = clean_logs(read_log_records(spark, f"{data_root}/{request.param}")).cache()
    yield cached
    cached.unpersist()


def test_daily_distinct_estimate_within_five_percent(clean_sf):
    exact = {
        r.day: r.users
        for r in clean_sf.where(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("day"))
        .agg(F.countDistinct("user_id").alias("users"))
        .collect()
    }
    estimate = {r.day: r.users_estimate for r in approx_daily_distinct_users(clean_sf).collect()}
    assert set(estimate) == set(exact)
    for day, users in exact.items():
        assert estimate[day] >= 1 and abs(estimate[day] - users) <= 0.05 * users


def test_volume_quantiles_within_rank_tolerance(clean_sf):
    counts = sorted(r[0] for r in clean_sf.groupBy("user_id").count().select("count").collect())
    n = len(counts)
    row = approx_user_volume_quantiles(clean_sf).first()
    assert row.users == n and row.max_rows == counts[-1]
    for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        positions = [i + 1 for i, c in enumerate(counts) if c == value]
        assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_heavy_users_cover_every_hot_key(clean_sf):
    total = clean_sf.count()
    exact = {r.user_id: r["count"] for r in clean_sf.groupBy("user_id").count().collect()}
    reported = {r.user_id: r.rows_estimate for r in approx_heavy_users(clean_sf).collect()}
    for user, rows in exact.items():
        if rows >= 0.01 * total:
            assert user in reported
        if rows < 0.009 * total:
            assert user not in reported
    for user, estimate in reported.items():
        assert abs(estimate - exact[user]) <= 0.001 * total


def test_service_account_is_not_special(spark, data_root):
    summary = {r.user_id: r for r in jobs.user_activity_summary(spark, f"{data_root}/sf0.01").collect()}
    assert "svc-probe-01" in summary and summary["svc-probe-01"].rows > 0
