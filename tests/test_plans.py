"""Physical plans: filters reach the scans, columns are pruned, no needless shuffles."""

from __future__ import annotations

import os

from loglake import jobs
from loglake.operators.cleaning import clean
from loglake.schema import Zones
from loglake.sources.landing import scan_landing
from loglake.sources.listing import list_objects

HEADER = "log_id,timestamp,user_id,action,status_code\n"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def put(root: str, key: str, text: str) -> None:
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_clean_pipeline_pushes_the_user_filter_and_never_shuffles(spark, lake_root):
    zones = Zones(lake_root)
    put(lake_root, "raw/logs/a.csv", HEADER + "a1,2024-03-01,u1,VIEW,404\n")
    plan = plan_of(clean(scan_landing(spark, zones)))
    assert "IsNotNull(user_id)" in plan
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_listing_does_not_read_file_content(spark, lake_root):
    zones = Zones(lake_root)
    put(lake_root, "raw/logs/a.csv", HEADER)
    plan = plan_of(list_objects(spark, zones, zones.raw_prefix))
    assert "ReadSchema: struct<path:string,modificationTime:timestamp,length:bigint>" in plan
    assert "content" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_reports_read_only_the_columns_they_use(spark, data_root):
    plan = plan_of(jobs.daily_active_users(spark, f"{data_root}/sf0.01"))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "user_id" in schema and "timestamp" in schema and "file_key" in schema
    assert "action" not in schema and "status_code" not in schema and "log_id" not in schema


def test_rollup_scans_once(spark, data_root):
    plan = plan_of(jobs.action_status_rollup(spark, f"{data_root}/sf0.01"))
    assert plan.count("FileScan parquet") == 1
    assert "Expand" in plan


def _exchanges(plan: str) -> int:
    return sum(plan.count(kind) for kind in ("Exchange hashpartitioning", "Exchange SinglePartition",
                                             "Exchange rangepartitioning", "Exchange RoundRobinPartitioning"))


def _static_plan(spark, df) -> str:
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return plan_of(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_sessions_scan_once_with_two_shuffles(spark, data_root):
    plan = _static_plan(spark, jobs.user_sessions(spark, f"{data_root}/sf0.01"))
    assert plan.count("FileScan parquet") == 1
    assert _exchanges(plan) == 2  # rows by (user, time bucket); segments by user
    assert _exchanges(plan[plan.rindex("Window"):]) == 2  # rows are only aggregated, never sorted per user


def test_heavy_users_reuse_the_per_user_shuffle(spark, data_root):
    plan = _static_plan(spark, jobs.approx_heavy_users(spark, f"{data_root}/sf0.01"))
    assert "ReusedExchange" in plan


def test_status_shares_scan_once(spark, data_root):
    plan = _static_plan(spark, jobs.status_class_mix(spark, f"{data_root}/sf0.01"))
    assert plan.count("FileScan parquet") == 1
