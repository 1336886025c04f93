"""Session helpers: settings that hold for a run, and where jobs keep their durable intermediate state."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings that hold while a run lasts; the caller's own ones return afterwards."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Have a few tasks look up many given files, instead of a task for each file."""
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(2 * max(1, spark.sparkContext.defaultParallelism))}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut lineage and freeze manifests by writing tables below it, so it
    must be a folder every executor can reach.  Only when the session names
    none and runs locally (a test or a notebook) is a fresh local folder taken
    and registered as the checkpoint directory; on a cluster that is an error.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        try:
            conf_dir = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            conf_dir = None
    if conf_dir:
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="loglake-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/loglake/{purpose}-{uuid.uuid4().hex}"
