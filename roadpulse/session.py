"""Spark session defaults and the shared work folder.

Jobs that write tables (stores, history, checkpoints) place them under the
folder the cluster names in ``spark.checkpoint.dir``; that setting is read from
the session and only filled in (with a fresh local folder) when it is unset,
as in local runs and tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "roadpulse", shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the engine assumes (UTC-agnostic code, AQE on, UI off)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Give a session setting another value for the jobs started within."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one is set only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="roadpulse-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = os.path.join(root, "roadpulse-work", f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
