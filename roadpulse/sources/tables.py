"""Readers for the stored tables of a dataset folder (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` (schema from the Parquet footers, never inferred from data)."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the streaming file source accepts for ``path``.

    The file source lists a folder or a glob; a dataset stored as a single
    Parquet file is given as a glob that matches exactly that one name.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path
