"""Shared storage for a job's intermediate tables and file-system checks.

Jobs that cut lineage (``checkpoint()``) or stage a table between steps put
it under the folder the cluster names in ``spark.checkpoint.dir``, which all
executors share.  Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


#: Folders that ``saved`` made since the innermost ``saved_alone`` began.
_passing: ContextVar[list[str] | None] = ContextVar("_passing", default=None)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; also makes it the checkpoint folder."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if conf is None and current is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    if current is None:
        spark.sparkContext.setCheckpointDir(conf)
    return (conf or current).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/millrate/{name}-{uuid.uuid4().hex[:12]}"


def saved(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """``table`` written to a fresh folder and read from there, so that later steps don't compute it again."""
    path = fresh_dir(spark, name)
    table.write.parquet(path)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    return spark.read.schema(table.schema).parquet(path)


def saved_alone(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """What ``build`` returns, ``saved``; the tables that were saved on the way to it are then removed.

    Nothing else that ``build`` made may be read afterwards.
    """
    outer, passing = _passing.get(), []
    token = _passing.set(passing)
    try:
        table = saved(spark, build(), name)
    finally:
        _passing.reset(token)
    for path in passing[:-1]:
        remove_own_dir(spark, path)
    if outer is not None:
        outer.append(passing[-1])
    return table


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (never a given input)."""
    fs, p = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders directly inside a folder, in name order."""
    fs, p = _path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
