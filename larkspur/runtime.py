"""Session-level helpers: the shared work folder and frames kept in it."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediate tables.

    It is the folder named by ``spark.checkpoint.dir``; jobs that must cut lineage or
    stage a table write under it, never to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run's outputs."""
    return os.path.join(shared_dir(spark), f"larkspur-{label}-{uuid.uuid4().hex}")


def persist(df: DataFrame) -> DataFrame:
    """Keep a frame reused by several outputs; lost blocks are recomputed from lineage."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temporary: list[list[str]] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete at the end what ``stored`` writes meanwhile, but for tables to ``keep``."""
    made: list[str] = []
    _temporary.append(made)
    try:
        yield
    finally:
        _temporary.remove(made)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, label: str, keep: bool = False, free: bool = False) -> DataFrame:
    """Write the frame to a new table in the shared folder and read it back.

    What follows then depends on files that every executor reaches, not on lineage.  With ``free``,
    Spark deletes the write's shuffle files at its end, not when the driver next collects garbage.
    """
    path = new_work_dir(df.sparkSession, label)
    if _temporary and not keep:
        _temporary[-1].append(path)
    conf, before = df.sparkSession.conf, df.sparkSession.conf.get(SHUFFLE_CLEANUP, None)
    if free:
        conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if free:
            conf.unset(SHUFFLE_CLEANUP) if before is None else conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
