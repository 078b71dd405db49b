"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: stored periods and load times are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and round trips.

    The cluster names it in spark.checkpoint.dir.  Without that setting the
    session's warehouse folder is used, which is shared storage on a cluster."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_shelfwise_work"
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below work_root for one run of one job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def staged(table: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """`table` written as Parquet to a new work folder and read back, and that folder.

    What is built on it starts from the files: nothing is computed twice."""
    spark = table.sparkSession
    folder = new_work_dir(spark, purpose)
    table.write.mode("error").option("compression", "zstd").parquet(folder)
    return spark.read.schema(table.schema).parquet(folder), folder


def at_once(spark: SparkSession, *jobs: Callable) -> list:
    """Run jobs that don't need each other side by side, and return what each returns.

    Small jobs spend most of their time on planning, and leave the cluster idle meanwhile."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [running.result() for running in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]


def _located(spark: SparkSession, folder: str):
    """A path and its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def remove_work_dir(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run got from `new_work_dir`, once its data is published."""
    path, files = _located(spark, folder)
    files.delete(path, True)


def path_exists(spark: SparkSession, folder: str) -> bool:
    path, files = _located(spark, folder)
    return files.exists(path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """All paths that match a glob pattern."""
    path, files = _located(spark, pattern)
    return [found.getPath().toString() for found in files.globStatus(path) or []]


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write one new file to any storage that Spark reaches."""
    target, files = _located(spark, path)
    stream = files.create(target, False)
    stream.write(bytearray(content))
    stream.close()
