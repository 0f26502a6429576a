"""Small file-system helpers over the cluster's Hadoop file system (HDFS, S3, local)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under `path` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Whether a path is a plain folder, which tasks can open without Spark."""
    return _fs(spark, path)[1].getUri().getScheme() == "file"


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)
