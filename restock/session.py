"""Session construction and the shared working folder.

On a cluster the session is built by spark-submit and `spark.checkpoint.dir`
names a folder every executor can reach (HDFS, S3, ...).  Jobs that must cut
lineage or keep state put it there.  `local_session` is for laptops and tests.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "restock",
                  extra: dict | None = None) -> SparkSession:
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


# Settings for large clusters, applied only where the submitter has not chosen a value:
# adaptive execution sizes shuffle partitions from measured data (about 256 MB each),
# splits skewed join partitions, and converts joins to broadcast only when the
# measured side is under the broadcast threshold.
CLUSTER_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.shuffle.partitions": "2000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def apply_cluster_defaults(spark: SparkSession) -> None:
    """Set `CLUSTER_DEFAULTS` on a running session, keeping every value set at submit time."""
    submitted = spark.sparkContext.getConf()
    for key, value in CLUSTER_DEFAULTS.items():
        if not submitted.contains(key):
            spark.conf.set(key, value)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make `DataFrame.checkpoint()` write to the cluster's shared folder (see `output_root`)."""
    if not spark.sparkContext.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        spark.sparkContext.setCheckpointDir(root or f"{output_root(spark)}/checkpoints")


def stored(df: DataFrame) -> DataFrame:
    """Write a table once into the shared folder and read it back.

    Later steps then read files that every executor reaches, instead of repeating the
    work before them.  Each call writes a new folder, which stays until the shared
    folder is emptied.
    """
    path = f"{output_root(df.sparkSession)}/stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def output_root(spark: SparkSession) -> str:
    """Where reports that write keep their tables.

    `restock.output.dir` when set, else the shared checkpoint folder.  With neither
    set, a session on one machine uses its warehouse folder; on a cluster that folder
    may be local to each machine, so a setting is required.
    """
    for key in ("restock.output.dir", "spark.checkpoint.dir"):
        v = spark.conf.get(key, None)
        if v:
            return v.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set restock.output.dir or spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def dataset_key(data_dir: str) -> str:
    """A short stable name for a data folder, so outputs of different inputs never mix."""
    import hashlib

    return hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
