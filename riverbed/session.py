"""Session construction and the shared work folder.

Jobs that write sinks, tables or checkpoints put them under the folder the cluster
names in ``spark.checkpoint.dir``; every run takes a fresh sub-folder so reruns never
collide and nothing written earlier is touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "riverbed", extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs are written for.

    Adaptive execution re-plans joins and partition counts from runtime sizes:
    small shuffle outputs become broadcast joins, tiny partitions are coalesced and
    skewed partitions are split.  Event-time windows are aligned in UTC.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (error when the session has none)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir is not set: name a folder every executor can reach")
    return base.rstrip("/")


def work_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/riverbed/{job}-{uuid.uuid4().hex[:12]}"
