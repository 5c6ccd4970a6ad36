"""Shared storage for intermediate results and stored tables.

Jobs cut lineage (and freeze nondeterministic partitioning) with reliable
checkpoints and write intermediate tables under the cluster's shared
checkpoint folder, named by `spark.checkpoint.dir`.  Where that is unset, a
session on one machine uses a folder of its warehouse (`spark.sql.warehouse.dir`);
on a cluster that folder might be a different one for every executor, so there it is an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder that the driver and all executors see."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, configuring it if needed."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/_checkpoints")
    return sc.getCheckpointDir()


def default_target(spark: SparkSession, name: str) -> str:
    """Where a job keeps its tables when it is given no folder: the same one every time."""
    return f"{shared_root(spark)}/clickyield/{name}"


# The work folders that this process has named.
_made: set[str] = set()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    folder = f"{checkpoint_root(spark)}/clickyield/{purpose}-{uuid.uuid4().hex[:12]}"
    _made.add(folder)
    return folder


def discard(spark: SparkSession, folder: str) -> None:
    """Deletes an intermediate table that nothing reads any more; only a folder from `new_work_dir` of this process."""
    if folder not in _made:
        raise ValueError(f"{folder} was not made by this run")
    _made.remove(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
