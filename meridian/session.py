"""Session construction and shared output locations.

Jobs that write stage tables or run streams put them under the folder named
by ``spark.checkpoint.dir`` so that every executor can reach them and a lost
executor can be replaced without losing state.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew
# splitting, and a top-k limit that reaches the 5,000-row timeline cap.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Text, geometry and model stages are CPU-heavy per byte; let adaptive
    # execution keep small shuffles spread over the cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.optimizer.windowGroupLimitThreshold": "5000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Keys of long-lived streams outgrow an executor's heap; keep them on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str | None = None, app_name: str = "meridian",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and required and spark.sparkContext.master.startswith("local"):
        # In local mode every executor shares this machine's disk, so a fresh
        # folder of our own is as shared as the cluster folder would be.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="meridian-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write stage tables or "
            "run streams need a folder shared by all executors")
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/meridian/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Let every executor import this package, once per session."""
    context = spark.sparkContext
    if not any(name.endswith("/meridian.zip") for name in context.listFiles):
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        folder = os.path.realpath(tempfile.mkdtemp(prefix="meridian-"))
        context.addPyFile(shutil.make_archive(f"{folder}/meridian", "zip", root, "meridian"))
