"""Spark session defaults and the shared work folder.

Jobs that write tables or keep streaming progress need a folder every
executor can reach. They take it from ``spark.checkpoint.dir`` (the cluster's
shared checkpoint location) and never fall back to a machine-local temporary
folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from orderlens import __version__

# Settings every job relies on: adaptive execution re-plans joins from real
# shuffle sizes, coalesces small partitions and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "orderlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the package defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none, because writing to a local temporary
    folder would lose data when an executor is lost.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "job output and streaming progress")
    return root


def work_dir(spark: SparkSession, job: str, dataset_root: str) -> str:
    """A stable folder for one job over one dataset under the shared root.

    The same job over the same input always gets the same folder, so a rerun
    replaces its own earlier output and a stream resumes its own progress.
    Bump ``orderlens.__version__`` whenever a stream's state layout changes.
    """
    key = dataset_root if "://" in dataset_root else os.path.abspath(dataset_root)
    tag = hashlib.sha1(key.encode()).hexdigest()[:12]
    # The version keeps a newer release from resuming streaming state whose
    # layout an older release wrote.
    return f"{checkpoint_root(spark).rstrip('/')}/orderlens/{__version__}/{job}/{tag}"
