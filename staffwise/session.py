"""Session helpers: building a session for command-line runs and locating storage.

Jobs never pick a machine-local folder on their own. Output goes under a storage
root that the caller passes, or that the session names in ``staffwise.storage.dir``;
failing both, the session's warehouse directory is used, which on a cluster is
shared storage. A cluster that leaves it unset stores output beside its
checkpoints, which go to the folder it names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import SparkSession

STORAGE_CONF = "staffwise.storage.dir"


def build_session(app_name: str = "staffwise", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC dates, adaptive execution, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession, root: str | None = None) -> str:
    """The folder under which jobs store tables, reports and models."""
    if root:
        return root.rstrip("/")
    configured = spark.conf.get(STORAGE_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    # Left unset, the warehouse is a folder where the driver was started, which executors on other machines lack.
    unset = warehouse.removeprefix("file:") == f"{os.getcwd()}/spark-warehouse"
    master = spark.sparkContext.master
    if unset and (master.startswith("local-cluster") or not master.startswith("local")):
        return f"{checkpoint_root(spark)}/warehouse"
    return warehouse


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")


def new_run_id() -> str:
    """A sortable, unique name for the output folder of one run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"run-{stamp}-{uuid.uuid4().hex[:8]}"
