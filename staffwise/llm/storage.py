"""Tables that a job keeps between its steps, in the cluster's shared folder.

A long job cuts its lineage by writing a step's result and reading it back, so a
lost executor costs a few tasks and not the whole plan. The folder is the one the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a temporary folder of its own.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors reach."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        folder = tempfile.mkdtemp(prefix="staffwise-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("spark.checkpoint.dir is not set; point it at storage that all executors share")


def ship_package(spark: SparkSession) -> None:
    """Send this package's source to the executors' Python, once per application,
    so that they need no installation of it."""
    app = spark.sparkContext.applicationId
    if app not in _SHIPPED:
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        if package.endswith(".zip") or ".zip" + os.sep in package:
            _SHIPPED[app] = package
            return
        folder = tempfile.mkdtemp(prefix="staffwise-")
        staged = os.path.join(folder, "source", os.path.basename(package))
        shutil.copytree(package, staged, ignore=shutil.ignore_patterns("__pycache__", "*.pyc"))
        _SHIPPED[app] = shutil.make_archive(os.path.join(folder, os.path.basename(package)), "zip",
                                            os.path.dirname(staged))
        spark.sparkContext.addPyFile(_SHIPPED[app])


class Workspace:
    """A new folder for the tables of one run.

    ``keep`` writes a table there and reads it back. ``release`` removes tables
    that this workspace wrote and nothing reads any more; what a returned
    DataFrame still reads stays, and falls to the retention of the shared folder.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
        self._written: dict[int, str] = {}

    def folder(self, name: str) -> str:
        return f"{self.path}/{name}-{uuid.uuid4().hex[:8]}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = self.folder(name)
        df.write.option("compression", "zstd").parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self._written[id(kept)] = path
        return kept

    def release(self, *tables: DataFrame) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            path = self._written.pop(id(table), None)
            if path:
                target = jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(conf).delete(target, True)
