"""Session settings and the shared work folder.

Jobs that must write (snapshots, ledgers, stream checkpoints) write below the
folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode session
without that setting gets a fresh temporary folder, so tests run anywhere.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.speculation": "false",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "ebbflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir``. A local-mode session without it gets a new
    temporary folder, registered as its checkpoint folder; a cluster session
    without it is an error, as a machine-local folder would not survive the
    loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="ebbflow-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, below the shared folder."""
    root = work_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "ebbflow", job, uuid.uuid4().hex)


def read_if_exists(spark: SparkSession, path: str, json_schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path`` (JSON lines when a schema is given), or
    None when nothing was written there yet."""
    try:
        return spark.read.schema(json_schema).json(path) if json_schema else spark.read.parquet(path)
    except AnalysisException:
        return None


def ship_with_tasks() -> None:
    """Pickle this package's functions by value when they are sent to Python
    workers, so executors run them whether or not the package is installed
    there."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["ebbflow"])
