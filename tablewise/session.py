"""Session settings and the shared working folder.

Stream checkpoints, stream outputs and written tables live under the folder the
cluster names in ``spark.checkpoint.dir``: it is shared by every executor, so a
lost executor's work is found again by its replacement. On a local master with
no such setting, a fresh folder is made and registered instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tablewise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Returns a session with adaptive execution on and UTC as the session time zone.

    ``master`` is left to ``spark-submit`` when None. ``conf`` overrides the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from the session (``spark.checkpoint.dir``). Only when it is unset and the
    master is local is a new folder made and set, as tests and single-machine runs
    need; on a cluster an unset folder is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablewise-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
