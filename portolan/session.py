"""Session settings the jobs rely on: a shared folder for intermediate data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class NoSharedFolderError(RuntimeError):
    """A cluster session names no ``spark.checkpoint.dir``."""


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A local-mode session without the setting (tests, a laptop) gets a fresh
    temporary folder; a cluster session without it is an error, because a
    machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return folder
    if not sc.master.startswith("local"):
        raise NoSharedFolderError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="portolan-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared folder for one run of a job."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
