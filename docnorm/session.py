"""Shared folders for checkpoints and job outputs, taken from the session.

Iterative jobs cut their lineage with ``checkpoint()`` into the folder the
cluster names in ``spark.checkpoint.dir``, and jobs that need a scratch
destination create a fresh folder beside it, so that the lost executors of a
long job never force a recomputation from the first iteration.  A folder is only
invented when none is configured and the session runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, configuring it from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="docnorm-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder for one run's output, next to the checkpoints."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
