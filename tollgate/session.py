"""Where jobs keep the tables they write, derived from the session's checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_ROOT = "tollgate"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; also set as checkpoint folder.

    On a cluster the setting must name shared storage; it is required there.  Only a local
    session without the setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="tollgate-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the checkpoint root for tables that jobs write, e.g. the request log."""
    return "/".join([checkpoint_root(spark), _ROOT, *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the work folder (one per run)."""
    return work_dir(spark, *parts, uuid.uuid4().hex)
