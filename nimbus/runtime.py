"""Shared storage for checkpoints and job state.

Jobs that cut lineage or keep state write under the folder named by the
session's ``spark.checkpoint.dir`` (on a cluster: a shared file system).
Only a local-mode session without that setting gets a fresh temporary
folder, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"

# Version of the on-disk layout of job state; a new layout starts afresh
# instead of resuming from state it cannot read.
STATE_LAYOUT = "layout-6"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the SparkContext as well.

    Raises on a cluster session without ``spark.checkpoint.dir``: a
    machine-local folder would not be visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CONF_KEY} to a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="nimbus-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def state_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for persistent job state below the checkpoint root.

    The same ``parts`` give the same folder across runs, so restartable jobs
    find their progress again.
    """
    root = checkpoint_root(spark)
    base = os.path.dirname(root.rstrip("/")) if _is_context_subdir(root) else root
    return "/".join([base.rstrip("/"), "nimbus-state", STATE_LAYOUT, *parts])


def folder_key(data_dir: str) -> str:
    """A short name for a data folder, for state kept about it."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]


def fresh_name(prefix: str) -> str:
    """A unique name for files written by one run."""
    return f"{prefix}-{uuid.uuid4().hex}"


def _is_context_subdir(path: str) -> bool:
    # SparkContext.setCheckpointDir appends a random per-context folder; job
    # state must outlive the context, so it lives next to that folder.
    tail = path.rstrip("/").rsplit("/", 1)[-1]
    return len(tail) == 36 and tail.count("-") == 4
