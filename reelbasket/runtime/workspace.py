"""Manage the directory that all executors share for checkpoints and intermediate output."""

from __future__ import annotations

import tempfile
import threading
import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir`` and make checkpoints go there.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _setup_lock:
        active_dir = sc.getCheckpointDir()
        if configured_dir:
            if active_dir is None or not _is_subpath(active_dir, configured_dir):
                sc.setCheckpointDir(configured_dir)
            return configured_dir.rstrip("/")
        if active_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelbasket-"))
        return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def _is_subpath(path: str, parent_dir: str) -> bool:
    return urlparse(path).path.startswith(urlparse(parent_dir).path.rstrip("/") + "/")
