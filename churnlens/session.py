"""Session helpers: the shared checkpoint folder and lineage cuts.

Intermediate results that several actions reuse (the per-customer model
inputs, a typed table about to replace its source) are checkpointed into the
folder the cluster names in ``spark.checkpoint.dir``. A reliable checkpoint
survives the loss of the executors that computed it, unlike a cached or
locally checkpointed copy.
"""

from __future__ import annotations

import hashlib
import logging
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


class CheckpointDirMissing(RuntimeError):
    """A cluster session has no ``spark.checkpoint.dir``; jobs that cut lineage need one."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Taken from the running context, else from ``spark.checkpoint.dir``. A
    local-mode session without one gets a fresh folder under the system temp
    folder (local mode has a single machine, so that folder is shared by all
    of its tasks); a cluster session without one is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="churnlens-checkpoints-")
        log.warning("spark.checkpoint.dir is unset; using %s for this local session", folder)
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise CheckpointDirMissing("set spark.checkpoint.dir to a folder shared by the cluster")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and return a frame reading it back."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def tasks_for(df: DataFrame, rows_each: int = 500_000) -> int:
    """How many tasks to deal the rows of ``df`` to, so that one's memory does not grow with the table."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_each))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for ``name`` under the checkpoint folder (not created)."""
    return os.path.join(checkpoint_dir(spark), "churnlens", f"{name}-{uuid.uuid4().hex}")


def output_path(spark: SparkSession, name: str, tables_dir: str) -> str:
    """Where a job publishes ``name`` when the caller doesn't say, the same in every session.

    Below ``spark.churnlens.output.dir``, or the session's warehouse folder if
    that is unset. Results from different table folders are kept apart.
    """
    root = spark.conf.get("spark.churnlens.output.dir", None) or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "churnlens")
    source = hashlib.md5(os.path.abspath(tables_dir).encode("utf-8")).hexdigest()[:12]
    return os.path.join(root, f"{name}-{source}")
