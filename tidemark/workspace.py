"""Shared work folder for checkpoints, staged replays and maintained results.

Jobs that keep state (stream checkpoints, result tables, staged replays)
write under the shared folder that the cluster names in
``spark.checkpoint.dir``.  Each run takes a fresh sub-folder, so a run never
overwrites another run's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tidemark/{job}-{uuid.uuid4().hex[:12]}"
