"""Session-level helpers: where a job keeps its intermediate tables.

Intermediate tables and streaming checkpoints go under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a real
cluster), never a machine-local temporary folder.  When the setting is
absent in a local session, a folder under the SQL warehouse is used and
registered as the checkpoint folder; on a cluster, where that folder may lie
on the driver's own disk, the job is refused instead.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder; a local session without one gets its own."""
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder that all machines of the cluster share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root for one run of one job."""
    tag = re.sub(r"[^A-Za-z0-9_]+", "_", purpose)
    return f"{checkpoint_root(spark)}/adlens/{tag}-{uuid.uuid4().hex[:12]}"


def scratch_database(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named catalog database whose files live in a fresh scratch folder."""
    tag = re.sub(r"[^a-z0-9_]+", "_", purpose.lower())
    name = f"{tag}_{uuid.uuid4().hex[:10]}"
    location = scratch_dir(spark, f"db_{tag}")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


@contextmanager
def shuffles_removed_at_once(spark: SparkSession) -> Iterator[None]:
    """Within the block, the shuffle files of a query go when it ends, not when the driver next collects its garbage.

    For jobs that run many queries over large rows, whose shuffles would otherwise add up on disk.
    """
    before = spark.conf.get(_CLEANUP_KEY, None)
    spark.conf.set(_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP_KEY)
        else:
            spark.conf.set(_CLEANUP_KEY, before)
