"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: every bound, day and hour here is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def prepare_session(spark: SparkSession) -> None:
    """Settings every job relies on: UTC time, and JSON objects with a repeated
    key parsed the way common JSON readers do (the last value wins) instead of
    being rejected."""
    use_utc(spark)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the SparkContext).  Jobs write stream checkpoints, snapshots and
    lineage-cutting checkpoints below it, so every executor can reach them and
    they survive executor loss.  Only a local-mode session without the setting
    falls back to a fresh temporary folder on this machine.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        path = tempfile.mkdtemp(prefix="postsearch-")
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below the shared folder; return it."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries run inside delete what they have shuffled as soon as they are done, not
    when the driver next collects garbage.  Meant for writes, which are not run twice."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
