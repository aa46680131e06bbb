"""Session helpers: shared work folders and settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Spark setting naming the folder, shared by all executors, where jobs put
#: checkpoints and the tables they write for themselves.
CHECKPOINT_SETTING = "spark.checkpoint.dir"
#: Spark setting that removes the shuffle files of a query when it ends.
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster-shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh folder of its own; on a
    cluster the setting is required, because a machine-local folder is not
    visible to executors on other hosts.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    folder = sc.getConf().get(CHECKPOINT_SETTING)
    if folder:
        return folder.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="scanvox-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        f"{CHECKPOINT_SETTING} is not set; point it at a folder every executor can reach"
    )


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared folder for one run of job ``name``."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let the shuffle files of every query run within go when it ends.

    Spark otherwise keeps them until the driver happens to collect its
    garbage, so a job of many steps would hold those of all steps on disk.
    """
    before = spark.conf.get(CLEANUP_SETTING, "false")
    spark.conf.set(CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP_SETTING, before)


def allow_repeated_json_keys(spark: SparkSession) -> None:
    """Let JSON parsing keep the last value of a repeated key.

    Message producers sometimes send a key twice; the cleaner treats such an
    object like a Python dict would, keeping the last value.  Spark's variant
    parser rejects repeated keys unless this setting is on.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so plain-Python helpers can open a local path."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri
