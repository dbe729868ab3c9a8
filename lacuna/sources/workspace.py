"""Shared working directory for intermediate results that must survive executor loss."""

from __future__ import annotations

import gc
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lacuna.sources.files import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_init_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    with _init_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        require_shared_storage(sc.master, folder)
        folder = folder or tempfile.mkdtemp(prefix="lacuna-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def require_shared_storage(master: str, folder: str | None) -> None:
    """Raise if the working directory is unset or on the local file system, unless Spark runs in local mode."""
    if not master.startswith("local") and (not folder or folder.startswith("file:")):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach, not to {folder}."
        )


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory on shared storage and delete it on exit. Lazy DataFrames must not read it later."""
    folder = new_temp_path(spark, purpose)
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def release_shuffles(spark: SparkSession) -> None:
    """Trigger Python and JVM garbage collection, which Spark relies on to clean up unreferenced shuffle files."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()
