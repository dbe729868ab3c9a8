"""Helpers for small text files (metadata, markers) on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(part-.*|_SUCCESS.*|_temporary|spark-staging-.*)|\w+=.*"
)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker from a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def require_safe_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if the directory contains anything but Spark output, as overwriting would delete it."""
    for name in list_folder(spark, folder):
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"Not replacing {folder}: {name} is not part of an earlier output."
            )


def read_text(spark: SparkSession, location: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(
    spark: SparkSession, location: str, text: str, replace: bool = True
) -> None:
    """Write a small UTF-8 file. Fails if the file exists and ``replace`` is False."""
    file_system, path = resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, replace)) as stream:
        stream.write(text.encode())


def create_whole(spark: SparkSession, location: str, text: str) -> bool:
    """Create a small file atomically by renaming a hidden temporary file. Return False if the target already exists.

    On HDFS, only one concurrent writer succeeds. On other stores, a later writer may overwrite an earlier one's file.
    """
    file_system, path = resolve_hadoop_path(spark, location)
    temp_location = f"{location.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    write_text(spark, temp_location, text, replace=False)
    _, temp_path = resolve_hadoop_path(spark, temp_location)
    if not file_system.exists(path) and file_system.rename(temp_path, path):
        return True
    file_system.delete(temp_path, False)
    if not file_system.exists(path):
        raise OSError(f"Could not create {location}.")
    return False


def to_absolute_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path including its scheme, as expected by Spark's readers and catalog."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def to_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI that resolves consistently across machines and libraries."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
