"""File utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within one file system. Fails if ``target`` already exists."""
    file_system, target_path = resolve_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        resolve_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if it already exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def staging_path(parent: str, token: str) -> str:
    """Return a staging folder path. Spark's readers ignore it because of the leading underscore."""
    return f"{parent}/_staging-{token}"


@contextmanager
def staging_folder(
    spark: SparkSession, parent: str, token: str | None = None
) -> Iterator[str]:
    """Create a new folder at :func:`staging_path` and delete it recursively on exit."""
    folder = staging_path(parent, token or uuid.uuid4().hex)
    file_system, path = resolve_path(spark, folder)
    if file_system.exists(path):
        raise FileExistsError(folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)
