"""Hadoop FileSystem helpers for operations Spark has no API for. They work wherever Spark can write."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, formatted as in a file scan's ``_metadata`` column."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, qualified_path = _get_fs_and_path(
        spark, fs.makeQualified(hadoop_path).toString()
    )
    return qualified_path.toUri().toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_file_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the regular files in a folder, including empty and hidden files."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isFile()
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file. The target must not already exist."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        False,
        False,
        spark._jsc.hadoopConfiguration(),
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_unique_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder and return its path."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    make_folder(spark, folder)
    return folder


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = make_unique_folder(spark, parent, prefix)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def short_lived_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder that is deleted when the context exits."""
    folder = make_temporary_folder(spark, parent, prefix)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_path, path)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a small JSON file atomically."""
    write_bytes(spark, path, json.dumps(content).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
