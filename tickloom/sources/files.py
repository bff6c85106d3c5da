"""File utilities for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists as a file or directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


class DataFile(NamedTuple):
    """A file's full path and its size in bytes."""

    path: str
    size: int


def list_parquet_files(spark: SparkSession, path: str) -> Iterator[DataFile]:
    """Lazily list the Parquet files at or under ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)

    def walk(folder) -> Iterator[DataFile]:
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if status.isDirectory() and not name.startswith(("_", ".")):
                yield from walk(status.getPath())
            elif name.endswith(".parquet"):
                yield DataFile(status.getPath().toString(), status.getLen())

    return walk(hadoop_path)


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    # Escape glob metacharacters in the directory path. Hadoop returns the matches sorted.
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    return fs.globStatus(
        spark._jvm.org.apache.hadoop.fs.Path(f"{escaped_folder}/{pattern}")
    )


def names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in ``folder`` matching a glob, or ``[]`` if it is not a directory."""
    return [
        status.getPath().getName() for status in _glob_status(spark, folder, pattern)
    ]


def get_last_matching_name(
    spark: SparkSession, folder: str, pattern: str
) -> str | None:
    """Return the last matching name, if any, without fetching the others from the JVM."""
    statuses = _glob_status(spark, folder, pattern)
    return statuses[len(statuses) - 1].getPath().getName() if len(statuses) else None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot create {path}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new, randomly named directory under ``parent`` and delete it on exit."""
    path = f"{parent}/{uuid.uuid4().hex}"
    make_folder(spark, path)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)


def get_qualified_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a normalized, fully qualified URI for comparing locations."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_or_create_text(
    spark: SparkSession, path: str, decide: Callable[[], str]
) -> str:
    """Read the short string stored at ``path``, initializing it from ``decide()`` if missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        text = decide()
        temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
        output_stream = fs.create(temp_path)
        try:
            output_stream.writeUTF(text)
        finally:
            output_stream.close()
        # Rename into place so that readers never see a partially written file.
        fs.rename(temp_path, hadoop_path)
    input_stream = fs.open(hadoop_path)
    try:
        return input_stream.readUTF()
    finally:
        input_stream.close()
