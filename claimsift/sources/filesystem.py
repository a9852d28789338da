"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def _glob(spark: SparkSession, pattern: str):
    filesystem, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return filesystem.globStatus(hadoop_path) or []


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def find_paths_by_name(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Recursively find paths whose basename matches a glob pattern, relative to ``folder``."""
    paths = []
    for depth in count(1):
        parent_glob = escape_glob(folder.rstrip("/")) + "/*" * (depth - 1)
        if not _glob(spark, parent_glob):
            return sorted(paths)
        for match in _glob(spark, f"{parent_glob}/{pattern}"):
            paths.append("/".join(match.getPath().toString().split("/")[-depth:]))


def get_path_depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute path."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).depth()


def list_folders_containing(
    spark: SparkSession, parent: str, prefix: str, file_name: str
) -> list[str]:
    """List the names of folders in ``parent`` that start with ``prefix`` and contain the file."""
    matches = _glob(spark, f"{escape_glob(parent)}/{prefix}*/{file_name}")
    return sorted(match.getPath().getParent().getName() for match in matches)


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file; fail if it exists."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.create(hadoop_path, False).close()


def generate_unique_path(parent: str, prefix: str) -> str:
    """Return a unique path under ``parent``."""
    return f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a unique folder under ``parent`` that is deleted when the application exits."""
    folder = generate_unique_path(parent, prefix)
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a unique folder under ``parent``, and delete it when the context exits."""
    folder = create_temp_folder(spark, parent, prefix)
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    try:
        yield folder
    finally:
        filesystem.delete(hadoop_path, True)
