"""File utilities for any Hadoop-compatible file system that Spark can access."""

import re
from contextlib import closing
from functools import lru_cache

from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _get_hadoop_handles(spark: SparkSession):
    return spark._jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration()


def _resolve_filesystem(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it does not depend on the working directory."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_hidden_paths(spark: SparkSession, directory: str) -> list[str]:
    """Recursively list the files and directories under ``directory`` whose names start with ``_`` or ``.``."""
    glob_prefix, hidden_paths = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", directory), []

    def glob_status(pattern: str):
        fs, hadoop_path = _resolve_filesystem(spark, pattern)
        return fs.globStatus(hadoop_path) or ()

    while len(glob_status(f"{glob_prefix}/*")):
        hidden_paths += [
            status.getPath().toString()
            for status in glob_status(f"{glob_prefix}/[_.]*")
        ]
        glob_prefix += "/[!_.]*"
    return hidden_paths


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a directory. The target path must not exist."""
    (fs, source), (_, destination) = _resolve_filesystem(
        spark, path
    ), _resolve_filesystem(spark, target)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"Could not move {path} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only for temporary directories created by the current run."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.delete(hadoop_path, True)
