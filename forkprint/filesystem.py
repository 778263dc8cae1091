"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from __future__ import annotations

import re
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_TABLE_ENTRY_PATTERN = re.compile(
    r"part-|_temporary$|_journal$|_figures\.json$|\.spark-staging|\w+="
)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_same_path(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    (fs, hadoop_path), (other_fs, other_hadoop_path) = _resolve_path(
        spark, path
    ), _resolve_path(spark, other_path)
    return fs.makeQualified(hadoop_path).equals(
        other_fs.makeQualified(other_hadoop_path)
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_temp_dir(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a new directory that is deleted on application exit, and return a callback to delete it earlier."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return cleanup


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer for ``df``, or raise ``FileExistsError`` if ``path`` holds anything but a table.

    A table is a directory of Spark part files, partitions or marker files, including output of an interrupted write.
    """
    fs, hadoop_path = _resolve_path(df.sparkSession, path)
    if fs.exists(hadoop_path) and not exists(df.sparkSession, f"{path}/_SUCCESS"):
        entry_names = (
            entry.getPath().getName() for entry in fs.listStatus(hadoop_path)
        )
        if not all(map(_TABLE_ENTRY_PATTERN.match, entry_names)):
            raise FileExistsError(
                f"{path} is not a table written by Spark, so it is not replaced."
            )
    return df.write.mode("overwrite")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, overwriting any existing one."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text, "utf-8"))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")
