"""Small file-system helpers over the Hadoop FileSystem of the session.

They work for any store the cluster is configured for (HDFS, object stores,
local disks), which plain ``os`` calls would not.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it is missing."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    fs, jpath = _fs_and_path(spark, path)
    return fs.getContentSummary(jpath).getLength()


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _fs_and_path(spark, src)
    _, jdst = _fs_and_path(spark, dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not rename {src} to {dst}")


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file atomically enough to serve as a commit marker."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
