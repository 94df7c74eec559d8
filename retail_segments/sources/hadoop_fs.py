"""Minimal file-system access through the Hadoop FileSystem API of the session.

Used to list committed output folders and to test for commit markers, so the
same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def dirs_holding(spark: SparkSession, path: str, file_name: str) -> list[str]:
    """Names of the sub-folders of ``path`` that hold a file of this name."""
    fs, p = _fs(spark, path)
    found = []
    if fs.exists(p):
        files = fs.listFiles(p, True)
        while files.hasNext():
            file = files.next().getPath()
            if file.getName() == file_name:
                found.append(file.getParent().getName())
    return sorted(found)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small text file, e.g. a commit marker."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
