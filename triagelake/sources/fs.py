"""Small file operations on any Hadoop-compatible file system (local, HDFS, object stores),
through the session's Hadoop configuration."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder."""
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the sub-folders of ``path``, sorted; empty when it does not exist."""
    fs, jpath, _ = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(jpath) if s.isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of ``path``, sorted; empty when it does not exist."""
    fs, jpath, _ = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath))


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Create a small text file; with ``overwrite=False`` the create fails if it exists."""
    fs, jpath, _ = _fs(spark, path)
    out = fs.create(jpath, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, jpath, jvm = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def delete(spark: SparkSession, path: str) -> bool:
    """Remove a file or folder (recursively).  Callers pass only paths they created."""
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.delete(jpath, True))
