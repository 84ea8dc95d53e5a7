"""Tables replaced atomically: each rewrite goes to a new version folder and is
published by creating a commit marker.

Layout under the table root::

    data/<version>/part-*.parquet     one folder per version
    _commits/<sequence>               commit marker naming a version folder

A version is visible only once its marker exists, and markers are created
exclusively (the create fails if another writer took the sequence number),
so readers see either the old table or the new one, never a partial write.
Old versions are kept; removing them is left to retention.
"""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from triagelake.sources import fs

COMMITS = "_commits"
DATA = "data"


def _marker_names(spark: SparkSession, root: str) -> list[str]:
    return [n for n in fs.list_names(spark, posixpath.join(root, COMMITS)) if n.isdigit()]


def _read_marker(spark: SparkSession, root: str, name: str) -> str:
    return fs.read_text(spark, posixpath.join(root, COMMITS, name)).strip()


def committed_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Every committed (sequence, version folder), oldest first."""
    found = []
    for name in _marker_names(spark, root):
        version = _read_marker(spark, root, name)
        if version:  # an empty marker is a commit still being written
            found.append((int(name), version))
    return found


def current_version_path(spark: SparkSession, root: str) -> str | None:
    """The newest committed version; only the newest markers are opened."""
    for name in reversed(_marker_names(spark, root)):
        version = _read_marker(spark, root, name)
        if version:
            return posixpath.join(root, DATA, version)
    return None


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The newest committed version of a table."""
    path = current_version_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def replace(spark: SparkSession, df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version and publish it atomically; returns the version folder."""
    version = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"
    target = posixpath.join(root, DATA, version)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    for _ in range(1000):
        taken = _marker_names(spark, root)
        sequence = int(taken[-1]) + 1 if taken else 1
        marker = posixpath.join(root, COMMITS, f"{sequence:020d}")
        try:
            fs.write_text(spark, marker, version, overwrite=False)
        except Exception:
            if fs.exists(spark, marker):
                continue  # another writer took this sequence number; take the next one
            raise
        return target
    raise RuntimeError(f"could not commit a new version under {root}")


def retire(spark: SparkSession, root: str, version_path: str) -> None:
    """Withdraw a version this process wrote: its commit marker first, then its data.

    Only for versions the caller created itself, and never the current one.
    """
    version = posixpath.basename(version_path.rstrip("/"))
    if current_version_path(spark, root) == posixpath.join(root, DATA, version):
        raise ValueError("the current version cannot be retired")
    for name in _marker_names(spark, root):
        if _read_marker(spark, root, name) == version:
            fs.delete(spark, posixpath.join(root, COMMITS, name))
    fs.delete(spark, posixpath.join(root, DATA, version))


class Publisher:
    """Replaces a table repeatedly (e.g. once per micro-batch) and retires its own older
    versions, keeping the newest ``keep`` for readers that opened them."""

    def __init__(self, spark: SparkSession, root: str, keep: int = 3):
        self.spark, self.root, self.keep = spark, root, max(1, keep)
        self.written: list[str] = []

    def replace(self, df: DataFrame) -> str:
        target = replace(self.spark, df, self.root)
        self.written.append(target)
        while len(self.written) > self.keep:
            retire(self.spark, self.root, self.written.pop(0))
        return target
