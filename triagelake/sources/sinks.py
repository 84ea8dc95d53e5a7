"""Writing session data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def raw_json_sink(docs: DataFrame, path: str) -> None:
    """Land documents unchanged as JSON lines in a new folder (fails if it exists).

    JSON lines split across tasks on read, unlike one JSON array per file.  An
    empty frame writes an empty landing.
    """
    docs.write.mode("errorifexists").json(path)


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df`` (the silver table holds only the latest delta)."""
    df.write.mode("overwrite").parquet(path)


def parquet_append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Add ``df``'s rows to the table at ``path`` with no key check; existing files are untouched."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
