"""Streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from triagelake.sources import fs
from triagelake.tables import table_path


def stream_parquet_source(spark: SparkSession, path: str, schema: StructType,
                          glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Existing and newly arriving Parquet files under ``path`` as a stream.

    ``glob`` restricts the files taken (for a folder that holds other tables
    too); ``max_files`` bounds the files per micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType,
                 max_files: int | None = None) -> DataFrame:
    """A table of a tables directory, a file or a folder on any file system, as a stream of its files."""
    table = table_path(tables_dir, name)
    if fs.is_dir(spark, table):
        return stream_parquet_source(spark, table, schema, max_files=max_files)
    return stream_parquet_source(spark, tables_dir, schema, glob=f"{name}.parquet", max_files=max_files)


def stream_sql(spark: SparkSession, stream: DataFrame, view: str, sql: str) -> DataFrame:
    """Name a stream as a temporary view and run SQL over it, giving another stream."""
    stream.createOrReplaceTempView(view)
    return spark.sql(sql)
