"""Where the named input tables live and how to open them.

A *tables directory* holds one Parquet dataset per table, named
``<table>.parquet``.  Each table may be a single file or a folder of files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from triagelake.schemas import DOCUMENT_SCHEMA, GOLD_SCHEMA, LANDED_FILE_SCHEMA

CHAT_SESSIONS = "chat_sessions"
GOLD_SESSIONS = "gold_sessions"
LANDED_FILES = "landed_files"
CLIENT_DIRECTORY = "client_directory"


def table_path(tables_dir: str, name: str) -> str:
    """The path of a named table in a tables directory."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Open a table with the schema stored in its Parquet footers."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_chat_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw session documents, read through the declared document schema."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(table_path(tables_dir, CHAT_SESSIONS))


def read_gold_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published gold history, read through the fixed 14-column schema."""
    return spark.read.schema(GOLD_SCHEMA).parquet(table_path(tables_dir, GOLD_SESSIONS))


def read_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed extraction files, read through their declared schema."""
    return spark.read.schema(LANDED_FILE_SCHEMA).parquet(table_path(tables_dir, LANDED_FILES))


def read_client_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client directory with its stored schema."""
    return read_table(spark, tables_dir, CLIENT_DIRECTORY)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """A snapshot of a Parquet table with the schema stored in its footers."""
    return spark.read.parquet(path)
