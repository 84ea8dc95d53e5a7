"""Raw session documents: exports, landed extraction files and JSON landings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagelake.functions.time import utc_date
from triagelake.operators.joins import sized_broadcast
from triagelake.operators.refine import created_instant
from triagelake.schemas import DOCUMENT_COLUMNS, DOCUMENT_SCHEMA
from triagelake.sources.json_arrays import fitted, read_arrays


def document_scan(spark: SparkSession, path: str, schema: T.StructType = DOCUMENT_SCHEMA) -> DataFrame:
    """Exported documents stored as JSON lines, read in parallel with a declared schema."""
    return spark.read.schema(schema).json(path)


def multiline_json_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """One row per element of JSON array files.  Each file is one task, so prefer JSON lines."""
    reader = spark.read.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_array_files(files: DataFrame, folder: str) -> None:
    """Write each ``body`` as a file of its own: its ``file_name`` on the first line, then the JSON array.

    All files lie in one folder, so that their number doesn't burden the file system's listing.
    """
    (files.select(F.concat_ws("\n", "file_name", "body").alias("value"))
          .write.mode("errorifexists").option("maxRecordsPerFile", 1).text(folder))


def json_array_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name`` and ``body`` of each file that :func:`write_array_files` wrote to ``folder``."""
    name_end = F.locate("\n", "value")
    return (spark.read.text(folder, wholetext=True)
                 .select(F.substr("value", F.lit(1), name_end - 1).alias("file_name"),
                         F.substr("value", name_end + 1).alias("body")))


def high_water_mark(docs: DataFrame) -> DataFrame:
    """One row, ``mark``: the greatest creation instant (the maximum, not the last); null when none."""
    return docs.agg(F.max(created_instant()).alias("mark"))


def incremental_scan(docs: DataFrame, mark) -> DataFrame:
    """Documents created strictly after ``mark``; all of them, null times included, when ``mark`` is None.

    ``mark`` is epoch microseconds (an ``int``) or anything Spark casts to a timestamp.
    """
    if mark is None:
        return docs
    bound = F.timestamp_micros(F.lit(mark)) if isinstance(mark, int) else F.lit(mark).cast("timestamp")
    return docs.where(created_instant() > bound)


def distinct_landed_files(landed: DataFrame) -> DataFrame:
    """One row per file name; rows sharing a name are copies of one registration.

    Bodies are large and repeated names rare, so only names are shuffled to
    find the repeated ones.  That set is broadcast after a size check; files
    registered once pass through without a shuffle, and only the copies of
    repeated names are de-duplicated.
    """
    repeated = (landed.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
                      .where(F.col("n") > 1).select("file_name"))
    repeated = sized_broadcast(repeated)
    once = landed.join(repeated, "file_name", "left_anti")
    copies = landed.join(repeated, "file_name", "left_semi").dropDuplicates(["file_name"])
    return once.unionByName(copies)


def parse_bodies(landed: DataFrame, columns: Sequence[str] = DOCUMENT_COLUMNS) -> DataFrame:
    """The other columns of ``landed``, ``readable``, and a ``document`` for each element of each ``body``.

    A body is readable if it is one JSON array.  A field that is missing, JSON null or of the wrong JSON
    type is null while the document's other fields keep their values; unknown fields are dropped.
    An element that isn't an object is a document without values.  Only the ``columns`` are built.
    Unreadable and empty bodies have one row, whose ``document`` is null.
    """
    kind = T.StructType([f for f in DOCUMENT_SCHEMA if f.name in columns])
    read, nothing = fitted(kind), dict.fromkeys(kind.names)
    return read_arrays(landed, "body", kind, lambda value, _: read(value) or nothing).withColumnRenamed("element", "document")


def parsed_documents(parsed: DataFrame, *keep: str) -> DataFrame:
    """The ``keep`` columns and the fields of each document of :func:`parse_bodies`."""
    return parsed.where(F.col("document").isNotNull()).select(*keep, "document.*")


def parse_landed_files(landed: DataFrame) -> DataFrame:
    """``file_name`` and the fields of every document of every readable landed file.

    Registration copies of one file name count once.
    """
    return parsed_documents(parse_bodies(distinct_landed_files(landed).select("file_name", "body")), "file_name")


def landed_documents(landed: DataFrame, once_per_file: bool = True, columns: Sequence[str] = DOCUMENT_COLUMNS) -> DataFrame:
    """The documents of :func:`parse_landed_files` without the file name, or only some ``columns`` of them.

    ``once_per_file=False`` skips the de-duplication of registration copies for uses that copies
    cannot change, such as a maximum or a set of ids.
    """
    files = distinct_landed_files(landed) if once_per_file else landed
    return parsed_documents(parse_bodies(files.select("body"), columns))


def landed_creation_times(landed: DataFrame) -> DataFrame:
    """``created_at`` of every landed document, copies included: all that a mark needs."""
    return landed_documents(landed, once_per_file=False, columns=["created_at"])


def invalid_landed_files(landed: DataFrame) -> DataFrame:
    """Names (and landing times) of files whose body is not a JSON array."""
    return unreadable_files(parse_bodies(distinct_landed_files(landed).select("file_name", "landed_at", "body"), ["_id"]))


def unreadable_files(parsed: DataFrame) -> DataFrame:
    """Names and landing times of the unreadable files of :func:`parse_bodies`."""
    return parsed.where(~F.col("readable")).select("file_name", "landed_at")


def landed_file_inventory(landed: DataFrame) -> DataFrame:
    """Per UTC landing day: distinct files, unreadable files, empty files and documents.

    No document is built; elements are counted where their file is read.
    """
    counted = read_arrays(distinct_landed_files(landed).select("file_name", "landed_at", "body"), "body", T.BooleanType(),
                          lambda *_: True)
    files = (counted.groupBy("file_name", "landed_at")
                    .agg(F.bool_and("readable").alias("readable"), F.count("element").alias("n")))
    return (files.groupBy(utc_date("landed_at").alias("day"))
                 .agg(F.count(F.lit(1)).alias("files"),
                      F.count_if(~F.col("readable")).alias("invalid_files"),
                      F.count_if(F.col("readable") & (F.col("n") == 0)).alias("empty_files"),
                      F.sum("n").alias("documents")))
