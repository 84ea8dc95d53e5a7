"""Data-quality checks on the gold history and the raw export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagelake.operators import quality
from triagelake.operators.refine import object_id
from triagelake.schemas import MANDATORY_COLUMNS
from triagelake.tables import read_chat_sessions, read_table


def check_mandatory_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether gold has each mandatory column, read from the table's own stored schema."""
    gold = read_table(spark, tables_dir, "gold_sessions")
    return quality.check_columns_exist(spark, gold, MANDATORY_COLUMNS)


CHECK_MANDATORY_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT 'exists' AS "check", '{c}' AS "column", NULL::BIGINT AS element_count,
       NULL::BIGINT AS unexpected_count, NULL::DOUBLE AS unexpected_percent,
       EXISTS (SELECT 1 FROM information_schema.columns
               WHERE table_name = 'gold_sessions' AND column_name = '{c}') AS success"""
    for c in MANDATORY_COLUMNS)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per mandatory column of gold, all columns in one aggregate."""
    gold = read_table(spark, tables_dir, "gold_sessions")
    return quality.check_not_null(gold, MANDATORY_COLUMNS)


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"""SELECT 'not_null' AS "check", '{c}' AS "column", count(*) AS element_count,
       count(*) FILTER (WHERE "{c}" IS NULL) AS unexpected_count,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE round(100.0 * count(*) FILTER (WHERE "{c}" IS NULL) / count(*), 2)::DOUBLE END
         AS unexpected_percent,
       count(*) FILTER (WHERE "{c}" IS NULL) = 0 AS success
FROM gold_sessions""" for c in MANDATORY_COLUMNS)


def check_timestamp_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export creation times that are not valid ISO 8601 date-times."""
    docs = read_chat_sessions(spark, tables_dir)
    return quality.check_timestamp_format(docs, F.col("created_at").getField("$date"), "created_at")


def check_unique_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows whose document id occurs more than once, every copy counted."""
    return quality.check_unique(read_chat_sessions(spark, tables_dir), object_id(), "_id")


CHECK_UNIQUE_IDS_SQL = """
WITH k AS (SELECT _id."$oid" AS id, count(*) AS c FROM chat_sessions GROUP BY 1)
SELECT 'unique' AS "check", '_id' AS "column",
       coalesce(sum(c), 0)::BIGINT AS element_count,
       coalesce(sum(c) FILTER (WHERE id IS NOT NULL AND c > 1), 0)::BIGINT AS unexpected_count,
       CASE WHEN coalesce(sum(c) FILTER (WHERE id IS NOT NULL), 0) = 0 THEN NULL
            ELSE round(100.0 * coalesce(sum(c) FILTER (WHERE id IS NOT NULL AND c > 1), 0)
                       / sum(c) FILTER (WHERE id IS NOT NULL), 2)::DOUBLE END AS unexpected_percent,
       coalesce(sum(c) FILTER (WHERE id IS NOT NULL AND c > 1), 0) = 0 AS success
FROM k
"""
