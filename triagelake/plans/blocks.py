"""Jobs that apply one building-block operator to the given tables.

They show each operator on real data and let it be checked on its own:
scans and marks over the landed files and the export, the Extended-JSON
unwrapping and curated projection, timestamp parsing, explode and filters
over the gold history, and the regex and uniqueness checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagelake.functions import time as timefn
from triagelake.operators import filters, quality, refine, reports
from triagelake.plans.ingest import landed_mark
from triagelake.sources import documents
from triagelake.tables import read_chat_sessions, read_gold_sessions, read_landed_files


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row, ``mark``: the greatest creation instant over the landed documents."""
    return documents.high_water_mark(documents.landed_creation_times(read_landed_files(spark, tables_dir)))


def incremental_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export documents created strictly after the landed mark (all of them without one)."""
    mark = landed_mark(documents.landed_creation_times(read_landed_files(spark, tables_dir)))
    return documents.incremental_scan(read_chat_sessions(spark, tables_dir), mark)


def unwrap_extended_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export documents with ``_id.$oid`` and ``created_at.$date`` lifted to mongo_id and created_at_utc."""
    return refine.unwrap_extended_json(read_chat_sessions(spark, tables_dir))


def curated_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export documents as curated 14-column rows (answers by position)."""
    return refine.curated_projection(refine.unwrap_extended_json(read_chat_sessions(spark, tables_dir)))


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export document's creation text and the instant it parses to (null when invalid)."""
    text = F.col("created_at").getField("$date")
    return read_chat_sessions(spark, tables_dir).select(
        refine.object_id().alias("mongo_id"), text.alias("created_at"),
        timefn.parse_timestamp(text).alias("created_instant"))


def explode_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows with one row per symptom element beside all their columns."""
    return filters.explode_array(read_gold_sessions(spark, tables_dir), "symptoms", "symptom")


def filter_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows of the busiest client_id (most rows; ties: smallest id)."""
    gold = read_gold_sessions(spark, tables_dir)
    client_id, _ = reports.busiest_client(gold)
    return filters.filter_equals(gold, "client_id", client_id)


def filter_compound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symptom mentions other than headache by the busiest client's most frequent name."""
    gold = read_gold_sessions(spark, tables_dir)
    _, client_name = reports.busiest_client(gold)
    mentions = filters.explode_array(gold, "symptoms", "symptom")
    return filters.filter_compound(mentions, {"client_name": client_name}, {"symptom": "dor_de_cabeca"})


def check_regex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold creation times whose text lacks the date-time shape."""
    return quality.check_regex(read_gold_sessions(spark, tables_dir), "created_at_utc")


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows whose mongo_id occurs more than once, every copy counted."""
    return quality.check_unique(read_gold_sessions(spark, tables_dir), F.col("mongo_id"), "mongo_id")


_GOLD_UTC = "* REPLACE (created_at_utc AT TIME ZONE 'UTC' AS created_at_utc)"

EXPLODE_ARRAY_SQL = f"SELECT {_GOLD_UTC}, unnest(symptoms) AS symptom FROM gold_sessions"

_BUSIEST_ID = """(SELECT client_id FROM gold_sessions WHERE client_id IS NOT NULL
                  GROUP BY client_id ORDER BY count(*) DESC, client_id LIMIT 1)"""

FILTER_EQUALS_SQL = f"SELECT {_GOLD_UTC} FROM gold_sessions WHERE client_id = {_BUSIEST_ID}"

FILTER_COMPOUND_SQL = f"""
WITH name AS (SELECT client_name FROM gold_sessions
              WHERE client_id = {_BUSIEST_ID} AND client_name IS NOT NULL
              GROUP BY client_name ORDER BY count(*) DESC, client_name LIMIT 1),
     m AS (SELECT {_GOLD_UTC}, unnest(symptoms) AS symptom FROM gold_sessions)
SELECT * FROM m WHERE client_name = (SELECT client_name FROM name) AND symptom <> 'dor_de_cabeca'
"""

CHECK_UNIQUE_SQL = """
WITH k AS (SELECT mongo_id AS id, count(*) AS c FROM gold_sessions GROUP BY 1)
SELECT 'unique' AS "check", 'mongo_id' AS "column",
       coalesce(sum(c), 0)::BIGINT AS element_count,
       coalesce(sum(c) FILTER (WHERE id IS NOT NULL AND c > 1), 0)::BIGINT AS unexpected_count,
       CASE WHEN coalesce(sum(c) FILTER (WHERE id IS NOT NULL), 0) = 0 THEN NULL
            ELSE round(100.0 * coalesce(sum(c) FILTER (WHERE id IS NOT NULL AND c > 1), 0)
                       / sum(c) FILTER (WHERE id IS NOT NULL), 2)::DOUBLE END AS unexpected_percent,
       coalesce(sum(c) FILTER (WHERE id IS NOT NULL AND c > 1), 0) = 0 AS success
FROM k
"""
