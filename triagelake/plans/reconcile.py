"""Resume points, arrival lag and reconciliation between the source export,
the landed files and the gold history."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagelake.functions.time import insert_time_from_object_id, unshift_timezone
from triagelake.operators import audits, history
from triagelake.operators.history import not_yet_published
from triagelake.operators.refine import created_instant, object_id, refine_documents
from triagelake.plans.ingest import enforced_schema_scan, start_additions
from triagelake.sources.documents import landed_creation_times, landed_documents
from triagelake.sources.sinks import parquet_append
from triagelake.tables import GOLD_SESSIONS, read_chat_sessions, read_gold_sessions, read_landed_files, table_path
from triagelake.workspace import new_run_dir, write_and_read


def resume_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest creation instant already landed and latest already published (as UTC instants).

    One job: both inputs are unioned as two columns and reduced by one
    aggregate, so no join is needed.
    """
    landed = landed_creation_times(read_landed_files(spark, tables_dir)).select(
        created_instant().alias("landed"), F.lit(None).cast("timestamp").alias("published"))
    gold = read_gold_sessions(spark, tables_dir).select(
        F.lit(None).cast("timestamp").alias("landed"), unshift_timezone("created_at_utc").alias("published"))
    return landed.unionByName(gold).agg(F.max("landed").alias("landed_mark"),
                                        F.max("published").alias("gold_mark"))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export documents inserted more than an hour after their creation."""
    return audits.late_arrival_report(read_chat_sessions(spark, tables_dir))


def skipped_by_mark(gold: DataFrame, source: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Source documents created at or before gold's mark that were neither landed nor published.

    The mark is one scalar; the source ids are then anti-joined with gold's
    and the landed documents' ids (each side shuffled once on the id).
    Returns mongo_id, created_at and inserted_at, one row per id.
    """
    mark = gold.agg(F.unix_micros(F.max(unshift_timezone("created_at_utc"))).alias("m")).first()["m"]
    if mark is None:
        return source.select(object_id().alias("mongo_id"), created_instant().alias("created_at"),
                             insert_time_from_object_id(object_id()).alias("inserted_at")).where(F.lit(False))
    candidates = (source.select(object_id().alias("mongo_id"), created_instant().alias("created_at"))
                        .where(F.col("mongo_id").isNotNull() & F.col("created_at").isNotNull()
                               & (F.col("created_at") <= F.timestamp_micros(F.lit(mark))))
                        .groupBy("mongo_id").agg(F.min("created_at").alias("created_at")))
    published = gold.select("mongo_id").where(F.col("mongo_id").isNotNull())
    landed = (landed_documents(landed_files, once_per_file=False, columns=["_id"])
              .select(object_id().alias("mongo_id")).where(F.col("mongo_id").isNotNull()))
    return (candidates.join(published, "mongo_id", "left_anti")
                      .join(landed, "mongo_id", "left_anti")
                      .select("mongo_id", "created_at",
                              insert_time_from_object_id(F.col("mongo_id")).alias("inserted_at")))


def mark_gap_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export documents the creation-time mark skipped for good."""
    return skipped_by_mark(read_gold_sessions(spark, tables_dir), read_chat_sessions(spark, tables_dir),
                           read_landed_files(spark, tables_dir))


def gold_gap_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the sessions the creation-time mark skipped for good; returns gold afterwards.

    The skipped ids (see :func:`skipped_by_mark`) select their source
    documents, which are refined and appended once per id; the id check
    against gold makes a rerun add nothing.  The skipped ids are written once,
    so landed bodies are parsed once, and the sessions are written beside the
    gold history.
    """
    gold_path = posixpath.join(new_run_dir(spark, "gold_gap_backfill"), "gold")
    start_additions(spark, gold_path)
    gold = read_gold_sessions(spark, tables_dir)
    source = read_chat_sessions(spark, tables_dir)
    skipped = write_and_read(skipped_by_mark(gold, source, read_landed_files(spark, tables_dir)).select("mongo_id"), "skipped_sessions")
    documents = source.join(skipped, object_id() == F.col("mongo_id"), "left_semi")
    parquet_append(not_yet_published(refine_documents(documents), gold), gold_path)
    return enforced_schema_scan(spark, table_path(tables_dir, GOLD_SESSIONS), gold_path)


def gold_source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session ids in both gold and the export, or in only one, with their rows."""
    return history.source_reconciliation(read_gold_sessions(spark, tables_dir),
                                         read_chat_sessions(spark, tables_dir))


GOLD_SOURCE_RECONCILIATION_SQL = """
WITH g AS (SELECT mongo_id AS id, count(*) AS rows_gold FROM gold_sessions
           WHERE mongo_id IS NOT NULL GROUP BY 1),
     s AS (SELECT _id."$oid" AS id, count(*) AS rows_source FROM chat_sessions
           WHERE _id."$oid" IS NOT NULL GROUP BY 1)
SELECT CASE WHEN rows_gold IS NOT NULL AND rows_source IS NOT NULL THEN 'both'
            WHEN rows_gold IS NOT NULL THEN 'gold_only' ELSE 'source_only' END AS status,
       count(*) AS ids, coalesce(sum(rows_gold), 0)::BIGINT AS rows_gold,
       coalesce(sum(rows_source), 0)::BIGINT AS rows_source
FROM g FULL OUTER JOIN s USING (id) GROUP BY 1
"""
