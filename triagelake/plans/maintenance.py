"""Gold-history maintenance: compaction, merges, backfills, partitioned rewrites
and de-duplication of the raw export."""

from __future__ import annotations

import math
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagelake.operators import history
from triagelake.operators.audits import null_columns
from triagelake.operators.dedup import deduplicate
from triagelake.operators.refine import object_id, refine_documents
from triagelake.plans.ingest import refined_landed
from triagelake.schemas import GOLD_COLUMNS, GOLD_SCHEMA
from triagelake.sources import versioned
from triagelake.tables import read_chat_sessions, read_gold_sessions, read_landed_files
from triagelake.workspace import new_run_dir

# Target rows per file of the partitioned rewrite.
ROWS_PER_FILE = 2_000_000


def gold_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite gold with one row per session id, published atomically as a new table version."""
    root = posixpath.join(new_run_dir(spark, "gold_compaction"), "gold")
    versioned.replace(spark, history.compact(read_gold_sessions(spark, tables_dir)), root)
    return versioned.read_current(spark, root, GOLD_SCHEMA)


def gold_upsert_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge refined landed documents into gold by mongo_id, incoming versions winning.

    The landed bodies are parsed and refined once, into a table in the run
    folder; the merge reads that table, so it never parses them again.
    """
    run = new_run_dir(spark, "gold_upsert_merge")
    incoming_path, root = posixpath.join(run, "incoming"), posixpath.join(run, "gold")
    (refined_landed(read_landed_files(spark, tables_dir), once_per_file=False)
        .write.mode("errorifexists").parquet(incoming_path))
    merged = history.upsert_by_id(read_gold_sessions(spark, tables_dir),
                                  spark.read.schema(GOLD_SCHEMA).parquet(incoming_path))
    versioned.replace(spark, merged, root)
    return versioned.read_current(spark, root, GOLD_SCHEMA)


def partitioned_rewrite(gold: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write gold partitioned by month, one folder per period (null in its own).

    Rows per month are counted first: one small aggregate over the time
    column, one row per month.  Each month is then split into
    ``ceil(rows / rows_per_file)`` buckets by a deterministic hash of the
    row, and each bucket is a shuffle partition of its own.  A busy month is
    written by proportionally many tasks and a quiet one by one, so files
    and tasks stay near the target size however the months are skewed, and a
    retried task rewrites exactly the same rows.
    """
    dated = history.with_period(gold)
    counts = {r["period"]: r["n"] for r in dated.groupBy("period").agg(F.count(F.lit(1)).alias("n")).collect()}
    buckets = {period: max(1, math.ceil(n / rows_per_file)) for period, n in counts.items()}
    row_hash, place, first = F.xxhash64(*GOLD_COLUMNS), F.lit(0), 0
    for period, n in buckets.items():
        place = F.when(F.col("period").eqNullSafe(F.lit(period)), first + F.pmod(row_hash, F.lit(n))).otherwise(place)
        first += n
    (dated.repartitionById(max(1, first), place.cast("int"))
          .write.mode("errorifexists").partitionBy("period").parquet(path))


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """The month-partitioned gold table with its period column."""
    schema = T.StructType([*GOLD_SCHEMA.fields, T.StructField("period", T.StringType(), True)])
    return spark.read.schema(schema).parquet(path).select(*GOLD_COLUMNS, "period")


def gold_partitioned_rewrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the gold history partitioned by month and read it back."""
    path = posixpath.join(new_run_dir(spark, "gold_partitioned_rewrite"), "gold_by_month")
    partitioned_rewrite(read_gold_sessions(spark, tables_dir), path)
    return read_partitioned(spark, path)


GOLD_PARTITIONED_REWRITE_SQL = """
SELECT * REPLACE (created_at_utc AT TIME ZONE 'UTC' AS created_at_utc),
       strftime(created_at_utc AT TIME ZONE 'UTC', '%Y-%m') AS period
FROM gold_sessions
"""


def gold_backfill_from_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild a curated table from the whole export, one row per session id, in the gold schema."""
    root = posixpath.join(new_run_dir(spark, "gold_backfill_from_source"), "gold")
    refined = refine_documents(read_chat_sessions(spark, tables_dir))
    versioned.replace(spark, deduplicate(refined, ["mongo_id"]), root)
    return versioned.read_current(spark, root, GOLD_SCHEMA)


def gold_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions the gold history holds more than once, with copies and distinct variants."""
    return history.duplicate_audit(read_gold_sessions(spark, tables_dir))


GOLD_DUPLICATE_AUDIT_SQL = """
WITH v AS (SELECT mongo_id, count(*) AS c FROM gold_sessions WHERE mongo_id IS NOT NULL
           GROUP BY ALL_COLUMNS_PLACEHOLDER)
SELECT mongo_id, sum(c)::BIGINT AS copies, count(*) AS variants FROM v GROUP BY mongo_id HAVING sum(c) > 1
""".replace("ALL_COLUMNS_PLACEHOLDER", ", ".join(GOLD_COLUMNS))


def deduplicate_sessions(spark: SparkSession, tables_dir: str, order_by=None) -> DataFrame:
    """One raw document per ``_id.$oid``; the first by ``order_by`` when given."""
    docs = read_chat_sessions(spark, tables_dir)
    return deduplicate(docs, [object_id()], order_by)


def quarantine_invalid_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine raw documents; complete rows flow on, incomplete ones are quarantined with reasons.

    One pass writes both: a table partitioned by ``quarantined``.  Returns the
    quarantined rows (mongo_id, failed_columns).
    """
    path = posixpath.join(new_run_dir(spark, "quarantine_invalid_documents"), "refined")
    flagged = null_columns(refine_documents(read_chat_sessions(spark, tables_dir)))
    (flagged.withColumn("quarantined", F.size("failed_columns") > 0)
            .write.mode("errorifexists").partitionBy("quarantined").parquet(path))
    return read_quarantined(spark, path)


def _read_flagged(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([*GOLD_SCHEMA.fields,
                           T.StructField("failed_columns", T.ArrayType(T.StringType()), True),
                           T.StructField("quarantined", T.BooleanType(), True)])
    return spark.read.schema(schema).parquet(path)


def read_quarantined(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined rows written by :func:`quarantine_invalid_documents`."""
    return _read_flagged(spark, path).where(F.col("quarantined")).select("mongo_id", "failed_columns")


def complete_documents(spark: SparkSession, path: str) -> DataFrame:
    """The complete rows written by :func:`quarantine_invalid_documents`."""
    return _read_flagged(spark, path).where(~F.col("quarantined")).select(*GOLD_COLUMNS)
