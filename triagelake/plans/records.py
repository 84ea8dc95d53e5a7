"""Jobs that keep or publish tables derived from the session history."""

from __future__ import annotations

import posixpath

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from triagelake.operators import mending, records
from triagelake.operators.joins import sized_broadcast
from triagelake.operators.refine import object_id, refine_documents
from triagelake.schemas import GOLD_COLUMNS, GOLD_SCHEMA
from triagelake.plans.ingest import refined_landed
from triagelake.sources import versioned
from triagelake.sources.documents import distinct_landed_files, json_array_files, landed_documents, write_array_files
from triagelake.tables import read_chat_sessions, read_gold_sessions, read_landed_files
from triagelake.workspace import new_run_dir


def gold_stale_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published sessions whose source document has changed since, with the outdated columns."""
    return records.stale_sessions(read_gold_sessions(spark, tables_dir), refine_documents(read_chat_sessions(spark, tables_dir)))


def user_master_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per user, written as a table that each run replaces whole."""
    root = posixpath.join(new_run_dir(spark, "user_master_table"), "users")
    versioned.replace(spark, records.user_records(read_gold_sessions(spark, tables_dir)), root)
    return versioned.read_current(spark, root)


def research_export(spark: SparkSession, tables_dir: str, salt: str = "research", k: int = 5) -> DataFrame:
    """The history without identities, written as a table beside the number of rows held back."""
    run = new_run_dir(spark, "research_export")
    export, held_back = records.without_identities(read_gold_sessions(spark, tables_dir), salt, k)
    held_back.write.parquet(posixpath.join(run, "held_back"))
    export.write.parquet(posixpath.join(run, "sessions"))
    return spark.read.parquet(posixpath.join(run, "sessions"))


def client_daily_summary_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary per client after a new load, without reading the history a second time."""
    root = posixpath.join(new_run_dir(spark, "client_daily_summary"), "summary")
    records.add_to_summary(read_gold_sessions(spark, tables_dir), root, "history")
    records.add_to_summary(refined_landed(read_landed_files(spark, tables_dir)), root, "landed")
    return records.read_summary(spark, root)


def landed_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and value types of the landed documents, read from a folder with a file per landed array."""
    landed = read_landed_files(spark, tables_dir)
    folder = posixpath.join(new_run_dir(spark, "landed_schema_drift"), "files")
    write_array_files(distinct_landed_files(landed), folder)
    times = landed.groupBy("file_name").agg(F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))
    return records.schema_drift(json_array_files(spark, folder).join(sized_broadcast(times), "file_name"))


def landed_file_salvage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole documents of landed files that were cut off, which no later extraction fetches again.

    They are landed anew as JSON lines with all their fields, beside a report of what each file gave.
    """
    run = new_run_dir(spark, "landed_file_salvage")
    found = mending.whole_documents(distinct_landed_files(read_landed_files(spark, tables_dir)))
    found.write.parquet(posixpath.join(run, "found"))
    found = spark.read.schema(found.schema).parquet(posixpath.join(run, "found"))
    documents = found.where(F.col("element").isNotNull())
    # line breaks stand only between a document's values, never within them
    documents.select(F.translate("element.text", "\r\n", "  ")).write.text(posixpath.join(run, "landing"))
    found.groupBy("file_name").agg(F.count("element").alias("documents")).write.parquet(posixpath.join(run, "report"))
    return documents.select("file_name", "element.document.*")


def gold_answer_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold with the triage answers that were lost because a document listed them in another order.

    The repaired history replaces the table as a whole; the number of restored answers is written beside it.
    """
    run = new_run_dir(spark, "gold_answer_repair")
    repaired = mending.with_source_answers(read_gold_sessions(spark, tables_dir), read_chat_sessions(spark, tables_dir))
    kinds, restored = ["restored_days", "restored_contact"], Observation("restored_answers")
    versioned.replace(spark, repaired.observe(restored, *[F.count_if(k).alias(k) for k in kinds]).select(*GOLD_COLUMNS), posixpath.join(run, "gold"))
    counts = [(k, restored.get.get(k, 0)) for k in kinds]
    spark.createDataFrame(counts, "kind string, answers long").write.parquet(posixpath.join(run, "report"))
    return versioned.read_current(spark, posixpath.join(run, "gold"), GOLD_SCHEMA)


def user_erasure(spark: SparkSession, tables_dir: str, users: Sequence[str] | None = None) -> DataFrame:
    """Write gold and the landed files anew without some users, and count what both hold afterwards.

    By default these are the ten users with most sessions in gold.
    """
    run = new_run_dir(spark, "user_erasure")
    gold, files = read_gold_sessions(spark, tables_dir), distinct_landed_files(read_landed_files(spark, tables_dir))
    users = mending.busiest_users(gold, 10) if users is None else users
    kept, rewritten = mending.without_users(gold, files, users)
    versioned.replace(spark, kept, posixpath.join(run, "gold"))
    versioned.replace(spark, rewritten, posixpath.join(run, "landed_files"))
    documents = landed_documents(versioned.read_current(spark, posixpath.join(run, "landed_files")), columns=["_id", "user_ID"])
    sessions = versioned.read_current(spark, posixpath.join(run, "gold")).select(F.lit("gold").alias("layer"), "mongo_id", "user_ID")
    return (sessions.union(documents.select(F.lit("landed"), object_id(), "user_ID"))
                    .groupBy("layer", "mongo_id", "user_ID").agg(F.count("*").alias("rows")))


RESEARCH_EXPORT_SQL = """
WITH g AS (SELECT *, strftime(created_at_utc AT TIME ZONE 'UTC', '%Y-%m') AS period FROM gold_sessions),
     k AS (SELECT client_id, period FROM g GROUP BY 1, 2 HAVING count(DISTINCT user_ID) >= 5)
SELECT sha256('research' || mongo_id) AS session_code, sha256('research' || user_ID) AS user_code, g.client_id, g.period,
       channel, services, symptoms, Quantos_dias_suspeitando_covid, Teve_contato_com_alguem_de_covid, diagnostic,
       atendimento_humano, nota_usuario
FROM g JOIN k ON g.client_id IS NOT DISTINCT FROM k.client_id AND g.period IS NOT DISTINCT FROM k.period
"""

USER_MASTER_TABLE_SQL = r"""
WITH g AS (SELECT * FROM gold_sessions WHERE user_ID IS NOT NULL AND mongo_id IS NOT NULL),
     v AS (SELECT user_ID, mongo_id, 'name' AS c, trim(nfc_normalize(name), E' \t\n\r\f\v') AS v FROM g
           UNION SELECT user_ID, mongo_id, 'client_id', client_id FROM g
           UNION SELECT user_ID, mongo_id, 'channel', trim(nfc_normalize(channel), E' \t\n\r\f\v') FROM g),
     n AS (SELECT user_ID, c, v, row_number() OVER (PARTITION BY user_ID, c ORDER BY count(*) DESC, v) AS place
           FROM v WHERE v <> '' GROUP BY 1, 2, 3),
     m AS (SELECT user_ID, max(v) FILTER (WHERE c = 'name') AS name, max(v) FILTER (WHERE c = 'client_id') AS client_id,
                  max(v) FILTER (WHERE c = 'channel') AS channel FROM n WHERE place = 1 GROUP BY 1),
     t AS (SELECT user_ID, count(DISTINCT mongo_id) AS sessions, min(created_at_utc) AT TIME ZONE 'UTC' AS first_seen,
                  max(created_at_utc) AT TIME ZONE 'UTC' AS last_seen FROM g GROUP BY 1)
SELECT user_ID, sessions, name, client_id, channel, first_seen, last_seen FROM t LEFT JOIN m USING (user_ID)
"""
