"""Streaming jobs over the given tables.

Each job streams a table's files with a checkpoint in a fresh run folder,
drains what is available (the same queries run continuously with a
processing-time trigger) and returns the resulting table.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagelake.operators import reports
from triagelake.plans.ingest import refined_landed, start_additions
from triagelake.schemas import DOCUMENT_SCHEMA, GOLD_SCHEMA, HANDOFF_SCHEMA, LANDED_FILE_SCHEMA
from triagelake.sources.sinks import parquet_append
from triagelake.streaming import live, waits
from triagelake.streaming.sinks import drain
from triagelake.streaming.sources import stream_parquet_source, stream_table
from triagelake.tables import CHAT_SESSIONS, GOLD_SESSIONS, LANDED_FILES, read_gold_sessions, read_landed_files, table_path
from triagelake.workspace import new_run_dir


def _run(spark: SparkSession, job: str) -> tuple[str, str]:
    run = new_run_dir(spark, job)
    return run, posixpath.join(run, "_checkpoints")


def _gold_stream(spark, tables_dir):
    return stream_table(spark, tables_dir, GOLD_SESSIONS, GOLD_SCHEMA)


def _chat_stream(spark, tables_dir):
    return stream_table(spark, tables_dir, CHAT_SESSIONS, DOCUMENT_SCHEMA)


def live_gold_mirror(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mirror the gold files into a queryable copy, registered as the view ``gold_live``."""
    run, ckpt = _run(spark, "live_gold_mirror")
    mirror = posixpath.join(run, "mirror")
    drain(live.start_gold_mirror(_gold_stream(spark, tables_dir), mirror, ckpt))
    return live.register_mirror(spark, mirror, "gold_live")


LIVE_GOLD_MIRROR_SQL = """
SELECT * REPLACE (created_at_utc AT TIME ZONE 'UTC' AS created_at_utc) FROM gold_sessions
"""


def live_top_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the three busiest clients over all gold files as a live ranking."""
    run, ckpt = _run(spark, "live_top_clients")
    root = posixpath.join(run, "top_clients")
    drain(live.start_top_clients(spark, _gold_stream(spark, tables_dir), root, ckpt))
    return live.read_top_clients(spark, root)


LIVE_TOP_CLIENTS_SQL = """
SELECT client_id, client_name, count(*) AS qtd_atendimentos
FROM gold_sessions GROUP BY client_id, client_name
ORDER BY qtd_atendimentos DESC, client_id ASC NULLS FIRST, client_name ASC NULLS FIRST
LIMIT 3
"""


def streaming_channel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep running session counts per channel over all gold files."""
    run, ckpt = _run(spark, "streaming_channel_counts")
    root = posixpath.join(run, "channel_counts")
    drain(live.start_channel_counts(spark, _gold_stream(spark, tables_dir), root, ckpt))
    return live.read_result(spark, root, live.CHANNEL_COUNTS_SCHEMA)


STREAMING_CHANNEL_COUNTS_SQL = "SELECT channel, count(*) AS qtd FROM gold_sessions GROUP BY channel"


def streaming_client_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep each client's running count and mean of ratings over all gold files."""
    run, ckpt = _run(spark, "streaming_client_ratings")
    root = posixpath.join(run, "client_ratings")
    drain(live.start_client_ratings(spark, _gold_stream(spark, tables_dir), root, ckpt))
    return live.read_result(spark, root, live.CLIENT_RATINGS_SCHEMA)


STREAMING_CLIENT_RATINGS_SQL = """
SELECT client_id, count(nota_usuario) AS rated, avg(nota_usuario)::DOUBLE AS nota_media
FROM gold_sessions GROUP BY client_id
"""


def streaming_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count sessions per UTC hour of creation as the export streams in, with late data."""
    run, ckpt = _run(spark, "streaming_hourly_volume")
    root = posixpath.join(run, "hourly_volume")
    drain(live.start_hourly_volume(spark, _chat_stream(spark, tables_dir), root, ckpt))
    return live.read_result(spark, root, live.HOURLY_SCHEMA)


def streaming_dedup_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass each exported document id through once as the export streams in."""
    run, ckpt = _run(spark, "streaming_dedup_documents")
    out = posixpath.join(run, "documents")
    drain(live.start_document_dedup(_chat_stream(spark, tables_dir), out, ckpt))
    return live.read_sink(spark, out, DOCUMENT_SCHEMA)


def streaming_quality_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep running row and null counts per curated column of the streamed export."""
    run, ckpt = _run(spark, "streaming_quality_monitor")
    root = posixpath.join(run, "quality")
    drain(live.start_quality_monitor(spark, _chat_stream(spark, tables_dir), root, ckpt))
    return live.read_quality_monitor(spark, root)


def streaming_gold_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed files' new sessions into a table beside the gold history; returns the rows added."""
    run, ckpt = _run(spark, "streaming_gold_load")
    gold_path = posixpath.join(run, "gold")
    start_additions(spark, gold_path)
    landed = stream_table(spark, tables_dir, LANDED_FILES, LANDED_FILE_SCHEMA)
    drain(live.start_gold_load(spark, landed, gold_path, posixpath.join(run, "quarantine"), ckpt,
                               quality_path=posixpath.join(run, "quality"),
                               history_path=table_path(tables_dir, GOLD_SESSIONS)))
    return spark.read.schema(GOLD_SCHEMA).parquet(gold_path)


def live_view_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the thirteen reports against the live mirror while its stream is running.

    The mirror stream runs with a processing-time trigger; once it has taken
    in the files present, the reports are computed over the mirror and
    written, then the stream is stopped.  Returns (report, row as JSON).
    """
    run, ckpt = _run(spark, "live_view_reports")
    mirror = posixpath.join(run, "mirror")
    query = live.start_gold_mirror(_gold_stream(spark, tables_dir), mirror, ckpt,
                                   trigger={"processingTime": "2 seconds"})
    out = posixpath.join(run, "reports")
    try:
        query.processAllAvailable()
        view = live.register_mirror(spark, mirror, "gold_live")
        live.run_reports(view).write.mode("errorifexists").parquet(out)
    finally:
        query.stop()
    return spark.read.parquet(out)


FOLLOW_UP_SQL = """
SELECT mongo_id, client_id, user_ID, created_at_utc FROM gold_sessions
WHERE diagnostic = 'covid' AND Teve_contato_com_alguem_de_covid AND NOT atendimento_humano
"""


def live_sql_report(spark: SparkSession, tables_dir: str, sql: str = FOLLOW_UP_SQL) -> DataFrame:
    """Answer a SQL text over the streamed gold files, named ``gold_sessions`` in it.

    By default it lists risky sessions that no human has followed up.  The answer is also the view
    ``live_answer``.
    """
    run, ckpt = _run(spark, "live_sql_report")
    drain(live.start_sql_answer(spark, _gold_stream(spark, tables_dir), GOLD_SESSIONS, sql, "live_answer",
                                posixpath.join(run, "answer"), ckpt))
    return spark.table("live_answer")


LIVE_SQL_REPORT_SQL = """
SELECT mongo_id, client_id, user_ID, created_at_utc AT TIME ZONE 'UTC' AS created_at_utc FROM gold_sessions
WHERE diagnostic = 'covid' AND Teve_contato_com_alguem_de_covid AND NOT atendimento_humano
"""


def live_views_during_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per client before and after a load, counted by live views that run all the while.

    The views ``gold_live`` and ``client_counts_live`` follow the gold files and a folder beside
    them, into which the landed sessions are appended.  The result comes from the live counts, which
    must agree with the live copy.
    """
    run, ckpt = _run(spark, "live_views_during_load")
    added, mirror, every = posixpath.join(run, "added"), posixpath.join(run, "mirror"), {"processingTime": "1 second"}
    start_additions(spark, added)
    growing = lambda: _gold_stream(spark, tables_dir).union(stream_parquet_source(spark, added, GOLD_SCHEMA))
    views = [live.start_gold_mirror(growing(), mirror, posixpath.join(ckpt, "mirror"), every)]
    out = posixpath.join(run, "moves")
    try:
        views.append(live.start_client_counts(spark, growing(), posixpath.join(run, "counts"), posixpath.join(ckpt, "counts"),
                                              "client_counts_live", every))
        parquet_append(refined_landed(read_landed_files(spark, tables_dir)), added)
        for view in views:
            view.processAllAvailable()
        copied = reports.sessions_per_client(live.register_mirror(spark, mirror))
        counted = spark.table("client_counts_live")
        if not (copied.exceptAll(counted).isEmpty() and counted.exceptAll(copied).isEmpty()):
            raise RuntimeError("the live copy and the live counts differ")
        before = reports.sessions_per_client(read_gold_sessions(spark, tables_dir)).toDF("id", "name", "sessions_before")
        same = F.col("client_id").eqNullSafe(F.col("id")) & F.col("client_name").eqNullSafe(F.col("name"))
        (counted.join(before, same, "left")
                .select("client_id", "client_name", F.coalesce("sessions_before", F.lit(0)).alias("sessions_before"),
                        F.col("qtd_atendimentos").alias("sessions_after"))
                .write.parquet(out))
    finally:
        for view in views:
            view.stop()
    return spark.read.parquet(out)


def live_handoff_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each user waited for the human who answered, from the streams of sessions and hand-offs."""
    run, ckpt = _run(spark, "live_handoff_waits")
    out = posixpath.join(run, "waits")
    drain(waits.start_handoff_waits(_chat_stream(spark, tables_dir), stream_table(spark, tables_dir, "handoffs", HANDOFF_SCHEMA), out, ckpt))
    return live.read_sink(spark, out, waits.WAITS_SCHEMA)


def unanswered_handoff_alerts(spark: SparkSession, tables_dir: str, minutes: int = 30) -> DataFrame:
    """Alerts for users who were handed over to a human and had no answer for some minutes.

    Once both streams are drained the clock is set far ahead, and the query goes on from its
    checkpoint, so that every deadline passes.
    """
    run, ckpt = _run(spark, "unanswered_handoff_alerts")
    out, clock = posixpath.join(run, "alerts"), posixpath.join(run, "clock")
    for time in ("1970-01-01 00:00:00", "2200-01-01 00:00:00"):
        waits.tick(spark, clock, time)
        drain(waits.start_unanswered_alerts(
            _chat_stream(spark, tables_dir), stream_table(spark, tables_dir, "handoffs", HANDOFF_SCHEMA),
            stream_parquet_source(spark, clock, spark.read.parquet(clock).schema), out, ckpt, minutes))
    return live.read_sink(spark, out, waits.ALERTS_SCHEMA)


LIVE_HANDOFF_WAITS_SQL = """
WITH s AS (SELECT DISTINCT _id."$oid" AS mongo_id, client_id, try_cast(created_at."$date" AS TIMESTAMPTZ) AS started_at
           FROM chat_sessions WHERE regexp_full_match(created_at."$date", '.+T.+(Z|[+-][0-9:]+)'))
SELECT DISTINCT mongo_id, client_id, started_at, handed_at, (epoch_us(handed_at) - epoch_us(started_at)) / 1e6 AS wait_seconds
FROM s JOIN handoffs USING (mongo_id)
WHERE epoch_us(handed_at) - epoch_us(started_at) BETWEEN -60000000 AND 86400000000
"""

UNANSWERED_HANDOFF_ALERTS_SQL = """
WITH s AS (SELECT _id."$oid" AS mongo_id, bool_or(atendimento_humano) AS handed,
                  min(CASE WHEN regexp_full_match(created_at."$date", '.+T.+(Z|[+-][0-9:]+)') THEN try_cast(created_at."$date" AS TIMESTAMPTZ) END) AS t
           FROM chat_sessions GROUP BY 1)
SELECT mongo_id, t AS started_at, t + INTERVAL 30 MINUTE AS due_at FROM s
WHERE handed AND t IS NOT NULL AND mongo_id NOT IN (
    SELECT mongo_id FROM s JOIN handoffs h USING (mongo_id) WHERE handed_at <= t + INTERVAL 30 MINUTE)
"""
