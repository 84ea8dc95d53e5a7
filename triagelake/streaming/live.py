"""Live views: a mirror of the gold history, running counts and rankings,
hourly volume with late data, de-duplication of the export, quality counters
and the exactly-once streaming load of landed files into gold."""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from triagelake.operators import reports
from triagelake.operators.history import not_yet_published
from triagelake.operators.refine import created_instant, object_id, refine_documents
from triagelake.schemas import DOCUMENT_COLUMNS, GOLD_COLUMNS, GOLD_SCHEMA, MANDATORY_COLUMNS
from triagelake.sources import fs, versioned
from triagelake.sources.documents import distinct_landed_files, parse_bodies, parsed_documents, unreadable_files
from triagelake.sources.sinks import parquet_append
from triagelake.streaming.sinks import append_to_files, publish_complete, unique_name, upsert_updates, with_trigger
from triagelake.streaming.sources import stream_sql

# Creation instants may trail the newest one seen by this much and still count.
HOURLY_LATENESS = "11 days"


# --------------------------------------------------------------------------- gold mirror

def start_gold_mirror(gold_stream: DataFrame, mirror_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Copy every newly appended gold file into a queryable mirror (exactly once)."""
    return append_to_files(gold_stream.select(*GOLD_COLUMNS), mirror_path, checkpoint,
                           "gold_mirror", trigger)


def stream_append_view(spark: SparkSession, stream: DataFrame, name: str, path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """A growing, queryable copy of a stream: appended to a Parquet sink, read back as view ``name``.

    Unlike a memory sink the copy lives in shared storage, not driver memory,
    and resumes exactly once from its checkpoint.  The view is registered
    once the first micro-batch has committed.
    """
    query = append_to_files(stream, path, checkpoint, name, trigger)
    if trigger:
        query.processAllAvailable()
    else:
        query.awaitTermination()
    read_sink(spark, path, stream.schema).createOrReplaceTempView(name)
    return query


def register_mirror(spark: SparkSession, mirror_path: str, view: str = "gold_live") -> DataFrame:
    """Name the mirror as a view, distinct from any source view, and return it.

    Reading the sink folder goes through its metadata log, so only committed
    micro-batches are visible.
    """
    mirror = read_sink(spark, mirror_path, GOLD_SCHEMA)
    mirror.createOrReplaceTempView(view)
    return mirror


def read_sink(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Rows committed to a Parquet file sink; empty when the stream has not written yet."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# --------------------------------------------------------------------------- running aggregates

def read_result(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest published version of a running result; empty before the first batch."""
    path = versioned.current_version_path(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


TOP_CLIENTS_SCHEMA = T.StructType([
    T.StructField("client_id", T.StringType()), T.StructField("client_name", T.StringType()),
    T.StructField("qtd_atendimentos", T.LongType())])


def stream_top_clients(spark: SparkSession, gold_stream: DataFrame, root: str, checkpoint: str,
                       k: int = 3, trigger: dict | None = None) -> StreamingQuery:
    """Alias of :func:`start_top_clients`."""
    return start_top_clients(spark, gold_stream, root, checkpoint, k, trigger)


def start_top_clients(spark: SparkSession, gold_stream: DataFrame, root: str, checkpoint: str,
                      k: int = 3, trigger: dict | None = None) -> StreamingQuery:
    """Count sessions per client over all history; publish the top ``k`` after every batch.

    State is one count per (client_id, client_name); the ranking is taken
    from the small complete result of each batch.
    """
    counts = reports.sessions_per_client(gold_stream)

    def rank(batch: DataFrame) -> DataFrame:
        return (batch.orderBy(F.desc("qtd_atendimentos"), F.asc_nulls_first("client_id"),
                              F.asc_nulls_first("client_name")).limit(k))
    return publish_complete(spark, counts, root, checkpoint, "top_clients_live", trigger, shape=rank)


def read_top_clients(spark: SparkSession, root: str) -> DataFrame:
    """The newest published ranking, busiest first."""
    return read_result(spark, root, TOP_CLIENTS_SCHEMA).orderBy(
        F.desc("qtd_atendimentos"), F.asc_nulls_first("client_id"), F.asc_nulls_first("client_name"))


def start_client_counts(spark: SparkSession, gold_stream: DataFrame, root: str, checkpoint: str, view: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Running session counts per (client_id, client_name), always current under the name ``view``."""
    return start_named_result(spark, reports.sessions_per_client(gold_stream), root, checkpoint, view, trigger)


def start_named_result(spark: SparkSession, aggregate: DataFrame, root: str, checkpoint: str, view: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Publish a streaming aggregate after every batch and point the view ``view`` at the newest result."""
    publisher = versioned.Publisher(spark, root)

    def publish(batch: DataFrame, batch_id: int) -> None:
        publisher.replace(batch)
        read_result(spark, root, aggregate.schema).createOrReplaceTempView(view)

    read_result(spark, root, aggregate.schema).createOrReplaceTempView(view)
    writer = (aggregate.writeStream.queryName(unique_name(view)).outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    return with_trigger(writer, trigger).start()


def start_sql_answer(spark: SparkSession, stream: DataFrame, source: str, sql: str, view: str, path: str,
                     checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Answer ``sql`` over a stream named ``source`` and keep the answer current under the name ``view``.

    Texts that group publish their whole result after every batch; others append their rows.
    """
    answer = stream_sql(spark, stream, source, sql)
    try:
        return start_named_result(spark, answer, path, checkpoint, view, trigger)
    except AnalysisException as error:  # complete results exist for aggregates only
        if "aggregation" not in str(error):
            raise
    return stream_append_view(spark, answer, view, path, checkpoint, trigger)


CHANNEL_COUNTS_SCHEMA = T.StructType([
    T.StructField("channel", T.StringType()), T.StructField("qtd", T.LongType())])


def start_channel_counts(spark: SparkSession, gold_stream: DataFrame, root: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Running session counts per exact channel over all gold files seen."""
    counts = gold_stream.groupBy("channel").agg(F.count(F.lit(1)).alias("qtd"))
    return publish_complete(spark, counts, root, checkpoint, "channel_counts_live", trigger)


CLIENT_RATINGS_SCHEMA = T.StructType([
    T.StructField("client_id", T.StringType()), T.StructField("rated", T.LongType()),
    T.StructField("nota_media", T.DoubleType())])


def start_client_ratings(spark: SparkSession, gold_stream: DataFrame, root: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Running count and mean of non-null ratings per client_id over all gold files seen."""
    ratings = gold_stream.groupBy("client_id").agg(
        F.count("nota_usuario").alias("rated"), F.avg("nota_usuario").cast("double").alias("nota_media"))
    return publish_complete(spark, ratings, root, checkpoint, "client_ratings_live", trigger)


def _quality_counters(refined: DataFrame) -> DataFrame:
    return refined.agg(F.count(F.lit(1)).alias("element_count"),
                       *[F.count_if(F.col(c).isNull()).alias(c) for c in MANDATORY_COLUMNS])


QUALITY_COUNTERS_SCHEMA = T.StructType(
    [T.StructField("element_count", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in MANDATORY_COLUMNS])


def start_quality_monitor(spark: SparkSession, doc_stream: DataFrame, root: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Running row and null counts of every curated column of refined documents (one wide row)."""
    return publish_complete(spark, _quality_counters(refine_documents(doc_stream)), root, checkpoint,
                            "quality_monitor_live", trigger)


def read_quality_monitor(spark: SparkSession, root: str) -> DataFrame:
    """The running counters as one row per column: column, element_count, null_count."""
    wide = read_result(spark, root, QUALITY_COUNTERS_SCHEMA)
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col("element_count").alias("element_count"),
                                 F.col(c).alias("null_count")) for c in MANDATORY_COLUMNS])
    return wide.select(F.inline(entries))


HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("qtd", T.LongType())])


def start_hourly_volume(spark: SparkSession, doc_stream: DataFrame, root: str, checkpoint: str,
                        lateness: str = HOURLY_LATENESS, trigger: dict | None = None) -> StreamingQuery:
    """Sessions per UTC hour of creation, accepting documents up to ``lateness`` late.

    The watermark releases the state of hours older than the newest creation
    instant minus ``lateness``; changed hours are merged into the result
    table after every batch.
    """
    hourly = (doc_stream.select(created_instant().alias("created"))
                        .where(F.col("created").isNotNull())
                        .withWatermark("created", lateness)
                        .groupBy(F.window("created", "1 hour"))
                        .agg(F.count(F.lit(1)).alias("qtd"))
                        .select(F.col("window.start").alias("window_start"), "qtd"))
    return upsert_updates(spark, hourly, root, ["window_start"], checkpoint, "hourly_volume_live", trigger)


# --------------------------------------------------------------------------- documents

def start_document_dedup(doc_stream: DataFrame, path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Pass each document id through once, dropping re-exported copies, into a Parquet sink.

    The de-duplication state keeps one entry per id seen, so a copy is dropped
    however late it comes.  The sink and the checkpoint together make a restart
    emit no id twice.
    """
    unique = doc_stream.withColumn("__oid", object_id()).dropDuplicates(["__oid"])
    return append_to_files(unique.select(*DOCUMENT_COLUMNS), path, checkpoint, "document_dedup", trigger)


def incremental_pipeline(spark: SparkSession, landed_stream: DataFrame, gold_path: str,
                         quarantine_path: str, checkpoint: str, trigger: dict | None = None,
                         quality_path: str | None = None) -> StreamingQuery:
    """Landed files to gold as a restartable stream; see :func:`start_gold_load`."""
    return start_gold_load(spark, landed_stream, gold_path, quarantine_path, checkpoint, trigger, quality_path)


def start_gold_load(spark: SparkSession, landed_stream: DataFrame, gold_path: str, quarantine_path: str,
                    checkpoint: str, trigger: dict | None = None,
                    quality_path: str | None = None, history_path: str | None = None) -> StreamingQuery:
    """Publish the sessions of newly landed files into the gold table, each session once.

    Every micro-batch parses its files, quarantines the unreadable ones,
    refines the documents, keeps one row per id and appends only ids the
    gold table does not hold yet.  Gold itself is the de-duplication state:
    a replayed batch, a file registered twice or a restart finds its ids
    already published and adds nothing.  With ``quality_path``, the rows and
    null counts per curated column of what each batch published are observed
    during the append itself and added to that table, with the batch id.
    ``history_path`` names earlier gold, whose ids count as published but which
    is never written.  The quarantine has a folder per batch, which a replay of
    the batch leaves as it is.
    """
    published = [gold_path] if history_path is None else [history_path, gold_path]

    def publish(batch: DataFrame, batch_id: int) -> None:
        files = parse_bodies(distinct_landed_files(batch)).persist()
        try:
            quarantine = posixpath.join(quarantine_path, f"batch={batch_id}")
            if not fs.exists(spark, posixpath.join(quarantine, "_SUCCESS")):
                parquet_append(unreadable_files(files), quarantine)
            gold = spark.read.schema(GOLD_SCHEMA).parquet(*published)
            fresh = not_yet_published(refine_documents(parsed_documents(files)), gold)
            if quality_path is None:
                parquet_append(fresh, gold_path)
                return
            observation = Observation(f"published_{batch_id}")
            parquet_append(fresh.observe(observation, *_observed_counters()), gold_path)
            _append_observed(spark, observation.get, batch_id, quality_path)
        finally:
            files.unpersist()

    writer = (landed_stream.writeStream.queryName(unique_name("gold_load")).option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    return with_trigger(writer, trigger).start()


OBSERVED_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("column", T.StringType()),
    T.StructField("element_count", T.LongType()), T.StructField("null_count", T.LongType())])


def _observed_counters():
    return [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"null_{i}") for i, c in enumerate(MANDATORY_COLUMNS)]


def _append_observed(spark: SparkSession, metrics: dict, batch_id: int, path: str) -> None:
    """One row per curated column: the batch's published rows and its nulls (a few dozen values)."""
    rows = [(batch_id, c, metrics.get("rows", 0), metrics.get(f"null_{i}", 0))
            for i, c in enumerate(MANDATORY_COLUMNS)]
    parquet_append(spark.createDataFrame(rows, OBSERVED_SCHEMA), path)


# --------------------------------------------------------------------------- reports on the mirror

REPORT_NAMES = ("total_sessions", "latest_session", "sessions_per_client", "top_clients",
                "sessions_per_channel", "session_services", "service_ranking", "sessions_per_service",
                "monthly_trend", "symptom_vs_others", "average_rating", "contact_breakdown",
                "handoff_breakdown")


def run_reports(view: DataFrame, client_id: str | None = None, client_name: str | None = None) -> DataFrame:
    """The thirteen reports over one frame, as rows of (report, row as JSON text).

    Without a client, the one-client reports take the busiest one, chosen
    inside each plan.
    """
    if client_id is None:
        one_client = {
            "average_rating": reports.average_rating_busiest(view),
            "contact_breakdown": reports.contact_breakdown_busiest(view),
            "handoff_breakdown": reports.handoff_breakdown_busiest(view),
        }
    else:
        one_client = {
            "average_rating": reports.average_rating(view, client_id),
            "contact_breakdown": reports.contact_breakdown(view, client_id),
            "handoff_breakdown": reports.handoff_breakdown(view, client_id),
        }
    results = {
        "total_sessions": reports.total_sessions(view),
        "latest_session": reports.latest_session(view),
        "sessions_per_client": reports.sessions_per_client(view),
        "top_clients": reports.top_clients(view),
        "sessions_per_channel": reports.sessions_per_channel(view),
        "session_services": view.select("mongo_id", "name", "services").distinct(),  # a union keeps no order
        "service_ranking": reports.service_ranking(view),
        "sessions_per_service": reports.sessions_per_service(view),
        "monthly_trend": reports.monthly_trend(view),
        "symptom_vs_others": (reports.symptom_vs_others_busiest(view) if client_name is None
                              else reports.symptom_vs_others(view, client_name)),
        **one_client,
    }
    out = None
    for name in REPORT_NAMES:
        df = results[name]
        part = df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out


def mirror_paths(run_dir: str) -> tuple[str, str]:
    """Mirror folder and checkpoint folder of a run folder."""
    return posixpath.join(run_dir, "mirror"), posixpath.join(run_dir, "_checkpoints", "mirror")
