"""Landing, refinement and publication: bronze -> silver -> gold.

* **Bronze**: documents created strictly after the landed high-water mark are
  taken from the source export and landed unchanged as JSON lines.
* **Silver**: landed documents are flattened into curated rows, checked, and
  the silver table is replaced with this delta.
* **Gold**: the refined delta is read through the fixed gold schema and
  appended to the history.

:func:`run_etl` chains the three so that a rerun, or a restart after a stop
at any step, publishes every session exactly once.
"""

from __future__ import annotations

import posixpath
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagelake.operators import quality
from triagelake.operators.history import not_yet_published
from triagelake.operators.joins import sized_broadcast
from triagelake.operators.refine import created_instant, refine_documents
from triagelake.schemas import DOCUMENT_COLUMNS, DOCUMENT_SCHEMA, GOLD_COLUMNS, GOLD_SCHEMA, LANDED_FILE_SCHEMA, MANDATORY_COLUMNS
from triagelake.sources.documents import (
    distinct_landed_files,
    document_scan,
    incremental_scan,
    landed_creation_times,
    landed_documents,
    parse_bodies,
    parsed_documents,
    unreadable_files,
)
from triagelake.sources import fs
from triagelake.sources.sinks import parquet_append, parquet_overwrite, raw_json_sink
from triagelake.tables import GOLD_SESSIONS, read_chat_sessions, read_landed_files, table_path
from triagelake.workspace import new_run_dir

# Marker left in an extract folder once all its sessions are in gold.
PUBLISHED_MARKER = "_PUBLISHED"


# --------------------------------------------------------------------------- bronze

def _mark():
    return F.max(F.unix_micros(created_instant())).alias("m")


def landed_mark(docs: DataFrame) -> int | None:
    """The greatest creation instant over documents, in epoch microseconds, or None.

    One scalar reaches the driver; as an integer it means the same instant
    whatever the session or process time zone.
    """
    return docs.agg(_mark()).first()["m"]


def extract_after_mark(source: DataFrame, landed: DataFrame) -> DataFrame:
    """Source documents created strictly after the landed mark (all of them when there is none)."""
    return incremental_scan(source, landed_mark(landed))


# Marker in an extract folder holding the greatest creation instant it landed
# (epoch microseconds; empty when none), so later marks need not re-read it.
MARK_FILE = "_MARK"


def land_extract(docs: DataFrame, landing_root: str) -> str:
    """Land documents unchanged as JSON lines in a new ``extract=<time>`` folder; returns it.

    The folder's high-water mark is observed during the write and then recorded beside the data.
    """
    spark = docs.sparkSession
    folder = posixpath.join(landing_root, f"extract={time.strftime('%Y%m%dT%H%M%S', time.gmtime())}"
                                          f"{time.time_ns() % 1_000_000_000:09d}")
    landed = Observation("landed_mark")
    raw_json_sink(docs.select(*DOCUMENT_COLUMNS).observe(landed, _mark()), folder)
    mark = landed.get["m"]
    fs.write_text(spark, posixpath.join(folder, MARK_FILE), "" if mark is None else str(mark))
    return folder


def landing_mark(spark: SparkSession, landing_root: str) -> int | None:
    """The greatest creation instant over this pipeline's own landing, from the folders' marks.

    An extract whose write never finished doesn't count: its documents are extracted again.
    One that was written but has no mark yet is measured from its documents.
    """
    best = None
    for folder in fs.list_dirs(spark, landing_root):
        if not posixpath.basename(folder).startswith("extract=") or not fs.exists(spark, posixpath.join(folder, "_SUCCESS")):
            continue
        marker = posixpath.join(folder, MARK_FILE)
        if fs.exists(spark, marker):
            text = fs.read_text(spark, marker).strip()
            mark = int(text) if text else None
        else:
            mark = landed_mark(document_scan(spark, folder))
        if mark is not None and (best is None or mark > best):
            best = mark
    return best


def bronze_incremental_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the source documents created after the landed mark; returns the landing read back."""
    landing = posixpath.join(new_run_dir(spark, "bronze_incremental_extract"), "landing")
    selected = extract_after_mark(read_chat_sessions(spark, tables_dir),
                                  landed_creation_times(read_landed_files(spark, tables_dir)))
    folder = land_extract(selected, landing)
    return document_scan(spark, folder)


def landed_file_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed documents of the landed files; names of unreadable files go to a quarantine table.

    Each body is parsed once, into a table in the run folder; the quarantine
    and the documents are both read from that table.
    """
    run = new_run_dir(spark, "landed_file_parse")
    parsed_path = posixpath.join(run, "parsed")
    files = distinct_landed_files(read_landed_files(spark, tables_dir))
    parse_bodies(files).write.mode("errorifexists").parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    unreadable_files(parsed).write.mode("errorifexists").parquet(posixpath.join(run, "quarantine"))
    return parsed_documents(parsed, "file_name")


# --------------------------------------------------------------------------- silver

def refined_landed(landed_files: DataFrame, once_per_file: bool = True) -> DataFrame:
    """Curated rows of every document of the landed files, repeats kept.

    ``once_per_file=False`` keeps registration copies too, for callers that
    reduce to one row per session anyway.
    """
    return refine_documents(landed_documents(landed_files, once_per_file))


def quality_report(spark: SparkSession, refined: DataFrame) -> DataFrame:
    """The 30 silver checks: 14 exist, 14 not null, timestamp text shape, unique mongo_id."""
    return (quality.check_columns_exist(spark, refined, MANDATORY_COLUMNS)
            .unionByName(quality.check_not_null(refined, MANDATORY_COLUMNS))
            .unionByName(quality.check_regex(refined, "created_at_utc"))
            .unionByName(quality.check_unique(refined, F.col("mongo_id"), "mongo_id")))


def refine_to_silver(spark: SparkSession, docs: DataFrame, silver_path: str,
                     report_path: str | None = None) -> DataFrame:
    """Refine documents, replace the silver table, and check what was written.

    The not-null and timestamp-shape counters are observed while silver is
    written, in the same pass; only the uniqueness check reads the written
    table again, and only its id column.  Failed checks are reported, never
    block the write.  An empty delta writes an empty table with the declared
    schema.
    """
    refined = refine_documents(docs)
    observation = Observation("silver_checks")
    counters = (quality.not_null_counters(refined, MANDATORY_COLUMNS)
                + quality.regex_counters(refined, "created_at_utc"))
    parquet_overwrite(refined.observe(observation, *counters), silver_path)
    silver = spark.read.schema(GOLD_SCHEMA).parquet(silver_path)
    if report_path is not None:
        report = (quality.check_columns_exist(spark, silver, MANDATORY_COLUMNS)
                  .unionByName(quality.observed_report(spark, observation.get, refined, MANDATORY_COLUMNS,
                                                       "created_at_utc"))
                  .unionByName(quality.check_unique(silver, F.col("mongo_id"), "mongo_id")))
        report.write.mode("errorifexists").parquet(report_path)
    return silver


def silver_refine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine the landed documents into the silver table (replaced) and write its quality report."""
    run = new_run_dir(spark, "silver_refine")
    docs = landed_documents(read_landed_files(spark, tables_dir))
    return refine_to_silver(spark, docs, posixpath.join(run, "silver"), posixpath.join(run, "quality"))


def silver_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 checks over the refined landed documents.

    The documents are refined once into a table in the run folder; the
    checks (three aggregates) then read its columns instead of parsing the
    bodies three times.
    """
    path = posixpath.join(new_run_dir(spark, "silver_quality_report"), "refined")
    refined_landed(read_landed_files(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return quality_report(spark, spark.read.schema(GOLD_SCHEMA).parquet(path))


# --------------------------------------------------------------------------- gold

def enforced_schema_scan(spark: SparkSession, *paths: str) -> DataFrame:
    """Read curated tables as one through the gold schema: missing columns are null, extras dropped."""
    return spark.read.schema(GOLD_SCHEMA).parquet(*paths)


def stage_gold(spark: SparkSession, history: DataFrame, gold_path: str) -> None:
    """Start a writable gold table at ``gold_path`` holding ``history``."""
    history.select(*GOLD_COLUMNS).write.mode("errorifexists").parquet(gold_path)


def start_additions(spark: SparkSession, path: str) -> None:
    """Start an empty gold table at ``path`` for sessions added to a history that stays as it is."""
    stage_gold(spark, spark.createDataFrame([], GOLD_SCHEMA), path)


def publish_append(spark: SparkSession, silver_path: str, gold_path: str) -> None:
    """Append the silver delta, read through the gold schema, to the gold history (no key check)."""
    parquet_append(enforced_schema_scan(spark, silver_path), gold_path)


def gold_append_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the refined landed delta, through the gold schema, to the gold history.

    The delta is written beside the history, and both are read as one table.
    """
    run = new_run_dir(spark, "gold_append_publish")
    gold_path = posixpath.join(run, "gold")
    start_additions(spark, gold_path)
    silver_path = posixpath.join(run, "silver")
    refine_to_silver(spark, landed_documents(read_landed_files(spark, tables_dir)), silver_path)
    publish_append(spark, silver_path, gold_path)
    return enforced_schema_scan(spark, table_path(tables_dir, GOLD_SESSIONS), gold_path)


# --------------------------------------------------------------------------- one ETL run

@dataclass(frozen=True)
class EtlPaths:
    """Folders one pipeline owns: its JSON landing, the silver table, the gold history,
    the quality reports, the record of landed files already processed, and per-run
    staging of newly parsed landed documents.  ``history`` is earlier gold that the
    pipeline reads as part of gold but never writes."""
    landing: str
    silver: str
    gold: str
    reports: str
    processed: str
    staging: str
    history: str | None = None

    @property
    def all_gold(self) -> list[str]:
        return [self.gold] if self.history is None else [self.history, self.gold]

    @classmethod
    def under(cls, root: str, history: str | None = None) -> "EtlPaths":
        names = ("landing", "silver", "gold", "quality", "processed_files", "staging")
        return cls(*(posixpath.join(root, p) for p in names), history)


# Landed files already refined and published, each with the greatest creation
# instant of its documents (epoch microseconds; null when it has none).
PROCESSED_SCHEMA = T.StructType([T.StructField("file_name", T.StringType(), True),
                                 T.StructField("mark", T.LongType(), True)])
STAGED_SCHEMA = T.StructType([*LANDED_FILE_SCHEMA.fields[:2], T.StructField("readable", T.BooleanType(), True),
                              T.StructField("document", DOCUMENT_SCHEMA, True)])


def _pending_extracts(spark: SparkSession, landing_root: str) -> list[str]:
    """Extract folders whose sessions are not all known to be in gold yet."""
    return [f for f in fs.list_dirs(spark, landing_root)
            if posixpath.basename(f).startswith("extract=")
            and not fs.exists(spark, posixpath.join(f, PUBLISHED_MARKER))]


def _mark_published(spark: SparkSession, folders: list[str]) -> None:
    for folder in folders:
        fs.write_text(spark, posixpath.join(folder, PUBLISHED_MARKER), "", overwrite=True)


def unprocessed_files(spark: SparkSession, landed_files: DataFrame, processed_path: str) -> DataFrame:
    """Landed files whose name is not yet recorded as processed.

    Only names are compared: the new names (a delta) are broadcast after a
    size check, so file bodies are never shuffled.
    """
    if not fs.exists(spark, processed_path):
        return landed_files
    done = spark.read.schema(PROCESSED_SCHEMA).parquet(processed_path).select("file_name")
    new_names = landed_files.select("file_name").distinct().join(done, "file_name", "left_anti")
    return landed_files.join(sized_broadcast(new_names), "file_name", "left_semi")


def _recorded_mark(spark: SparkSession, path: str) -> int | None:
    if not fs.exists(spark, path):
        return None
    return spark.read.schema(PROCESSED_SCHEMA).parquet(path).agg(F.max("mark")).first()[0]


def run_etl(spark: SparkSession, source: DataFrame, landed_files: DataFrame, paths: EtlPaths) -> DataFrame:
    """One pipeline run; returns the gold history afterwards.

    1. Landed files not processed before are parsed once into this run's
       staging folder, with each file's greatest creation instant and the names
       of unreadable files.
    2. The mark is the greatest creation instant over all landed documents
       (recorded marks of processed files plus the new ones) and this
       pipeline's own landing (each extract's recorded mark), so a rerun
       extracts nothing twice.
    3. Newer source documents are landed as a new extract folder.
    4. Candidates (the new landed documents plus unpublished extracts) are
       refined into silver and checked.
    5. Sessions whose id gold does not hold yet are appended once; then the
       files are recorded as processed and the extracts marked published.  A
       stop before that leaves them pending; the next run parses them again
       and its id check skips what already reached gold.

    Each run therefore reads only what is new, not the landing history.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{time.time_ns() % 1_000_000_000:09d}"
    staging = posixpath.join(paths.staging, f"run={stamp}")
    new_files = unprocessed_files(spark, landed_files, paths.processed)
    parse_bodies(distinct_landed_files(new_files)).write.mode("errorifexists").parquet(posixpath.join(staging, "bodies"))
    staged = spark.read.schema(STAGED_SCHEMA).parquet(posixpath.join(staging, "bodies"))
    unreadable_files(staged).write.mode("errorifexists").parquet(posixpath.join(staging, "quarantine"))
    (staged.select("file_name", "document.created_at").groupBy("file_name")
           .agg(F.max(F.unix_micros(created_instant())).alias("mark"))
           .write.mode("errorifexists").parquet(posixpath.join(staging, "files")))
    new_marks = spark.read.schema(PROCESSED_SCHEMA).parquet(posixpath.join(staging, "files"))

    marks = [m for m in (_recorded_mark(spark, paths.processed),
                         new_marks.agg(F.max("mark")).first()[0],
                         landing_mark(spark, paths.landing)) if m is not None]
    mark = max(marks) if marks else None
    land_extract(incremental_scan(source, mark).select(*DOCUMENT_COLUMNS), paths.landing)

    pending = _pending_extracts(spark, paths.landing)
    candidates = parsed_documents(staged)
    if pending:
        candidates = candidates.unionByName(document_scan(spark, pending).select(*DOCUMENT_COLUMNS))
    silver = refine_to_silver(spark, candidates, paths.silver, posixpath.join(paths.reports, f"run={stamp}"))

    gold = enforced_schema_scan(spark, *paths.all_gold)
    parquet_append(not_yet_published(silver, gold), paths.gold)
    parquet_append(new_marks, paths.processed)
    _mark_published(spark, pending)
    return enforced_schema_scan(spark, *paths.all_gold)


def etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ETL run over the given tables; new sessions are written beside the gold history."""
    paths = EtlPaths.under(new_run_dir(spark, "etl_run"), table_path(tables_dir, GOLD_SESSIONS))
    start_additions(spark, paths.gold)
    return run_etl(spark, read_chat_sessions(spark, tables_dir), read_landed_files(spark, tables_dir), paths)
