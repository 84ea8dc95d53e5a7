"""Landing, refinement and publication against brute-force versions of their rules."""

import os
from collections import Counter

import pytest
import pytest
from pyspark.sql import functions as F

from tests import brute
from triagelake.plans import ingest
from triagelake.schemas import GOLD_COLUMNS

TABLES = ["sf001", "odd"]


@pytest.fixture(params=TABLES)
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_landed_file_parse(spark, tables_dir):
    got = Counter(brute.rows_of(ingest.landed_file_parse(spark, tables_dir)))
    want = Counter(brute.dict_rows(brute.landed_docs(tables_dir, with_file=True),
                                   ["file_name", *brute.DOC_COLUMNS]))
    assert got == want


def test_invalid_files_are_quarantined(spark, odd):
    from triagelake.sources.documents import invalid_landed_files
    from triagelake.tables import read_landed_files
    got = {r.file_name for r in invalid_landed_files(read_landed_files(spark, odd)).collect()}
    assert got == brute.invalid_files(odd)


def test_bronze_extract_after_mark(spark, tables_dir):
    docs = brute.landed_docs(tables_dir)
    instants = [brute.created(d) for d in docs if brute.created(d) is not None]
    mark = max(instants) if instants else None
    chat = brute.table(tables_dir, "chat_sessions")
    want = [d for d in chat if mark is None or (brute.created(d) is not None and brute.created(d) > mark)]
    got = brute.rows_of(ingest.bronze_incremental_extract(spark, tables_dir))
    assert Counter(got) == Counter(brute.dict_rows(want, brute.DOC_COLUMNS))


def test_silver_refine(spark, tables_dir):
    want = [brute.refine(d) for d in brute.landed_docs(tables_dir)]
    got = brute.rows_of(ingest.silver_refine(spark, tables_dir))
    assert Counter(got) == Counter(brute.dict_rows(want, GOLD_COLUMNS))


def test_silver_quality_report(spark, tables_dir):
    rows = [brute.refine(d) for d in brute.landed_docs(tables_dir)]
    report = {(r["check"], r["column"]): r for r in
              ingest.silver_quality_report(spark, tables_dir).collect()}
    assert len(report) == 30
    n = len(rows)
    for c in GOLD_COLUMNS:
        assert report[("exists", c)]["success"] is True
        nulls = sum(1 for r in rows if r[c] is None)
        row = report[("not_null", c)]
        assert (row["element_count"], row["unexpected_count"], row["success"]) == (n, nulls, nulls == 0)
    ids = Counter(r["mongo_id"] for r in rows if r["mongo_id"] is not None)
    repeated = sum(c for c in ids.values() if c > 1)
    assert report[("unique", "mongo_id")]["unexpected_count"] == repeated
    assert report[("regex", "created_at_utc")]["unexpected_count"] == 0


def test_gold_append_publish(spark, tables_dir):
    gold = brute.table(tables_dir, "gold_sessions")
    delta = [brute.refine(d) for d in brute.landed_docs(tables_dir)]
    got = brute.rows_of(ingest.gold_append_publish(spark, tables_dir))
    assert Counter(got) == Counter(brute.dict_rows(gold + delta, GOLD_COLUMNS))


def test_etl_run_publishes_each_new_session_once(spark, tables_dir):
    gold = brute.table(tables_dir, "gold_sessions")
    landed = brute.landed_docs(tables_dir)
    instants = [brute.created(d) for d in landed if brute.created(d) is not None]
    mark = max(instants) if instants else None
    chat = [d for d in brute.table(tables_dir, "chat_sessions")
            if mark is None or (brute.created(d) is not None and brute.created(d) > mark)]
    known = {g["mongo_id"] for g in gold}
    options = {}
    for d in landed + chat:
        r = brute.refine(d)
        if r["mongo_id"] is not None and r["mongo_id"] not in known:
            options.setdefault(r["mongo_id"], set()).add(brute.dict_rows([r], GOLD_COLUMNS)[0])
    got = Counter(brute.rows_of(ingest.etl_run(spark, tables_dir)))
    stored = Counter(brute.dict_rows(gold, GOLD_COLUMNS))
    assert not stored - got, "gold rows must stay unchanged"
    added = got - stored
    assert sum(added.values()) == len(options)
    for row, n in added.items():
        assert n == 1 and row in options[row[0]]


def test_etl_rerun_adds_nothing(spark, sf001, scratch_dir):
    from triagelake.tables import read_chat_sessions, read_gold_sessions, read_landed_files
    paths = ingest.EtlPaths.under(scratch_dir)
    ingest.stage_gold(spark, read_gold_sessions(spark, sf001), paths.gold)
    chat, landed = read_chat_sessions(spark, sf001), read_landed_files(spark, sf001)
    first = ingest.run_etl(spark, chat, landed, paths).count()
    second = ingest.run_etl(spark, chat, landed, paths).count()
    assert first == second
    ids = ingest.enforced_schema_scan(spark, paths.gold)
    published = ids.join(read_gold_sessions(spark, sf001).select("mongo_id"), "mongo_id", "left_anti")
    assert published.groupBy("mongo_id").count().where(F.col("count") > 1).count() == 0


def test_etl_resumes_after_a_stop_before_publishing(spark, sf001, scratch_dir):
    """A run that landed its extract but stopped before gold: the next run publishes it."""
    from triagelake.tables import read_chat_sessions, read_gold_sessions, read_landed_files
    paths = ingest.EtlPaths.under(scratch_dir)
    ingest.stage_gold(spark, read_gold_sessions(spark, sf001), paths.gold)
    chat, landed = read_chat_sessions(spark, sf001), read_landed_files(spark, sf001)
    mark = ingest.landed_mark(ingest.landed_documents(landed))
    ingest.land_extract(ingest.incremental_scan(chat, mark), paths.landing)
    resumed = ingest.run_etl(spark, chat, landed, paths)
    fresh_paths = ingest.EtlPaths.under(scratch_dir + "-fresh")
    ingest.stage_gold(spark, read_gold_sessions(spark, sf001), fresh_paths.gold)
    fresh = ingest.run_etl(spark, chat, landed, fresh_paths)
    assert resumed.select("mongo_id").distinct().count() == fresh.select("mongo_id").distinct().count()
    assert resumed.count() == fresh.count()


def test_empty_delta_writes_empty_silver(spark, scratch_dir):
    from triagelake.schemas import DOCUMENT_SCHEMA
    empty = spark.createDataFrame([], DOCUMENT_SCHEMA)
    silver = ingest.refine_to_silver(spark, empty, scratch_dir + "/silver", scratch_dir + "/report")
    assert silver.count() == 0 and silver.columns == GOLD_COLUMNS
    report = spark.read.parquet(scratch_dir + "/report")
    assert report.count() == 30 and report.where("success = false").count() == 0


def test_landing_mark_without_a_recorded_mark(spark, sf001, scratch_dir):
    """An extract whose mark was never recorded (a stop right after the write) is measured."""
    from triagelake.sources.sinks import raw_json_sink
    from triagelake.tables import read_chat_sessions
    chat = read_chat_sessions(spark, sf001)
    raw_json_sink(chat, scratch_dir + "/landing/extract=20250101T000000000000000")
    ingest.land_extract(chat.where("nota_usuario = 1"), scratch_dir + "/landing")
    assert ingest.landing_mark(spark, scratch_dir + "/landing") == ingest.landed_mark(chat)


def test_an_extract_is_not_read_again_for_its_mark(spark, sf001, scratch_dir, monkeypatch):
    from triagelake.tables import read_chat_sessions
    chat = read_chat_sessions(spark, sf001)
    undated, nothing = chat.where("created_at is null or created_at.`$date` not like '2%'"), spark.createDataFrame([], chat.schema)
    late = chat.where("created_at.`$date` > '2100'")
    marks = [ingest.landed_mark(docs) for docs in (chat, undated, nothing, late)]
    monkeypatch.setattr(ingest, "document_scan", None)
    for i, docs in enumerate((chat, undated, nothing, late)):
        folder = ingest.land_extract(docs, f"{scratch_dir}/{i}")
        with open(os.path.join(folder.removeprefix("file:"), ingest.MARK_FILE)) as file:
            assert file.read() == ("" if marks[i] is None else str(marks[i]))
    assert marks[0] is not None and marks[1:] == [None] * 3


def test_etl_processes_only_new_landed_files(spark, odd, scratch_dir):
    from triagelake.tables import read_chat_sessions, read_gold_sessions, read_landed_files
    paths = ingest.EtlPaths.under(scratch_dir)
    history = read_gold_sessions(spark, odd)
    ingest.stage_gold(spark, history, paths.gold)
    chat, landed = read_chat_sessions(spark, odd), read_landed_files(spark, odd)
    names = sorted({r.file_name for r in landed.select("file_name").collect()})
    first_half = landed.where(F.col("file_name").isin(names[: len(names) // 2]))
    ingest.run_etl(spark, chat, first_half, paths)
    gold = ingest.run_etl(spark, chat, landed, paths)

    runs = sorted(p for p in os.listdir(paths.staging))
    second = spark.read.parquet(os.path.join(paths.staging, runs[-1], "files"))
    assert {r.file_name for r in second.collect()} == set(names[len(names) // 2:])
    processed = spark.read.parquet(paths.processed)
    assert sorted(r.file_name for r in processed.collect()) == names

    added = gold.join(history.select("mongo_id"), "mongo_id", "left_anti")
    ids = [r.mongo_id for r in added.select("mongo_id").collect()]
    assert len(ids) == len(set(ids))
    known = {g["mongo_id"] for g in brute.table(odd, "gold_sessions")}
    assert {brute.oid(d) for d in brute.landed_docs(odd)} - known - {None} <= set(ids)
    assert Counter(brute.rows_of(gold.join(added.select("mongo_id"), "mongo_id", "left_anti"))) \
        == Counter(brute.dict_rows(brute.table(odd, "gold_sessions"), GOLD_COLUMNS))


def test_landed_file_parse_writes_the_quarantine(spark, odd):
    from triagelake.workspace import PACKAGE_FOLDER, checkpoint_root
    ingest.landed_file_parse(spark, odd)
    jobs = os.path.join(checkpoint_root(spark).removeprefix("file:"), PACKAGE_FOLDER, "landed_file_parse")
    newest = sorted(os.listdir(jobs))[-1]
    names = {r.file_name for r in spark.read.parquet(os.path.join(jobs, newest, "quarantine")).collect()}
    assert names == brute.invalid_files(odd)


def test_any_split_into_deltas_gives_the_same_gold(spark, odd, scratch_dir):
    from triagelake.tables import read_gold_sessions, read_landed_files
    landed = read_landed_files(spark, odd)
    names = sorted({r.file_name for r in landed.select("file_name").collect()})
    results = []
    for parts in (1, 3):
        root = os.path.join(scratch_dir, f"split{parts}")
        gold_path = os.path.join(root, "gold")
        ingest.stage_gold(spark, read_gold_sessions(spark, odd), gold_path)
        for i in range(parts):
            chunk = landed.where(F.col("file_name").isin(names[i::parts]))
            silver = os.path.join(root, f"silver{i}")
            ingest.refine_to_silver(spark, ingest.landed_documents(chunk), silver)
            ingest.publish_append(spark, silver, gold_path)
        results.append(Counter(brute.rows_of(ingest.enforced_schema_scan(spark, gold_path))))
    assert results[0] == results[1]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_observed_report_equals_the_scanning_report(spark, request, tables, scratch_dir):
    from triagelake.tables import read_landed_files
    tables_dir = request.getfixturevalue(tables)
    docs = ingest.landed_documents(read_landed_files(spark, tables_dir))
    silver = ingest.refine_to_silver(spark, docs, scratch_dir + "/silver", scratch_dir + "/report")
    observed = brute.rows_of(spark.read.parquet(scratch_dir + "/report"))
    scanned = brute.rows_of(ingest.quality_report(spark, silver))
    assert Counter(observed) == Counter(scanned) and len(observed) == 30


# what a run does after landing, in order; the second append is that of the file names
STEPS = [("refine_to_silver", 1), ("parquet_append", 1), ("parquet_append", 2), ("_mark_published", 1)]


@pytest.mark.parametrize("step,call", STEPS)
def test_etl_stopped_at_any_step_loses_and_repeats_nothing(spark, odd, scratch_dir, monkeypatch, step, call):
    from triagelake.tables import read_chat_sessions, read_gold_sessions, read_landed_files
    chat, landed, gold = read_chat_sessions(spark, odd), read_landed_files(spark, odd), read_gold_sessions(spark, odd)
    paths = ingest.EtlPaths.under(scratch_dir)
    ingest.stage_gold(spark, gold, paths.gold)
    whole, calls = getattr(ingest, step), []

    def stopping(*args, **kwargs):
        calls.append(args)
        if len(calls) == call:
            raise KeyboardInterrupt
        return whole(*args, **kwargs)

    with monkeypatch.context() as stop:
        stop.setattr(ingest, step, stopping)
        with pytest.raises(KeyboardInterrupt):
            ingest.run_etl(spark, chat, landed, paths)
    ids = Counter(r.mongo_id for r in ingest.run_etl(spark, chat, landed, paths).select("mongo_id").collect())
    stored = Counter(r.mongo_id for r in gold.select("mongo_id").collect())
    instants = [t for d in brute.landed_docs(odd) if (t := brute.created(d)) is not None]
    later = [d for d in brute.table(odd, "chat_sessions") if (t := brute.created(d)) is not None and t > max(instants)]
    new = {brute.oid(d) for d in brute.landed_docs(odd) + later} - {None} - set(stored)
    assert ids == stored + Counter(new)
