"""Column functions and report edge cases on small rows built here (made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagelake import functions as tf
from triagelake.operators import reports
from triagelake.operators.refine import refine_documents
from triagelake.schemas import DOCUMENT_SCHEMA, GOLD_SCHEMA


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr).first()[0]


def test_parse_instant_formats(spark):
    cases = {
        "2024-01-31T22:30:00Z": dt.datetime(2024, 1, 31, 22, 30),
        "2024-01-31T22:30:00.5Z": dt.datetime(2024, 1, 31, 22, 30, 0, 500000),
        "2024-01-31T22:30:00.123+00:00": dt.datetime(2024, 1, 31, 22, 30, 0, 123000),
        "2024-01-31T22:30:00-03:00": dt.datetime(2024, 2, 1, 1, 30),
        "2024-02-30T00:00:00Z": None,
        "junk": None,
        "sem data": None,
        "2024-01-31T22:30:00": None,
        None: None,
    }
    for text, want in cases.items():
        assert one(spark, tf.parse_instant(F.col("v")), text) == want, text


def test_strict_parse_raises(spark):
    import pytest
    with pytest.raises(Exception):
        one(spark, tf.parse_instant(F.col("v"), strict=True), "junk")


def test_shift_to_moscow_and_month(spark):
    ts = tf.parse_instant(F.col("v"))
    assert one(spark, tf.shift_timezone(ts), "2024-01-31T22:30:00Z") == dt.datetime(2024, 2, 1, 1, 30)
    assert one(spark, tf.month_bucket(tf.shift_timezone(ts)), "2024-01-31T22:30:00Z") == "2024-02"
    # three hours at any time, though Moscow itself was at UTC+4 in 2012
    assert one(spark, tf.shift_timezone(ts), "2012-01-31T22:30:00Z") == dt.datetime(2012, 2, 1, 1, 30)
    assert one(spark, tf.shift_timezone(ts, "Europe/Moscow"), "2012-01-31T22:30:00Z") == dt.datetime(2012, 2, 1, 2, 30)
    assert one(spark, ts, "2024-01-31T22:30:00+03") == dt.datetime(2024, 1, 31, 19, 30)


def test_time_of_day_trims_trailing_zeros(spark):
    ts = tf.parse_instant(F.col("v"))
    assert one(spark, tf.time_of_day(ts), "2024-01-01T01:02:03.120Z") == " 01:02:03.12"
    assert one(spark, tf.time_of_day(ts), "2024-01-01T01:02:03Z") == " 01:02:03"


def test_buckets_ignore_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        ts = tf.parse_instant(F.col("v"))
        assert one(spark, tf.utc_date(ts), "2024-01-31T01:00:00Z") == dt.date(2024, 1, 31)
        assert one(spark, tf.utc_hour(ts), "2024-01-31T01:00:00Z") == 1
        assert one(spark, tf.month_bucket(ts), "2024-01-31T23:00:00Z") == "2024-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def _doc(questions):
    return ({"$oid": "1"}, "c", "C", "u", "n", "Site", ["febre"], "s", questions, "covid", True, 5,
            {"$date": "2024-01-01T00:00:00Z"})


def test_answers_by_position_and_name_never_fail(spark):
    q = lambda days, contact: {"Quantos_dias_suspeitando_covid": days, "Teve_contato_com_alguem_de_covid": contact}
    rows = [
        _doc([q(None, True), q(3, None)]),      # normal order
        _doc([q(3, None), q(None, True)]),      # reversed
        _doc([q(None, False)]),                 # short
        _doc([]),                               # empty
        _doc(None),                             # null
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    by_pos = [(r[0], r[1]) for r in refine_documents(docs).select(
        "Quantos_dias_suspeitando_covid", "Teve_contato_com_alguem_de_covid").collect()]
    assert by_pos == [(3, True), (None, None), (None, False), (None, None), (None, None)]
    by_name = [(r[0], r[1]) for r in refine_documents(docs, answers="name").select(
        "Quantos_dias_suspeitando_covid", "Teve_contato_com_alguem_de_covid").collect()]
    assert by_name == [(3, True), (3, True), (None, False), (None, None), (None, None)]


def _gold(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(GOLD_SCHEMA.names)
        base.update(r)
        full.append(tuple(base[c] for c in GOLD_SCHEMA.names))
    return spark.createDataFrame(full, GOLD_SCHEMA)


def test_symptom_vs_others_counts_elements(spark):
    gold = _gold(spark, [
        {"client_name": "A", "symptoms": None},
        {"client_name": "A", "symptoms": []},
        {"client_name": "A", "symptoms": [None]},
        {"client_name": "A", "symptoms": ["dor_de_cabeca", "febre", "tosse"]},
        {"client_name": "A", "symptoms": [" tosse", "Febre", "dor_de_cabeca"]},
        {"client_name": "B", "symptoms": ["dor_de_cabeca"]},
    ])
    assert tuple(reports.symptom_vs_others(gold, "A").first()) == (2, 4)
    assert tuple(reports.symptom_vs_others(gold, "nobody").first()) == (0, 0)


def test_top_clients_ties_take_smallest_ids(spark):
    gold = _gold(spark, [{"client_id": c, "client_name": "x"} for c in ("d", "c", "b", "a")])
    assert [r[0] for r in reports.top_clients(gold).collect()] == ["a", "b", "c"]


def test_flag_breakdowns_skip_nulls(spark):
    gold = _gold(spark, [{"client_id": "c", "client_name": "x", "atendimento_humano": v,
                          "Teve_contato_com_alguem_de_covid": v} for v in (True, False, None)])
    assert tuple(reports.handoff_breakdown(gold, "c").first())[2:] == (1, 1)
    assert tuple(reports.contact_breakdown(gold, "c").first())[2:] == (1, 1)
    assert reports.handoff_breakdown(gold, "zz").count() == 0
    assert reports.average_rating(gold, "zz").count() == 0


def test_empty_table_reports(spark):
    gold = _gold(spark, [])
    assert reports.total_sessions(gold).first()[0] == 0
    assert reports.latest_session(gold).count() == 0


def test_decode_value_maps_null_to_default(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], T.StructType([T.StructField("f", T.BooleanType())]))
    got = [r[0] for r in df.select(tf.decode_value(F.col("f"), {True: 1})).collect()]
    assert got == [1, 0, 0]


def test_cooccurrence_keeps_every_pair_of_a_long_array(spark):
    from triagelake.operators.analytics import symptom_cooccurrence
    many = [f"s{i:02d}" for i in range(70)]  # made-up symptom names
    gold = _gold(spark, [{"symptoms": many + ["s00", None]}, {"symptoms": ["s00", "s01"]}])
    pairs = {(r[0], r[1]): r[2] for r in symptom_cooccurrence(gold).collect()}
    assert len(pairs) == 70 * 69 // 2
    assert pairs[("s00", "s01")] == 2 and pairs[("s68", "s69")] == 1
