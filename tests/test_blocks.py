"""Building-block jobs against DuckDB reference SQL or brute-force rules."""

import datetime as dt
from collections import Counter

import pytest

from tests import brute
from tests.duckdb_check import assert_same, duck
from triagelake.plans import blocks


@pytest.fixture(params=["sf001", "odd"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", ["explode_array", "filter_equals", "filter_compound", "check_unique"])
def test_matches_reference_sql(spark, tables_dir, name):
    sql = getattr(blocks, f"{name.upper()}_SQL")
    assert_same(getattr(blocks, name)(spark, tables_dir), duck(tables_dir), sql)


def test_marks_and_incremental_scan(spark, tables_dir):
    instants = [brute.created(d) for d in brute.landed_docs(tables_dir)]
    mark = max(i for i in instants if i is not None)
    assert blocks.high_water_mark(spark, tables_dir).first()["mark"] == mark
    want = [d for d in brute.table(tables_dir, "chat_sessions")
            if brute.created(d) is not None and brute.created(d) > mark]
    got = brute.rows_of(blocks.incremental_scan(spark, tables_dir))
    assert Counter(got) == Counter(brute.dict_rows(want, brute.DOC_COLUMNS))


def test_unwrap_and_project(spark, tables_dir):
    chat = brute.table(tables_dir, "chat_sessions")
    refined = [brute.refine(d) for d in chat]
    got = brute.rows_of(blocks.curated_projection(spark, tables_dir))
    assert Counter(got) == Counter(brute.dict_rows(refined, brute.GOLD_COLUMNS))
    unwrapped = blocks.unwrap_extended_json(spark, tables_dir)
    assert "_id" not in unwrapped.columns and "created_at" not in unwrapped.columns
    assert Counter(brute.rows_of(unwrapped.select("mongo_id", "created_at_utc"))) == Counter(
        (r["mongo_id"], r["created_at_utc"]) for r in refined)


def test_parse_timestamp(spark, tables_dir):
    want = []
    for d in brute.table(tables_dir, "chat_sessions"):
        text = d["created_at"]["$date"] if d["created_at"] else None
        want.append((brute.oid(d), text, brute.parse_iso(text)))
    assert Counter(brute.rows_of(blocks.parse_timestamp(spark, tables_dir))) == Counter(want)


def test_check_regex(spark, tables_dir):
    values = [g["created_at_utc"] for g in brute.table(tables_dir, "gold_sessions")]
    row = blocks.check_regex(spark, tables_dir).first()
    assert (row["element_count"], row["unexpected_count"], row["success"]) == (len(values), 0, True)
    assert all(isinstance(v, dt.datetime) for v in values if v is not None)


def test_check_regex_counts_bad_values(spark):
    from triagelake.operators import quality
    # made-up texts, two of them deliberately malformed
    texts = ["2025-10-13 08:00:00", "13/10/2025", "soon", None, "2025-10-14 09:30:00.5"]
    row = quality.check_regex(spark.createDataFrame([(t,) for t in texts], "t string"), "t").first()
    assert (row["element_count"], row["unexpected_count"], row["unexpected_percent"], row["success"]) == (5, 2, 50.0, False)
