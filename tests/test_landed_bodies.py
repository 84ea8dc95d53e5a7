"""Landed bodies of odd shapes and sizes.  All bodies are made up for these tests."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from triagelake.sources.documents import (invalid_landed_files, landed_creation_times, landed_documents, landed_file_inventory,
                                          parse_landed_files)
from triagelake.sources.json_arrays import elements


def landed(spark, bodies: dict):
    return spark.createDataFrame(list(bodies.items()), "file_name string, body string").selectExpr(
        "file_name", "timestamp'2025-01-01 00:00:00' as landed_at", "body")


def counts(files):
    day = landed_file_inventory(files).first()
    return day["files"], day["invalid_files"], day["empty_files"], day["documents"]


def test_a_repeated_key_keeps_the_file_and_its_last_value_counts(spark):
    files = landed(spark, {"twice": '[{"name": "a"}, {"name": "b", "name": "c", "_id": {"$oid": "x", "$oid": "y"}}]'})
    assert [(r["name"], r["_id"] and r["_id"]["$oid"]) for r in parse_landed_files(files).collect()] == [("a", None), ("c", "y")]
    assert invalid_landed_files(files).isEmpty() and counts(files) == (1, 0, 0, 2)


values = st.recursive(st.none() | st.booleans() | st.integers() | st.text(max_size=5), lambda x: st.lists(x, max_size=3)
                      | st.dictionaries(st.text(max_size=3), x, max_size=3), max_leaves=8)


@settings(max_examples=200, deadline=None)
@given(st.lists(values, max_size=4), st.sampled_from([None, 1, "\t"]), st.text(alphabet=' \n]},"x[', max_size=2))
def test_elements_accept_what_a_json_parser_accepts(array, indent, after):
    text = " \n" + json.dumps(array, indent=indent) + after
    try:
        want = json.loads(text)
    except ValueError:
        with pytest.raises(ValueError):
            list(elements(text))
        return
    found = list(elements(text))
    assert [v for v, _ in found] == want and [json.loads(t) for _, t in found] == want
