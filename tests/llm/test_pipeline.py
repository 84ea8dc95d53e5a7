"""Stages of the corpus pipeline on small made-up texts."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from triagelake.llm import personal_data


def test_one_copy_stays_where_ids_are_null_or_repeat(spark):
    r = random.Random(8)
    a, b, c, d, e, f = (" ".join(f"w{r.randrange(10_000)}" for _ in range(300)) for _ in range(6))
    rows = [(None, a), (None, b), (None, b), (None, c), (1, d), (1, e), (2, d), (3, e), (None, e), (4, f), (4, f), (None, f)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_copy(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id or 0) for r in kept) == sorted([(a, 0), (b, 0), (c, 0), (d, 1), (e, 1), (f, 4)])


WORDS = ["river", "stone", "the", "of", "light", "and", "market", "winter", "a", "door", "in", "song", "paper", "under", "field"]
#: Columns with the names that the stages use inside, or that are hard to write.
EXTRA = ["1 as gone_id", "2 as gone_key", "3 as text_to_measure", "4 as document", "5 as toxic", "6 as keep", "7 as kept",
         "8 as text_key", "9 as root", "named_struct('content-type', 'x') as head", "10 as n_words", "11 as score"]


@pytest.fixture()
def tables(spark, scratch_dir):
    """Made-up documents: plain ones, a copy, one of a benchmark, one with addresses, rubbish, and odd ones."""
    r = random.Random(3)
    plain = [" ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(120)) for _ in range(30)]
    texts = [*plain, plain[0], f"{plain[1]} jane1@example.org {'0' * 5_000}.1.2.3 {plain[2]}", plain[3] + " " + "one two three four five six " * 60,
             f"{plain[4]} " + " ".join(f"item{i}" for i in range(20)) + f" {plain[5]}", None, "", "short"]
    docs = spark.createDataFrame([(i if i % 7 else None, t, "en", "web", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.selectExpr("*", *EXTRA).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([(i, int(i < 25), 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(
        os.path.join(scratch_dir, "labels.parquet"))
    spark.createDataFrame([(1, " ".join(f"item{i}" for i in range(20)))], "item_id long, text string").write.parquet(
        os.path.join(scratch_dir, "benchmark.parquet"))
    return scratch_dir, plain


def test_each_stage_takes_effect_whatever_else_the_table_holds(spark, tables):
    folder, plain = tables
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    texts = lambda rows: sorted(r.text for r in rows.select("text").collect())
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns, name
        kept[name], docs = texts(after), spark.createDataFrame(after.collect(), after.schema)
    assert set(plain) < set(kept["quality rules"]) and not {"", "short"} & set(kept["quality rules"])
    assert kept["quality rules"].count(plain[0]) == 2 and kept["near copies"].count(plain[0]) == 1
    assert any("item7" in t for t in kept["near copies"]) and not any("item7" in t for t in kept["benchmark passages"])
    assert any("[EMAIL]" in t and "[IP]" in t for t in kept["personal data"]) and not any("jane1@" in t for t in kept["personal data"])
    pieces = corpus_pipeline.STAGES[4][1](spark, docs, folder)
    assert pieces.count() == docs.count() and pieces.where("n_pieces = 0").isEmpty()


def test_the_whole_pipeline_on_a_table_without_rows(spark, tables, scratch_dir):
    folder, _ = tables
    spark.read.parquet(os.path.join(folder, "documents.parquet")).limit(0).write.mode("overwrite").parquet(os.path.join(folder, "none"))
    docs = spark.read.parquet(os.path.join(folder, "none"))
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.isEmpty()


def test_masking_keeps_nested_columns(spark):
    docs = spark.range(1).select(F.lit("a@b.org 1").alias("text"), F.struct(F.lit(1).alias("content-type")).alias("head"))
    assert [tuple(r) for r in personal_data.mask(docs, None).collect()] == [("[EMAIL] 1", (1,))]
