"""Audits, checks and sketches against brute-force versions of their rules."""

import unicodedata
from collections import defaultdict

import pytest

from tests import brute
from triagelake.plans import models, quality
from triagelake.schemas import KNOWN_VALUES, MANDATORY_COLUMNS

WS = " \t\n\r\f\v"


@pytest.fixture(params=["sf001", "odd"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def _norm(v):
    if v is None:
        return None
    v = v.strip(WS).lower()
    return v or None


def test_check_timestamp_format(spark, tables_dir):
    chat = brute.table(tables_dir, "chat_sessions")
    texts = [d["created_at"]["$date"] for d in chat if d["created_at"] and d["created_at"]["$date"] is not None]
    bad = sum(1 for t in texts if brute.parse_iso(t) is None)
    row = quality.check_timestamp_format(spark, tables_dir).first()
    assert (row["element_count"], row["unexpected_count"]) == (len(chat), bad)
    assert row["unexpected_percent"] == (round(100 * bad / len(texts) + 1e-9, 2) if texts else None)


def test_check_mandatory_columns(spark, tables_dir):
    rows = quality.check_mandatory_columns(spark, tables_dir).collect()
    assert [r["column"] for r in rows] == MANDATORY_COLUMNS and all(r["success"] for r in rows)


def test_missing_column_fails_without_error(spark):
    from triagelake.operators.quality import check_columns_exist, check_not_null
    df = spark.createDataFrame([("a",), (None,)], "mongo_id string")  # made up for the test
    exists = {r["column"]: r["success"] for r in check_columns_exist(spark, df, ["mongo_id", "name"]).collect()}
    assert exists == {"mongo_id": True, "name": False}
    nn = {r["column"]: r for r in check_not_null(df, ["mongo_id", "name"]).collect()}
    assert (nn["mongo_id"]["unexpected_count"], nn["mongo_id"]["unexpected_percent"]) == (1, 50.0)
    assert nn["name"]["element_count"] is None and nn["name"]["success"] is False


def test_unique_counts_every_copy(spark):
    from pyspark.sql import functions as F
    from triagelake.operators.quality import check_unique
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")  # made up for the test
    row = check_unique(df, F.col("k"), "k").first()
    assert (row["element_count"], row["unexpected_count"], row["unexpected_percent"]) == (4, 2, 66.67)


def test_approx_distinct_users_within_five_percent(spark, sf01):
    exact = defaultdict(set)
    daily = defaultdict(set)
    for g in brute.table(sf01, "gold_sessions"):
        users = exact[g["client_id"]]
        if g["user_ID"] is not None:
            users.add(g["user_ID"])
            if g["created_at_utc"] is not None:
                daily[g["created_at_utc"].date()].add(g["user_ID"])
    for cid, est in brute.rows_of(models.approx_distinct_users_per_client(spark, sf01)):
        n = len(exact[cid])
        assert (est == 0) if n == 0 else abs(est - n) <= 0.05 * n
    got = dict(brute.rows_of(models.approx_daily_distinct_users(spark, sf01)))
    assert set(got) == set(daily)
    assert all(abs(got[d] - len(u)) <= 0.05 * len(u) for d, u in daily.items())


def test_approx_rating_quantiles_within_rank_error(spark, sf01):
    import math
    ratings = defaultdict(list)
    for g in brute.table(sf01, "gold_sessions"):
        if g["nota_usuario"] is not None:
            ratings[g["client_id"]].append(g["nota_usuario"])
    got = {r[0]: (r[1], r[2]) for r in brute.rows_of(models.approx_rating_quantiles_per_client(spark, sf01))}
    assert set(got) == set(ratings)
    for cid, values in ratings.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9), got[cid]):
            lo, hi = max(1, math.floor((q - 0.01) * n)), min(n, math.ceil((q + 0.01) * n))
            assert v in values[lo - 1:hi]


def test_classifier_beats_majority_label(spark, sf01):
    from pyspark.sql import functions as F
    from triagelake.tables import read_chat_sessions
    pred = models.diagnostic_classifier(spark, sf01)
    assert {r[0] for r in pred.select("predicted").distinct().collect()} <= set(KNOWN_VALUES["diagnostic"])
    stored = (read_chat_sessions(spark, sf01)
              .select(F.col("_id").getField("$oid").alias("mongo_id"), "diagnostic")
              .where(F.col("diagnostic").isNotNull()))
    hits = (pred.join(stored, "mongo_id").groupBy("mongo_id")
                .agg(F.max((F.col("predicted") == F.col("diagnostic")).cast("int")).alias("hit")))
    assert hits.agg(F.avg("hit")).first()[0] >= 0.48
    assert pred.count() == pred.select("mongo_id").distinct().count()


def test_checks_on_an_empty_table(spark):
    from pyspark.sql import functions as F
    from triagelake.operators.quality import check_not_null, check_regex, check_unique
    from triagelake.schemas import GOLD_SCHEMA
    empty = spark.createDataFrame([], GOLD_SCHEMA)
    rows = (check_not_null(empty, MANDATORY_COLUMNS).collect() + check_regex(empty, "created_at_utc").collect()
            + check_unique(empty, F.col("mongo_id"), "mongo_id").collect())
    assert len(rows) == 16
    for r in rows:
        assert (r["element_count"], r["unexpected_count"], r["unexpected_percent"], r["success"]) == (0, 0, None, True)
