"""Sketch-based estimates and the diagnosis classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagelake.operators import classifier, sketches
from triagelake.operators.dedup import deduplicate
from triagelake.operators.refine import refine_documents
from triagelake.tables import read_chat_sessions, read_gold_sessions


def approx_distinct_users_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.sketches.approx_distinct_users_per_client` over the tables."""
    return sketches.approx_distinct_users_per_client(read_gold_sessions(spark, tables_dir))


def approx_daily_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.sketches.approx_daily_distinct_users` over the tables."""
    return sketches.approx_daily_distinct_users(read_gold_sessions(spark, tables_dir))


def approx_rating_quantiles_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.sketches.approx_rating_quantiles_per_client` over the tables."""
    return sketches.approx_rating_quantiles_per_client(read_gold_sessions(spark, tables_dir))


def unpublished_sessions(gold: DataFrame, source: DataFrame) -> DataFrame:
    """One row per source document id that gold does not hold, with the classifier's inputs.

    Only the id and the feature columns (symptoms and the answers, read by
    field name) are kept before the de-duplication, so the shuffle carries a
    few columns rather than whole documents.
    """
    features = (refine_documents(source, answers="name")
                .select("mongo_id", *classifier.FEATURE_COLUMNS)
                .where(F.col("mongo_id").isNotNull()))
    fresh = deduplicate(features, ["mongo_id"])
    return fresh.join(gold.select("mongo_id").where(F.col("mongo_id").isNotNull()), "mongo_id", "left_anti")


def diagnostic_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on gold, predict a diagnosis for every source session not yet in gold."""
    gold = read_gold_sessions(spark, tables_dir)
    model = classifier.train(gold)
    return classifier.predict(model, unpublished_sessions(gold, read_chat_sessions(spark, tables_dir)))
