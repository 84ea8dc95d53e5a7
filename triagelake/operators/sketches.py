"""Approximate distinct counts and quantiles with mergeable sketches.

Sketches are built with partial aggregation and merged after the shuffle, so
memory per group is fixed however many rows or distinct values a group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagelake.functions.time import utc_date

# HyperLogLog with 2^14 buckets: relative standard error about 0.8%.
HLL_LG_K = 14
# Quantile accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _distinct_estimate(col: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K)).cast("double")


def approx_distinct_users_per_client(gold: DataFrame) -> DataFrame:
    """Distinct non-null users per client_id, estimated with a HyperLogLog sketch."""
    return gold.groupBy("client_id").agg(_distinct_estimate("user_ID").alias("users_estimate"))


def approx_daily_distinct_users(gold: DataFrame) -> DataFrame:
    """Distinct non-null users per UTC day of created_at_utc, estimated with a sketch."""
    return (gold.where(F.col("created_at_utc").isNotNull())
                .groupBy(utc_date("created_at_utc").alias("day"))
                .agg(_distinct_estimate("user_ID").alias("users_estimate")))


def approx_rating_quantiles_per_client(gold: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile rating per client with ratings."""
    q = F.percentile_approx("nota_usuario", [0.5, 0.9], QUANTILE_ACCURACY)
    return (gold.where(F.col("nota_usuario").isNotNull())
                .groupBy("client_id").agg(q.alias("q"))
                .select("client_id", F.col("q")[0].cast("long").alias("p50"),
                        F.col("q")[1].cast("long").alias("p90")))
