"""Operations on the gold session history: publishing new sessions once,
merging revisions, compaction and reconciliation with the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from triagelake.functions.time import month_bucket
from triagelake.operators.dedup import deduplicate
from triagelake.operators.joins import sized_broadcast
from triagelake.operators.refine import object_id
from triagelake.schemas import GOLD_COLUMNS
from triagelake.workspace import write_and_read


def _one():
    return F.lit(1)


def not_yet_published(candidates: DataFrame, gold: DataFrame) -> DataFrame:
    """One curated row per non-null mongo_id of ``candidates`` that gold does not hold yet.

    Candidates (a delta) are reduced to one row per id: the smallest whole
    row, so the choice does not depend on partitioning, and written once, since
    every later step reads them.  Gold is then read only where the delta's ids
    can be.

    * Its id column is filtered to the delta's id range, observed while the delta
      is written.  The filter is exact, because equal ids lie in any range holding
      one of them.  Ids begin with their insert time and gold is stored roughly in
      insert order, so Parquet statistics skip most row groups.
    * The delta's ids, counted and then broadcast, meet that column map-side,
      so the history is never shuffled.

    Only the set of ids gold already holds is anti-joined with the delta.  It is
    part of the delta's ids, so where those were broadcast it is too, and the
    delta's rows aren't shuffled again.  Past the broadcast bound, both sides are
    shuffled on mongo_id instead.
    """
    bounds = Observation("candidate_ids")
    unique = deduplicate(candidates.where(F.col("mongo_id").isNotNull()), ["mongo_id"])
    fresh = write_and_read(unique.observe(bounds, F.min("mongo_id").alias("lo"), F.max("mongo_id").alias("hi")), "candidate_sessions")
    ids, (lo, hi) = fresh.select("mongo_id"), (bounds.get["lo"], bounds.get["hi"])
    published = gold.select("mongo_id").where(F.col("mongo_id").isNotNull())
    if lo is not None:
        published = published.where(F.col("mongo_id").between(F.lit(lo), F.lit(hi)))
    near = sized_broadcast(ids)
    already = published.join(near, "mongo_id", "left_semi")
    if near is not ids:
        already = F.broadcast(already.distinct())
    return fresh.join(already, "mongo_id", "left_anti").select(*GOLD_COLUMNS)


def upsert_by_id(gold: DataFrame, incoming: DataFrame) -> DataFrame:
    """One row per non-null mongo_id of gold or incoming; incoming versions replace stored ones.

    Both sides are unioned with a priority and reduced per id by a ``min``
    over (priority, whole row).
    """
    tagged = (incoming.select(F.lit(0).alias("__src"), *GOLD_COLUMNS)
              .unionByName(gold.select(F.lit(1).alias("__src"), *GOLD_COLUMNS))
              .where(F.col("mongo_id").isNotNull()))
    return deduplicate(tagged, ["mongo_id"], order_by=["__src"]).select(*GOLD_COLUMNS)


def compact(gold: DataFrame) -> DataFrame:
    """One row per non-null mongo_id; rows without an id are kept once per distinct full row."""
    keyed = deduplicate(gold.where(F.col("mongo_id").isNotNull()), ["mongo_id"])
    unkeyed = gold.where(F.col("mongo_id").isNull()).distinct()
    return keyed.unionByName(unkeyed)


def with_period(gold: DataFrame) -> DataFrame:
    """Gold rows with ``period``, the ``yyyy-MM`` month of created_at_utc read in UTC."""
    return gold.withColumn("period", month_bucket("created_at_utc"))


def duplicate_audit(gold: DataFrame) -> DataFrame:
    """Per mongo_id held more than once: row count and distinct full rows.

    Full rows are counted first (partial aggregate on the whole row), then per
    id; a heavily copied id reaches the second step as a handful of variants.
    """
    variants = (gold.where(F.col("mongo_id").isNotNull())
                    .groupBy(*GOLD_COLUMNS).agg(F.count(_one()).alias("c")))
    return (variants.groupBy("mongo_id")
                    .agg(F.sum("c").cast("long").alias("copies"), F.count(_one()).alias("variants"))
                    .where(F.col("copies") > 1))


def source_reconciliation(gold: DataFrame, source_docs: DataFrame) -> DataFrame:
    """Ids in both tables, only in gold or only in the source, with the rows carrying them.

    Each side is first counted per id, so the full outer join meets at most
    one row per id from each side.
    """
    g = (gold.where(F.col("mongo_id").isNotNull())
             .groupBy(F.col("mongo_id").alias("id")).agg(F.count(_one()).alias("rows_gold")))
    s = (source_docs.select(object_id().alias("id")).where(F.col("id").isNotNull())
                    .groupBy("id").agg(F.count(_one()).alias("rows_source")))
    status = (F.when(F.col("rows_gold").isNotNull() & F.col("rows_source").isNotNull(), F.lit("both"))
               .when(F.col("rows_gold").isNotNull(), F.lit("gold_only"))
               .otherwise(F.lit("source_only")))
    return (g.join(s, "id", "full_outer")
             .groupBy(status.alias("status"))
             .agg(F.count(_one()).alias("ids"),
                  F.coalesce(F.sum("rows_gold"), F.lit(0)).cast("long").alias("rows_gold"),
                  F.coalesce(F.sum("rows_source"), F.lit(0)).cast("long").alias("rows_source")))
