"""Audits of raw session documents: value domains, spelling variants, answer
layout, directory coverage and arrival lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagelake.functions.answers import answer_by_name, answer_by_position
from triagelake.functions.text import normalize_category, normalize_name
from triagelake.functions.time import insert_time_from_object_id
from triagelake.operators.joins import sized_broadcast
from triagelake.operators.refine import CONTACT, DAYS, created_instant, object_id, refine_documents
from triagelake.schemas import GOLD_COLUMNS, KNOWN_VALUES


def _one():
    return F.lit(1)


CATEGORICAL = ("channel", "services", "diagnostic")


def normalized_category_counts(docs: DataFrame) -> DataFrame:
    """Counts per (column, trimmed lower-cased value) of the categorical fields.

    One pass: every row becomes an array of (column, value) pairs, its
    symptoms included, which is exploded and counted with a partial aggregate.
    """
    def pair(name, value):
        return F.struct(F.lit(name).alias("column"), normalize_category(value).alias("value"))

    scalars = F.array(*[pair(c, F.col(c)) for c in CATEGORICAL])
    symptoms = F.transform(F.coalesce(F.col("symptoms"), F.array().cast("array<string>")),
                           lambda s: pair("symptoms", s))
    return (docs.select(F.explode(F.concat(scalars, symptoms)).alias("p"))
                .groupBy(F.col("p.column").alias("column"), F.col("p.value").alias("value"))
                .agg(F.count(_one()).alias("qtd")))


def value_domain_check(docs: DataFrame) -> DataFrame:
    """Per categorical column, non-null values and those outside the known set (exact match)."""
    aggs = []
    for c in CATEGORICAL:
        known = F.col(c).isin(*KNOWN_VALUES[c])
        aggs += [F.count(F.col(c)).alias(f"{c}_n"), F.count_if(~known).alias(f"{c}_bad")]
    elements = F.coalesce(F.col("symptoms"), F.array().cast("array<string>"))
    known_symptoms = F.array(*[F.lit(v) for v in KNOWN_VALUES["symptoms"]])
    aggs += [
        F.sum(F.size(F.filter(elements, lambda s: s.isNotNull()))).alias("symptoms_n"),
        F.sum(F.size(F.filter(elements, lambda s: s.isNotNull() & ~F.array_contains(known_symptoms, s))))
         .alias("symptoms_bad"),
    ]
    wide = docs.agg(*aggs)
    cols = [*CATEGORICAL, "symptoms"]
    stacked = ", ".join(f"'{c}', {c}_n, {c}_bad" for c in cols)
    return (wide.selectExpr(f"stack({len(cols)}, {stacked}) AS (column, element_count, unexpected_count)")
                .select("column",
                        F.coalesce(F.col("element_count"), F.lit(0)).cast("long").alias("element_count"),
                        F.coalesce(F.col("unexpected_count"), F.lit(0)).cast("long").alias("unexpected_count"))
                .withColumn("success", F.col("unexpected_count") == 0))


def answer_layout_audit(docs: DataFrame) -> DataFrame:
    """Rows where reading answers by position disagrees with reading them by field name."""
    def differs(field: str, position: int):
        return ~answer_by_position("questions", field, position).eqNullSafe(answer_by_name("questions", field))
    return docs.agg(F.count(_one()).alias("rows"),
                     F.count_if(differs(DAYS, 1)).alias("days_disagree"),
                     F.count_if(differs(CONTACT, 0)).alias("contact_disagree"))


def user_name_variants(docs: DataFrame) -> DataFrame:
    """Users whose name is spelled in two or more ways, and how many remain after normalising.

    Names are reduced to distinct (user, name) pairs first; only users with
    two or more go through the NFC normalisation UDF.
    """
    pairs = (docs.where(F.col("user_ID").isNotNull() & F.col("name").isNotNull())
                 .select("user_ID", "name").distinct())
    multi = (pairs.groupBy("user_ID").agg(F.count(_one()).alias("raw_variants"))
                  .where(F.col("raw_variants") >= 2))
    return (pairs.join(multi, "user_ID")
                 .withColumn("normalized", normalize_name(F.col("name")))
                 .groupBy("user_ID", "raw_variants")
                 .agg(F.countDistinct("normalized").alias("normalized_variants")))


def client_name_consistency(docs: DataFrame, directory: DataFrame) -> DataFrame:
    """Client ids carrying two or more exact names, the names sorted, and the directory's name."""
    names = (docs.where(F.col("client_id").isNotNull() & F.col("client_name").isNotNull())
                 .select("client_id", "client_name").distinct()
                 .groupBy("client_id")
                 .agg(F.count(_one()).alias("name_variants"),
                      F.array_sort(F.collect_list("client_name")).alias("names"))
                 .where(F.col("name_variants") >= 2))
    dim = directory.select("client_id", F.col("client_name").alias("directory_name"))
    return names.join(sized_broadcast(dim), "client_id", "left")


def unknown_client_sessions(docs: DataFrame, directory: DataFrame) -> DataFrame:
    """Rows per client_id absent from the directory (null included); counted before the join."""
    counts = docs.groupBy("client_id").agg(F.count(_one()).alias("qtd"))
    known = directory.select("client_id")
    return counts.join(sized_broadcast(known), "client_id", "left_anti")


def inactive_client_activity(docs: DataFrame, directory: DataFrame) -> DataFrame:
    """Per client marked inactive in the directory: its export rows and latest creation instant."""
    per_client = (docs.groupBy("client_id")
                      .agg(F.count(_one()).alias("qtd"), F.max(created_instant()).alias("last_created")))
    inactive = directory.where(~F.col("active")).select("client_id")
    return per_client.join(sized_broadcast(inactive), "client_id", "inner").select(
        "client_id", "qtd", "last_created")


def late_arrival_report(docs: DataFrame, min_lag_ms: int = 3_600_000) -> DataFrame:
    """Documents inserted more than ``min_lag_ms`` after their creation, one row per id.

    The lag is computed and filtered on each row before the de-duplication by
    id, so only the late few percent of rows are shuffled.  Copies of a
    document share its times; should they not, the earliest late creation
    time is kept.
    """
    lag = F.unix_millis(insert_time_from_object_id(object_id())) - F.unix_millis(created_instant())
    late = (docs.where(object_id().isNotNull() & (lag > min_lag_ms))
                .select(object_id().alias("mongo_id"), created_instant().alias("created_at")))
    return (late.groupBy("mongo_id").agg(F.min("created_at").alias("created_at"))
                .withColumn("inserted_at", insert_time_from_object_id(F.col("mongo_id")))
                .select("mongo_id", "created_at", "inserted_at",
                        (F.unix_millis("inserted_at") - F.unix_millis("created_at")).alias("lag_ms")))


def null_columns(refined: DataFrame) -> DataFrame:
    """Refined rows with the sorted names of their null curated columns (empty when complete)."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in GOLD_COLUMNS])
    return refined.withColumn("failed_columns", F.array_sort(F.array_compact(names)))


def quarantine_split(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Refine documents and split them into complete rows and quarantined (mongo_id, failed_columns)."""
    flagged = null_columns(refine_documents(docs))
    complete = flagged.where(F.size("failed_columns") == 0).select(*GOLD_COLUMNS)
    quarantined = flagged.where(F.size("failed_columns") > 0).select("mongo_id", "failed_columns")
    return complete, quarantined
