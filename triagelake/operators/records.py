"""Tables derived from the session history: outdated sessions, one record per user, an export without
identities, a running daily summary and the fields of raw files."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagelake.functions.text import nfc, trim_whitespace
from triagelake.functions.time import month_bucket, utc_date
from triagelake.operators.joins import sized_broadcast
from triagelake.schemas import GOLD_COLUMNS
from triagelake.sources import fs, versioned
from triagelake.sources.json_arrays import read_arrays, valid_text
from triagelake.workspace import write_and_read


def _values(rows: DataFrame) -> DataFrame:
    """``mongo_id``, ``column`` and ``value`` as exact text, for each column of each row."""
    exact = lambda c: F.unix_micros(c) if c == "created_at_utc" else F.col(c)
    columns = [F.struct(F.lit(c).alias("column"), F.to_json(F.struct(exact(c).alias("v"))).alias("value"))
               for c in GOLD_COLUMNS if c != "mongo_id"]
    return rows.select("mongo_id", F.inline(F.array(*columns))).distinct()


def _row_hash() -> Column:
    """A hash of all columns but the id.  Nulls count by their place, which Spark's hash alone passes over."""
    columns = [c for c in GOLD_COLUMNS if c != "mongo_id"]
    return F.xxhash64(*columns, *map(F.isnull, columns), F.transform("symptoms", F.isnull))


def stale_sessions(gold: DataFrame, refined: DataFrame) -> DataFrame:
    """Sessions of both inputs with the columns in which ``refined`` holds a value that gold lacks.

    Sessions of one input only, and those whose rows all have the same 64-bit hash, drop out first.
    That takes an id and two hashes per session; only the others are compared column by column.
    """
    marked = lambda rows, published: rows.where("mongo_id is not null").select(
        "mongo_id", _row_hash().alias("hash"), F.lit(published).alias("published"))
    sessions = marked(gold, True).union(marked(refined, False)).groupBy("mongo_id").agg(
        F.min("hash").alias("least"), F.max("hash").alias("most"),
        F.bool_or("published").alias("in_gold"), F.bool_and("published").alias("only_in_gold"))
    differing = write_and_read(sessions.where("least != most and in_gold and not only_in_gold").select("mongo_id"), "differing_sessions")
    differing = sized_broadcast(differing)
    stored, new = (_values(rows.join(differing, "mongo_id", "left_semi")) for rows in (gold, refined))
    return (new.join(stored, ["mongo_id", "column", "value"], "left_anti")
               .groupBy("mongo_id").agg(F.array_sort(F.collect_set("column")).alias("stale_columns")))


def user_records(gold: DataFrame) -> DataFrame:
    """One row per user: sessions, most frequent name, client and channel, first and last contact.

    Name and channel are compared in Unicode NFC without white space at the ends.  Ties go to the
    smallest value; empty text never counts.
    """
    rows = gold.where(F.col("user_ID").isNotNull() & F.col("mongo_id").isNotNull())
    contacts = rows.groupBy("user_ID").agg(F.countDistinct("mongo_id").alias("sessions"))
    times = rows.groupBy("user_ID").agg(F.min("created_at_utc").alias("first_seen"), F.max("created_at_utc").alias("last_seen"))
    columns = ["name", "client_id", "channel"]
    said = rows.select("user_ID", "mongo_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))).distinct()
    clean = F.when(F.col("column") == "client_id", F.col("value")).otherwise(trim_whitespace(F.col("clean")))
    counted = (said.withColumn("clean", nfc("value")).select("user_ID", "mongo_id", "column", clean.alias("value"))
                   .where("value != ''").distinct()
                   .groupBy("user_ID", "column", "value").agg(F.count("*").alias("n")))
    best = lambda c: F.min(F.when(F.col("column") == c, F.struct((-F.col("n")).alias("n"), "value")))["value"].alias(c)
    main = counted.groupBy("user_ID").agg(*map(best, columns))
    return (contacts.join(times, "user_ID").join(main, "user_ID", "left")
                    .select("user_ID", "sessions", *columns, "first_seen", "last_seen"))


def without_identities(gold: DataFrame, salt: str, k: int) -> tuple[DataFrame, DataFrame]:
    """Sessions with coded ids and no names, and the number of rows held back (``held_back``).

    Rows are held back where a client has fewer than ``k`` users in a month.
    """
    rows = gold.withColumn("period", month_bucket("created_at_utc"))
    groups = rows.groupBy("client_id", "period").agg(F.countDistinct("user_ID").alias("users"), F.count("*").alias("rows"))
    small = write_and_read(groups.where(F.col("users") < k), "small_groups")
    named = small.select(F.col("client_id").alias("small_id"), F.col("period").alias("small_period"))
    code = lambda c: F.sha2(F.concat(F.lit(salt), F.col(c)), 256)
    kept = rows.join(sized_broadcast(named), F.col("client_id").eqNullSafe(F.col("small_id"))
                     & F.col("period").eqNullSafe(F.col("small_period")), "left_anti")
    export = kept.select(code("mongo_id").alias("session_code"), code("user_ID").alias("user_code"), "client_id", "period",
                         "channel", "services", "symptoms", "Quantos_dias_suspeitando_covid", "Teve_contato_com_alguem_de_covid",
                         "diagnostic", "atendimento_humano", "nota_usuario")
    return export, small.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("held_back"))


def daily_summary(rows: DataFrame) -> DataFrame:
    """Per client and day: sessions, hand-offs, rated sessions and the sum of their ratings."""
    return rows.groupBy("client_id", utc_date("created_at_utc").alias("day")).agg(
        F.count("*").alias("sessions"), F.count_if("atendimento_humano").alias("handed"),
        F.count("nota_usuario").alias("rated"), F.coalesce(F.sum("nota_usuario"), F.lit(0)).alias("rating_sum"))


def add_to_summary(rows: DataFrame, root: str, load: str) -> None:
    """Add the rows of one load to the summary at ``root``; a load that it already holds changes nothing."""
    spark, part = rows.sparkSession, posixpath.join(root, f"load={load}")
    if versioned.current_version_path(spark, part) is None:
        versioned.replace(spark, daily_summary(rows), part)


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    """The summary over all loads at ``root``, without reading any session again."""
    paths = [versioned.current_version_path(spark, part) for part in fs.list_dirs(spark, root)]
    parts = spark.read.parquet(*[p for p in paths if p is not None])
    return parts.groupBy("client_id", "day").agg(*[F.sum(c).alias(c) for c in ("sessions", "handed", "rated", "rating_sum")])


def _json_type(value: object) -> str:
    """The JSON type of a decoded value, in JSON's own words."""
    names = {str: "string", bool: "boolean", dict: "object", list: "array", type(None): "null"}
    return names.get(type(value), "number")


def schema_drift(files: DataFrame) -> DataFrame:
    """Fields and JSON types that the documents of JSON array files hold, how often, and since when.

    ``files`` has a row per file with ``body``, ``first_landed_at`` and ``last_landed_at``.  No list of
    fields is assumed.  Of a repeated field the last value counts; elements that aren't objects are skipped.
    """
    times = ["first_landed_at", "last_landed_at"]
    read = lambda value, _: [(valid_text(k), _json_type(v)) for k, v in value.items()] if isinstance(value, dict) else None
    documents = read_arrays(files.select(*times, "body"), "body", T.MapType(T.StringType(), T.StringType()), read)
    return (documents.select(*times, F.explode("element").alias("field", "json_type")).groupBy("field", "json_type")
                     .agg(F.count("*").alias("documents"), F.min(times[0]).alias(times[0]), F.max(times[1]).alias(times[1])))
