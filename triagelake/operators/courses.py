"""How users fare over several sessions: episodes of illness, earlier diagnoses, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triagelake.functions.time import unshift_timezone

_DAY = 86_400_000_000  # microseconds


def illness_episodes(gold: DataFrame, gap: str = "14 days") -> DataFrame:
    """Each user's sessions joined into episodes: a session less than ``gap`` after the one before belongs to the same.

    Rows without a user, an id or a time are left out.
    """
    rows = gold.select("user_ID", "mongo_id", "created_at_utc", "diagnostic").dropna(subset=["user_ID", "mongo_id", "created_at_utc"])
    by_time = Window.partitionBy("user_ID").orderBy("created_at_utc")
    begins = F.lag("created_at_utc").over(by_time) + F.expr(f"interval {gap}") <= F.col("created_at_utc")
    numbered = (rows.distinct().withColumn("begins", F.coalesce(begins.cast("int"), F.lit(0)))
                    .withColumn("episode", F.sum("begins").over(by_time)))
    return (numbered.groupBy("user_ID", "episode")
                    .agg(F.min("created_at_utc").alias("started_at"), F.max("created_at_utc").alias("ended_at"),
                         F.countDistinct("mongo_id").alias("sessions"), F.array_sort(F.collect_set("diagnostic")).alias("diagnostics"))
                    .drop("episode"))


def diagnosis_at_handoff(gold: DataFrame, handoffs: DataFrame) -> DataFrame:
    """Each hand-off with the user's latest diagnosis from another session, made at or before it.

    Both kinds of rows are sorted by user and time and passed once.  A diagnosis carries the latest
    one from another session before it, for hand-offs of its own session.
    """
    sessions = gold.select("mongo_id", "user_ID").dropna().distinct()
    answers = handoffs.select("mongo_id", "handed_at").dropna().distinct()
    asked = answers.join(sessions, "mongo_id").select(
        "user_ID", F.col("handed_at").alias("at"), F.lit(1).alias("kind"), "mongo_id", F.lit(None).cast("string").alias("diagnostic"))
    known = gold.select("user_ID", unshift_timezone("created_at_utc").alias("at"), F.lit(0).alias("kind"), "mongo_id", "diagnostic").dropna()
    by_time = Window.partitionBy("user_ID").orderBy("at", "kind", "mongo_id", "diagnostic")
    own = F.when(F.col("kind") == 0, F.struct("mongo_id", "diagnostic", "at"))
    steps = (asked.union(known.distinct()).withColumn("own", own)
                  .withColumn("before", F.last("own", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, -1))))
    another = F.when((F.col("kind") == 0) & (F.col("before.mongo_id") != F.col("mongo_id")), F.col("before"))
    steps = steps.withColumn("another", F.last(another, ignorenulls=True).over(by_time))
    # within a run of diagnoses from one session, the last one before the run is from another session
    latest = F.when(F.col("before.mongo_id") != F.col("mongo_id"), F.col("before")).otherwise(F.col("another"))
    return steps.where("kind = 1").select("mongo_id", "user_ID", F.col("at").alias("handed_at"),
                                          latest["diagnostic"].alias("last_diagnostic"), latest["at"].alias("diagnosed_at"))


def return_survival(gold: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of users who haven't come back n whole days after their first session.

    Users with one session so far count as at risk up to the newest session of all.
    """
    rows = gold.select("user_ID", "mongo_id", "created_at_utc").dropna()
    sessions = rows.groupBy("user_ID", "mongo_id").agg(F.unix_micros(F.min("created_at_utc")).alias("at"))
    order = Window.partitionBy("user_ID").orderBy("at", "mongo_id")
    first_two = sessions.withColumn("n", F.row_number().over(order)).where("n <= 2")
    users = first_two.groupBy("user_ID").agg(F.min("at").alias("first"), F.max("at").alias("second"), F.count("*").alias("n"))
    newest = rows.agg(F.unix_micros(F.max("created_at_utc"))).first()[0]
    came = F.col("n") == 2
    span = F.floor((F.when(came, F.col("second")).otherwise(F.lit(newest)) - F.col("first")) / _DAY).cast("int")
    days = (users.groupBy(span.alias("day"))
                 .agg(F.count("*").alias("users"), F.count_if(came).alias("returned")))
    later = Window.orderBy(F.desc("day"))
    risk = days.withColumn("at_risk", F.sum("users").over(later)).where("returned > 0")
    return risk.select("day", "at_risk", "returned", F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("day")).alias("not_back"))
