"""Analytical reports over curated session rows, beyond the thirteen base reports.

Each is one or two aggregations with partial (map-side) aggregation; where a
ranking or per-group order is needed it runs on already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagelake.functions.conditional import flag_count
from triagelake.functions.text import normalize_category
from triagelake.functions.time import month_bucket, utc_date, utc_hour
from triagelake.operators.joins import sized_broadcast


def _contact() -> Column:
    return F.col("Teve_contato_com_alguem_de_covid")


def _handoff() -> Column:
    return F.col("atendimento_humano")


def _one() -> Column:
    return F.lit(1)


def _rate(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(num.cast("double") / den)


def _symptom_elements(df: DataFrame, *keep: str | Column) -> DataFrame:
    """One row per non-null element of ``symptoms`` beside ``keep``; null and empty arrays give none."""
    return (df.select(*keep, F.explode(F.col("symptoms")).alias("symptom"))
              .where(F.col("symptom").isNotNull()))


def client_scorecard(gold: DataFrame) -> DataFrame:
    """Per client_id: sessions, distinct users, mean rating, contact answers and hand-offs."""
    return gold.groupBy("client_id").agg(
        F.count(_one()).alias("sessions"),
        F.countDistinct("user_ID").alias("users"),
        F.avg("nota_usuario").cast("double").alias("nota_media"),
        flag_count(_contact(), True).alias("contact_yes"),
        flag_count(_contact(), False).alias("contact_no"),
        flag_count(_handoff(), True).alias("handoff_yes"),
        flag_count(_handoff(), False).alias("handoff_no"),
    )


def symptom_mentions_per_client(gold: DataFrame) -> DataFrame:
    """Symptom elements counted per (client_id, symptom); repeated elements count each time."""
    return (_symptom_elements(gold, "client_id")
            .groupBy("client_id", "symptom").agg(F.count(_one()).alias("mentions")))


def symptom_cooccurrence(gold: DataFrame) -> DataFrame:
    """Sessions per unordered pair of different symptoms reported together.

    Pairs are formed inside each row's own (small, bounded) symptom set with
    higher-order functions, then counted with a partial aggregate.
    """
    distinct_set = F.array_sort(F.array_distinct(F.array_compact(F.col("symptoms"))))
    pairs = F.flatten(F.transform(
        distinct_set,
        lambda a, i: F.transform(F.slice(distinct_set, i + 2, F.size(distinct_set)),
                                 lambda b: F.struct(a.alias("symptom_a"), b.alias("symptom_b")))))
    return (gold.select(F.explode(pairs).alias("p"))
                .groupBy(F.col("p.symptom_a").alias("symptom_a"), F.col("p.symptom_b").alias("symptom_b"))
                .agg(F.count(_one()).alias("sessions")))


def diagnostic_mix_per_service(gold: DataFrame) -> DataFrame:
    """Sessions per (services, diagnostic) and their share of the service's sessions."""
    counts = gold.groupBy("services", "diagnostic").agg(F.count(_one()).alias("qtd"))
    per_service = Window.partitionBy("services")
    return counts.withColumn("share", F.col("qtd") / F.sum("qtd").over(per_service))


def rating_histogram(gold: DataFrame) -> DataFrame:
    """Sessions per (client_id, rating), a null rating as its own value."""
    return gold.groupBy("client_id", "nota_usuario").agg(F.count(_one()).alias("qtd"))


def handoff_rate_by_channel(gold: DataFrame) -> DataFrame:
    """Per channel: sessions, hand-offs, sessions kept by the bot and the hand-off rate."""
    return (gold.groupBy("channel")
                .agg(F.count(_one()).alias("sessions"),
                     flag_count(_handoff(), True).alias("handed"),
                     flag_count(_handoff(), False).alias("kept"))
                .withColumn("handoff_rate", _rate(F.col("handed"), F.col("handed") + F.col("kept"))))


def monthly_client_volume(gold: DataFrame) -> DataFrame:
    """Sessions per (client_id, UTC month of created_at_utc); null times form a null month."""
    return (gold.groupBy("client_id", month_bucket("created_at_utc").alias("period"))
                .agg(F.count(_one()).alias("qtd_atendimentos")))


def hourly_load_profile(gold: DataFrame) -> DataFrame:
    """Sessions and hand-offs per (UTC hour of created_at_utc, channel), timed rows only."""
    return (gold.where(F.col("created_at_utc").isNotNull())
                .groupBy(utc_hour("created_at_utc").cast("int").alias("hour"), "channel")
                .agg(F.count(_one()).alias("qtd"), flag_count(_handoff(), True).alias("handed")))


def returning_users(gold: DataFrame) -> DataFrame:
    """Users with two or more distinct sessions, their clients and first and last times.

    Distinct clients come from a per-user set (bounded by the number of
    clients), so the plan has a single distinct aggregate and no Expand.
    """
    return (gold.where(F.col("user_ID").isNotNull() & F.col("mongo_id").isNotNull())
                .groupBy("user_ID")
                .agg(F.countDistinct("mongo_id").alias("sessions"),
                     F.size(F.collect_set("client_id")).cast("long").alias("clients"),
                     F.min("created_at_utc").alias("first_seen"),
                     F.max("created_at_utc").alias("last_seen"))
                .where(F.col("sessions") >= 2))


def top_users_per_client(gold: DataFrame, k: int = 3) -> DataFrame:
    """Each client's ``k`` users with most distinct sessions, ties by user_ID ascending.

    The ``rank <= k`` filter lets Spark put a partial window group limit
    before the shuffle, so each task forwards at most ``k`` users per client.
    """
    per_user = (gold.where(F.col("client_id").isNotNull() & F.col("user_ID").isNotNull()
                           & F.col("mongo_id").isNotNull())
                    .groupBy("client_id", "user_ID")
                    .agg(F.countDistinct("mongo_id").alias("sessions")))
    order = Window.partitionBy("client_id").orderBy(F.desc("sessions"), F.asc("user_ID"))
    return (per_user.withColumn("rank", F.row_number().over(order))
                    .where(F.col("rank") <= k)
                    .select("client_id", "user_ID", "sessions", F.col("rank").cast("int")))


def latest_session_per_client(gold: DataFrame) -> DataFrame:
    """Per client_id, the session with the greatest time, ties by smallest mongo_id (null first).

    The greatest time per client is a small hash aggregate; only the sessions that have it are
    then compared by id.
    """
    newest = (gold.groupBy(F.col("client_id").alias("newest_client"))
                  .agg(F.max("created_at_utc").alias("newest")))
    best = F.min(F.struct(
        F.col("mongo_id").isNotNull().alias("has_id"),
        F.col("mongo_id").alias("mongo_id"),
        F.col("name").alias("name"),
        F.col("created_at_utc").alias("created_at_utc"),
    )).alias("best")
    return (gold.join(newest, F.col("client_id").eqNullSafe(F.col("newest_client"))
                      & (F.col("created_at_utc") == F.col("newest")))
                .groupBy("client_id").agg(best)
                .select("client_id", "best.mongo_id", "best.name", "best.created_at_utc"))


def days_suspected_by_diagnostic(gold: DataFrame) -> DataFrame:
    """Per diagnosis: sessions, days answers given and their mean."""
    days = F.col("Quantos_dias_suspeitando_covid")
    return gold.groupBy("diagnostic").agg(
        F.count(_one()).alias("sessions"),
        F.count(days).alias("answered"),
        F.avg(days).cast("double").alias("mean_days"))


def daily_volume(gold: DataFrame) -> DataFrame:
    """Per UTC day of created_at_utc: sessions, hand-offs and mean rating."""
    return (gold.where(F.col("created_at_utc").isNotNull())
                .groupBy(utc_date("created_at_utc").alias("day"))
                .agg(F.count(_one()).alias("sessions"),
                     flag_count(_handoff(), True).alias("handed"),
                     F.avg("nota_usuario").cast("double").alias("nota_media")))


def monthly_growth_rate(gold: DataFrame) -> DataFrame:
    """Month-over-month growth against the previous calendar month (null when it has no rows).

    One scan and no join: each month's count is emitted once as its own and
    once as the previous count of the following calendar month, and a second
    (tiny) aggregate lines them up.
    """
    months = (gold.where(F.col("created_at_utc").isNotNull())
                  .groupBy(month_bucket("created_at_utc").alias("period"))
                  .agg(F.count(_one()).alias("n")))
    following = F.date_format(F.add_months(F.to_date(F.concat(F.col("period"), F.lit("-01"))), 1), "yyyy-MM")
    as_rows = F.array(
        F.struct(F.col("period").alias("p"), F.col("n").alias("cur"), F.lit(None).cast("long").alias("prev")),
        F.struct(following.alias("p"), F.lit(None).cast("long").alias("cur"), F.col("n").alias("prev")))
    return (months.select(F.inline(as_rows))
                  .groupBy(F.col("p").alias("period"))
                  .agg(F.max("cur").alias("qtd_atendimentos"), F.max("prev").alias("prev_qtd"))
                  .where(F.col("qtd_atendimentos").isNotNull())
                  .withColumn("growth", ((F.col("qtd_atendimentos") - F.col("prev_qtd")) / F.col("prev_qtd"))
                              .cast("double")))


def user_return_intervals(gold: DataFrame, bucket_hours: int = 24) -> DataFrame:
    """Per user with at least two sessions: count, mean and largest gap between consecutive sessions.

    The mean gap telescopes to (last - first) / (n - 1).  The largest gap is
    found in two levels so a very active user never sorts in one task: gaps
    inside each (user, time bucket) come from a window over that bucket, and
    gaps across buckets from a window over the per-bucket first and last
    times, which is one row per bucket.
    """
    micros = F.unix_micros("created_at_utc")
    triples = (gold.where(F.col("user_ID").isNotNull() & F.col("mongo_id").isNotNull()
                          & F.col("created_at_utc").isNotNull())
                   .select("user_ID", "mongo_id", "created_at_utc").distinct()
                   .select("user_ID", micros.alias("t"),
                           F.floor(micros / F.lit(bucket_hours * 3_600_000_000)).alias("bucket")))
    inner_order = Window.partitionBy("user_ID", "bucket").orderBy("t")
    buckets = (triples.withColumn("gap", F.col("t") - F.lag("t").over(inner_order))
                      .groupBy("user_ID", "bucket")
                      .agg(F.count(_one()).alias("n"), F.min("t").alias("t0"),
                           F.max("t").alias("t1"), F.max("gap").alias("inner_gap")))
    outer_order = Window.partitionBy("user_ID").orderBy("bucket")
    hours = F.lit(3_600_000_000.0)
    return (buckets.withColumn("cross_gap", F.col("t0") - F.lag("t1").over(outer_order))
                   .groupBy("user_ID")
                   .agg(F.sum("n").alias("sessions"), F.min("t0").alias("first"),
                        F.max("t1").alias("last"),
                        F.greatest(F.max("inner_gap"), F.max("cross_gap")).alias("max_gap"))
                   .where(F.col("sessions") >= 2)
                   .select("user_ID", F.col("sessions").cast("long"),
                           ((F.col("last") - F.col("first")) / (F.col("sessions") - 1) / hours)
                           .alias("mean_gap_hours"),
                           (F.col("max_gap") / hours).alias("max_gap_hours")))


def contact_rate_by_diagnostic(gold: DataFrame) -> DataFrame:
    """Per diagnosis: contact answers yes and no, and the share of yes."""
    return (gold.groupBy("diagnostic")
                .agg(flag_count(_contact(), True).alias("yes"), flag_count(_contact(), False).alias("no"))
                .withColumn("contact_rate", _rate(F.col("yes"), F.col("yes") + F.col("no"))))


def symptom_trend_monthly(gold: DataFrame) -> DataFrame:
    """Symptom elements counted per (UTC month, symptom), timed rows only."""
    dated = gold.where(F.col("created_at_utc").isNotNull())
    return (_symptom_elements(dated, month_bucket("created_at_utc").alias("period"))
            .groupBy("period", "symptom").agg(F.count(_one()).alias("mentions")))


def sessions_with_directory(gold: DataFrame, directory: DataFrame) -> DataFrame:
    """Gold rows with the directory's segment, status and current name (null when unknown)."""
    dim = directory.select("client_id", "segment", "active",
                           F.col("client_name").alias("directory_name"))
    return gold.join(sized_broadcast(dim), "client_id", "left").select(
        *gold.columns, "segment", "active", "directory_name")


def sessions_per_segment_month(gold: DataFrame, directory: DataFrame) -> DataFrame:
    """Sessions and distinct clients per (segment, month).

    Rows are first counted per (client, month) with a partial aggregate; only
    those counts meet the directory.
    """
    per_client = (gold.groupBy("client_id", month_bucket("created_at_utc").alias("period"))
                      .agg(F.count(_one()).alias("n")))
    dim = directory.select("client_id", "segment")
    return (per_client.join(sized_broadcast(dim), "client_id", "left")
                      .groupBy("segment", "period")
                      .agg(F.sum("n").cast("long").alias("qtd_atendimentos"),
                           F.countDistinct("client_id").alias("clients")))


def channel_switching_users(gold: DataFrame) -> DataFrame:
    """Users who reached the bot through two or more channels (trimmed, lower-cased).

    Rows are first reduced to distinct (user, channel) pairs with their row
    counts; only those pairs are grouped per user.
    """
    pairs = (gold.where(F.col("user_ID").isNotNull())
                 .groupBy("user_ID", normalize_category(F.col("channel")).alias("channel"))
                 .agg(F.count(_one()).alias("n")))
    return (pairs.groupBy("user_ID")
                 .agg(F.array_sort(F.collect_list("channel")).alias("channels"),
                      F.sum("n").cast("long").alias("sessions"))
                 .where(F.size("channels") >= 2))


def client_retention_cohorts(gold: DataFrame) -> DataFrame:
    """Per client and cohort month (the month of a user's first session with that client):
    users in the cohort, those seen again in a later month, and the share of them."""
    month = month_bucket("created_at_utc")
    per_user = (gold.where(F.col("client_id").isNotNull() & F.col("user_ID").isNotNull()
                           & F.col("created_at_utc").isNotNull())
                    .groupBy("client_id", "user_ID")
                    .agg(F.min(month).alias("cohort"), F.max(month).alias("last_month")))
    return (per_user.groupBy("client_id", "cohort")
                    .agg(F.count(_one()).alias("users"),
                         F.count_if(F.col("last_month") > F.col("cohort")).alias("returned"))
                    .withColumn("retention", F.col("returned") / F.col("users")))


def diagnosis_by_symptom_set(gold: DataFrame) -> DataFrame:
    """Diagnosis mix per symptom set: the distinct, trimmed and lower-cased non-null symptoms
    of a session, sorted.  Sessions without symptoms form the empty set; null diagnoses
    are their own group."""
    elements = F.transform(F.coalesce(F.col("symptoms"), F.array().cast("array<string>")),
                           lambda s: normalize_category(s))
    symptom_set = F.array_sort(F.array_distinct(F.array_compact(elements)))
    counts = (gold.groupBy(symptom_set.alias("symptom_set"), "diagnostic")
                  .agg(F.count(_one()).alias("sessions")))
    per_set = Window.partitionBy("symptom_set")
    return counts.withColumn("share", F.col("sessions") / F.sum("sessions").over(per_set))


def handoff_by_diagnosis_rating(gold: DataFrame) -> DataFrame:
    """Per diagnosis: sessions, hand-off rate (true over true and false) and mean rating."""
    return (gold.groupBy("diagnostic")
                .agg(F.count(_one()).alias("sessions"),
                     flag_count(_handoff(), True).alias("handed"),
                     flag_count(_handoff(), False).alias("kept"),
                     F.avg("nota_usuario").cast("double").alias("nota_media"))
                .withColumn("handoff_rate", _rate(F.col("handed"), F.col("handed") + F.col("kept")))
                .select("diagnostic", "sessions", "handoff_rate", "nota_media"))
