"""Session reports over curated (gold) rows.

Grouping values are compared exactly (case, spaces and Unicode form matter)
and null forms its own group, which is what ``groupBy`` does.  Rankings break
ties on their keys, ascending with nulls first.  Counting reports aggregate
partially before the shuffle, so a client holding a large share of the
sessions costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagelake.functions.conditional import flag_count
from triagelake.functions.time import month_bucket, time_of_day


def total_sessions(gold: DataFrame) -> DataFrame:
    """Row count (``total_docs``), 0 for an empty table."""
    return gold.agg(F.count(F.lit(1)).alias("total_docs"))


def latest_session(gold: DataFrame) -> DataFrame:
    """Name and time of day of the newest session.

    Among rows with a timestamp, the greatest one; ties go to the smallest
    name, null first.  One row, or none when no timestamp is set.  ``period``
    is the UTC text of the timestamp from its 11th character on.
    """
    best = F.min(F.struct(
        (-F.unix_micros("created_at_utc")).alias("neg_ts"),
        F.col("name").isNotNull().alias("has_name"),
        F.col("name").alias("name"),
        F.col("created_at_utc").alias("ts"),
    )).alias("best")
    return (gold.where(F.col("created_at_utc").isNotNull())
                .agg(best)
                .where(F.col("best").isNotNull())
                .select(F.col("best.name").alias("name"),
                        time_of_day(F.col("best.ts")).alias("period")))


def sessions_per_client(gold: DataFrame) -> DataFrame:
    """Sessions per (client_id, client_name) pair as ``qtd_atendimentos``."""
    return (gold.groupBy("client_id", "client_name")
                .agg(F.count(F.lit(1)).alias("qtd_atendimentos")))


def top_clients(gold: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` pairs with most sessions; ties by client_id then client_name, nulls first."""
    return (sessions_per_client(gold)
            .orderBy(F.desc("qtd_atendimentos"), F.asc_nulls_first("client_id"),
                     F.asc_nulls_first("client_name"))
            .limit(k))


def sessions_per_channel(gold: DataFrame) -> DataFrame:
    """Sessions per exact channel value, busiest first, then channel ascending."""
    return (gold.groupBy("channel").agg(F.count(F.lit(1)).alias("qtd"))
                .orderBy(F.desc("qtd"), F.asc_nulls_first("channel")))


def session_services(gold: DataFrame) -> DataFrame:
    """Distinct (mongo_id, name, services) triples in ascending order, nulls first."""
    cols = ["mongo_id", "name", "services"]
    return (gold.select(*cols).distinct()
                .orderBy(*[F.asc_nulls_first(c) for c in cols]))


def sessions_per_service(gold: DataFrame) -> DataFrame:
    """Sessions per exact services value, in no order."""
    return gold.groupBy("services").agg(F.count(F.lit(1)).alias("qtd"))


def service_ranking(gold: DataFrame) -> DataFrame:
    """Sessions per service, most used first, then services ascending; no limit."""
    return sessions_per_service(gold).orderBy(F.desc("qtd"), F.asc_nulls_first("services"))


def monthly_trend(gold: DataFrame) -> DataFrame:
    """Sessions per ``yyyy-MM`` month of ``created_at_utc`` read in UTC; null month for null
    times; ordered by month, null first."""
    return (gold.groupBy(month_bucket("created_at_utc").alias("period"))
                .agg(F.count(F.lit(1)).alias("qtd_atendimentos"))
                .orderBy(F.asc_nulls_first("period")))


def symptom_vs_others(gold: DataFrame, client_name: str, symptom: str = "dor_de_cabeca") -> DataFrame:
    """For one client name, mentions of ``symptom`` and of all other non-null symptoms.

    Array elements are counted, not rows, in one pass with no explode: each
    row contributes the sizes of two filtered copies of its array.  Always one
    row (zeros when nothing matches).
    """
    symptoms = F.coalesce(F.col("symptoms"), F.array().cast("array<string>"))
    same = F.size(F.filter(symptoms, lambda s: s == F.lit(symptom)))
    other = F.size(F.filter(symptoms, lambda s: s != F.lit(symptom)))
    return (gold.where(F.col("client_name") == F.lit(client_name))
                .agg(F.coalesce(F.sum(same), F.lit(0)).cast("long").alias("dor_de_cabeca"),
                     F.coalesce(F.sum(other), F.lit(0)).cast("long").alias("outras")))


def average_rating(gold: DataFrame, client_id: str) -> DataFrame:
    """One client's mean non-null rating; no row for an unknown client."""
    return (gold.where(F.col("client_id") == F.lit(client_id))
                .groupBy("client_id")
                .agg(F.avg("nota_usuario").cast("double").alias("nota_media")))


def _flag_breakdown(gold: DataFrame, client_id: str, flag: Column) -> DataFrame:
    return (gold.where(F.col("client_id") == F.lit(client_id))
                .groupBy("client_id", "client_name")
                .agg(flag_count(flag, True).alias("yes"), flag_count(flag, False).alias("no")))


def contact_breakdown(gold: DataFrame, client_id: str) -> DataFrame:
    """For one client, per name, sessions with (``yes``) and without (``no``) contact with a case."""
    return _flag_breakdown(gold, client_id, F.col("Teve_contato_com_alguem_de_covid"))


def handoff_breakdown(gold: DataFrame, client_id: str) -> DataFrame:
    """For one client, per name, sessions handed to a human (``yes``) or finished by the bot (``no``)."""
    return _flag_breakdown(gold, client_id, F.col("atendimento_humano"))


def busiest_client(gold: DataFrame) -> tuple[str | None, str | None]:
    """The non-null client_id with most rows (ties: smallest id) and its most frequent name.

    Used to pick a default parameter for the one-client reports.  Two small
    aggregates; only one row each reaches the driver.
    """
    top = (gold.where(F.col("client_id").isNotNull())
               .groupBy("client_id").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.desc("n"), F.asc("client_id")).limit(1).collect())
    if not top:
        return None, None
    client_id = top[0]["client_id"]
    name = (gold.where((F.col("client_id") == F.lit(client_id)) & F.col("client_name").isNotNull())
                .groupBy("client_name").agg(F.count(F.lit(1)).alias("n"))
                .orderBy(F.desc("n"), F.asc("client_name")).limit(1).collect())
    return client_id, (name[0]["client_name"] if name else None)


# Variants for the busiest client that keep the choice inside the plan: no
# value travels through the driver.  Where the busiest client must be joined
# back, Catalyst prunes that branch to a scan of client_id alone.

def _busiest(per_pair: DataFrame) -> DataFrame:
    """One row, ``busy_id``: the non-null client_id with most rows (ties: smallest id)."""
    return (per_pair.where(F.col("client_id").isNotNull())
                    .groupBy("client_id").agg(F.sum("n").alias("total"))
                    .orderBy(F.desc("total"), F.asc("client_id")).limit(1)
                    .select(F.col("client_id").alias("busy_id")))


def _for_busiest(per_pair: DataFrame) -> DataFrame:
    # The right side is a single row, so the join is a broadcast of one row.
    return per_pair.join(F.broadcast(_busiest(per_pair)), F.col("client_id") == F.col("busy_id"))


def average_rating_busiest(gold: DataFrame) -> DataFrame:
    """One scan: mean rating and row count per client, then the top-1 by count."""
    per_client = (gold.where(F.col("client_id").isNotNull()).groupBy("client_id")
                      .agg(F.count(F.lit(1)).alias("n"), F.avg("nota_usuario").cast("double").alias("nota_media")))
    return per_client.orderBy(F.desc("n"), F.asc("client_id")).limit(1).select("client_id", "nota_media")


def _flag_breakdown_busiest(gold: DataFrame, flag: Column) -> DataFrame:
    per_pair = gold.groupBy("client_id", "client_name").agg(
        F.count(F.lit(1)).alias("n"), flag_count(flag, True).alias("yes"), flag_count(flag, False).alias("no"))
    return _for_busiest(per_pair).select("client_id", "client_name", "yes", "no")


def contact_breakdown_busiest(gold: DataFrame) -> DataFrame:
    """:func:`contact_breakdown` for the busiest client, chosen inside the plan."""
    return _flag_breakdown_busiest(gold, F.col("Teve_contato_com_alguem_de_covid"))


def handoff_breakdown_busiest(gold: DataFrame) -> DataFrame:
    """:func:`handoff_breakdown` for the busiest client, chosen inside the plan."""
    return _flag_breakdown_busiest(gold, F.col("atendimento_humano"))


def symptom_vs_others_busiest(gold: DataFrame, symptom: str = "dor_de_cabeca") -> DataFrame:
    """:func:`symptom_vs_others` for the most frequent name of the busiest client_id.

    Mentions are summed per (client_id, client_name); the name is chosen from
    that small result and its mentions are summed over every id.
    """
    symptoms = F.coalesce(F.col("symptoms"), F.array().cast("array<string>"))
    per_pair = gold.groupBy("client_id", "client_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.size(F.filter(symptoms, lambda s: s == F.lit(symptom)))).alias("same"),
        F.sum(F.size(F.filter(symptoms, lambda s: s != F.lit(symptom)))).alias("other"))
    name = (_for_busiest(per_pair).where(F.col("client_name").isNotNull())
            .orderBy(F.desc("n"), F.asc("client_name")).limit(1)
            .select(F.col("client_name").alias("chosen")))
    matched = per_pair.join(F.broadcast(name), F.col("client_name") == F.col("chosen"))
    return matched.agg(F.coalesce(F.sum("same"), F.lit(0)).cast("long").alias("dor_de_cabeca"),
                       F.coalesce(F.sum("other"), F.lit(0)).cast("long").alias("outras"))
