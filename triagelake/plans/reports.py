"""The thirteen session reports over the gold history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triagelake.operators import reports as ops
from triagelake.tables import read_gold_sessions


def total_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.reports.total_sessions` over the tables."""
    return ops.total_sessions(read_gold_sessions(spark, tables_dir))


TOTAL_SESSIONS_SQL = "SELECT count(*) AS total_docs FROM gold_sessions"


def latest_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.reports.latest_session` over the tables."""
    return ops.latest_session(read_gold_sessions(spark, tables_dir))


LATEST_SESSION_SQL = """
SELECT name, substr(CAST(created_at_utc AT TIME ZONE 'UTC' AS VARCHAR), 11) AS period
FROM gold_sessions
WHERE created_at_utc IS NOT NULL
ORDER BY created_at_utc DESC, name ASC NULLS FIRST
LIMIT 1
"""


def sessions_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.reports.sessions_per_client` over the tables."""
    return ops.sessions_per_client(read_gold_sessions(spark, tables_dir))


SESSIONS_PER_CLIENT_SQL = """
SELECT client_id, client_name, count(*) AS qtd_atendimentos
FROM gold_sessions GROUP BY client_id, client_name
"""


def top_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.reports.top_clients` over the tables."""
    return ops.top_clients(read_gold_sessions(spark, tables_dir), k=3)


TOP_CLIENTS_SQL = """
SELECT client_id, client_name, count(*) AS qtd_atendimentos
FROM gold_sessions GROUP BY client_id, client_name
ORDER BY qtd_atendimentos DESC, client_id ASC NULLS FIRST, client_name ASC NULLS FIRST
LIMIT 3
"""


def sessions_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.reports.sessions_per_channel` over the tables."""
    return ops.sessions_per_channel(read_gold_sessions(spark, tables_dir))


SESSIONS_PER_CHANNEL_SQL = """
SELECT channel, count(*) AS qtd FROM gold_sessions GROUP BY channel
ORDER BY qtd DESC, channel ASC NULLS FIRST
"""


def session_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.reports.session_services` over the tables."""
    return ops.session_services(read_gold_sessions(spark, tables_dir))


SESSION_SERVICES_SQL = """
SELECT DISTINCT mongo_id, name, services FROM gold_sessions
ORDER BY mongo_id ASC NULLS FIRST, name ASC NULLS FIRST, services ASC NULLS FIRST
"""


def service_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.reports.service_ranking` over the tables."""
    return ops.service_ranking(read_gold_sessions(spark, tables_dir))


SERVICE_RANKING_SQL = """
SELECT services, count(*) AS qtd FROM gold_sessions GROUP BY services
ORDER BY qtd DESC, services ASC NULLS FIRST
"""


def sessions_per_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.reports.sessions_per_service` over the tables."""
    return ops.sessions_per_service(read_gold_sessions(spark, tables_dir))


SESSIONS_PER_SERVICE_SQL = "SELECT services, count(*) AS qtd FROM gold_sessions GROUP BY services"


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.reports.monthly_trend` over the tables."""
    return ops.monthly_trend(read_gold_sessions(spark, tables_dir))


MONTHLY_TREND_SQL = """
SELECT strftime(created_at_utc AT TIME ZONE 'UTC', '%Y-%m') AS period, count(*) AS qtd_atendimentos
FROM gold_sessions GROUP BY 1 ORDER BY period ASC NULLS FIRST
"""

# The one-client reports default to the busiest client of the history, found in the
# same pass that computes the report.
_BUSIEST_CLIENT_SQL = """
(SELECT client_id FROM gold_sessions WHERE client_id IS NOT NULL
 GROUP BY client_id ORDER BY count(*) DESC, client_id LIMIT 1)
"""


def symptom_vs_others(spark: SparkSession, tables_dir: str, client_name: str | None = None,
                      symptom: str = "dor_de_cabeca") -> DataFrame:
    """Run :func:`triagelake.operators.reports.symptom_vs_others` over the tables."""
    gold = read_gold_sessions(spark, tables_dir)
    if client_name is None:
        return ops.symptom_vs_others_busiest(gold, symptom)
    return ops.symptom_vs_others(gold, client_name, symptom)


SYMPTOM_VS_OTHERS_SQL = f"""
WITH busiest AS (
  SELECT client_name FROM gold_sessions
  WHERE client_id = {_BUSIEST_CLIENT_SQL} AND client_name IS NOT NULL
  GROUP BY client_name ORDER BY count(*) DESC, client_name LIMIT 1
), mentions AS (
  SELECT unnest(symptoms) AS s FROM gold_sessions
  WHERE client_name = (SELECT client_name FROM busiest)
)
SELECT CAST(count(*) FILTER (WHERE s = 'dor_de_cabeca') AS BIGINT) AS dor_de_cabeca,
       CAST(count(*) FILTER (WHERE s <> 'dor_de_cabeca') AS BIGINT) AS outras
FROM mentions
"""


def average_rating(spark: SparkSession, tables_dir: str, client_id: str | None = None) -> DataFrame:
    """Run :func:`triagelake.operators.reports.average_rating` over the tables."""
    gold = read_gold_sessions(spark, tables_dir)
    if client_id is None:
        return ops.average_rating_busiest(gold)
    return ops.average_rating(gold, client_id)


AVERAGE_RATING_SQL = f"""
SELECT client_id, avg(nota_usuario)::DOUBLE AS nota_media FROM gold_sessions
WHERE client_id = {_BUSIEST_CLIENT_SQL} GROUP BY client_id
"""


def contact_breakdown(spark: SparkSession, tables_dir: str, client_id: str | None = None) -> DataFrame:
    """Run :func:`triagelake.operators.reports.contact_breakdown` over the tables."""
    gold = read_gold_sessions(spark, tables_dir)
    if client_id is None:
        return ops.contact_breakdown_busiest(gold)
    return ops.contact_breakdown(gold, client_id)


CONTACT_BREAKDOWN_SQL = f"""
SELECT client_id, client_name,
       count(*) FILTER (WHERE Teve_contato_com_alguem_de_covid) AS yes,
       count(*) FILTER (WHERE NOT Teve_contato_com_alguem_de_covid) AS no
FROM gold_sessions WHERE client_id = {_BUSIEST_CLIENT_SQL}
GROUP BY client_id, client_name
"""


def handoff_breakdown(spark: SparkSession, tables_dir: str, client_id: str | None = None) -> DataFrame:
    """Run :func:`triagelake.operators.reports.handoff_breakdown` over the tables."""
    gold = read_gold_sessions(spark, tables_dir)
    if client_id is None:
        return ops.handoff_breakdown_busiest(gold)
    return ops.handoff_breakdown(gold, client_id)


HANDOFF_BREAKDOWN_SQL = f"""
SELECT client_id, client_name,
       count(*) FILTER (WHERE atendimento_humano) AS yes,
       count(*) FILTER (WHERE NOT atendimento_humano) AS no
FROM gold_sessions WHERE client_id = {_BUSIEST_CLIENT_SQL}
GROUP BY client_id, client_name
"""
