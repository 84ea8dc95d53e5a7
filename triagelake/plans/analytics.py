"""Analytical reports over the gold history and the client directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triagelake.operators import analytics as ops
from triagelake.tables import read_client_directory, read_gold_sessions


def _gold(spark, tables_dir):
    return read_gold_sessions(spark, tables_dir)


def client_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.analytics.client_scorecard` over the tables."""
    return ops.client_scorecard(_gold(spark, tables_dir))


CLIENT_SCORECARD_SQL = """
SELECT client_id, count(*) AS sessions, count(DISTINCT user_ID) AS users,
       avg(nota_usuario)::DOUBLE AS nota_media,
       count(*) FILTER (WHERE Teve_contato_com_alguem_de_covid) AS contact_yes,
       count(*) FILTER (WHERE NOT Teve_contato_com_alguem_de_covid) AS contact_no,
       count(*) FILTER (WHERE atendimento_humano) AS handoff_yes,
       count(*) FILTER (WHERE NOT atendimento_humano) AS handoff_no
FROM gold_sessions GROUP BY client_id
"""


def symptom_mentions_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.analytics.symptom_mentions_per_client` over the tables."""
    return ops.symptom_mentions_per_client(_gold(spark, tables_dir))


SYMPTOM_MENTIONS_PER_CLIENT_SQL = """
SELECT client_id, symptom, count(*) AS mentions
FROM (SELECT client_id, unnest(symptoms) AS symptom FROM gold_sessions)
WHERE symptom IS NOT NULL GROUP BY client_id, symptom
"""


def symptom_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.analytics.symptom_cooccurrence` over the tables."""
    return ops.symptom_cooccurrence(_gold(spark, tables_dir))


SYMPTOM_COOCCURRENCE_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, symptoms FROM gold_sessions),
     e AS (SELECT DISTINCT rid, s FROM (SELECT rid, unnest(symptoms) AS s FROM r) WHERE s IS NOT NULL)
SELECT a.s AS symptom_a, b.s AS symptom_b, count(*) AS sessions
FROM e a JOIN e b ON a.rid = b.rid AND a.s < b.s
GROUP BY 1, 2
"""


def diagnostic_mix_per_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.analytics.diagnostic_mix_per_service` over the tables."""
    return ops.diagnostic_mix_per_service(_gold(spark, tables_dir))


DIAGNOSTIC_MIX_PER_SERVICE_SQL = """
SELECT services, diagnostic, count(*) AS qtd,
       count(*) / sum(count(*)) OVER (PARTITION BY services) AS share
FROM gold_sessions GROUP BY services, diagnostic
"""


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.analytics.rating_histogram` over the tables."""
    return ops.rating_histogram(_gold(spark, tables_dir))


RATING_HISTOGRAM_SQL = """
SELECT client_id, nota_usuario, count(*) AS qtd FROM gold_sessions GROUP BY client_id, nota_usuario
"""


def handoff_rate_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.analytics.handoff_rate_by_channel` over the tables."""
    return ops.handoff_rate_by_channel(_gold(spark, tables_dir))


HANDOFF_RATE_BY_CHANNEL_SQL = """
SELECT channel, count(*) AS sessions,
       count(*) FILTER (WHERE atendimento_humano) AS handed,
       count(*) FILTER (WHERE NOT atendimento_humano) AS kept,
       CASE WHEN count(atendimento_humano) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE atendimento_humano))::DOUBLE / count(atendimento_humano) END
         AS handoff_rate
FROM gold_sessions GROUP BY channel
"""


def monthly_client_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.analytics.monthly_client_volume` over the tables."""
    return ops.monthly_client_volume(_gold(spark, tables_dir))


MONTHLY_CLIENT_VOLUME_SQL = """
SELECT client_id, strftime(created_at_utc AT TIME ZONE 'UTC', '%Y-%m') AS period,
       count(*) AS qtd_atendimentos
FROM gold_sessions GROUP BY 1, 2
"""


def hourly_load_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.analytics.hourly_load_profile` over the tables."""
    return ops.hourly_load_profile(_gold(spark, tables_dir))


HOURLY_LOAD_PROFILE_SQL = """
SELECT hour(created_at_utc AT TIME ZONE 'UTC')::INTEGER AS hour, channel, count(*) AS qtd,
       count(*) FILTER (WHERE atendimento_humano) AS handed
FROM gold_sessions WHERE created_at_utc IS NOT NULL GROUP BY 1, 2
"""


def returning_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.analytics.returning_users` over the tables."""
    return ops.returning_users(_gold(spark, tables_dir))


RETURNING_USERS_SQL = """
SELECT user_ID, count(DISTINCT mongo_id) AS sessions, count(DISTINCT client_id) AS clients,
       min(created_at_utc) AT TIME ZONE 'UTC' AS first_seen,
       max(created_at_utc) AT TIME ZONE 'UTC' AS last_seen
FROM gold_sessions WHERE user_ID IS NOT NULL AND mongo_id IS NOT NULL
GROUP BY user_ID HAVING count(DISTINCT mongo_id) >= 2
"""


def top_users_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.analytics.top_users_per_client` over the tables."""
    return ops.top_users_per_client(_gold(spark, tables_dir), k=3)


TOP_USERS_PER_CLIENT_SQL = """
WITH u AS (SELECT client_id, user_ID, count(DISTINCT mongo_id) AS sessions FROM gold_sessions
           WHERE client_id IS NOT NULL AND user_ID IS NOT NULL AND mongo_id IS NOT NULL
           GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY sessions DESC, user_ID) AS rank
           FROM u)
SELECT client_id, user_ID, sessions, rank::INTEGER AS rank FROM r WHERE rank <= 3
"""


def latest_session_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.analytics.latest_session_per_client` over the tables."""
    return ops.latest_session_per_client(_gold(spark, tables_dir))


LATEST_SESSION_PER_CLIENT_SQL = """
SELECT client_id, mongo_id, name, created_at_utc AT TIME ZONE 'UTC' AS created_at_utc FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id
                               ORDER BY created_at_utc DESC, mongo_id ASC NULLS FIRST) AS r
  FROM gold_sessions WHERE created_at_utc IS NOT NULL) WHERE r = 1
"""


def days_suspected_by_diagnostic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.analytics.days_suspected_by_diagnostic` over the tables."""
    return ops.days_suspected_by_diagnostic(_gold(spark, tables_dir))


DAYS_SUSPECTED_BY_DIAGNOSTIC_SQL = """
SELECT diagnostic, count(*) AS sessions, count(Quantos_dias_suspeitando_covid) AS answered,
       avg(Quantos_dias_suspeitando_covid)::DOUBLE AS mean_days
FROM gold_sessions GROUP BY diagnostic
"""


def daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.analytics.daily_volume` over the tables."""
    return ops.daily_volume(_gold(spark, tables_dir))


DAILY_VOLUME_SQL = """
SELECT CAST(created_at_utc AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS sessions,
       count(*) FILTER (WHERE atendimento_humano) AS handed, avg(nota_usuario)::DOUBLE AS nota_media
FROM gold_sessions WHERE created_at_utc IS NOT NULL GROUP BY 1
"""


def monthly_growth_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.analytics.monthly_growth_rate` over the tables."""
    return ops.monthly_growth_rate(_gold(spark, tables_dir))


MONTHLY_GROWTH_RATE_SQL = """
WITH m AS (SELECT strftime(created_at_utc AT TIME ZONE 'UTC', '%Y-%m') AS period, count(*) AS q
           FROM gold_sessions WHERE created_at_utc IS NOT NULL GROUP BY 1)
SELECT m.period, m.q AS qtd_atendimentos, p.q AS prev_qtd,
       (m.q - p.q)::DOUBLE / p.q AS growth
FROM m LEFT JOIN m p
  ON p.period = strftime(CAST(m.period || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""


def user_return_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.analytics.user_return_intervals` over the tables."""
    return ops.user_return_intervals(_gold(spark, tables_dir))


USER_RETURN_INTERVALS_SQL = """
WITH t AS (SELECT DISTINCT user_ID, mongo_id, created_at_utc FROM gold_sessions
           WHERE user_ID IS NOT NULL AND mongo_id IS NOT NULL AND created_at_utc IS NOT NULL),
     g AS (SELECT user_ID, epoch_us(created_at_utc)
                  - lag(epoch_us(created_at_utc)) OVER (PARTITION BY user_ID ORDER BY created_at_utc) AS gap
           FROM t)
SELECT user_ID, count(*) AS sessions, avg(gap) / 3600000000.0 AS mean_gap_hours,
       max(gap) / 3600000000.0 AS max_gap_hours
FROM g GROUP BY user_ID HAVING count(*) >= 2
"""


def contact_rate_by_diagnostic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.analytics.contact_rate_by_diagnostic` over the tables."""
    return ops.contact_rate_by_diagnostic(_gold(spark, tables_dir))


CONTACT_RATE_BY_DIAGNOSTIC_SQL = """
SELECT diagnostic,
       count(*) FILTER (WHERE Teve_contato_com_alguem_de_covid) AS yes,
       count(*) FILTER (WHERE NOT Teve_contato_com_alguem_de_covid) AS no,
       CASE WHEN count(Teve_contato_com_alguem_de_covid) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE Teve_contato_com_alguem_de_covid))::DOUBLE
                 / count(Teve_contato_com_alguem_de_covid) END AS contact_rate
FROM gold_sessions GROUP BY diagnostic
"""


def symptom_trend_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.analytics.symptom_trend_monthly` over the tables."""
    return ops.symptom_trend_monthly(_gold(spark, tables_dir))


SYMPTOM_TREND_MONTHLY_SQL = """
SELECT period, symptom, count(*) AS mentions FROM (
  SELECT strftime(created_at_utc AT TIME ZONE 'UTC', '%Y-%m') AS period, unnest(symptoms) AS symptom
  FROM gold_sessions WHERE created_at_utc IS NOT NULL)
WHERE symptom IS NOT NULL GROUP BY 1, 2
"""


def sessions_with_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.analytics.sessions_with_directory` over the tables."""
    return ops.sessions_with_directory(_gold(spark, tables_dir), read_client_directory(spark, tables_dir))


SESSIONS_WITH_DIRECTORY_SQL = """
SELECT g.* REPLACE (g.created_at_utc AT TIME ZONE 'UTC' AS created_at_utc),
       d.segment, d.active, d.client_name AS directory_name
FROM gold_sessions g LEFT JOIN client_directory d ON g.client_id = d.client_id
"""


def sessions_per_segment_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.analytics.sessions_per_segment_month` over the tables."""
    return ops.sessions_per_segment_month(_gold(spark, tables_dir), read_client_directory(spark, tables_dir))


SESSIONS_PER_SEGMENT_MONTH_SQL = """
SELECT d.segment, strftime(g.created_at_utc AT TIME ZONE 'UTC', '%Y-%m') AS period,
       count(*) AS qtd_atendimentos, count(DISTINCT g.client_id) AS clients
FROM gold_sessions g LEFT JOIN client_directory d ON g.client_id = d.client_id
GROUP BY 1, 2
"""


def channel_switching_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.analytics.channel_switching_users` over the tables."""
    return ops.channel_switching_users(_gold(spark, tables_dir))


CHANNEL_SWITCHING_USERS_SQL = """
WITH p AS (SELECT user_ID,
                  nullif(lower(trim(channel, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '')
                    AS channel,
                  count(*) AS n
           FROM gold_sessions WHERE user_ID IS NOT NULL GROUP BY 1, 2)
SELECT user_ID, list_sort(list(channel) FILTER (WHERE channel IS NOT NULL)) AS channels, sum(n)::BIGINT AS sessions
FROM p GROUP BY user_ID HAVING count(channel) >= 2
"""


def client_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.analytics.client_retention_cohorts` over the tables."""
    return ops.client_retention_cohorts(_gold(spark, tables_dir))


CLIENT_RETENTION_COHORTS_SQL = """
WITH u AS (SELECT client_id, user_ID,
                  min(strftime(created_at_utc AT TIME ZONE 'UTC', '%Y-%m')) AS cohort,
                  max(strftime(created_at_utc AT TIME ZONE 'UTC', '%Y-%m')) AS last_month
           FROM gold_sessions
           WHERE client_id IS NOT NULL AND user_ID IS NOT NULL AND created_at_utc IS NOT NULL
           GROUP BY 1, 2)
SELECT client_id, cohort, count(*) AS users, count(*) FILTER (WHERE last_month > cohort) AS returned,
       (count(*) FILTER (WHERE last_month > cohort))::DOUBLE / count(*) AS retention
FROM u GROUP BY 1, 2
"""


def diagnosis_by_symptom_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.analytics.diagnosis_by_symptom_set` over the tables."""
    return ops.diagnosis_by_symptom_set(_gold(spark, tables_dir))


DIAGNOSIS_BY_SYMPTOM_SET_SQL = """
WITH s AS (
  SELECT list_sort(list_distinct(list_filter(
           list_transform(coalesce(symptoms, []::VARCHAR[]),
             lambda x: nullif(lower(trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '')),
           lambda x: x IS NOT NULL))) AS symptom_set,
         diagnostic
  FROM gold_sessions)
SELECT symptom_set, diagnostic, count(*) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY symptom_set) AS share
FROM s GROUP BY symptom_set, diagnostic
"""


def handoff_by_diagnosis_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`triagelake.operators.analytics.handoff_by_diagnosis_rating` over the tables."""
    return ops.handoff_by_diagnosis_rating(_gold(spark, tables_dir))


HANDOFF_BY_DIAGNOSIS_RATING_SQL = """
SELECT diagnostic, count(*) AS sessions,
       CASE WHEN count(atendimento_humano) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE atendimento_humano))::DOUBLE / count(atendimento_humano) END
         AS handoff_rate,
       avg(nota_usuario)::DOUBLE AS nota_media
FROM gold_sessions GROUP BY diagnostic
"""
