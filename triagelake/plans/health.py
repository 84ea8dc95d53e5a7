"""Reports on the epidemic and on the demand for care, over the given tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triagelake.operators import courses, health, patterns
from triagelake.tables import read_chat_sessions, read_gold_sessions, read_table


def covid_daily_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """COVID-19 diagnoses per day with their seven-day average, to see a wave rise or fall."""
    return health.daily_incidence(read_gold_sessions(spark, tables_dir))


def diagnosis_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the diagnosis changes from one session of a user to the next."""
    return health.diagnosis_transitions(read_gold_sessions(spark, tables_dir))


def daily_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected sessions of each of the next 28 days, to plan capacity."""
    return health.expected_volume(read_gold_sessions(spark, tables_dir))


def handoff_wait_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long users wait for a human, per hour of day, to staff the hand-off desk."""
    return health.handoff_waits(read_chat_sessions(spark, tables_dir), read_table(spark, tables_dir, "handoffs"))


def client_wave_onset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day on which a wave of COVID-19 cases began at each client, to warn it early."""
    return health.wave_onsets(read_gold_sessions(spark, tables_dir))


def handoff_queue_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users waited for a human at once in each hour, to size the hand-off desk."""
    return health.queue_peaks(read_chat_sessions(spark, tables_dir), read_table(spark, tables_dir, "handoffs"))


def illness_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users' sessions joined into episodes of illness, to count cases and not conversations."""
    return courses.illness_episodes(read_gold_sessions(spark, tables_dir))


def diagnosis_at_handoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user's latest diagnosis from earlier sessions, for the human who takes a session over."""
    return courses.diagnosis_at_handoff(read_gold_sessions(spark, tables_dir), read_table(spark, tables_dir, "handoffs"))


def return_survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of users who have not come back n days after their first session."""
    return courses.return_survival(read_gold_sessions(spark, tables_dir))


def volume_with_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions and users by client, channel and diagnosis, with all subtotals in one table."""
    return patterns.volume_with_subtotals(read_gold_sessions(spark, tables_dir))


def symptom_set_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each set of symptoms goes with a diagnosis, to review the triage rules."""
    return patterns.symptom_set_rules(read_gold_sessions(spark, tables_dir))


COVID_DAILY_INCIDENCE_SQL = """
WITH r AS (SELECT (created_at_utc AT TIME ZONE 'UTC')::DATE AS day, mongo_id, diagnostic
           FROM gold_sessions WHERE created_at_utc IS NOT NULL),
     d AS (SELECT day, count(DISTINCT mongo_id) FILTER (WHERE diagnostic IS NOT NULL) AS diagnosed,
                  count(DISTINCT mongo_id) FILTER (WHERE diagnostic = 'covid') AS cases FROM r GROUP BY 1),
     c AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM r),
     f AS (SELECT day, coalesce(diagnosed, 0) AS diagnosed, coalesce(cases, 0) AS cases FROM c LEFT JOIN d USING (day))
SELECT day, diagnosed, cases,
       CASE WHEN row_number() OVER (ORDER BY day) > 6 THEN (sum(cases) OVER w / 7.0)::DOUBLE END AS cases_7d,
       CASE WHEN row_number() OVER (ORDER BY day) > 6
            THEN sum(cases) OVER w::DOUBLE / nullif(sum(diagnosed) OVER w, 0)::DOUBLE END AS share_7d
FROM f WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

DIAGNOSIS_TRANSITIONS_SQL = """
WITH s AS (SELECT DISTINCT user_ID, mongo_id, created_at_utc, diagnostic FROM gold_sessions
           WHERE user_ID IS NOT NULL AND mongo_id IS NOT NULL AND created_at_utc IS NOT NULL AND diagnostic IS NOT NULL),
     t AS (SELECT user_ID, lag(diagnostic) OVER w AS from_diagnostic, diagnostic AS to_diagnostic,
                  epoch_us(created_at_utc) - lag(epoch_us(created_at_utc)) OVER w AS gap
           FROM s WINDOW w AS (PARTITION BY user_ID ORDER BY created_at_utc, mongo_id, diagnostic))
SELECT from_diagnostic, to_diagnostic, count(*) AS transitions, count(DISTINCT user_ID) AS users,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY from_diagnostic)::DOUBLE AS share, avg(gap) / 3.6e9 AS mean_gap_hours
FROM t WHERE from_diagnostic IS NOT NULL GROUP BY 1, 2
"""

HANDOFF_WAIT_BY_HOUR_SQL = """
WITH s AS (SELECT _id."$oid" AS id, min(epoch_us(try_cast(created_at."$date" AS TIMESTAMPTZ))) AS start
           FROM chat_sessions WHERE regexp_full_match(created_at."$date", '.+T.+(Z|[+-][0-9:]+)') GROUP BY 1),
     h AS (SELECT mongo_id AS id, min(epoch_us(handed_at)) AS answer FROM handoffs GROUP BY 1),
     w AS (SELECT ((start // 3600000000 + 3) % 24)::INT AS hour, answer - start AS wait
           FROM s JOIN h USING (id) WHERE start IS NOT NULL)
SELECT hour, count(*) AS handed, count(*) FILTER (WHERE wait IS NULL) AS unanswered, avg(wait) / 1e6 AS mean_wait,
       quantile_disc(wait, 0.9) / 1e6 AS p90_wait
FROM w GROUP BY 1
"""

ILLNESS_EPISODES_SQL = """
WITH r AS (SELECT DISTINCT user_ID, mongo_id, created_at_utc AS t, diagnostic FROM gold_sessions
           WHERE user_ID IS NOT NULL AND mongo_id IS NOT NULL AND created_at_utc IS NOT NULL),
     b AS (SELECT *, lag(t) OVER (PARTITION BY user_ID ORDER BY t) AS before FROM r),
     e AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR epoch_us(t) - epoch_us(before) >= 14 * 86400000000)
                     OVER (PARTITION BY user_ID ORDER BY t) AS episode FROM b)
SELECT user_ID, min(t) AS started_at, max(t) AS ended_at, count(DISTINCT mongo_id) AS sessions,
       coalesce(list_sort(list(DISTINCT diagnostic) FILTER (WHERE diagnostic IS NOT NULL)), []) AS diagnostics
FROM e GROUP BY user_ID, episode
"""

DIAGNOSIS_AT_HANDOFF_SQL = """
WITH h AS (SELECT DISTINCT mongo_id, user_ID, handed_at FROM gold_sessions JOIN handoffs USING (mongo_id)
           WHERE user_ID IS NOT NULL AND handed_at IS NOT NULL),
     d AS (SELECT DISTINCT user_ID, mongo_id AS id, diagnostic, created_at_utc - INTERVAL 3 HOUR AS t FROM gold_sessions
           WHERE diagnostic IS NOT NULL AND created_at_utc IS NOT NULL),
     p AS (SELECT h.*, d.diagnostic, d.t, row_number() OVER (PARTITION BY h.mongo_id, h.user_ID, h.handed_at
                                                             ORDER BY d.t DESC NULLS LAST, d.id DESC, d.diagnostic DESC) AS n
           FROM h LEFT JOIN d ON h.user_ID = d.user_ID AND h.mongo_id <> d.id AND d.t <= h.handed_at)
SELECT mongo_id, user_ID, handed_at, diagnostic AS last_diagnostic, t AS diagnosed_at FROM p WHERE n = 1
"""

RETURN_SURVIVAL_CURVE_SQL = """
WITH s AS (SELECT user_ID, mongo_id, min(epoch_us(created_at_utc)) AS t FROM gold_sessions
           WHERE user_ID IS NOT NULL AND mongo_id IS NOT NULL AND created_at_utc IS NOT NULL GROUP BY 1, 2),
     newest AS (SELECT max(epoch_us(created_at_utc)) AS t FROM gold_sessions WHERE user_ID IS NOT NULL AND mongo_id IS NOT NULL),
     u AS (SELECT list_sort(list(t)) AS t FROM s GROUP BY user_ID),
     f AS (SELECT len(t) > 1 AS came, (coalesce(t[2], (SELECT t FROM newest)) - t[1]) // 86400000000 AS day FROM u),
     d AS (SELECT DISTINCT day FROM f WHERE came),
     r AS (SELECT day::INT AS day, (SELECT count(*) FROM f WHERE f.day >= d.day) AS at_risk,
                  (SELECT count(*) FROM f WHERE f.day = d.day AND came) AS returned FROM d)
SELECT day, at_risk, returned, product(1 - returned / at_risk) OVER (ORDER BY day) AS not_back FROM r
"""

VOLUME_WITH_SUBTOTALS_SQL = """
SELECT grouping(client_id) = 0 AS by_client, grouping(channel) = 0 AS by_channel, grouping(diagnostic) = 0 AS by_diagnostic,
       client_id, channel, diagnostic, count(DISTINCT mongo_id) AS sessions, count(DISTINCT user_ID) AS users
FROM gold_sessions GROUP BY CUBE (client_id, channel, diagnostic) HAVING count(*) > 0
"""

HANDOFF_QUEUE_PEAK_SQL = """
WITH s AS (SELECT _id."$oid" AS id, min(epoch_us(try_cast(created_at."$date" AS TIMESTAMPTZ))) AS a
           FROM chat_sessions WHERE regexp_full_match(created_at."$date", '.+T.+(Z|[+-][0-9:]+)') GROUP BY 1),
     w AS (SELECT a, b FROM s JOIN (SELECT mongo_id AS id, min(epoch_us(handed_at)) AS b FROM handoffs GROUP BY 1) USING (id) WHERE b > a),
     h AS (SELECT DISTINCT unnest(generate_series(a // 3600000000, (b - 1) // 3600000000)) * 3600000000 AS h FROM w),
     t AS (SELECT h, h AS t FROM h UNION SELECT a // 3600000000 * 3600000000, a FROM w),
     c AS (SELECT t.h, t.t, count(*) AS n FROM t JOIN w ON w.a <= t.t AND t.t < w.b GROUP BY 1, 2),
     m AS (SELECT h, sum(least(b, h + 3600000000) - greatest(a, h)) AS waited FROM h JOIN w ON a < h + 3600000000 AND b > h GROUP BY 1)
SELECT make_timestamp(h) AS hour_start, max(n) AS peak, (any_value(waited) / 3600000000.0)::DOUBLE AS mean_waiting
FROM c JOIN m USING (h) GROUP BY h
"""

CLIENT_WAVE_ONSET_SQL = """
WITH RECURSIVE
     r AS (SELECT client_id, mongo_id, diagnostic, (created_at_utc AT TIME ZONE 'UTC')::DATE AS day FROM gold_sessions WHERE created_at_utc IS NOT NULL),
     d AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM r),
     n AS (SELECT day, row_number() OVER (ORDER BY day) AS i FROM d),
     c AS (SELECT k.client_id, n.day, n.i, count(DISTINCT r.mongo_id) AS cases
           FROM (SELECT DISTINCT client_id FROM r WHERE client_id IS NOT NULL) k CROSS JOIN n
           LEFT JOIN r ON r.client_id = k.client_id AND r.day = n.day AND r.diagnostic = 'covid' GROUP BY 1, 2, 3),
     b AS (SELECT client_id, avg(cases) AS m, greatest(1, stddev_pop(cases)) AS s FROM c WHERE i <= 28 GROUP BY 1),
     w AS (SELECT client_id, 28::BIGINT AS i, NULL::DATE AS day, 0::DOUBLE AS s, NULL::DATE AS wave_start FROM b
           UNION ALL
           SELECT w.client_id, c.i, c.day, greatest(0, w.s + (c.cases - b.m) / b.s - 0.5),
                  CASE WHEN round(greatest(0, w.s + (c.cases - b.m) / b.s - 0.5), 6) <= 0 THEN NULL ELSE coalesce(w.wave_start, c.day) END
           FROM w JOIN c ON c.client_id = w.client_id AND c.i = w.i + 1 JOIN b ON b.client_id = w.client_id)
SELECT client_id, arg_min(wave_start, day) AS wave_start, min(day) AS alarm_day FROM w WHERE round(s, 6) >= 5 GROUP BY 1
"""

SYMPTOM_SET_RULES_SQL = r"""
WITH c AS (SELECT DISTINCT mongo_id, diagnostic, coalesce(list_sort(list_distinct(list_filter(
                  list_transform(symptoms, lambda s: lower(trim(s, E' \t\n\r\f\v'))), lambda s: s <> ''))), []) AS own
           FROM gold_sessions WHERE diagnostic IS NOT NULL),
     k AS (SELECT row_number() OVER () AS k, * FROM c),
     b AS (SELECT k, diagnostic, own, unnest(generate_series(1, (1 << len(own)) - 1)) AS bits FROM k),
     s AS (SELECT diagnostic, list_filter(own, lambda x, i: (bits >> (i - 1)) & 1 = 1) AS symptoms FROM b),
     n AS (SELECT symptoms, diagnostic, count(*) AS sessions FROM s GROUP BY 1, 2),
     a AS (SELECT symptoms, sum(sessions) AS of_set FROM n GROUP BY 1),
     d AS (SELECT diagnostic, count(*) AS of_diagnosis FROM c GROUP BY 1)
SELECT symptoms, diagnostic, sessions, (sessions / of_set)::DOUBLE AS confidence,
       (sessions / of_set / (of_diagnosis / (SELECT count(*) FROM c)))::DOUBLE AS lift
FROM n JOIN a USING (symptoms) JOIN d USING (diagnostic) WHERE sessions * 100 >= (SELECT count(*) FROM c)
"""
