"""Activity and usage jobs over the signal table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limbstat.operators import activity as act
from limbstat.operators import cdc, history
from limbstat.operators import mart as mart_ops
from limbstat.plans.cdc import DECODE_CHANGE_MESSAGES_SQL
from limbstat.tables import read_table


def signal_group_stats(spark: SparkSession, root: str) -> DataFrame:
    """Counts, exact averages and time range per user, prosthesis type and
    muscle group, orphans and NULL groups included."""
    readings = read_table(spark, root, "signal_readings",
                          ["user_id", "prosthesis_type", "muscle_group", "signal_frequency",
                           "signal_duration", "signal_amplitude", "signal_time"])
    return mart_ops.signal_averages(readings)


SIGNAL_GROUP_STATS_SQL = """
WITH g AS (
  SELECT user_id, prosthesis_type, muscle_group, count(*) AS readings,
         sum(CAST(signal_frequency AS HUGEINT) * 10000) AS sf, count(signal_frequency) AS nf,
         sum(CAST(signal_duration AS HUGEINT) * 10000) AS sd, count(signal_duration) AS nd,
         sum(CAST(signal_amplitude * 10000 AS HUGEINT)) AS sa, count(signal_amplitude) AS na,
         min(signal_time) AS first_signal_time, max(signal_time) AS last_signal_time
  FROM signal_readings GROUP BY user_id, prosthesis_type, muscle_group
)
SELECT user_id, prosthesis_type, muscle_group, readings,
  CASE WHEN nf > 0 THEN CAST(CAST(sign(sf) * ((2 * abs(sf) + nf) // (2 * nf)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS avg_signal_frequency,
  CASE WHEN nd > 0 THEN CAST(CAST(sign(sd) * ((2 * abs(sd) + nd) // (2 * nd)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS avg_signal_duration,
  CASE WHEN na > 0 THEN CAST(CAST(sign(sa) * ((2 * abs(sa) + na) // (2 * na)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS avg_signal_amplitude,
  first_signal_time, last_signal_time
FROM g
"""


def daily_signal_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per user and day: readings, distinct muscle groups, mean amplitude, latest time."""
    readings = read_table(spark, root, "signal_readings",
                          ["user_id", "muscle_group", "signal_amplitude", "signal_time"])
    return act.daily_activity(readings)


DAILY_SIGNAL_ACTIVITY_SQL = """
SELECT user_id, CAST(signal_time AS DATE) AS day, count(*) AS readings,
       count(DISTINCT muscle_group) AS muscle_groups,
       avg(CAST(signal_amplitude AS DOUBLE)) AS avg_signal_amplitude,
       max(signal_time) AS last_signal_time
FROM signal_readings WHERE user_id IS NOT NULL AND signal_time IS NOT NULL
GROUP BY user_id, CAST(signal_time AS DATE)
"""


def last_reading_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Each user's most recent reading."""
    readings = read_table(spark, root, "signal_readings",
                          ["id", "user_id", "prosthesis_type", "muscle_group",
                           "signal_amplitude", "signal_time"])
    return act.last_reading(readings)


LAST_READING_PER_USER_SQL = """
SELECT user_id, id, prosthesis_type, muscle_group, signal_amplitude, signal_time
FROM signal_readings WHERE user_id IS NOT NULL AND signal_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY signal_time DESC, id DESC) = 1
"""


def top_muscle_groups(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Each user's three most used muscle groups."""
    readings = read_table(spark, root, "signal_readings", ["user_id", "muscle_group"])
    return act.top_groups(readings, k)


TOP_MUSCLE_GROUPS_SQL = """
WITH c AS (
  SELECT user_id, muscle_group, count(*) AS readings FROM signal_readings
  WHERE user_id IS NOT NULL AND muscle_group IS NOT NULL GROUP BY user_id, muscle_group
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY readings DESC, muscle_group) AS INTEGER) AS rank,
       muscle_group, readings
FROM c QUALIFY rank <= 3
"""


def prosthesis_usage_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Customers and readings per customer country and prosthesis type."""
    crm = read_table(spark, root, "crm_customers", ["id", "country"])
    countries = crm.where(F.col("id").isNotNull()).groupBy("id").agg(F.max("country").alias("country"))
    readings = read_table(spark, root, "signal_readings", ["user_id", "prosthesis_type"])
    return act.usage_by_country(countries, readings)


PROSTHESIS_USAGE_BY_COUNTRY_SQL = """
WITH c AS (SELECT id, max(country) AS country FROM crm_customers WHERE id IS NOT NULL GROUP BY id)
SELECT c.country, s.prosthesis_type, count(DISTINCT s.user_id) AS users, count(*) AS readings
FROM signal_readings s JOIN c ON s.user_id = c.id
GROUP BY c.country, s.prosthesis_type
"""


def late_signal_readings(spark: SparkSession, root: str, threshold_minutes: int = 60) -> DataFrame:
    """Readings more than an hour older than the newest reading loaded before them."""
    readings = read_table(spark, root, "signal_readings", ["id", "user_id", "signal_time"])
    return act.late_readings(readings, threshold_minutes)


LATE_SIGNAL_READINGS_SQL = """
WITH h AS (
  SELECT id, user_id, signal_time,
         max(signal_time) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
  FROM signal_readings
)
SELECT id, user_id, signal_time, high_water,
       (epoch_us(high_water) - epoch_us(signal_time)) AS lateness_us
FROM h WHERE signal_time IS NOT NULL AND high_water IS NOT NULL
  AND epoch_us(high_water) - epoch_us(signal_time) > 3600000000
"""


def user_signal_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Usage sessions per user, split at silences longer than thirty minutes."""
    readings = read_table(spark, root, "signal_readings", ["user_id", "muscle_group", "signal_time"])
    return act.sessions(readings, gap_minutes)


USER_SIGNAL_SESSIONS_SQL = """
WITH r AS (
  SELECT user_id, signal_time, muscle_group,
         lag(signal_time) OVER (PARTITION BY user_id ORDER BY signal_time) AS prev
  FROM signal_readings WHERE user_id IS NOT NULL AND signal_time IS NOT NULL
), f AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(signal_time) - epoch_us(prev) > 1800000000
                     THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY signal_time ROWS UNBOUNDED PRECEDING) AS sid
  FROM r
)
SELECT user_id, min(signal_time) AS session_start, max(signal_time) AS session_end,
       count(*) AS readings, count(DISTINCT muscle_group) AS muscle_groups
FROM f GROUP BY user_id, sid
"""


def readings_with_customer_version(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with the customer's age, gender and country as they were
    when the signal was taken, and the change message that set them."""
    readings = read_table(spark, root, "signal_readings", ["id", "user_id", "signal_time"])
    messages = read_table(spark, root, "change_messages", ["msg_offset", "value"])
    return history.with_version_in_force(readings, cdc.decode_change_messages(messages))


READINGS_WITH_CUSTOMER_VERSION_SQL = f"""
WITH v AS (
  SELECT * FROM ({DECODE_CHANGE_MESSAGES_SQL}) d
  QUALIFY row_number() OVER (PARTITION BY id, ts ORDER BY msg_offset DESC) = 1
)
SELECT r.id, r.user_id, r.signal_time,
  CASE WHEN v.is_deleted = 0 THEN v.msg_offset END AS msg_offset,
  CASE WHEN v.is_deleted = 0 THEN v.age END AS age,
  CASE WHEN v.is_deleted = 0 THEN v.gender END AS gender,
  CASE WHEN v.is_deleted = 0 THEN v.country END AS country
FROM signal_readings r ASOF LEFT JOIN v ON r.user_id = v.id AND r.signal_time >= v.ts
"""


def prosthesis_use_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers keep using their prosthesis in the months after their first
    signal, and how many have stopped for good."""
    readings = read_table(spark, root, "signal_readings", ["user_id", "signal_time"])
    return act.use_retention(readings, read_table(spark, root, "crm_customers", ["id"]))


PROSTHESIS_USE_RETENTION_SQL = """
WITH u AS (
  SELECT DISTINCT user_id, date_trunc('month', signal_time) AS month FROM signal_readings
  WHERE signal_time IS NOT NULL AND user_id IN (SELECT id FROM crm_customers WHERE id IS NOT NULL)
), c AS (SELECT user_id, min(month) AS cohort, max(month) AS last FROM u GROUP BY user_id),
m AS (
  SELECT DISTINCT cohort, unnest(range(CAST(date_diff('month', cohort, (SELECT max(month) FROM u)) AS BIGINT) + 1)) AS k
  FROM c
), g AS (SELECT cohort, k, CAST(cohort + to_months(CAST(k AS INTEGER)) AS TIMESTAMP) AS month FROM m)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(k AS INTEGER) AS months_since,
  (SELECT count(*) FROM c WHERE c.cohort = g.cohort) AS customers,
  (SELECT count(*) FROM c JOIN u USING (user_id) WHERE c.cohort = g.cohort AND u.month = g.month) AS active,
  (SELECT count(*) FROM c WHERE c.cohort = g.cohort AND c.last < g.month) AS stopped
FROM g
"""
