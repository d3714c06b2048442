"""Data-quality jobs over the CRM and signal tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limbstat.operators import mart as mart_ops
from limbstat.operators import quality as q
from limbstat.schemas import CRM_COLUMNS
from limbstat.session import cut_lineage, scratch_path
from limbstat.tables import read_table, table_path

SIGNAL_VALUE_COLUMNS = ["user_id", "prosthesis_type", "muscle_group", "signal_frequency",
                        "signal_duration", "signal_amplitude", "signal_time"]
SIGNAL_ALL_COLUMNS = ["id"] + SIGNAL_VALUE_COLUMNS


def customer_identity(spark: SparkSession, root: str) -> DataFrame:
    """One name and email per customer id, from repeated CRM rows."""
    crm = read_table(spark, root, "crm_customers", ["id", "name", "email"])
    return mart_ops.customer_identity(crm)


CUSTOMER_IDENTITY_SQL = """
SELECT id, max(name) AS user_name, max(email) AS email
FROM crm_customers WHERE id IS NOT NULL GROUP BY id
"""


def customers_without_signals(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids with no reading at all."""
    ids = read_table(spark, root, "crm_customers", ["id"]).where(F.col("id").isNotNull()).distinct()
    users = read_table(spark, root, "signal_readings", ["user_id"]) \
        .where(F.col("user_id").isNotNull()).distinct()
    return ids.join(users, ids["id"] == users["user_id"], "left_anti")


CUSTOMERS_WITHOUT_SIGNALS_SQL = """
SELECT DISTINCT id FROM crm_customers c
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM signal_readings s WHERE s.user_id = c.id)
"""


def orphan_signals(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose user is NULL or unknown, counted per user id with their time range."""
    ids = read_table(spark, root, "crm_customers", ["id"]).where(F.col("id").isNotNull()).distinct()
    per_user = (read_table(spark, root, "signal_readings", ["user_id", "signal_time"])
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("readings"),
                     F.min("signal_time").alias("first_signal_time"),
                     F.max("signal_time").alias("last_signal_time")))
    return per_user.join(ids, per_user["user_id"] == ids["id"], "left_anti")


ORPHAN_SIGNALS_SQL = """
SELECT user_id, count(*) AS readings, min(signal_time) AS first_signal_time,
       max(signal_time) AS last_signal_time
FROM signal_readings s
WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM crm_customers WHERE id IS NOT NULL)
GROUP BY user_id
"""


def duplicate_signal_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings loaded more than once: equal in every column but the serial id."""
    readings = read_table(spark, root, "signal_readings", SIGNAL_ALL_COLUMNS)
    return q.duplicate_rows(readings, "id", SIGNAL_VALUE_COLUMNS)


DUPLICATE_SIGNAL_READINGS_SQL = """
SELECT min(id) AS first_id, count(*) AS copies, user_id, prosthesis_type, muscle_group,
       signal_frequency, signal_duration, signal_amplitude, signal_time
FROM signal_readings
GROUP BY user_id, prosthesis_type, muscle_group, signal_frequency, signal_duration,
         signal_amplitude, signal_time
HAVING count(*) >= 2
"""


def duplicate_crm_ids(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids on several CRM rows and whether those rows disagree."""
    crm = read_table(spark, root, "crm_customers", CRM_COLUMNS)
    return q.repeated_keys(crm, "id", CRM_COLUMNS[1:])


DUPLICATE_CRM_IDS_SQL = """
WITH v AS (
  SELECT id, count(*) AS n FROM crm_customers WHERE id IS NOT NULL
  GROUP BY id, name, email, age, gender, country, address, phone
)
SELECT id, sum(n)::BIGINT AS copies, count(*) AS versions, count(*) > 1 AS conflicting
FROM v GROUP BY id HAVING sum(n) >= 2
"""


def shared_email_groups(spark: SparkSession, root: str) -> DataFrame:
    """Emails held by two or more customer ids, with the ids ascending."""
    crm = read_table(spark, root, "crm_customers", ["id", "email"])
    return q.shared_values(crm, "email", "id", "ids")


SHARED_EMAIL_GROUPS_SQL = """
SELECT email, list_sort(list(DISTINCT id)) AS ids
FROM crm_customers WHERE id IS NOT NULL AND email IS NOT NULL
GROUP BY email HAVING count(DISTINCT id) >= 2
"""


def report_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct emails that share one report storage key after '/' becomes '_'."""
    crm = read_table(spark, root, "crm_customers", ["email"])
    return q.email_key_collisions(crm)


REPORT_KEY_COLLISIONS_SQL = """
SELECT replace(email, '/', '_') AS safe_email, list_sort(list(DISTINCT email)) AS emails
FROM crm_customers WHERE email IS NOT NULL
GROUP BY replace(email, '/', '_') HAVING count(DISTINCT email) >= 2
"""


def crm_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing, empty and distinct values of each CRM column."""
    crm = read_table(spark, root, "crm_customers", CRM_COLUMNS)
    return q.crm_profile(crm, CRM_COLUMNS)


CRM_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE CAST({c} AS VARCHAR) = '') AS empty_count, "
    f"count(DISTINCT {c}) AS distinct_count FROM crm_customers"
    for c in CRM_COLUMNS)


def signal_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values, distinct values and range of each signal column."""
    readings = read_table(spark, root, "signal_readings", SIGNAL_ALL_COLUMNS)
    return q.signal_profile(readings, SIGNAL_ALL_COLUMNS)


def _range_text(c: str, fn: str) -> str:
    if c == "signal_time":
        return f"strftime({fn}({c}), '%Y-%m-%d %H:%M:%S.%f')"
    return f"CAST({fn}({c}) AS VARCHAR)"


SIGNAL_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(DISTINCT {c}) AS distinct_count, {_range_text(c, 'min')} AS min_value, "
    f"{_range_text(c, 'max')} AS max_value FROM signal_readings"
    for c in SIGNAL_ALL_COLUMNS)


def clean_signal_readings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the readings worth analysing to the table ``signal_readings`` in the folder
    ``target`` (by default a fresh one under the checkpoint root), and the others with
    their status to ``quarantine`` beside it. Returns all of them with their status."""
    target = target or scratch_path(spark, "clean")
    readings = read_table(spark, root, "signal_readings", SIGNAL_ALL_COLUMNS)
    cleaned = cut_lineage(q.clean_readings(readings, read_table(spark, root, "crm_customers", ["id"])))
    cleaned.where("status = 'kept'").drop("status").write.parquet(table_path(target, "signal_readings"))
    cleaned.where("status <> 'kept'").write.parquet(table_path(target, "quarantine"))
    return cleaned


CLEAN_SIGNAL_READINGS_SQL = """
WITH c AS (
  SELECT * REPLACE (nullif(lower(trim(prosthesis_type)), '') AS prosthesis_type,
                    nullif(lower(trim(muscle_group)), '') AS muscle_group)
  FROM signal_readings
)
SELECT CASE WHEN user_id IS NULL OR user_id NOT IN (SELECT id FROM crm_customers WHERE id IS NOT NULL) THEN 'unowned'
            WHEN id > min(id) OVER (PARTITION BY user_id, prosthesis_type, muscle_group, signal_frequency,
                                                 signal_duration, signal_amplitude, signal_time) THEN 'repeated'
            ELSE 'kept' END AS status, *
FROM c
"""
