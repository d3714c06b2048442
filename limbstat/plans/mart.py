"""Mart jobs over the stored CRM and signal tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from limbstat.operators import mart as mart_ops
from limbstat.tables import read_table

SIGNAL_READ_COLUMNS = ["user_id", "prosthesis_type", "muscle_group", "signal_frequency",
                       "signal_duration", "signal_amplitude", "signal_time"]


def crm_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crm_customers")


def signal_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "signal_readings")


def build_signal_mart(spark: SparkSession, root: str) -> DataFrame:
    """Signal averages and latest time per customer, prosthesis type and muscle
    group over all history, one row for each customer without readings."""
    crm = read_table(spark, root, "crm_customers", ["id", "name", "email"])
    readings = read_table(spark, root, "signal_readings", SIGNAL_READ_COLUMNS)
    return mart_ops.build_signal_mart(crm, readings)


# The mart in plain SQL: collapse CRM ids, aggregate readings, left join.
# Means are exact: sums in 1/10000 units, rounded half away from zero.
BUILD_SIGNAL_MART_SQL = """
WITH ident AS (
  SELECT id, max(name) AS user_name, max(email) AS email
  FROM crm_customers WHERE id IS NOT NULL GROUP BY id
), g AS (
  SELECT user_id, prosthesis_type, muscle_group,
         sum(CAST(signal_frequency AS HUGEINT) * 10000) AS sf, count(signal_frequency) AS nf,
         sum(CAST(signal_duration AS HUGEINT) * 10000) AS sd, count(signal_duration) AS nd,
         sum(CAST(signal_amplitude * 10000 AS HUGEINT)) AS sa, count(signal_amplitude) AS na,
         max(signal_time) AS last_signal_time
  FROM signal_readings WHERE user_id IS NOT NULL
  GROUP BY user_id, prosthesis_type, muscle_group
)
SELECT i.id AS user_id, i.user_name, i.email, g.prosthesis_type, g.muscle_group,
  CAST(CAST(CASE WHEN coalesce(nf, 0) = 0 THEN 0 ELSE sign(sf) * ((2 * abs(sf) + nf) // (2 * nf)) END
       AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS avg_signal_frequency,
  CAST(CAST(CASE WHEN coalesce(nd, 0) = 0 THEN 0 ELSE sign(sd) * ((2 * abs(sd) + nd) // (2 * nd)) END
       AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS avg_signal_duration,
  CAST(CAST(CASE WHEN coalesce(na, 0) = 0 THEN 0 ELSE sign(sa) * ((2 * abs(sa) + na) // (2 * na)) END
       AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS avg_signal_amplitude,
  g.last_signal_time
FROM ident i LEFT JOIN g ON g.user_id = i.id
"""
