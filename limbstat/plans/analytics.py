"""Approximate, graph and learned-model jobs over the CRM and signal tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limbstat.operators import analytics as an
from limbstat.tables import read_table


def approx_distinct_users_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Readings and estimated distinct users per day and prosthesis type."""
    readings = read_table(spark, root, "signal_readings", ["user_id", "prosthesis_type", "signal_time"])
    return an.approx_users_per_day(readings)


def approx_amplitude_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile amplitude per muscle group."""
    readings = read_table(spark, root, "signal_readings", ["muscle_group", "signal_amplitude"])
    return an.approx_quantiles(readings)


def approx_heavy_users(spark: SparkSession, root: str) -> DataFrame:
    """Users holding at least 1% of all readings."""
    return an.heavy_users(read_table(spark, root, "signal_readings", ["user_id"]))


def customer_entities(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids grouped into probable persons through shared emails or phones."""
    return an.linked_entities(read_table(spark, root, "crm_customers", ["id", "email", "phone"]))


def muscle_group_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predicted muscle group of every held-out reading (ids ending in 0)."""
    readings = read_table(spark, root, "signal_readings",
                          ["id", "prosthesis_type", "muscle_group", "signal_frequency",
                           "signal_duration", "signal_amplitude"])
    return an.classify_muscle_groups(readings, F.col("id") % 10 == 0)


def signal_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Robust anomaly score of every reading within its user and muscle group."""
    readings = read_table(spark, root, "signal_readings",
                          ["id", "user_id", "muscle_group", "signal_frequency",
                           "signal_duration", "signal_amplitude"])
    return an.anomaly_scores(readings)


def user_signal_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Users clustered by their signal profiles across muscle groups."""
    readings = read_table(spark, root, "signal_readings",
                          ["user_id", "muscle_group", "signal_frequency", "signal_amplitude"])
    return an.cluster_users(readings)


APPROX_DISTINCT_USERS_PER_DAY_SQL = """
SELECT CAST(signal_time AS DATE) AS day, prosthesis_type, count(*) AS readings,
       count(DISTINCT user_id) AS approx_users
FROM signal_readings WHERE user_id IS NOT NULL AND signal_time IS NOT NULL
GROUP BY CAST(signal_time AS DATE), prosthesis_type
"""
