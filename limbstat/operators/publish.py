"""Publishing the mart into a history with one partition for each run date.

The history stores each row's number within its run. Serial ids over the whole
history are made when it is read, so publishing a date never touches others."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from limbstat.operators.serial import number_rows
from limbstat.schemas import MART_HISTORY, MART_KEYS
from limbstat.sources.catalog import ensure_partitioned_table, replace_days

HISTORY_COLUMNS = [f.name for f in MART_HISTORY.fields]
STORED_HISTORY = StructType([StructField("number", f.dataType) if f.name == "id" else f for f in MART_HISTORY.fields])


def checked_mart(mart: DataFrame) -> DataFrame:
    """The mart with a NULL customer id turned into a job failure."""
    return mart.withColumn(
        "user_id", F.when(F.col("user_id").isNotNull(), F.col("user_id"))
        .otherwise(F.raise_error(F.lit("mart row without user_id")).cast("int")))


def numbered_mart(mart: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Mart rows numbered 1, 2, ... in the order of user_id, prosthesis_type and
    muscle_group, NULLs first, anew for each combination of ``groups``. The numbered
    rows are stored, so any number of run dates can be published from them."""
    return number_rows(checked_mart(mart), [F.col(k).asc_nulls_first() for k in MART_KEYS], name="id", groups=groups)


def numbered_run(mart: DataFrame, run_date: dt.date) -> DataFrame:
    """The mart as one run, with serial ids from 1."""
    return numbered_mart(mart).withColumn("run_date", F.lit(run_date)).select(*HISTORY_COLUMNS)


def create_history(spark: SparkSession, table: str) -> None:
    """Create the history ``table`` (named ``database.table``) unless it is there."""
    ensure_partitioned_table(spark, table, STORED_HISTORY, "run_date")


def publish_runs(numbered: DataFrame, table: str, run_dates: list[dt.date]) -> None:
    """Publish one numbered mart for each of ``run_dates``.

    A date that occurs again is published again, as a retry is. Each date changes in
    one step and replaces its own rows only; a NULL customer id or a mean that does
    not fit fails the job before anything changes."""
    attempts = Counter(run_dates)
    for attempt in range(max(attempts.values(), default=0)):
        days = sorted(day for day, times in attempts.items() if times > attempt)
        runs = numbered.withColumn("run_date", F.explode(F.array(*map(F.lit, days))))
        replace_days(runs.withColumnRenamed("id", "number"), table, "run_date", days)


def publish_dates(runs: DataFrame, table: str, run_dates: list[dt.date]) -> None:
    """Publish the mart rows of several run dates, told by ``run_date``."""
    numbered = numbered_mart(runs, groups=["run_date"])
    replace_days(numbered.withColumnRenamed("id", "number"), table, "run_date", sorted(set(run_dates)))


def read_history(spark: SparkSession, table: str, latest_only: bool = False) -> DataFrame:
    """Every published run, or only the one with the latest run date.

    ``id`` numbers all rows 1, 2, ... without gaps, run after run; a run that is
    published again with as many rows as before gets the same ids."""
    history = spark.table(table)
    # One row for each run date.
    runs = history.groupBy("run_date").agg(F.count(F.lit(1)).alias("rows")).select(
        "run_date", F.coalesce(F.sum("rows").over(Window.orderBy("run_date").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    if latest_only:
        runs = runs.orderBy(F.desc("run_date")).limit(1)
    return history.join(F.broadcast(runs), "run_date").select(
        (F.col("number") + F.col("_before")).alias("id"), "run_date",
        *[c for c in HISTORY_COLUMNS if c not in ("id", "run_date")])
