"""Streaming aggregates kept exact and current: the signal mart, hourly signal
windows and usage sessions.

None has a watermark, so a late reading still updates its group and nothing is
dropped; the state lives in the checkpoint and survives restarts.

The mart and the windows use Spark's stateful streaming aggregation in update
mode: a micro-batch logs the full current values of the groups it touched and
nothing else, so its cost does not grow with the history. Readers take each
group's newest version, and ``compact_groups`` folds the log so that reading
stays cheap. Sessions have no fixed key, as a late reading may join two of them,
so each micro-batch joins its readings to the whole sessions kept so far."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from limbstat.functions.numeric import exact_mean
from limbstat.operators import activity
from limbstat.operators import mart as mart_ops
from limbstat.schemas import MART_COLUMNS, MART_KEYS, SIGNAL_METRICS, SIGNALS
from limbstat.streaming.store import (batch_path, compacted_path, finished_batches, folded_upto, last_batch, log_path,
                                      read_versions, write_batch)

WINDOW_KEYS = ["window_start", "prosthesis_type", "muscle_group"]
CELL_KEYS = ["user_id", "cell"]  # for stores that log session cells


def log_groups(groups: DataFrame, store: str, checkpoint: str, available_now: bool = True,
               publish: Callable[[SparkSession], DataFrame] | None = None) -> StreamingQuery:
    """Start logging the updated groups of a streaming aggregate under their batch id.

    After each batch, ``publish`` gives the table to write out for readers."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, log_path(store), batch_id)
        if publish:
            write_batch(publish(batch.sparkSession), _published(store), batch_id)

    return (groups.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(apply).trigger(availableNow=available_now).start())


def _published(store: str) -> str:
    return f"{store.rstrip('/')}/published"


def read_published(spark: SparkSession, store: str) -> DataFrame:
    """The table as published after the newest batch; fails before the first one."""
    batches = finished_batches(spark, _published(store))
    if not batches:
        raise ValueError(f"nothing published yet in {store}")
    return spark.read.parquet(batch_path(_published(store), batches[-1]))


def newest_groups(spark: SparkSession, store: str, like: DataFrame, keys: list[str]) -> DataFrame:
    """The newest version of every group; ``like`` has the aggregate's columns."""
    values = [c for c in like.columns if c not in keys]
    newest = read_versions(spark, store, like.schema).groupBy(*keys).agg(
        F.max(F.struct("batch_id", *values)).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact_groups(spark: SparkSession, store: str, like: DataFrame, keys: list[str]) -> None:
    """Fold the log into a new compaction with one row per group."""
    upto = last_batch(spark, store)
    if upto > folded_upto(spark, store):
        write_batch(newest_groups(spark, store, like, keys), compacted_path(store), upto)


def _no_readings(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SIGNALS)


# --- the signal mart ----------------------------------------------------------

def mart_groups(readings: DataFrame) -> DataFrame:
    """Sums, counts and latest time per group of the mart."""
    return mart_ops.signal_sums(readings.where(F.col("user_id").isNotNull()))


def start_mart_stream(readings: DataFrame, store: str, checkpoint: str, available_now: bool = True,
                      crm: DataFrame | None = None) -> StreamingQuery:
    """Keep the groups of the mart current for a stream of readings.

    With the customer table ``crm`` the whole mart is published after each batch,
    for :func:`read_published`."""
    publish = (lambda spark: current_mart(spark, store, crm)) if crm is not None else None
    return log_groups(mart_groups(readings), store, checkpoint, available_now, publish)


def compact_mart(spark: SparkSession, store: str) -> None:
    compact_groups(spark, store, mart_groups(_no_readings(spark)), MART_KEYS)


def current_mart(spark: SparkSession, store: str, crm: DataFrame) -> DataFrame:
    """The mart over every reading seen so far; without readings, one row per customer."""
    groups = newest_groups(spark, store, mart_groups(_no_readings(spark)), MART_KEYS)
    averaged = groups.select(*MART_KEYS, *[exact_mean(f"sum_{m}", f"n_{m}").alias(f"avg_{m}")
                                           for m in SIGNAL_METRICS], "last_signal_time")
    identity = mart_ops.customer_identity(crm)
    joined = identity.join(averaged, identity["id"] == averaged["user_id"], "left")
    zero = F.lit(0).cast("decimal(10,4)")
    return joined.select(
        identity["id"].alias("user_id"), "user_name", "email", "prosthesis_type", "muscle_group",
        *[F.coalesce(F.col(f"avg_{m}"), zero).alias(f"avg_{m}") for m in SIGNAL_METRICS],
        "last_signal_time").select(*MART_COLUMNS)


# --- hourly windows -----------------------------------------------------------

def window_groups(readings: DataFrame) -> DataFrame:
    """Per hour, prosthesis type and muscle group: readings, amplitude sum and
    count, and the greatest frequency."""
    timed = readings.where(F.col("signal_time").isNotNull())
    windows = timed.groupBy(F.window("signal_time", "1 hour").alias("w"),
                            "prosthesis_type", "muscle_group").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("signal_amplitude").alias("sum_amp"),
        F.count("signal_amplitude").alias("n_amp"),
        F.max("signal_frequency").alias("max_signal_frequency"))
    return windows.select(F.col("w.start").alias("window_start"), "prosthesis_type",
                          "muscle_group", "readings", "sum_amp", "n_amp", "max_signal_frequency")


def start_hourly_windows(readings: DataFrame, store: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the hourly windows current for a stream of readings."""
    return log_groups(window_groups(readings), store, checkpoint, available_now)


def read_hourly_windows(spark: SparkSession, store: str) -> DataFrame:
    rows = newest_groups(spark, store, window_groups(_no_readings(spark)), WINDOW_KEYS)
    return rows.select(*WINDOW_KEYS, "readings",
                       activity.exact_double_mean(F.col("sum_amp"), F.col("n_amp"))
                       .alias("avg_signal_amplitude"),
                       "max_signal_frequency")


# --- usage sessions -----------------------------------------------------------

def _sessions_so_far(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/sessions"


def apply_session_batch(readings: DataFrame, batch_id: int, store: str, checkpoint: str, gap_minutes: int = 30) -> None:
    """Join a batch's readings to the sessions that the batch before it left, and publish them.

    A replayed batch starts from the same sessions again, so nothing counts twice."""
    spark = readings.sparkSession
    kept = _sessions_so_far(checkpoint)
    parts = activity.session_cells(readings, gap_minutes).drop("cell")
    earlier = [b for b in finished_batches(spark, kept) if b < batch_id]
    if earlier:
        parts = parts.unionByName(spark.read.schema(parts.schema).parquet(batch_path(kept, earlier[-1])))
    write_batch(activity.join_parts(parts, gap_minutes), kept, batch_id)
    joined = spark.read.schema(parts.schema).parquet(batch_path(kept, batch_id))
    write_batch(activity.session_rows(joined), _published(store), batch_id)


def start_sessions(readings: DataFrame, store: str, checkpoint: str, gap_minutes: int = 30,
                   available_now: bool = True) -> StreamingQuery:
    """Keep usage sessions current and publish all of them after each batch, for
    :func:`read_published`. The sessions so far are kept in the checkpoint; a late
    reading, however old, may extend, join or add sessions."""
    return (readings.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: apply_session_batch(df, batch_id, store, checkpoint, gap_minutes))
            .trigger(availableNow=available_now).start())


# Hourly windows over the whole signal table, as SQL.
HOURLY_SIGNAL_WINDOWS_SQL = """
SELECT date_trunc('hour', signal_time) AS window_start, prosthesis_type, muscle_group,
       count(*) AS readings, avg(CAST(signal_amplitude AS DOUBLE)) AS avg_signal_amplitude,
       max(signal_frequency) AS max_signal_frequency
FROM signal_readings WHERE signal_time IS NOT NULL
GROUP BY date_trunc('hour', signal_time), prosthesis_type, muscle_group
"""
