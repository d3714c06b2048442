"""Keeping the versioned customer replica current from the CRM change stream.

Each micro-batch of raw messages is decoded and appended to a change log
under its batch id (a replay overwrites the same folder), undecodable
messages go to a reject log, and the replica is the newest version per
(id, month) over the log. Nothing is dropped for lateness: an older version
that arrives late simply loses the ``max`` to the newer one. Compaction merges
the months that new batches touched and writes only these, sorted by id, to a
new folder, never one being read; delete markers are kept so a late update
cannot revive a deleted customer."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from limbstat.operators import cdc
from limbstat.streaming.store import (compacted_path, folded_upto, last_batch, log_path, newest_partitions,
                                      read_batches, write_batch)

DECODED = T.StructType([
    T.StructField("msg_offset", T.LongType()), T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()), T.StructField("email", T.StringType()),
    T.StructField("age", T.IntegerType()), T.StructField("gender", T.StringType()),
    T.StructField("country", T.StringType()), T.StructField("address", T.StringType()),
    T.StructField("phone", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("is_deleted", T.IntegerType()), T.StructField("month", T.IntegerType()),
])
REJECTS = T.StructType([T.StructField("msg_offset", T.LongType()),
                        T.StructField("value", T.StringType())])
_OFFSET_BITS = 48


def kafka_change_stream(spark: SparkSession, servers: str, topic: str,
                        starting_offsets: str = "earliest") -> DataFrame:
    """Raw change messages from a Kafka topic as (msg_offset, value) text.

    Offsets count within one partition of the topic, so ``msg_offset`` leads
    with the partition: its number above the lowest 48 bits, the offset in them.
    Offsets are saved in the query's checkpoint, so a restart resumes there."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers).option("subscribe", topic)
           .option("startingOffsets", starting_offsets).load())
    return raw.select(topic_position("partition", "offset").alias("msg_offset"),
                      F.col("value").cast("string").alias("value"))


def topic_position(partition: str, offset: str) -> Column:
    """One number that orders messages by partition, then offset."""
    return F.shiftleft(F.col(partition).cast("long"), _OFFSET_BITS) + F.col(offset)


def _rejects(store: str) -> str:
    return f"{store.rstrip('/')}/rejects"


def apply_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Decode one micro-batch into the change log and the reject log."""
    write_batch(cdc.decode_change_messages(batch), log_path(store), batch_id)
    write_batch(cdc.change_message_rejects(batch), _rejects(store), batch_id)


def apply_envelopes(batch: DataFrame, batch_id: int, store: str, include: list[tuple[str, str]],
                    prefix: str) -> None:
    """As :func:`apply_batch`, for the JSON text of change events that are not yet
    flattened. Messages without a value are markers of removed keys, not rejects."""
    write_batch(cdc.decode_envelopes(batch, include, prefix), log_path(store), batch_id)
    write_batch(cdc.change_message_rejects(batch.where("value is not null")), _rejects(store), batch_id)


def start_replication(messages: DataFrame, store: str, checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None,
                      apply: Callable[[DataFrame, int, str], None] = apply_batch) -> StreamingQuery:
    """Start the replication stream over a streaming DataFrame of (msg_offset, value).

    ``apply`` decodes a micro-batch into the store."""
    writer = (messages.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: apply(df, batch_id, store)))
    writer = writer.trigger(processingTime=processing_time) if processing_time \
        else writer.trigger(availableNow=available_now)
    return writer.start()


def start_envelope_replication(messages: DataFrame, store: str, checkpoint: str, include: list[tuple[str, str]],
                               prefix: str, **trigger) -> StreamingQuery:
    """Start the replication stream over raw change events of the listed (schema, table) pairs."""
    return start_replication(messages, store, checkpoint, **trigger,
                             apply=partial(apply_envelopes, include=include, prefix=prefix))


def _months_of(log: DataFrame) -> list[str]:
    """The months that batches touched; their number is that of calendar months, not of rows."""
    return [str(row["month"]) for row in log.select("month").distinct().collect()]


def _merge(spark: SparkSession, store: str, log: DataFrame, months: list[str]) -> DataFrame:
    """The newest versions of ``months`` over their compacted rows and the log."""
    stored = newest_partitions(spark, store, "month")
    versions = log.select(*DECODED.fieldNames()).unionByName(
        _compacted(spark, store, [stored[m] for m in months if m in stored]))
    return cdc.latest_per_month(versions)


def _compacted(spark: SparkSession, store: str, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], DECODED)
    return spark.read.schema(DECODED).option("basePath", compacted_path(store)).parquet(*paths) \
        .select(*DECODED.fieldNames())


def read_replica(spark: SparkSession, store: str) -> DataFrame:
    """The merged replica: newest version per (id, month), delete markers kept.

    Months without batches since the last compaction are read as they are stored."""
    log = read_batches(spark, log_path(store), DECODED, after=folded_upto(spark, store))
    touched = _months_of(log)
    still = [path for month, path in newest_partitions(spark, store, "month").items() if month not in touched]
    merged = _merge(spark, store, log, touched)
    return merged.unionByName(_compacted(spark, store, still).select(*merged.columns))


def read_rejects(spark: SparkSession, store: str) -> DataFrame:
    return read_batches(spark, _rejects(store), REJECTS)


def compact(spark: SparkSession, store: str) -> list[str]:
    """Merge the batches written since the last compaction into the months they
    touched, and return these months.

    Other months keep their files. Within a month rows are sorted by id, and range
    partitioning on (month, id) splits a busy month over several id-disjoint files.
    A compaction that is cut off leaves everything as it was."""
    folded, upto = folded_upto(spark, store), last_batch(spark, store)
    if upto <= folded:
        return []
    log = read_batches(spark, log_path(store), DECODED, after=folded).where(F.col("batch_id") <= upto)
    months = _months_of(log)
    merged = _merge(spark, store, log, months)
    write_batch(merged.repartitionByRange("month", "id").sortWithinPartitions("month", "id"),
                compacted_path(store), upto, partition_by=["month"])
    return sorted(months)
