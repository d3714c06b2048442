"""A feed of real customer updates, made from the change stream.

The newest version of each customer is kept as state in the stream's checkpoint. A
message gives an update only if it changes what others can see of the customer, so
late, repeated and ineffective messages end here."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from limbstat.operators import cdc
from limbstat.operators.cdc import REPLICA_VALUE_COLUMNS
from limbstat.streaming.store import read_batches, write_batch

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"

_VALUES = [T.StructField(c, T.IntegerType() if c == "age" else T.StringType()) for c in REPLICA_VALUE_COLUMNS]
_VERSION = T.StructType([T.StructField("micros", T.LongType()), T.StructField("is_deleted", T.IntegerType()), *_VALUES])
# A row is an update, or a message that can't be decoded, with its text and no change.
_FEED = T.StructType([T.StructField("msg_offset", T.LongType()), T.StructField("id", T.IntegerType()),
                      T.StructField("change", T.StringType()), *_VALUES, T.StructField("micros", T.LongType()),
                      T.StructField("value", T.StringType())])


def visible_change(before: tuple | None, after: tuple | None) -> str | None:
    """What a customer's new values, or none, are to those who know the old ones."""
    if before == after:
        return None
    return "added" if before is None else "removed" if after is None else "updated"


class NewestVersion(StatefulProcessor):
    """Keeps one customer's newest version and passes on its visible changes.

    One task holds the messages that a batch has of one customer, in the order in
    which they arrived."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.newest = handle.getValueState("newest", _VERSION)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        shown = lambda version: None if version is None or version[1] else tuple(version[2:])
        first = newest = tuple(self.newest.get()) if self.newest.exists() else None
        for row in sorted(rows, key=lambda row: row["msg_offset"]):
            if row["id"] is None:
                yield Row(**{f: None for f in _FEED.fieldNames()} | {"msg_offset": row["msg_offset"], "value": row["value"]})
                continue
            version = tuple(row[f] for f in _VERSION.fieldNames())
            if newest is not None and version[0] < newest[0]:
                continue
            change = visible_change(shown(newest), shown(version))
            newest = version
            if change:
                values = shown(version) or (None,) * len(_VALUES)
                yield Row(msg_offset=row["msg_offset"], id=row["id"], change=change,
                          **dict(zip(REPLICA_VALUE_COLUMNS, values)), micros=version[0], value=None)
        if newest != first:
            self.newest.update(newest)

    def close(self) -> None:
        pass


def customer_updates(messages: DataFrame) -> DataFrame:
    """The stream of updates and undecodable messages, from (msg_offset, value)."""
    parsed = cdc.parse_change_messages(messages)
    decoded = parsed.select(*cdc.decode_payload(F.col("_p"), F.col("msg_offset"), "msg_offset"), "_ok", "value")
    known = lambda c: F.when(F.col("_ok"), F.col(c)).alias(c)
    rows = decoded.withColumn("micros", F.unix_micros("ts")).select(
        "msg_offset", known("id"), *map(known, _VERSION.fieldNames()), F.when(~F.col("_ok"), F.col("value")).alias("value"),
        # Undecodable messages have nothing in common, so each is a group of its own.
        F.when(~F.col("_ok"), F.col("msg_offset")).alias("apart"))
    return rows.groupBy("id", "apart").transformWithState(NewestVersion(), _FEED, "Append", "None")


def start_customer_updates(messages: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start appending each batch's updates to the feed at ``store``.

    A batch that is replayed after a crash finds the state of the batch before it, and
    replaces its own rows. The state needs the RocksDB store, whatever the session uses."""
    spark = messages.sparkSession
    usual = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        return (customer_updates(messages).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
                .foreachBatch(lambda batch, batch_id: write_batch(batch, store, batch_id))
                .trigger(availableNow=available_now).start())
    finally:
        spark.conf.set(PROVIDER, usual) if usual else spark.conf.unset(PROVIDER)


def read_updates(spark: SparkSession, store: str) -> DataFrame:
    """All updates so far; applied in the order of ``msg_offset`` they give the current customers."""
    return read_batches(spark, store, _FEED).where("change is not null").select(
        "msg_offset", "id", "change", *REPLICA_VALUE_COLUMNS, F.timestamp_micros("micros").alias("ts"))


def read_rejects(spark: SparkSession, store: str) -> DataFrame:
    """Messages that can't be decoded, with their raw text."""
    return read_batches(spark, store, _FEED).where("change is null").select("msg_offset", "value")
