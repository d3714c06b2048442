"""Loading telemetry feed files continuously, with the same rows and ids as a
batch load.

Each micro-batch holds whole files (the source hands over files, never parts
of one). Files with a malformed value are reported and skipped; the lines of
the others are numbered in (file_name, feed_row_id) order after the largest
id written by earlier batches (kept as one row per batch), and written under
the batch id, so a replay of the batch computes the same ids and overwrites
its own folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from limbstat.operators import ingest
from limbstat.schemas import SIGNALS
from limbstat.sources.tables import table_exists
from limbstat.streaming.store import batch_path, read_batches, write_batch

LAST_ID = T.StructType([T.StructField("last_id", T.LongType())])


def _loaded(store: str) -> str:
    return f"{store.rstrip('/')}/loaded"


def _rejected(store: str) -> str:
    return f"{store.rstrip('/')}/rejected_files"


def _last_ids(store: str) -> str:
    return f"{store.rstrip('/')}/last_ids"


def apply_batch(lines: DataFrame, batch_id: int, store: str, first_id_after: int) -> None:
    spark = lines.sparkSession
    write_batch(ingest.rejected_files(ingest.signal_problems(lines)), _rejected(store), batch_id)
    rejected = spark.read.parquet(batch_path(_rejected(store), batch_id))
    earlier = read_batches(spark, _last_ids(store), LAST_ID).where(F.col("batch_id") < batch_id)
    last = max(first_id_after, earlier.agg(F.max("last_id")).first()[0] or 0)
    write_batch(ingest.load_signal_lines(lines, last, rejected).drop("file_name"), _loaded(store), batch_id)
    written = spark.read.parquet(batch_path(_loaded(store), batch_id))
    write_batch(written.agg(F.max("id").alias("last_id")), _last_ids(store), batch_id)


def start_telemetry_load(lines: DataFrame, store: str, checkpoint: str, first_id_after: int,
                         available_now: bool = True) -> StreamingQuery:
    """Start loading a stream of feed lines (feed_row_id, file_name and the seven
    text columns). ``first_id_after`` is the largest id already in the signal table."""
    return (lines.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: apply_batch(df, batch_id, store, first_id_after))
            .trigger(availableNow=available_now).start())


def read_loaded(spark: SparkSession, store: str) -> DataFrame:
    """Every loaded row, columns as the signal table plus feed_row_id."""
    schema = T.StructType([*SIGNALS.fields, T.StructField("feed_row_id", T.LongType())])
    rows = read_batches(spark, _loaded(store), schema)
    return rows.select("feed_row_id", "id", "user_id", "prosthesis_type", "muscle_group",
                       "signal_frequency", "signal_duration", "signal_amplitude", "signal_time")


def read_rejected_files(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(_rejected(store)) if table_exists(spark, _rejected(store)) \
        else spark.createDataFrame([], "file_name string, problems long, batch_id long")
