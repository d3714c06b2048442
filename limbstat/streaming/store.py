"""Replay-safe streaming stores: a log with one folder per micro-batch, folded
now and then into compacted folders named by the last batch that they hold.

A folder counts from the moment its write is finished, which Spark marks with a
file. So a batch that is being written, or was cut off by a crash, is neither read
nor folded; it is there once its replay is through. Older compactions and folded
batches stay on disk for readers that still use them; whoever owns the store
removes them."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows under its batch id, replacing any earlier
    attempt of the same batch."""
    # A dynamic overwrite would leave no mark that the write is finished.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(root, batch_id))


def _batches_with(spark: SparkSession, root: str, inside: str) -> list[tuple[int, str]]:
    """Batch id and name of each entry of a batch folder that fits the pattern ``inside``."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/batch_id=*/{inside}")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [re.search(r"/batch_id=([0-9]+)/([^/]+)$", s.getPath().toString()) for s in fs.globStatus(pattern) or []]
    return sorted((int(m[1]), m[2]) for m in found if m)


def finished_batches(spark: SparkSession, root: str, after: int = -1) -> list[int]:
    """Ids of the batches under ``root`` whose write is finished (a listing, no data read)."""
    return [batch_id for batch_id, _ in _batches_with(spark, root, "_SUCCESS") if batch_id > after]


def read_batches(spark: SparkSession, root: str, schema: StructType, after: int = -1) -> DataFrame:
    """Every finished batch with an id over ``after``, with its ``batch_id`` column; empty when none."""
    with_batch = StructType([*schema.fields, StructField("batch_id", LongType())])
    paths = [batch_path(root, batch_id) for batch_id in finished_batches(spark, root, after)]
    if not paths:
        return spark.createDataFrame([], with_batch)
    return spark.read.schema(with_batch).option("basePath", root).parquet(*paths)


def log_path(store: str) -> str:
    return f"{store.rstrip('/')}/log"


def compacted_path(store: str) -> str:
    return f"{store.rstrip('/')}/compacted"


def folded_upto(spark: SparkSession, store: str) -> int:
    """The last batch that a finished compaction holds; -1 when there is none."""
    return max(finished_batches(spark, compacted_path(store)), default=-1)


def last_batch(spark: SparkSession, store: str) -> int:
    """The newest finished batch of the log; -1 when there is none."""
    return max(finished_batches(spark, log_path(store)), default=-1)


def newest_partitions(spark: SparkSession, store: str, column: str) -> dict[str, str]:
    """For each value of the partition column ``column``, the path that the newest
    finished compaction with that value wrote."""
    root = compacted_path(store)
    finished = set(finished_batches(spark, root))
    return {name.split("=", 1)[1]: f"{batch_path(root, batch_id)}/{name}"
            for batch_id, name in _batches_with(spark, root, f"{column}=*") if batch_id in finished}


def read_versions(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """Every version that a store knows, with its ``batch_id``: the newest
    compaction and the log written after it."""
    upto = folded_upto(spark, store)
    log = read_batches(spark, log_path(store), schema, after=upto)
    if upto < 0:
        return log
    base = spark.read.schema(schema).parquet(batch_path(compacted_path(store), upto))
    return base.withColumn("batch_id", F.lit(upto).cast("long")).unionByName(log)
