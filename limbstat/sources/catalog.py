"""Catalog tables whose partitions change in one step.

A partition's new rows are written to a fresh folder first. Then the catalog's
entry is pointed there, so readers find either all old rows or all new ones, and
a job that stops anywhere leaves the old ones in place. Former folders stay on
disk for readers that still use them; whoever owns the table removes them."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from limbstat.session import scratch_path


def scratch_database(spark: SparkSession, label: str) -> str:
    """A new database of this run's own, kept under the checkpoint root."""
    path = scratch_path(spark, label)
    name = path.rsplit("/", 1)[1].replace("-", "_")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{path}'")
    return name


def ensure_partitioned_table(spark: SparkSession, table: str, schema: StructType, column: str) -> None:
    """Create ``table`` (named ``database.table``) with the partition column ``column``
    unless it is there. Dropping one of its partitions leaves the files."""
    database, name = table.split(".")
    root = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY ({column}) "
              f"LOCATION '{root}/{name}'")


def _location(spark: SparkSession, table: str) -> str:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    return described.first()["data_type"].rstrip("/")


def point_partition(spark: SparkSession, table: str, column: str, day: dt.date, folder: str | None) -> None:
    """Let one partition's rows be those of ``folder``, in one change of the catalog;
    without a folder it has none."""
    partition = f"({column} = DATE'{day}')"
    if folder is None:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION {partition}")
    elif spark.sql(f"SHOW PARTITIONS {table} PARTITION {partition}").isEmpty():
        spark.sql(f"ALTER TABLE {table} ADD PARTITION {partition} LOCATION '{folder}'")
    else:
        spark.sql(f"ALTER TABLE {table} PARTITION {partition} SET LOCATION '{folder}'")


def replace_days(rows: DataFrame, table: str, column: str, days: list[dt.date]) -> None:
    """Replace the partitions of ``days`` by ``rows``, which are told by ``column``.

    All rows are written in one job, and each day changes in one step after it. A
    day without rows ends up empty; rows of other days are an error."""
    spark = rows.sparkSession
    folder = f"{_location(spark, table)}/written-{os.urandom(6).hex()}"
    columns = spark.table(table).columns
    rows.select(*columns).write.partitionBy(column).parquet(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    written = {s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()}
    unknown = written - {f"{column}={day}" for day in days}
    if unknown:
        raise ValueError(f"rows of other days than those replaced: {sorted(unknown)}")
    for day in days:
        name = f"{column}={day}"
        point_partition(spark, table, column, day, f"{folder}/{name}" if name in written else None)
    spark.catalog.refreshTable(table)
