"""Path-based Parquet tables: create if missing, append."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: list[str] | None = None) -> None:
    """Create an empty table at ``path`` when none is there; existing data is kept."""
    if table_exists(spark, path):
        return
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table with its declared schema, so an empty table still reads."""
    return spark.read.schema(schema).parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows by column name with no deduplication.

    The table must be there, and columns of other names or types than its own are an
    error, since they would only show when the table is read."""
    kinds = lambda frame: {f.name: f.dataType.simpleString() for f in frame.schema}
    stored, given = kinds(df.sparkSession.read.parquet(path)), kinds(df)
    if stored != given:
        raise ValueError(f"columns don't fit {path}: {sorted(set(stored.items()) ^ set(given.items()))}")
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
