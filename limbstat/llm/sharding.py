"""Sharding by extendible hashing: shards of bounded size without a full sort.

A shard is a prefix of the bits of the key's hash. Only a shard over its byte
limit is split on another bit, so shards have different depths, and all later
rows of a key find their shard by its hash alone.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limbstat.tables import read_table

SHARD_BYTES = 64 * 1024 * 1024
# The directory may be deeper than an even split needs by so many bits at first.
SPARE_BITS = 4
HASH_BITS = 60


def shard_depths(sized: DataFrame, limit: int, depth: int) -> DataFrame:
    """The directory: for each prefix of ``depth`` bits the depth of its shard.

    ``sized`` has ``_hash`` and ``_bytes``. A shard's depth is the smallest at
    which its prefix holds at most ``limit`` bytes, which is where repeated
    splitting of oversized shards stops."""
    cells = (sized.groupBy(F.shiftright("_hash", HASH_BITS - depth).alias("_cell"))
             .agg(F.sum("_bytes").alias("_bytes"), F.min("_hash").alias("_low"), F.max("_hash").alias("_high")))
    levels = cells.withColumn("_depth", F.explode(F.sequence(F.lit(0), F.lit(depth))))
    levels = levels.withColumn("_shard", F.expr(f"shiftright(_cell, {depth} - _depth)"))
    fits = (levels.groupBy("_depth", "_shard")
            .agg(F.sum("_bytes").alias("shard_bytes"), F.min("_low").alias("_low"), F.max("_high").alias("_high"))
            .where((F.col("shard_bytes") <= limit) | (F.col("_low") == F.col("_high"))))
    found = levels.select("_cell", "_depth", "_shard").join(fits, ["_depth", "_shard"])
    return found.groupBy("_cell").agg(F.min(F.struct(
        F.col("_depth").alias("depth"), F.col("_shard").alias("shard"), "shard_bytes")).alias("_found"))


def assign_shards(rows: DataFrame, key: str = "doc_id", text: str = "text", limit: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard_id`` (the shard's hash bits as text), ``shard_depth`` and
    ``shard_bytes`` to every row, such that no shard has more than ``limit``
    bytes of text.

    Rows with equal keys share a shard; only where one key, or one text, has
    more bytes than the limit, its shard is larger and holds nothing else. A
    null text has no bytes, and null keys count as one key. The bits of the
    directory grow with the data, one for each doubling."""
    rows = rows.drop("shard_id", "shard_depth", "shard_bytes")
    hashed = F.shiftrightunsigned(F.xxhash64(key), 64 - HASH_BITS)
    sized = rows.select(hashed.alias("_hash"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("_bytes"))
    total = sized.agg(F.sum("_bytes")).first()[0] or 0
    depth = SPARE_BITS + max(0, math.ceil(math.log2(max(1, total / limit))))
    while depth < HASH_BITS:
        oversized = (sized.groupBy(F.shiftright("_hash", HASH_BITS - depth).alias("_cell"))
                     .agg(F.sum("_bytes").alias("_bytes"), F.min("_hash").alias("_low"), F.max("_hash").alias("_high"))
                     .where((F.col("_bytes") > limit) & (F.col("_low") < F.col("_high"))))
        if oversized.isEmpty():
            break
        depth = min(HASH_BITS, depth + SPARE_BITS)
    directory = shard_depths(sized, limit, depth)
    bits = F.lpad(F.bin("_found.shard"), F.col("_found.depth"), "0")
    return (rows.withColumn("_cell", F.shiftright(hashed, HASH_BITS - depth)).join(directory, "_cell", "left")
            .withColumns({"shard_id": F.when(F.col("_found.depth") == 0, "").otherwise(bits),
                          "shard_depth": F.col("_found.depth"), "shard_bytes": F.col("_found.shard_bytes")})
            .drop("_cell", "_found"))


def write_shards(rows: DataFrame, path: str, **options) -> None:
    """Write every shard of ``rows`` as a folder of its own under ``path``, named
    ``shard=s`` and the shard's hash bits. All columns of ``rows`` are stored."""
    sharded = assign_shards(rows, **options)
    # Bits alone would be read back as numbers.
    named = sharded.withColumn("shard", F.concat(F.lit("s"), "shard_id")).drop("shard_id", "shard_depth", "shard_bytes")
    named.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every stored document."""
    documents = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    sized = documents.select("doc_id", F.octet_length("text").alias("n_bytes"), "text")
    return assign_shards(sized).drop("text")
