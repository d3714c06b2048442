"""Dense, reproducible row numbers at scale.

A global ``row_number()`` runs in one task, and ``monotonically_increasing_id``
leaves gaps. Instead the rows are sorted once (a range-partitioned shuffle),
each row is tagged with its partition and its position in it, the tagged rows
are written to the checkpoint folder so the numbering is fixed even if a task
is retried, and a small table of per-partition (and per-group) counts gives
every partition its starting number. That table has one row per partition
and group touched, so only it is broadcast-sized; the rows themselves never
meet in one task, even when a group holds a third of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limbstat.session import cut_lineage

_POS_BITS = 33  # monotonically_increasing_id keeps the row's place in its low 33 bits


def number_rows(df: DataFrame, order: list[Column], name: str = "id", start: int | Column = 1,
                groups: list[str] | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... (plus ``start - 1``) in ``order``, restarting for
    each combination of ``groups`` when given. Ties in ``order`` must not
    exist if the numbering is to be reproducible."""
    groups = groups or []
    columns = df.columns
    ordered = df.sort(*[F.col(g).asc_nulls_first() for g in groups], *order)
    tagged = ordered.select(F.spark_partition_id().alias("_part"),
                            F.monotonically_increasing_id().alias("_mono"), *columns)
    tagged = cut_lineage(tagged).withColumn(
        "_pos", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _POS_BITS))
    renamed = [F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)]
    gkeys = [f"_g{i}" for i in range(len(groups))]
    counts = tagged.groupBy(F.col("_part").alias("_opart"), *renamed).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first_pos"))
    before = Window.partitionBy(*[F.col(g) for g in gkeys]).orderBy("_opart") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_opart", *gkeys, "_first_pos",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if groups:
        key = [F.col("_part") == F.col("_opart")] + [
            F.col(g).eqNullSafe(F.col(k)) for g, k in zip(groups, gkeys)]
        joined = tagged.join(offsets, key)
    else:
        joined = tagged.join(F.broadcast(offsets), F.col("_part") == F.col("_opart"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    number = start_col + F.col("_offset") + (F.col("_pos") - F.col("_first_pos"))
    return joined.select(number.cast("long").alias(name), *columns)
