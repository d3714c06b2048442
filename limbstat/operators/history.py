"""What was true at a moment: readings with the customer data of their time,
and the mart as it stood on each of several run dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limbstat.functions.numeric import exact_mean
from limbstat.operators.activity import micros_between
from limbstat.operators.mart import signal_sums
from limbstat.schemas import MART_COLUMNS, MART_KEYS, SIGNAL_METRICS
from limbstat.session import cut_lineage

VERSION_COLUMNS = ["msg_offset", "age", "gender", "country"]


def _utc_micros(time: Column) -> Column:
    """Microseconds since 1970 of a zone-less time read as UTC."""
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time)


def with_version_in_force(readings: DataFrame, versions: DataFrame) -> DataFrame:
    """Each reading with the newest customer version that is not younger than it.

    ``versions`` are decoded change messages. Readings and versions are sorted
    together by user and time into blocks of similar size, so a user with a
    large share of either spans several tasks. Within a block the newest
    version so far is a running maximum. A user who began in an earlier block
    takes that block's newest version along; at most one user for each block does."""
    version = F.struct("ts", *[F.col(c) for c in (VERSION_COLUMNS[0], "is_deleted", *VERSION_COLUMNS[1:])])
    changes = versions.select(
        F.col("id").alias("user_id"), F.unix_micros("ts").alias("_at"), F.lit(0).alias("_kind"),
        F.col("msg_offset").alias("id"), F.lit(None).cast("timestamp_ntz").alias("signal_time"),
        version.alias("_version"))
    signals = readings.select("user_id", _utc_micros(F.col("signal_time")).alias("_at"), F.lit(1).alias("_kind"),
                              "id", "signal_time")
    order = ["_at", "_kind", "id"]
    blocks = cut_lineage(changes.unionByName(signals, allowMissingColumns=True)
                         .repartitionByRange("user_id", *order).withColumn("_block", F.spark_partition_id()))
    earlier = Window.partitionBy("user_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (blocks.groupBy("user_id", "_block").agg(F.max("_version").alias("_newest"))
               .withColumn("_carried", F.max("_newest").over(earlier)).where("_carried is not null")
               .select("user_id", "_block", "_carried"))
    so_far = (Window.partitionBy("_block", "user_id").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (blocks.withColumn("_version", F.max("_version").over(so_far)).where("_kind = 1")
             .join(F.broadcast(carried), ["user_id", "_block"], "left")
             .withColumn("_version", F.when(F.col("_at").isNotNull(), F.coalesce("_version", "_carried"))))
    alive = F.col("_version.is_deleted") == 0
    return found.select("id", "user_id", "signal_time",
                        *[F.when(alive, F.col(f"_version.{c}")).alias(c) for c in VERSION_COLUMNS])


def _first_run(time: Column, starts: list[Column]) -> Column:
    """The number of the first run that starts at or after a time; NULL when all runs are earlier."""
    return F.coalesce(*[F.when(time <= start, F.lit(i)) for i, start in enumerate(starts)])


def _spread(changes: DataFrame, keys: list[str], runs: int) -> DataFrame:
    """One row for each run in which a running state holds, as ``run``: from the
    run of its change until the key's next change."""
    following = F.lead("run").over(Window.partitionBy(*keys).orderBy("run"))
    return (changes.withColumn("_until", F.coalesce(following, F.lit(runs)) - 1)
            .withColumn("run", F.explode(F.sequence("run", "_until"))).drop("_until"))


def _running(keys: list[str]):
    return Window.partitionBy(*keys).orderBy("run").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def mart_on_dates(versions: DataFrame, readings: DataFrame, run_dates: list[dt.date]) -> DataFrame:
    """The signal mart as it stood at 00:00 UTC of each run date, with ``run_date``.

    Customers are those of the replica at that time, readings those taken until
    then, and those without a time. Both tables are read once: changes and
    readings are summed up by the first run that sees them, and later runs add
    to the sums of earlier ones."""
    run_dates = sorted(set(run_dates))
    # 00:00 UTC of each date, as microseconds and as a time without zone.
    micros = [F.lit((day - dt.date(1970, 1, 1)).days * 86_400_000_000) for day in run_dates]
    midnights = [F.lit(f"{day} 00:00:00").cast("timestamp_ntz") for day in run_dates]
    # Changes after the last run drop out behind the window: a filter before it would decode each message again.
    newest = (versions.withColumn("_at", F.unix_micros("ts"))
              .withColumn("run", F.coalesce(_first_run(F.col("_at"), micros), F.lit(len(run_dates))))
              .groupBy("id", "run").agg(F.max(F.struct("ts", "msg_offset", "is_deleted", "name", "email")).alias("_v"))
              .withColumn("_v", F.max("_v").over(_running(["id"]))).where(F.col("run") < len(run_dates)))
    customers = (_spread(newest, ["id"], len(run_dates)).where("_v.is_deleted = 0")
                 .select("run", F.col("id").alias("user_id"), F.col("_v.name").alias("user_name"), "_v.email"))

    seen = F.when(F.col("signal_time").isNull(), 0).otherwise(_first_run(F.col("signal_time"), midnights))
    sums = signal_sums(readings.where("user_id is not null").withColumn("run", seen).where("run is not null"),
                       [*MART_KEYS, "run"])
    running = _running(MART_KEYS)
    totals = sums.select(
        *MART_KEYS, "run", F.max("last_signal_time").over(running).alias("last_signal_time"),
        *[F.sum(f"{part}_{m}").over(running).alias(f"{part}_{m}") for m in SIGNAL_METRICS for part in ("sum", "n")])
    groups = _spread(totals, MART_KEYS, len(run_dates))
    zero = F.lit(0).cast("decimal(10,4)")
    day = F.element_at(F.array(*[F.lit(d) for d in run_dates]), F.col("run") + 1)
    return (customers.join(groups, ["run", "user_id"], "left")
            .withColumns({f"avg_{m}": F.coalesce(exact_mean(F.col(f"sum_{m}").cast("decimal(24,4)"), f"n_{m}"), zero)
                          for m in SIGNAL_METRICS})
            .select(day.alias("run_date"), *MART_COLUMNS))
