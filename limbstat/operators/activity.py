"""Usage and activity operators over signal readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limbstat.session import cut_lineage

_MICROS_PER_MINUTE = 60_000_000


def micros_between(start, end):
    """Microseconds from ``start`` to ``end``, both without time zone, whatever the session's zone."""
    gap = end - start
    part = lambda name: F.extract(F.lit(name), gap)
    minutes = (part("DAY").cast("long") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return minutes * _MICROS_PER_MINUTE + (part("SECOND") * 1_000_000).cast("long")


def exact_double_mean(total, count):
    """Mean of a decimal sum as a double: the exact quotient, rounded once."""
    return F.when(count > 0, (total / count.cast("decimal(19,0)")).cast("double"))


def daily_activity(readings: DataFrame) -> DataFrame:
    """Per user and calendar day of signal time: readings, distinct muscle
    groups, mean amplitude (a double, exact then rounded once) and the latest
    time. Days are the stored date part; no time-zone shift."""
    rows = readings.where(F.col("user_id").isNotNull() & F.col("signal_time").isNotNull()) \
        .withColumn("day", F.to_date("signal_time"))
    return rows.groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("muscle_group").alias("muscle_groups"),
        exact_double_mean(F.sum("signal_amplitude"), F.count("signal_amplitude"))
        .alias("avg_signal_amplitude"),
        F.max("signal_time").alias("last_signal_time"))


def last_reading(readings: DataFrame) -> DataFrame:
    """Each user's latest reading (greatest time, then greatest id).

    A ``max`` over a struct led by the ordering fields is an ordinary
    aggregate, so a user with a large share of readings is reduced map-side
    instead of sorting one huge window partition."""
    latest = (readings
              .where(F.col("user_id").isNotNull() & F.col("signal_time").isNotNull())
              .groupBy("user_id")
              .agg(F.max(F.struct("signal_time", "id", "prosthesis_type", "muscle_group",
                                  "signal_amplitude")).alias("r")))
    return latest.select("user_id", "r.id", "r.prosthesis_type", "r.muscle_group",
                         "r.signal_amplitude", "r.signal_time")


def top_groups(readings: DataFrame, k: int = 3) -> DataFrame:
    """Each user's ``k`` most used muscle groups by readings, ties by name.

    Counts are aggregated first; the ranking window then sees one row per
    (user, muscle group), never the raw readings."""
    counts = (readings
              .where(F.col("user_id").isNotNull() & F.col("muscle_group").isNotNull())
              .groupBy("user_id", "muscle_group").agg(F.count(F.lit(1)).alias("readings")))
    order = Window.partitionBy("user_id").orderBy(F.desc("readings"), F.asc("muscle_group"))
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int"), "muscle_group", "readings"))


def usage_by_country(identity_country: DataFrame, readings: DataFrame) -> DataFrame:
    """Customers and readings per country and prosthesis type.

    Readings are reduced to (user, type) counts before the join, so the join
    moves one row per user and type."""
    per_user = (readings.where(F.col("user_id").isNotNull())
                .groupBy("user_id", "prosthesis_type").agg(F.count(F.lit(1)).alias("n")))
    joined = per_user.join(identity_country, per_user["user_id"] == identity_country["id"], "inner")
    return joined.groupBy("country", "prosthesis_type").agg(
        F.count(F.lit(1)).alias("users"), F.sum("n").alias("readings"))


def late_readings(readings: DataFrame, threshold_minutes: int = 60) -> DataFrame:
    """Readings whose time lies more than ``threshold_minutes`` before the
    high-water mark: the greatest time among readings with a smaller id.

    The running maximum is a prefix scan in id order over blocks of ids. Range
    partitioning draws the block borders from a sample of the ids, so blocks
    stay even however the ids are spread. The maxima of earlier blocks come
    from a table with one row per block, and a window within each block
    finishes the scan."""
    rows = readings.select("id", "user_id", "signal_time")
    blocked = cut_lineage(rows.repartitionByRange("id").withColumn("block", F.spark_partition_id()))
    block_max = blocked.groupBy("block").agg(F.max("signal_time").alias("block_max"))
    before = block_max.withColumn(
        "carried", F.max("block_max").over(
            Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))) \
        .select("block", "carried")
    in_block = Window.partitionBy("block").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    scanned = (blocked.withColumn("local_max", F.max("signal_time").over(in_block))
               .join(F.broadcast(before), "block"))
    high_water = F.greatest(F.col("local_max"), F.col("carried"))
    lateness = micros_between(F.col("signal_time"), high_water)
    return (scanned.where(F.col("signal_time").isNotNull())
            .withColumn("high_water", high_water)
            .withColumn("lateness_us", lateness)
            .where(F.col("lateness_us") > F.lit(threshold_minutes * _MICROS_PER_MINUTE))
            .select("id", "user_id", "signal_time", "high_water", "lateness_us"))


def session_cells(readings: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Readings summed up per user and cell of ``gap_minutes``: first and last
    time, count and the set of muscle groups.

    Readings of one cell are less than the gap apart, so they always share a
    session. This aggregate combines within tasks, and leaves a busy user with
    one row per cell instead of one per reading."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    cell = F.floor(micros_between(epoch, F.col("signal_time")) / F.lit(gap_minutes * _MICROS_PER_MINUTE))
    return (readings.where(F.col("user_id").isNotNull() & F.col("signal_time").isNotNull())
            .groupBy("user_id", cell.cast("long").alias("cell"))
            .agg(F.min("signal_time").alias("first_time"), F.max("signal_time").alias("last_time"),
                 F.count(F.lit(1)).alias("readings"), F.collect_set("muscle_group").alias("groups")))


def join_parts(parts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Whole sessions from parts of them, such as cells and earlier sessions, with the
    columns of a part. Parts may overlap: one continues the session before it when it
    starts within the gap of the latest reading up to there."""
    per_user = Window.partitionBy("user_id").orderBy("first_time")
    latest = F.max("last_time").over(per_user.rowsBetween(Window.unboundedPreceding, -1))
    continues = F.col("first_time") <= latest + F.make_dt_interval(mins=F.lit(gap_minutes))
    numbered = parts.withColumn("starts", F.when(continues, 0).otherwise(1)).withColumn(
        "session_no", F.sum("starts").over(per_user.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("user_id", "session_no")
            .agg(F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
                 F.sum("readings").alias("readings"),
                 F.array_distinct(F.flatten(F.collect_list("groups"))).alias("groups"))
            .drop("session_no"))


def session_rows(joined: DataFrame) -> DataFrame:
    """Whole sessions as reported, with the number of muscle groups instead of their names."""
    return joined.select("user_id", F.col("first_time").alias("session_start"), F.col("last_time").alias("session_end"),
                         "readings", F.size("groups").cast("long").alias("muscle_groups"))


def sessions(readings: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Usage sessions per user: a new session starts at the first reading and
    after any silence longer than ``gap_minutes``."""
    return session_rows(join_parts(session_cells(readings, gap_minutes).drop("cell"), gap_minutes))


def years_of_use(readings: DataFrame) -> DataFrame:
    """One row for each user and year with readings: its months as bits, January the
    lowest, and the first and last of them, counted from year 0."""
    month = F.year("signal_time") * 12 + F.month("signal_time") - 1
    return (readings.where("signal_time is not null and user_id is not null")
            .groupBy("user_id", F.year("signal_time").alias("year"))
            .agg(F.bit_or(F.expr("shiftleft(1, month(signal_time) - 1)")).alias("months"),
                 F.min(month).alias("first"), F.max(month).alias("last")))


def use_retention(readings: DataFrame, crm: DataFrame) -> DataFrame:
    """For the customers of each month of first use, how many were active in every
    month since, and how many were never seen again from that month on."""
    # An inner join, as Spark would move a semi join before the sums and so shuffle and sort every reading.
    years = years_of_use(readings).join(crm.select(F.col("id").alias("user_id")).distinct(), "user_id")
    own = Window.partitionBy("user_id")
    in_year = F.filter(F.sequence(F.lit(0), F.lit(11)), lambda i: F.getbit("months", i) == 1)
    used = (years.select("year", "months", F.min("first").over(own).alias("cohort"), F.max("last").over(own).alias("last"))
            .select("year", "cohort", "last", F.explode(in_year).alias("place"))
            .select("cohort", "last", (F.col("year") * 12 + F.col("place")).alias("month")))
    # From here on, one row for each pair of months; stored, as they are needed three times.
    counts = cut_lineage(used.groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active"), F.count_if(F.col("month") == F.col("last")).alias("ended")))
    latest = counts.agg(F.max("month").alias("latest"))
    months = (counts.where("cohort = month").select("cohort", F.col("active").alias("customers")).join(F.broadcast(latest))
              .withColumn("month", F.explode(F.sequence("cohort", "latest"))))
    earlier = Window.partitionBy("cohort").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    known = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    first_day = F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1))
    return months.join(counts, ["cohort", "month"], "left").select(
        first_day.alias("cohort_month"), (F.col("month") - F.col("cohort")).alias("months_since"), "customers",
        known(F.col("active")).alias("active"), known(F.sum("ended").over(earlier)).alias("stopped"))
