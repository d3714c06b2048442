"""The signal mart: per customer, prosthesis type and muscle group, the exact
average readings and the latest signal time.

Plan shape: readings are aggregated to the mart's grain first (partial
aggregation on the map side, so a customer holding a large share of all
readings costs one partial row per task, not a hot partition), the CRM
table is collapsed to one identity per id, and only then are the two joined
on the customer id. The join's inputs are both aggregates, so adaptive
execution broadcasts the smaller one when its measured size allows and
falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limbstat.functions.numeric import exact_mean
from limbstat.schemas import MART_COLUMNS, MART_KEYS, SIGNAL_METRICS


def customer_identity(crm: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per non-NULL customer id with the greatest name and email.

    ``max`` compares strings by code point (Spark's binary order), so the
    name and the email may come from different rows of a repeated id.
    """
    return (crm.where(F.col(id_col).isNotNull())
            .groupBy(id_col)
            .agg(F.max("name").alias("user_name"), F.max("email").alias("email")))


def signal_sums(readings: DataFrame, keys: list[str] | None = None,
                metrics: list[str] | None = None) -> DataFrame:
    """Per group: exact decimal sums and non-NULL counts of each metric, the row
    count and the first and last signal time. All are combinable partial results."""
    keys = keys or MART_KEYS
    metrics = metrics or SIGNAL_METRICS
    aggs = [F.count(F.lit(1)).alias("readings")]
    for m in metrics:
        aggs.append(F.sum(F.col(m).cast("decimal(10,0)") if m != "signal_amplitude"
                          else F.col(m)).alias(f"sum_{m}"))
        aggs.append(F.count(m).alias(f"n_{m}"))
    aggs.append(F.min("signal_time").alias("first_signal_time"))
    aggs.append(F.max("signal_time").alias("last_signal_time"))
    return readings.groupBy(*keys).agg(*aggs)


def signal_averages(readings: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Exact mean of each metric per group, rounded to 4 places half away from
    zero (NULL when the group has no value), with counts and time range."""
    keys = keys or MART_KEYS
    sums = signal_sums(readings, keys)
    return sums.select(
        *keys, "readings",
        *[exact_mean(f"sum_{m}", f"n_{m}").alias(f"avg_{m}") for m in SIGNAL_METRICS],
        "first_signal_time", "last_signal_time")


def build_signal_mart(crm: DataFrame, readings: DataFrame) -> DataFrame:
    """Mart rows over all history.

    Readings join customers on ``user_id = id``; NULL and unknown users drop
    out. A customer without readings keeps one row with NULL type and muscle
    group, zero averages and a NULL time. Missing averages become 0 after
    aggregating, never before, so a NULL reading never counts as zero.
    Repeated CRM rows change nothing because identities are collapsed first.
    """
    return build_mart_with_identity(customer_identity(crm), readings)


def build_mart_with_identity(identity: DataFrame, readings: DataFrame) -> DataFrame:
    """As :func:`build_signal_mart`, for an already collapsed identity table
    with columns ``id``, ``user_name`` and ``email`` (one row per id)."""
    groups = signal_averages(readings.where(F.col("user_id").isNotNull()))
    joined = identity.join(groups, identity["id"] == groups["user_id"], "left")
    zero = F.lit(0).cast("decimal(10,4)")
    return joined.select(
        identity["id"].alias("user_id"), "user_name", "email",
        groups["prosthesis_type"], groups["muscle_group"],
        *[F.coalesce(F.col(f"avg_{m}"), zero).alias(f"avg_{m}") for m in SIGNAL_METRICS],
        groups["last_signal_time"],
    ).select(*MART_COLUMNS)
