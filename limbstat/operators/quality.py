"""Data-quality operators: repeated rows, shared keys and column profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limbstat.functions.keys import safe_email
from limbstat.functions.text import full_timestamp_text


def duplicate_rows(df: DataFrame, id_col: str, value_cols: list[str]) -> DataFrame:
    """Groups of two or more rows equal in ``value_cols`` (NULL equals NULL):
    the smallest id, the number of copies and the shared values.

    A single aggregation with map-side combining, so a group of copies holding
    a large share of the table costs one partial row per task."""
    return (df.groupBy(*value_cols)
            .agg(F.min(id_col).alias("first_id"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("first_id", "copies", *value_cols))


def repeated_keys(df: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Keys on two or more rows, with how many rows and how many distinct
    versions of the row (all columns, NULL equal to NULL) they carry."""
    versions = df.where(F.col(key).isNotNull()).groupBy(key, *value_cols).count()
    return (versions.groupBy(key)
            .agg(F.sum("count").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") >= 2)
            .select(key, "copies", "versions", (F.col("versions") > 1).alias("conflicting")))


def shared_values(df: DataFrame, value_col: str, key_col: str, list_name: str) -> DataFrame:
    """Values held by two or more distinct keys, with those keys ascending.

    Pairs are made distinct first and the number of keys is known before any
    list is built, so only qualifying values are collected."""
    pairs = (df.where(F.col(value_col).isNotNull() & F.col(key_col).isNotNull())
             .select(value_col, key_col).distinct())
    counted = pairs.groupBy(value_col).agg(F.count(F.lit(1)).alias("_keys"))
    shared = pairs.join(counted.where(F.col("_keys") >= 2).select(value_col), value_col, "left_semi")
    return (shared.groupBy(value_col)
            .agg(F.array_sort(F.collect_list(key_col)).alias(list_name)))


def email_key_collisions(crm: DataFrame) -> DataFrame:
    """Distinct emails that map to one storage key once '/' becomes '_'."""
    emails = crm.where(F.col("email").isNotNull()).select("email").distinct()
    with_safe = emails.select(safe_email("email").alias("safe_email"), "email")
    return shared_values(with_safe, "safe_email", "email", "emails")


def _unpivot_text(df: DataFrame, columns: list[str]) -> DataFrame:
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    return df.select(F.explode(F.array(*pairs)).alias("p")).select("p.column_name", "p.value")


def text_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: NULL count, '' count and distinct non-NULL count.

    Columns are unpivoted into (column, value) pairs and counted per distinct
    pair first, so one shuffle both removes repeats and yields every figure."""
    pairs = _unpivot_text(df, columns)
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return (per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.coalesce(F.sum(F.when(F.col("value") == "", F.col("n"))), F.lit(0)).alias("empty_count"),
        F.count("value").alias("distinct_count")))


def crm_profile(crm: DataFrame, columns: list[str]) -> DataFrame:
    """Missing, empty and distinct values per CRM column; integer columns are never ''."""
    return text_profile(crm, columns).select(
        "column_name", F.col("null_count").cast("long"), F.col("empty_count").cast("long"),
        "distinct_count")


def signal_profile(readings: DataFrame, columns: list[str]) -> DataFrame:
    """Missing values, distinct values and range per signal column.

    Each column is read and counted by value on its own, in its own type, so
    only distinct values are shuffled and every figure follows from their counts.
    Ranges are written as text: integers in base 10, amplitude with four
    decimals, times with six fraction digits."""
    def profile(name: str, dtype: str) -> DataFrame:
        text = full_timestamp_text if dtype.startswith("timestamp") else lambda x: x.cast("string")
        value = F.col(name)
        return (readings.groupBy(value).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.coalesce(F.sum(F.when(value.isNull(), F.col("_n"))), F.lit(0)).alias("null_count"),
            F.count(value).alias("distinct_count"), F.min(value).alias("_min"), F.max(value).alias("_max"))
            .select(F.lit(name).alias("column_name"), "null_count", "distinct_count",
                    text(F.col("_min")).alias("min_value"), text(F.col("_max")).alias("max_value")))

    types = dict(readings.dtypes)
    return reduce(DataFrame.unionAll, [profile(c, types[c]) for c in columns])


def clean_readings(readings: DataFrame, crm: DataFrame) -> DataFrame:
    """Every reading with one spelling per prosthesis type and muscle group, and its
    ``status``.

    It is 'unowned' when no customer has its ``user_id``, else 'repeated' when a
    reading of smaller id is equal in all other cleaned columns, else 'kept'."""
    plain = lambda c: F.nullif(F.lower(F.trim(c)), F.lit(""))
    cleaned = readings.withColumns({c: plain(c) for c in ("prosthesis_type", "muscle_group")})
    values = [c for c in readings.columns if c != "id"]
    # Equal readings are few, whoever sent them, so this also spreads the readings of busy customers.
    earliest = F.min("id").over(Window.partitionBy(*values))
    owners = crm.select(F.col("id").alias("_owner")).where("_owner is not null").distinct()
    owned = cleaned.withColumn("_first", earliest).join(owners, F.col("user_id") == F.col("_owner"), "left")
    status = (F.when(F.col("_owner").isNull(), "unowned").when(F.col("id") > F.col("_first"), "repeated")
              .otherwise("kept"))
    return owned.select("id", status.alias("status"), *values)
