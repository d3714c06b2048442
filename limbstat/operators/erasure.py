"""Erasing deleted customers from the tables that still name them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limbstat.operators.reports import parse_documents


class Erasure(NamedTuple):
    """The three tables without the erased customers, and what was erased of each."""

    crm: DataFrame
    readings: DataFrame
    documents: DataFrame
    account: DataFrame


def erase_customers(erased: DataFrame, crm: DataFrame, readings: DataFrame, documents: DataFrame) -> Erasure:
    """Take the customers of ``erased`` (``id``, ``deleted_at``) out of the customer
    table, the readings and the stored report documents.

    A document that names one of them goes whole, since it can be made again.
    Rows without a customer id stay. The account has a row for each erased
    customer, with counts of 0 where nothing was found."""
    named = parse_documents(documents).select("cache_key", F.explode(
        F.array_distinct(F.transform("reports", lambda row: row["user_id"]))).alias("user_id"))
    ids = erased.select("id")
    gone = named.join(ids, named["user_id"] == ids["id"], "left_semi").select("cache_key").distinct()

    account = erased.select("id", "deleted_at")
    for rows, key, name in ((crm, "id", "customer_rows"), (readings, "user_id", "readings"),
                            (named, "user_id", "documents")):
        counts = rows.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias(name))
        account = account.join(counts, "id", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("long"))
    return Erasure(crm.join(ids, "id", "left_anti").select(*crm.columns),
                   readings.join(ids.withColumnRenamed("id", "user_id"), "user_id", "left_anti")
                   .select(*readings.columns),
                   documents.join(gone, "cache_key", "left_anti").select(*documents.columns), account)
