"""Jobs that keep the stored tables themselves: the nightly refresh of the
catalog's tables, and the erasure of deleted customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limbstat.operators import cdc, ingest, publish
from limbstat.operators.erasure import erase_customers
from limbstat.operators.mart import build_signal_mart
from limbstat.plans.cdc import DELETED_CUSTOMERS_SQL
from limbstat.plans.ingest import LOAD_CRM_CSV_SQL, LOAD_TELEMETRY_CSV_SQL
from limbstat.plans.mart import BUILD_SIGNAL_MART_SQL
from limbstat.schemas import CRM_COLUMNS, REJECTED_FILES, SIGNAL_COLUMNS
from limbstat.session import cut_lineage, scratch_path
from limbstat.sources.catalog import ensure_partitioned_table, replace_days, scratch_database
from limbstat.tables import read_table, table_path

REFRESH_DATE = dt.date(2025, 1, 15)


def erase_deleted_customers(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the customer table, the readings and the stored reports anew, without
    the customers that the change stream deleted, and count what was erased.

    The new tables go to the folder ``target``, by default a fresh one under the
    checkpoint root; the old ones stay for whoever owns them to remove."""
    target = target or scratch_path(spark, "erased")
    messages = read_table(spark, root, "change_messages", ["msg_offset", "value"])
    # Id 0 stands for messages without an id.
    erased = cut_lineage(cdc.deleted_customers(cdc.decode_change_messages(messages)).where("id <> 0"))
    found = erase_customers(erased, *(read_table(spark, root, name)
                                      for name in ("crm_customers", "signal_readings", "report_cache")))
    found.crm.write.parquet(table_path(target, "crm_customers"))
    found.readings.write.parquet(table_path(target, "signal_readings"))
    found.documents.write.parquet(table_path(target, "report_cache"))
    return found.account


ERASE_DELETED_CUSTOMERS_SQL = f"""
WITH doc AS (
  SELECT DISTINCT cache_key, unnest(from_json(json_extract(body, '$[*].user_id'), '["INTEGER"]')) AS user_id
  FROM report_cache
)
SELECT id, deleted_at,
  (SELECT count(*) FROM crm_customers c WHERE c.id = d.id) AS customer_rows,
  (SELECT count(*) FROM signal_readings r WHERE r.user_id = d.id) AS readings,
  (SELECT count(*) FROM doc WHERE doc.user_id = d.id) AS documents
FROM ({DELETED_CUSTOMERS_SQL}) d WHERE id <> 0
"""


def _new_lines(spark: SparkSession, feed: DataFrame, table: str) -> DataFrame:
    """Feed lines of files from which the table holds no row yet."""
    loaded = spark.table(table).select("file_name").where("file_name is not null").distinct()
    return cut_lineage(feed.join(loaded, "file_name", "left_anti"))


def refresh_warehouse(spark: SparkSession, root: str, database: str | None = None,
                      run_date: dt.date = REFRESH_DATE) -> DataFrame:
    """Load the waiting files of the folder ``root`` into the catalog's tables,
    rebuild the mart from them and return the rows published for ``run_date``.

    The tables ``crm_customers``, ``signal_readings``, ``signal_mart`` and
    ``rejected_files`` lie in ``database``. Missing ones are created, the first
    two from the tables stored in the folder. Each loaded row names its file, so
    that a file's rows and the fact that it is loaded are stored in one commit,
    and a retry loads nothing twice. Without a database name the run takes a new
    one, kept under the checkpoint root."""
    if database is None:
        database = scratch_database(spark, "warehouse")
    crm, signals, mart, rejected = (f"{database}.{name}" for name in (
        "crm_customers", "signal_readings", "signal_mart", "rejected_files"))
    for table, columns in ((crm, CRM_COLUMNS), (signals, ["id", *SIGNAL_COLUMNS])):
        if not spark.catalog.tableExists(table):
            (read_table(spark, root, table.split(".")[1], columns)
             .withColumn("file_name", F.lit(None).cast("string")).write.saveAsTable(table))
    publish.create_history(spark, mart)
    ensure_partitioned_table(spark, rejected, REJECTED_FILES, "run_date")

    crm_lines = _new_lines(spark, read_table(spark, root, "crm_feed"), crm)
    signal_lines = _new_lines(spark, read_table(spark, root, "signal_feed"), signals)
    problems = ingest.crm_problems(crm_lines).unionByName(ingest.signal_problems(signal_lines))
    replace_days(ingest.rejected_files(problems).withColumn("run_date", F.lit(run_date)), rejected, "run_date", [run_date])
    ingest.load_crm_lines(crm_lines).select(*CRM_COLUMNS, "file_name").write.insertInto(crm)
    last = spark.table(signals).agg(F.max("id")).first()[0] or 0
    loaded = ingest.load_signal_lines(signal_lines, int(last))
    loaded.select("id", *SIGNAL_COLUMNS, "file_name").write.insertInto(signals)

    numbered = publish.numbered_mart(build_signal_mart(spark.table(crm), spark.table(signals)))
    publish.publish_runs(numbered, mart, [run_date])
    published = spark.table(mart).where(F.col("run_date") == F.lit(run_date))
    return published.withColumnRenamed("number", "id").select(*publish.HISTORY_COLUMNS)


REFRESH_WAREHOUSE_SQL = f"""
WITH all_crm AS (
  SELECT id, name, email FROM crm_customers
  UNION ALL SELECT id, name, email FROM ({LOAD_CRM_CSV_SQL}) f
), all_signals AS (
  SELECT {', '.join(SIGNAL_COLUMNS)} FROM signal_readings
  UNION ALL SELECT {', '.join(SIGNAL_COLUMNS)} FROM ({LOAD_TELEMETRY_CSV_SQL}) f
), mart AS (
  {BUILD_SIGNAL_MART_SQL.replace('FROM crm_customers', 'FROM all_crm').replace('FROM signal_readings', 'FROM all_signals')}
)
SELECT CAST(row_number() OVER (ORDER BY user_id NULLS FIRST, prosthesis_type NULLS FIRST,
                                        muscle_group NULLS FIRST) AS BIGINT) AS id,
  DATE '2025-01-15' AS run_date, *
FROM mart
"""
