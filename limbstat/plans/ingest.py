"""Feed validation, typing and loading jobs, and INSERT script export and import.

The feed tables hold CSV files waiting to be loaded, one row per data line
with its file name, exactly as ``sources.csv`` reads them from disk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from limbstat.operators import ingest
from limbstat.schemas import CRM, CRM_COLUMNS, SIGNAL_COLUMNS, SIGNALS
from limbstat.session import cut_lineage, scratch_path
from limbstat.sources import insert_script
from limbstat.sources.csv import read_csv_files
from limbstat.sources.tables import append_table, ensure_table, read_stored
from limbstat.tables import read_table


def _crm_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crm_feed", ["feed_row_id", "file_name"] + CRM_COLUMNS)


def _signal_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "signal_feed", ["feed_row_id", "file_name"] + SIGNAL_COLUMNS)


def validate_crm_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every malformed id or age of the CRM feed."""
    return ingest.crm_problems(_crm_feed(spark, root))


def validate_signal_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every malformed value of the telemetry feed."""
    return ingest.signal_problems(_signal_feed(spark, root))


def coerce_signal_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every telemetry feed line typed leniently."""
    return ingest.coerce_signals(_signal_feed(spark, root))


def _load(spark: SparkSession, target: str, schema: StructType, rows: DataFrame, problems: DataFrame) -> DataFrame:
    """Append loaded rows to the table at ``target``, created when missing, and the
    files left out, with their number of problems, to ``<target>_rejected_files``."""
    rows = cut_lineage(rows)
    ensure_table(spark, target, schema)
    ingest.rejected_files(problems).write.mode("append").parquet(f"{target}_rejected_files")
    append_table(rows.select(*schema.fieldNames()), target)
    return rows


def load_crm_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append every line of each well-formed CRM feed file, typed, to the customer
    table at ``target`` and return these rows. Files with a malformed id or age add
    nothing and are listed beside the table. By default the table is a fresh one
    under the checkpoint root."""
    feed = _crm_feed(spark, root)
    return _load(spark, target or f"{scratch_path(spark, 'load')}/crm_customers", CRM,
                 ingest.load_crm_lines(feed), ingest.crm_problems(feed))


def load_telemetry_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """As :func:`load_crm_csv`, for the telemetry feed and the signal table. Ids go on
    after the largest one of the stored signal table and of ``target``."""
    feed = _signal_feed(spark, root)
    target = target or f"{scratch_path(spark, 'load')}/signal_readings"
    ensure_table(spark, target, SIGNALS)
    stored = read_table(spark, root, "signal_readings", ["id"]).union(read_stored(spark, target, SIGNALS).select("id"))
    last = stored.agg(F.max("id")).first()[0] or 0
    return _load(spark, target, SIGNALS, ingest.load_signal_lines(feed, int(last)).drop("file_name"),
                 ingest.signal_problems(feed))


def export_crm_insert_script(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write one quoted INSERT statement per CRM row to the text file ``path``, by
    default a fresh one under the checkpoint root, and return the statements."""
    statements = insert_script.crm_statements(read_table(spark, root, "crm_customers", CRM_COLUMNS))
    insert_script.write_script(statements, path or f"{scratch_path(spark, 'script')}/crm.sql")
    return statements


def export_signal_insert_script(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """As :func:`export_crm_insert_script`, with one typed statement per reading."""
    statements = insert_script.signal_statements(
        read_table(spark, root, "signal_readings", ["id"] + SIGNAL_COLUMNS))
    insert_script.write_script(statements, path or f"{scratch_path(spark, 'script')}/signals.sql")
    return statements


def import_crm_insert_script(spark: SparkSession, root: str) -> DataFrame:
    """The CRM rows with an id and an age, exported as a quoted script and read back."""
    crm = read_table(spark, root, "crm_customers", CRM_COLUMNS) \
        .where(F.col("id").isNotNull() & F.col("age").isNotNull())
    statements = insert_script.crm_statements(crm)
    return insert_script.parse_crm_statements(statements, "statement")


_INT_OK = "(regexp_matches({v}, '^ *[+-]?[0-9]+ *$') AND TRY_CAST(trim({v}) AS INTEGER) IS NOT NULL)"
_DEC_OK = ("(regexp_matches({v}, '^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *$') "
           "AND TRY_CAST(trim({v}) AS DECIMAL(10,4)) IS NOT NULL)")
_TIME_OK = ("(regexp_matches({v}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?$') "
            "AND TRY_CAST(replace({v}, 'T', ' ') AS TIMESTAMP) IS NOT NULL)")


def _int_ok(v: str) -> str:
    return _INT_OK.format(v=v)


VALIDATE_CRM_FEED_SQL = " UNION ALL ".join(
    f"SELECT feed_row_id, file_name, '{c}' AS column_name, {c} AS value FROM crm_feed "
    f"WHERE {c} IS NULL OR NOT {_int_ok(c)}" for c in ("id", "age"))

_SIGNAL_CHECKS = {
    "user_id": _int_ok("user_id"),
    "signal_frequency": _int_ok("signal_frequency"),
    "signal_duration": _int_ok("signal_duration"),
    "signal_amplitude": _DEC_OK.format(v="signal_amplitude"),
    "signal_time": _TIME_OK.format(v="signal_time"),
}

VALIDATE_SIGNAL_FEED_SQL = " UNION ALL ".join(
    f"SELECT feed_row_id, file_name, '{c}' AS column_name, {c} AS value FROM signal_feed "
    f"WHERE {c} IS NOT NULL AND {c} <> '' AND NOT {ok}" for c, ok in _SIGNAL_CHECKS.items())

LOAD_CRM_CSV_SQL = f"""
SELECT feed_row_id, file_name, TRY_CAST(trim(id) AS INTEGER) AS id, coalesce(name, '') AS name,
  coalesce(email, '') AS email, TRY_CAST(trim(age) AS INTEGER) AS age,
  coalesce(gender, '') AS gender, coalesce(country, '') AS country,
  coalesce(address, '') AS address, coalesce(phone, '') AS phone
FROM crm_feed
WHERE file_name NOT IN (SELECT file_name FROM ({VALIDATE_CRM_FEED_SQL}) p)
"""

LOAD_TELEMETRY_CSV_SQL = f"""
WITH ok AS (
  SELECT * FROM signal_feed
  WHERE file_name NOT IN (SELECT file_name FROM ({VALIDATE_SIGNAL_FEED_SQL}) p)
)
SELECT feed_row_id,
  CAST(row_number() OVER (ORDER BY file_name, feed_row_id)
       + (SELECT coalesce(max(id), 0) FROM signal_readings) AS BIGINT) AS id,
  TRY_CAST(trim(nullif(user_id, '')) AS INTEGER) AS user_id,
  nullif(prosthesis_type, '') AS prosthesis_type, nullif(muscle_group, '') AS muscle_group,
  TRY_CAST(trim(nullif(signal_frequency, '')) AS INTEGER) AS signal_frequency,
  TRY_CAST(trim(nullif(signal_duration, '')) AS INTEGER) AS signal_duration,
  TRY_CAST(trim(nullif(signal_amplitude, '')) AS DECIMAL(10,4)) AS signal_amplitude,
  TRY_CAST(replace(nullif(signal_time, ''), 'T', ' ') AS TIMESTAMP) AS signal_time
FROM ok
"""

COERCE_SIGNAL_FEED_SQL = """
SELECT feed_row_id,
  CASE WHEN regexp_matches(nullif(user_id, ''), '^ *[+-]?[0-9]+([.]0*)? *$')
       THEN TRY_CAST(regexp_extract(user_id, '^ *([+-]?[0-9]+)', 1) AS INTEGER) END AS user_id,
  nullif(prosthesis_type, '') AS prosthesis_type, nullif(muscle_group, '') AS muscle_group,
  CASE WHEN regexp_matches(nullif(signal_frequency, ''), '^ *[+-]?[0-9]+([.]0*)? *$')
       THEN TRY_CAST(regexp_extract(signal_frequency, '^ *([+-]?[0-9]+)', 1) AS INTEGER) END AS signal_frequency,
  CASE WHEN regexp_matches(nullif(signal_duration, ''), '^ *[+-]?[0-9]+([.]0*)? *$')
       THEN TRY_CAST(regexp_extract(signal_duration, '^ *([+-]?[0-9]+)', 1) AS INTEGER) END AS signal_duration,
  CASE WHEN regexp_matches(nullif(signal_amplitude, ''), '^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *$')
       THEN TRY_CAST(trim(signal_amplitude) AS DOUBLE) END AS signal_amplitude,
  CASE WHEN regexp_matches(nullif(signal_time, ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$')
       THEN TRY_CAST(replace(signal_time, 'T', ' ') AS TIMESTAMP) END AS signal_time
FROM signal_feed
"""

EXPORT_CRM_INSERT_SCRIPT_SQL = """
SELECT 'INSERT INTO sample.crm  (id, name, email, age, gender, country, address, phone) VALUES ('
  || coalesce('''' || replace(CAST(id AS VARCHAR), '''', '''''') || '''', '''''') || ', '
  || coalesce('''' || replace(name, '''', '''''') || '''', '''''') || ', '
  || coalesce('''' || replace(email, '''', '''''') || '''', '''''') || ', '
  || coalesce('''' || replace(CAST(age AS VARCHAR), '''', '''''') || '''', '''''') || ', '
  || coalesce('''' || replace(gender, '''', '''''') || '''', '''''') || ', '
  || coalesce('''' || replace(country, '''', '''''') || '''', '''''') || ', '
  || coalesce('''' || replace(address, '''', '''''') || '''', '''''') || ', '
  || coalesce('''' || replace(phone, '''', '''''') || '''', '''''') || ');' AS statement
FROM crm_customers
"""

EXPORT_SIGNAL_INSERT_SCRIPT_SQL = """
SELECT id, 'INSERT INTO sample.telemetry (user_id, prosthesis_type, muscle_group, signal_frequency, signal_duration, signal_amplitude, signal_time) VALUES ('
  || coalesce(CAST(user_id AS VARCHAR), 'NULL') || ', '
  || coalesce('''' || replace(prosthesis_type, '''', '''''') || '''', 'NULL') || ', '
  || coalesce('''' || replace(muscle_group, '''', '''''') || '''', 'NULL') || ', '
  || coalesce(CAST(signal_frequency AS VARCHAR), 'NULL') || ', '
  || coalesce(CAST(signal_duration AS VARCHAR), 'NULL') || ', '
  || coalesce(regexp_replace(regexp_replace(CAST(signal_amplitude AS VARCHAR), '0+$', ''), '[.]$', '.0'), 'NULL') || ', '
  || coalesce('''' || regexp_replace(strftime(signal_time, '%Y-%m-%d %H:%M:%S.%f'), '[.]000000$', '') || '''', 'NULL')
  || ');' AS statement
FROM signal_readings
"""

IMPORT_CRM_INSERT_SCRIPT_SQL = """
SELECT id, coalesce(name, '') AS name, coalesce(email, '') AS email, age,
  coalesce(gender, '') AS gender, coalesce(country, '') AS country,
  coalesce(address, '') AS address, coalesce(phone, '') AS phone
FROM crm_customers WHERE id IS NOT NULL AND age IS NOT NULL
"""


# --- loading CSV files into stored tables -------------------------------------------

def load_crm_files(spark: SparkSession, paths: list[str], table_path: str) -> DataFrame:
    """Append CRM CSV files to the customer table at ``table_path``.

    The table is created when missing and existing rows are kept. Files are
    read by header name; a file with any malformed id or age adds nothing.
    Returns the rejected files with their number of problems."""
    lines = read_csv_files(spark, paths, CRM_COLUMNS).withColumnRenamed("line_order", "feed_row_id")
    lines = cut_lineage(lines)
    ensure_table(spark, table_path, CRM)
    append_table(ingest.load_crm_lines(lines).select(*CRM_COLUMNS), table_path)
    return ingest.rejected_files(ingest.crm_problems(lines))


def load_telemetry_files(spark: SparkSession, paths: list[str], table_path: str) -> DataFrame:
    """Append telemetry CSV files to the signal table at ``table_path`` with new
    serial ids after the table's largest id. Returns the rejected files."""
    lines = read_csv_files(spark, paths, SIGNAL_COLUMNS).withColumnRenamed("line_order", "feed_row_id")
    lines = cut_lineage(lines)
    ensure_table(spark, table_path, SIGNALS)
    last = read_stored(spark, table_path, SIGNALS).agg(F.max("id")).first()[0] or 0
    loaded = ingest.load_signal_lines(lines, int(last))
    append_table(loaded.select("id", *SIGNAL_COLUMNS), table_path)
    return ingest.rejected_files(ingest.signal_problems(lines))
