"""Mart publishing and report jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limbstat.functions.keys import report_version
from limbstat.operators import cdc, history, publish
from limbstat.operators import reports as rep
from limbstat.plans.cdc import DECODE_CHANGE_MESSAGES_SQL
from limbstat.plans.mart import SIGNAL_READ_COLUMNS, build_signal_mart
from limbstat.session import cut_lineage, scratch_path
from limbstat.sources.catalog import scratch_database
from limbstat.sources.report_files import read_documents, write_documents
from limbstat.tables import read_table

REPORT_RUN_DATE = dt.date(2025, 1, 1)
PUBLISH_RUNS = [dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 2)]
BACKFILL_RUNS = [*(dt.date(2024, month, 1) for month in range(2, 13)), dt.date(2025, 1, 1)]


def publish_mart_runs(spark: SparkSession, root: str, table: str | None = None,
                      run_dates: list[dt.date] | None = None) -> DataFrame:
    """Publish the mart for each run date (the last one a retry) into the catalog's
    history ``table`` and return the history. Without a table the history gets a
    fresh database under the checkpoint root."""
    table = table or f"{scratch_database(spark, 'mart-history')}.signal_mart"
    publish.create_history(spark, table)
    publish.publish_runs(publish.numbered_mart(build_signal_mart(spark, root)), table, run_dates or PUBLISH_RUNS)
    return publish.read_history(spark, table)


def backfill_mart_history(spark: SparkSession, root: str, table: str | None = None,
                          run_dates: list[dt.date] | None = None) -> DataFrame:
    """Publish the mart as it stood at each month start, with the customers and
    readings known by then, and return the history. Run dates that the history
    already holds are replaced."""
    table = table or f"{scratch_database(spark, 'mart-backfill')}.signal_mart"
    publish.create_history(spark, table)
    messages = read_table(spark, root, "change_messages", ["msg_offset", "value"])
    readings = read_table(spark, root, "signal_readings", SIGNAL_READ_COLUMNS)
    run_dates = run_dates or BACKFILL_RUNS
    runs = history.mart_on_dates(cdc.decode_change_messages(messages), readings, run_dates)
    publish.publish_dates(runs, table, run_dates)
    return publish.read_history(spark, table)


def report_mart(spark: SparkSession, root: str, run_date: dt.date = REPORT_RUN_DATE) -> DataFrame:
    """The mart as published for a single run date, with its serial ids."""
    return publish.numbered_run(build_signal_mart(spark, root), run_date)


def publish_report_documents(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the day's report of every customer as one JSON file under its key in the
    folder ``target`` (by default a fresh one under the checkpoint root), and return
    the rows read back from the files.

    Emails left out because they share a key are stored in ``<target>_left_out``."""
    target = target or f"{scratch_path(spark, 'reports')}/documents"
    mart = cut_lineage(report_mart(spark, root))
    documents, left_out = rep.keyed_documents(mart, report_version(F.lit(REPORT_RUN_DATE)))
    left_out.write.mode("overwrite").parquet(f"{target}_left_out")
    stored = read_documents(write_documents(documents, target), target)
    rows = rep.document_rows(stored.withColumn("stored_at", F.lit(None).cast("timestamp_ntz")))
    return rows.select("cache_key", "position", *rep.REPORT_COLUMNS)


def _rows_for(spark: SparkSession, root: str, column: str, value, mart_path: str | None) -> DataFrame:
    mart = spark.read.parquet(mart_path) if mart_path else report_mart(spark, root)
    return rep.rows_for(mart, column, value)


def report_for_email(spark: SparkSession, root: str, email: str = "ilvena.tarosk1@example.com",
                     mart_path: str | None = None) -> DataFrame:
    """One email's report rows, newest signal first.

    They are read from the mart that ``store_report_mart`` keeps at ``mart_path``;
    without one the mart is built."""
    return _rows_for(spark, root, "email", email, mart_path)


def report_for_user_id(spark: SparkSession, root: str, user_id: int = 1, mart_path: str | None = None) -> DataFrame:
    """As :func:`report_for_email`, for one customer id."""
    return _rows_for(spark, root, "user_id", user_id, mart_path)


def report_positions(spark: SparkSession, root: str) -> DataFrame:
    """The report position of every mart row within its email."""
    return rep.report_positions(report_mart(spark, root))


def report_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Report rows per requested email."""
    requests = read_table(spark, root, "report_requests", ["email"])
    # Counting rows per email needs no serial ids, so the mart is not numbered.
    return rep.report_row_counts(requests, build_signal_mart(spark, root).select("email"))


def report_cache_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Requests split into cache hits and misses, with key and link."""
    requests = read_table(spark, root, "report_requests", ["request_id", "email", "requested_at"])
    stored = read_table(spark, root, "report_cache", ["cache_key"])
    return rep.cache_lookup(requests, stored).select("request_id", "version", "cache_key",
                                                     "cdn_url", "stored")


def read_report_cache(spark: SparkSession, root: str) -> DataFrame:
    """Stored report documents as typed rows, one per report line."""
    return rep.document_rows(read_table(spark, root, "report_cache", ["cache_key", "body", "stored_at"]))


def stale_report_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which stored report documents no longer match the mart, and what changed in each."""
    return rep.stale_documents(read_table(spark, root, "report_cache", ["cache_key", "body", "stored_at"]),
                               report_mart(spark, root))


def report_display_rows(spark: SparkSession, root: str) -> DataFrame:
    """Display text of every report row."""
    return rep.display_rows(report_mart(spark, root))


def render_stored_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every stored report document as the report page shows it."""
    return rep.rendered_documents(read_table(spark, root, "report_cache", ["cache_key", "body", "stored_at"]))


def serve_report_requests(spark: SparkSession, root: str) -> DataFrame:
    """Answers to every report request: link, source and report rows."""
    requests = read_table(spark, root, "report_requests", ["request_id", "email", "requested_at"])
    stored = read_table(spark, root, "report_cache", ["cache_key", "body", "stored_at"])
    return rep.serve_requests(requests, stored, report_mart(spark, root))


def report_request_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily requests, failures, generated documents, cache hits and empty reports."""
    requests = read_table(spark, root, "report_requests", ["request_id", "email", "requested_at"])
    stored = read_table(spark, root, "report_cache", ["cache_key", "body", "stored_at"])
    mart = build_signal_mart(spark, root).select("email")
    return rep.request_stats(requests, stored, mart)


def _mart_sql() -> str:
    from limbstat.plans.mart import BUILD_SIGNAL_MART_SQL
    return BUILD_SIGNAL_MART_SQL


# The published mart of one run date: serial ids in key order, NULLs first.
REPORT_MART_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY user_id NULLS FIRST, prosthesis_type NULLS FIRST,
                                        muscle_group NULLS FIRST) AS BIGINT) AS id,
       DATE '2025-01-01' AS run_date, *
FROM ({_mart_sql()}) m
"""

PUBLISH_MART_RUNS_SQL = f"""
WITH runs AS (
  SELECT DATE '2025-01-01' AS run_date, * FROM ({_mart_sql()}) m
  UNION ALL
  SELECT DATE '2025-01-02' AS run_date, * FROM ({_mart_sql()}) m
)
SELECT CAST(row_number() OVER (ORDER BY run_date, user_id NULLS FIRST,
                                        prosthesis_type NULLS FIRST, muscle_group NULLS FIRST) AS BIGINT) AS id,
       * FROM runs
"""


def _mean_sql(total: str, count: str, units: int) -> str:
    """An exact mean, rounded half away from zero, of a sum in 1/units."""
    scaled = f"CAST({total} * {units} AS HUGEINT) * {10_000 // units}"
    return (f"CAST(CAST(CASE WHEN coalesce({count}, 0) = 0 THEN 0 ELSE sign({total}) * "
            f"((2 * abs({scaled}) + {count}) // (2 * {count})) END AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4))")


BACKFILL_MART_HISTORY_SQL = f"""
WITH runs AS (
  SELECT CAST(range AS DATE) AS run_date
  FROM range(TIMESTAMP '2024-02-01', TIMESTAMP '2025-01-02', INTERVAL 1 MONTH)
), c AS (
  SELECT run_date, id, name, email, is_deleted
  FROM runs JOIN ({DECODE_CHANGE_MESSAGES_SQL}) d ON d.ts <= run_date
  QUALIFY row_number() OVER (PARTITION BY run_date, id ORDER BY ts DESC, msg_offset DESC) = 1
), g AS (
  SELECT run_date, user_id, prosthesis_type, muscle_group, max(signal_time) AS last_signal_time,
    sum(signal_frequency) AS sf, count(signal_frequency) AS nf,
    sum(signal_duration) AS sd, count(signal_duration) AS nd,
    sum(signal_amplitude) AS sa, count(signal_amplitude) AS na
  FROM runs JOIN signal_readings ON signal_time IS NULL OR signal_time <= run_date
  GROUP BY ALL
), m AS (
  SELECT c.run_date, c.id AS user_id, c.name AS user_name, c.email, prosthesis_type, muscle_group,
    {_mean_sql('sf', 'nf', 1)} AS avg_signal_frequency,
    {_mean_sql('sd', 'nd', 1)} AS avg_signal_duration,
    {_mean_sql('sa', 'na', 10_000)} AS avg_signal_amplitude, last_signal_time
  FROM c LEFT JOIN g ON g.run_date = c.run_date AND g.user_id = c.id
  WHERE c.is_deleted = 0
)
SELECT CAST(row_number() OVER (ORDER BY run_date, user_id NULLS FIRST,
                                        prosthesis_type NULLS FIRST, muscle_group NULLS FIRST) AS BIGINT) AS id, *
FROM m
"""

_REPORT_COLUMNS_SQL = ("id, user_id, user_name, email, prosthesis_type, muscle_group, "
                       "avg_signal_frequency, avg_signal_duration, avg_signal_amplitude, "
                       "last_signal_time")

REPORT_FOR_EMAIL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY last_signal_time DESC NULLS FIRST, id) AS INTEGER) AS position,
       {_REPORT_COLUMNS_SQL}
FROM ({REPORT_MART_SQL}) m WHERE email = 'ilvena.tarosk1@example.com'
"""

REPORT_FOR_USER_ID_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY last_signal_time DESC NULLS FIRST, id) AS INTEGER) AS position,
       {_REPORT_COLUMNS_SQL}
FROM ({REPORT_MART_SQL}) m WHERE user_id = 1
"""

REPORT_POSITIONS_SQL = f"""
SELECT id, email,
  CAST(row_number() OVER (PARTITION BY email ORDER BY last_signal_time DESC NULLS FIRST, id) AS INTEGER) AS position
FROM ({REPORT_MART_SQL}) m WHERE email IS NOT NULL
"""

# Documents of emails that share their key with no other email, as rows.
PUBLISH_REPORT_DOCUMENTS_SQL = f"""
WITH k AS (
  SELECT *, 'reports/' || replace(email, '/', '_') || '/report-2025-01-01.json' AS cache_key
  FROM ({REPORT_MART_SQL}) m WHERE email <> ''
)
SELECT cache_key,
  CAST(row_number() OVER (PARTITION BY email ORDER BY last_signal_time DESC NULLS FIRST, id) AS INTEGER) AS position,
  * EXCLUDE (cache_key, run_date, avg_signal_frequency, avg_signal_duration, avg_signal_amplitude, last_signal_time),
  CAST(avg_signal_frequency AS DOUBLE) AS avg_signal_frequency,
  CAST(avg_signal_duration AS DOUBLE) AS avg_signal_duration,
  CAST(avg_signal_amplitude AS DOUBLE) AS avg_signal_amplitude,
  regexp_replace(strftime(last_signal_time, '%Y-%m-%dT%H:%M:%S.%f'), '[.]000000$', '') AS last_signal_time
FROM k WHERE cache_key IN (SELECT cache_key FROM k GROUP BY cache_key HAVING count(DISTINCT email) = 1)
"""

REPORT_ROW_COUNTS_SQL = f"""
WITH e AS (SELECT DISTINCT email FROM report_requests WHERE email IS NOT NULL),
c AS (SELECT email, count(*) AS n FROM ({REPORT_MART_SQL}) m WHERE email IS NOT NULL GROUP BY email)
SELECT e.email, coalesce(c.n, 0) AS report_rows, coalesce(c.n, 0) = 0 AS no_data
FROM e LEFT JOIN c ON e.email = c.email
"""

_LOOKUP_SQL = """
SELECT request_id, email, requested_at, strftime(requested_at, '%Y-%m-%d') AS version,
  'reports/' || replace(email, '/', '_') || '/report-' || strftime(requested_at, '%Y-%m-%d') || '.json' AS cache_key
FROM report_requests WHERE email IS NOT NULL
"""

REPORT_CACHE_LOOKUP_SQL = f"""
SELECT request_id, version, l.cache_key,
  'http://localhost:8082/user-reports/' || l.cache_key AS cdn_url,
  EXISTS (SELECT 1 FROM report_cache c WHERE c.cache_key = l.cache_key) AS stored
FROM ({_LOOKUP_SQL}) l
"""

READ_REPORT_CACHE_SQL = """
WITH e AS (
  SELECT cache_key, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM report_cache
)
SELECT cache_key, regexp_extract(cache_key, '/report-([0-9]{4}-[0-9]{2}-[0-9]{2})\\.json$', 1) AS version,
  CAST(i + 1 AS INTEGER) AS position,
  TRY_CAST(json_extract(body, '$[' || i || '].id') AS BIGINT) AS id,
  TRY_CAST(json_extract(body, '$[' || i || '].user_id') AS INTEGER) AS user_id,
  json_extract_string(body, '$[' || i || '].user_name') AS user_name,
  json_extract_string(body, '$[' || i || '].email') AS email,
  json_extract_string(body, '$[' || i || '].prosthesis_type') AS prosthesis_type,
  json_extract_string(body, '$[' || i || '].muscle_group') AS muscle_group,
  TRY_CAST(json_extract(body, '$[' || i || '].avg_signal_frequency') AS DOUBLE) AS avg_signal_frequency,
  TRY_CAST(json_extract(body, '$[' || i || '].avg_signal_duration') AS DOUBLE) AS avg_signal_duration,
  TRY_CAST(json_extract(body, '$[' || i || '].avg_signal_amplitude') AS DOUBLE) AS avg_signal_amplitude,
  json_extract_string(body, '$[' || i || '].last_signal_time') AS last_signal_time
FROM e
"""

REPORT_DISPLAY_ROWS_SQL = f"""
SELECT id,
  rtrim(rtrim(CAST(avg_signal_frequency AS VARCHAR), '0'), '.') AS frequency_text,
  rtrim(rtrim(CAST(avg_signal_duration AS VARCHAR), '0'), '.') AS duration_text,
  CAST(CAST(round(avg_signal_amplitude, 3) AS DECIMAL(18,3)) AS VARCHAR) AS amplitude_text,
  coalesce(strftime(last_signal_time, '%Y-%m-%d %H:%M:%S'), '') AS time_text
FROM ({REPORT_MART_SQL}) m
"""

REPORT_REQUEST_STATS_SQL = f"""
WITH l AS ({_LOOKUP_SQL}),
s AS (
  SELECT l.*, EXISTS (SELECT 1 FROM report_cache c WHERE c.cache_key = l.cache_key) AS stored FROM l
),
f AS (
  SELECT cache_key, arg_min(request_id, (requested_at, request_id)) AS first_id,
         arg_min(email, (requested_at, request_id)) AS origin
  FROM s WHERE NOT stored GROUP BY cache_key
),
counts AS (SELECT email, count(*) AS n FROM ({_mart_sql()}) m WHERE email IS NOT NULL GROUP BY email),
a AS (
  SELECT CAST(s.requested_at AS DATE) AS day,
    CASE WHEN s.stored THEN 'cache' WHEN s.request_id = f.first_id THEN 'generated' ELSE 'cache' END AS source,
    CASE WHEN s.stored THEN (SELECT json_array_length(body) FROM report_cache c WHERE c.cache_key = s.cache_key)
         ELSE coalesce((SELECT n FROM counts WHERE counts.email = f.origin), 0) END = 0 AS empty
  FROM s LEFT JOIN f ON s.cache_key = f.cache_key
),
x AS (
  SELECT day, source, empty FROM a
  UNION ALL
  SELECT CAST(requested_at AS DATE), NULL, false FROM report_requests WHERE email IS NULL
)
SELECT day, count(*) AS requests, count(*) FILTER (WHERE source IS NULL) AS failed,
  count(*) FILTER (WHERE source = 'generated') AS generated,
  count(*) FILTER (WHERE source = 'cache') AS cached,
  count(*) FILTER (WHERE empty) AS empty
FROM x GROUP BY day
"""

STALE_REPORT_DOCUMENTS_SQL = f"""
WITH l AS (
  SELECT cache_key, user_id, prosthesis_type, muscle_group, count(*) AS lines,
    min(row(user_name, email, CAST(avg_signal_frequency AS DECIMAL(10,4)), CAST(avg_signal_duration AS DECIMAL(10,4)),
            CAST(avg_signal_amplitude AS DECIMAL(10,4)), TRY_CAST(last_signal_time AS TIMESTAMP))) AS shown
  FROM ({READ_REPORT_CACHE_SQL}) r GROUP BY ALL
), m AS (
  SELECT cache_key, user_id, prosthesis_type, muscle_group,
    row(user_name, email, avg_signal_frequency, avg_signal_duration, avg_signal_amplitude, last_signal_time) AS wanted
  FROM report_cache c JOIN ({REPORT_MART_SQL}) m
    ON replace(m.email, '/', '_') = regexp_extract(c.cache_key, '^reports/(.*)/report-', 1)
), g AS (
  SELECT coalesce(l.cache_key, m.cache_key) AS cache_key, l.cache_key IS NULL AS missing, m.cache_key IS NULL AS gone,
    lines > 1 OR shown IS DISTINCT FROM wanted AS differs
  FROM l FULL JOIN m ON l.cache_key = m.cache_key AND l.user_id IS NOT DISTINCT FROM m.user_id
    AND l.prosthesis_type IS NOT DISTINCT FROM m.prosthesis_type AND l.muscle_group IS NOT DISTINCT FROM m.muscle_group
), n AS (
  SELECT cache_key, count(*) FILTER (WHERE missing) AS missing,
    count(*) FILTER (WHERE NOT missing AND NOT gone AND differs) AS changed, count(*) FILTER (WHERE gone) AS gone
  FROM g GROUP BY cache_key
)
SELECT cache_key, coalesce(missing + changed + gone, 0) > 0 AS stale, coalesce(missing, 0) AS missing,
  coalesce(changed, 0) AS changed, coalesce(gone, 0) AS gone
FROM report_cache LEFT JOIN n USING (cache_key)
"""
