"""Replica jobs over the stored CRM change topic, change envelopes and snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limbstat.operators import cdc
from limbstat.operators import mart as mart_ops
from limbstat.schemas import CRM_COLUMNS
from limbstat.tables import read_table

# The captured CRM table and the topic prefix of its change events.
CAPTURED_TABLES = [("crm", "customers")]
TOPIC_PREFIX = "crm"


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "change_messages", ["msg_offset", "value"])


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    return cdc.decode_change_messages(_messages(spark, root))


def decode_change_messages(spark: SparkSession, root: str) -> DataFrame:
    """One typed replica row per decodable change message."""
    return _decoded(spark, root)


def change_message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Change messages that cannot be decoded, with their raw text."""
    return cdc.change_message_rejects(_messages(spark, root))


def replica_latest_per_month(spark: SparkSession, root: str) -> DataFrame:
    """The merged replica: newest version per id and month, delete markers kept."""
    return cdc.latest_per_month(_decoded(spark, root))


def current_customers(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's newest version, without deleted customers."""
    return cdc.current_customers(_decoded(spark, root))


def customers_as_of(spark: SparkSession, root: str,
                    instant: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The customer table as it stood at an instant (default 2024-01-01 00:00 UTC)."""
    micros = int(instant.timestamp() * 1_000_000)
    return cdc.customers_as_of(_decoded(spark, root), F.timestamp_micros(F.lit(micros)))


def deleted_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose newest version is a delete."""
    return cdc.deleted_customers(_decoded(spark, root))


def customer_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every customer with its validity interval."""
    return cdc.version_history(_decoded(spark, root))


def monthly_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Changes and deletes per month and operation."""
    return cdc.monthly_counts(cdc.change_ops(_messages(spark, root)))


def _envelopes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "change_envelopes")


def route_change_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Events of the captured CRM table with their topic names."""
    routed = cdc.route_envelopes(_envelopes(spark, root), CAPTURED_TABLES, TOPIC_PREFIX)
    return routed.select("env_offset", "topic", "op")


def unwrap_change_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Routed events flattened to their new row state, operation, time and delete marker."""
    routed = cdc.route_envelopes(_envelopes(spark, root), CAPTURED_TABLES, TOPIC_PREFIX)
    return cdc.unwrap_envelopes(routed)


def envelopes_to_replica(spark: SparkSession, root: str) -> DataFrame:
    """The replica built straight from raw change envelopes."""
    routed = cdc.route_envelopes(_envelopes(spark, root), CAPTURED_TABLES, TOPIC_PREFIX)
    decoded = cdc.decode_unwrapped(cdc.unwrap_envelopes(routed))
    return cdc.latest_per_month(decoded, "env_offset")


def _epoch_ms_utc(t: dt.datetime) -> int:
    """Epoch milliseconds of a zone-less time read as UTC."""
    return int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def _snapshots(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, int, int]:
    snaps = read_table(spark, root, "crm_snapshots")
    bounds = snaps.agg(F.min("taken_at").alias("lo"), F.max("taken_at").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    first = snaps.where(F.col("taken_at") == F.lit(lo)).select(*CRM_COLUMNS)
    second = snaps.where(F.col("taken_at") == F.lit(hi)).select(*CRM_COLUMNS)
    return first, second, _epoch_ms_utc(lo), _epoch_ms_utc(hi)


def restore_customers_from_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The current customer table from the earlier snapshot and the changes after it,
    for when older change messages are no longer kept."""
    snapshot, _, taken_ms, _ = _snapshots(spark, root)
    taken = F.timestamp_millis(F.lit(taken_ms))
    rows = cdc.with_replica_defaults(snapshot).select(
        "*", taken.alias("ts"), F.lit(0).alias("is_deleted"), F.lit(None).cast("long").alias("msg_offset"))
    changes = _decoded(spark, root).where(F.col("ts") > taken)
    return cdc.current_customers(rows.unionByName(changes.select(*rows.columns)))


def capture_crm_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change events between the earlier and the later CRM snapshot."""
    first, second, lo_ms, hi_ms = _snapshots(spark, root)
    return cdc.capture_changes(first, second, F.lit(lo_ms), F.lit(hi_ms))


def merge_captured_changes(spark: SparkSession, root: str) -> DataFrame:
    """Captured events applied to an empty keyed table; equals the later snapshot."""
    first, second, lo_ms, hi_ms = _snapshots(spark, root)
    events = cdc.capture_changes(first, second, F.lit(lo_ms), F.lit(hi_ms))
    return cdc.merge_changes(cdc.empty_crm(spark), events)


def replica_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Ids missing from, or different in, the replica compared with the later snapshot."""
    _, second, _, _ = _snapshots(spark, root)
    source = cdc.with_replica_defaults(second)
    return cdc.reconcile(source, cdc.current_customers(_decoded(spark, root)))


def mart_from_replica(spark: SparkSession, root: str) -> DataFrame:
    """The signal mart with names and emails from the change-stream replica."""
    current = cdc.current_customers(_decoded(spark, root))
    identity = current.select("id", F.col("name").alias("user_name"), "email")
    readings = read_table(spark, root, "signal_readings",
                          ["user_id", "prosthesis_type", "muscle_group", "signal_frequency",
                           "signal_duration", "signal_amplitude", "signal_time"])
    return mart_ops.build_mart_with_identity(identity, readings)


# Decoding change messages in SQL: objects only, the payload member when it
# is an object, field defaults, delete flag and month bucket in UTC.
DECODE_CHANGE_MESSAGES_SQL = """
WITH m AS (
  SELECT msg_offset, value FROM change_messages
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND NOT starts_with(value, chr(65279))
), p AS (
  SELECT msg_offset,
         CASE WHEN json_type(value, '$.payload') = 'OBJECT' THEN json_extract(value, '$.payload')
              ELSE CAST(value AS JSON) END AS p
  FROM m
), f AS (
  SELECT msg_offset,
    coalesce(TRY_CAST(json_extract(p, '$.id') AS INTEGER), 0) AS id,
    coalesce(json_extract_string(p, '$.name'), '') AS name,
    coalesce(json_extract_string(p, '$.email'), '') AS email,
    coalesce(TRY_CAST(json_extract(p, '$.age') AS INTEGER), 0) AS age,
    coalesce(json_extract_string(p, '$.gender'), '') AS gender,
    coalesce(json_extract_string(p, '$.country'), '') AS country,
    coalesce(json_extract_string(p, '$.address'), '') AS address,
    coalesce(json_extract_string(p, '$.phone'), '') AS phone,
    make_timestamp(coalesce(TRY_CAST(json_extract(p, '$.__ts_ms') AS BIGINT), 0) * 1000) AS ts,
    CASE WHEN json_extract_string(p, '$.__deleted') = 'true'
           OR json_extract_string(p, '$.__op') = 'd' THEN 1 ELSE 0 END AS is_deleted,
    coalesce(json_extract_string(p, '$.__op'), '') AS op
  FROM p
)
SELECT msg_offset, id, name, email, age, gender, country, address, phone, ts, is_deleted,
       CAST(year(ts) * 100 + month(ts) AS INTEGER) AS month, op
FROM f
"""

CHANGE_MESSAGE_REJECTS_SQL = """
SELECT msg_offset, value FROM change_messages
WHERE value IS NULL OR NOT json_valid(value) OR json_type(value) <> 'OBJECT'
   OR starts_with(value, chr(65279))
"""

REPLICA_LATEST_PER_MONTH_SQL = f"""
SELECT id, month, name, email, age, gender, country, address, phone, ts, is_deleted, msg_offset
FROM ({DECODE_CHANGE_MESSAGES_SQL}) d
QUALIFY row_number() OVER (PARTITION BY id, month ORDER BY ts DESC, msg_offset DESC) = 1
"""

_LATEST_PER_ID_SQL = f"""
SELECT * FROM ({DECODE_CHANGE_MESSAGES_SQL}) d
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, msg_offset DESC) = 1
"""

# Messages that are newer than all before them, where what they show differs from the one before.
CUSTOMER_UPDATE_FEED_SQL = f"""
WITH d AS (
  SELECT *, max(ts) OVER (PARTITION BY id ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top
  FROM ({DECODE_CHANGE_MESSAGES_SQL}) m
), n AS (
  SELECT *, CASE WHEN is_deleted = 0 THEN row(name, email, age, gender, country, address, phone) END AS shown
  FROM d WHERE top IS NULL OR ts >= top
), p AS (SELECT *, lag(shown) OVER (PARTITION BY id ORDER BY msg_offset) AS before FROM n)
SELECT msg_offset, id,
  CASE WHEN before IS NULL THEN 'added' WHEN shown IS NULL THEN 'removed' ELSE 'updated' END AS change,
  {', '.join(f"CASE WHEN shown IS NOT NULL THEN {c} END AS {c}" for c in CRM_COLUMNS if c != 'id')}, ts
FROM p WHERE shown IS DISTINCT FROM before
"""

CURRENT_CUSTOMERS_SQL = f"""
SELECT id, name, email, age, gender, country, address, phone, ts, msg_offset
FROM ({_LATEST_PER_ID_SQL}) l WHERE is_deleted = 0
"""

CUSTOMERS_AS_OF_SQL = f"""
SELECT id, name, email, age, gender, country, address, phone, ts, msg_offset
FROM (
  SELECT * FROM ({DECODE_CHANGE_MESSAGES_SQL}) d WHERE ts <= TIMESTAMP '2024-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, msg_offset DESC) = 1
) l WHERE is_deleted = 0
"""

DELETED_CUSTOMERS_SQL = f"""
SELECT id, ts AS deleted_at, msg_offset FROM ({_LATEST_PER_ID_SQL}) l WHERE is_deleted = 1
"""

CUSTOMER_CHANGE_HISTORY_SQL = f"""
SELECT msg_offset, id,
  CAST(row_number() OVER (PARTITION BY id ORDER BY ts, msg_offset) AS INTEGER) AS version_no,
  ts AS valid_from,
  lead(ts) OVER (PARTITION BY id ORDER BY ts, msg_offset) AS valid_to,
  is_deleted, name, email, age, gender, country, address, phone
FROM ({DECODE_CHANGE_MESSAGES_SQL}) d
"""

MONTHLY_CHANGE_COUNTS_SQL = f"""
SELECT month, op, count(*) AS changes, sum(is_deleted)::BIGINT AS deletes
FROM ({DECODE_CHANGE_MESSAGES_SQL}) d GROUP BY month, op
"""

ROUTE_CHANGE_ENVELOPES_SQL = """
SELECT env_offset, 'crm.' || source.schema || '.' || source."table" AS topic, op
FROM change_envelopes WHERE source.schema = 'crm' AND source."table" = 'customers'
"""

UNWRAP_CHANGE_ENVELOPES_SQL = """
SELECT env_offset,
  CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id,
  CASE WHEN op = 'd' THEN before.name ELSE after.name END AS name,
  CASE WHEN op = 'd' THEN before.email ELSE after.email END AS email,
  CASE WHEN op = 'd' THEN before.age ELSE after.age END AS age,
  CASE WHEN op = 'd' THEN before.gender ELSE after.gender END AS gender,
  CASE WHEN op = 'd' THEN before.country ELSE after.country END AS country,
  CASE WHEN op = 'd' THEN before.address ELSE after.address END AS address,
  CASE WHEN op = 'd' THEN before.phone ELSE after.phone END AS phone,
  op AS __op, ts_ms AS __ts_ms,
  CASE WHEN op = 'd' THEN 'true' ELSE 'false' END AS __deleted
FROM change_envelopes WHERE source.schema = 'crm' AND source."table" = 'customers'
"""

ENVELOPES_TO_REPLICA_SQL = f"""
WITH u AS ({UNWRAP_CHANGE_ENVELOPES_SQL}),
d AS (
  SELECT env_offset, coalesce(id, 0) AS id, coalesce(name, '') AS name,
    coalesce(email, '') AS email, coalesce(age, 0) AS age, coalesce(gender, '') AS gender,
    coalesce(country, '') AS country, coalesce(address, '') AS address,
    coalesce(phone, '') AS phone, make_timestamp(coalesce(__ts_ms, 0) * 1000) AS ts,
    CASE WHEN __deleted = 'true' OR __op = 'd' THEN 1 ELSE 0 END AS is_deleted
  FROM u
)
SELECT id, CAST(year(ts) * 100 + month(ts) AS INTEGER) AS month, name, email, age, gender,
       country, address, phone, ts, is_deleted, env_offset
FROM d
QUALIFY row_number() OVER (PARTITION BY id, year(ts) * 100 + month(ts)
                           ORDER BY ts DESC, env_offset DESC) = 1
"""

MERGE_CAPTURED_CHANGES_SQL = """
SELECT id, name, email, age, gender, country, address, phone
FROM crm_snapshots WHERE taken_at = (SELECT max(taken_at) FROM crm_snapshots)
"""

MART_FROM_REPLICA_SQL_TEMPLATE = """
WITH ident AS (
  SELECT id, name AS user_name, email FROM ({current}) c
), g AS (
  SELECT user_id, prosthesis_type, muscle_group,
         sum(CAST(signal_frequency AS HUGEINT) * 10000) AS sf, count(signal_frequency) AS nf,
         sum(CAST(signal_duration AS HUGEINT) * 10000) AS sd, count(signal_duration) AS nd,
         sum(CAST(signal_amplitude * 10000 AS HUGEINT)) AS sa, count(signal_amplitude) AS na,
         max(signal_time) AS last_signal_time
  FROM signal_readings WHERE user_id IS NOT NULL
  GROUP BY user_id, prosthesis_type, muscle_group
)
SELECT i.id AS user_id, i.user_name, i.email, g.prosthesis_type, g.muscle_group,
  CAST(CAST(CASE WHEN coalesce(nf, 0) = 0 THEN 0 ELSE sign(sf) * ((2 * abs(sf) + nf) // (2 * nf)) END
       AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS avg_signal_frequency,
  CAST(CAST(CASE WHEN coalesce(nd, 0) = 0 THEN 0 ELSE sign(sd) * ((2 * abs(sd) + nd) // (2 * nd)) END
       AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS avg_signal_duration,
  CAST(CAST(CASE WHEN coalesce(na, 0) = 0 THEN 0 ELSE sign(sa) * ((2 * abs(sa) + na) // (2 * na)) END
       AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS avg_signal_amplitude,
  g.last_signal_time
FROM ident i LEFT JOIN g ON g.user_id = i.id
"""
MART_FROM_REPLICA_SQL = MART_FROM_REPLICA_SQL_TEMPLATE.format(current=CURRENT_CUSTOMERS_SQL)

REPLICA_RECONCILIATION_SQL = f"""
WITH s AS (
  SELECT id, coalesce(name, '') AS name, coalesce(email, '') AS email, coalesce(age, 0) AS age,
         coalesce(gender, '') AS gender, coalesce(country, '') AS country,
         coalesce(address, '') AS address, coalesce(phone, '') AS phone
  FROM crm_snapshots WHERE taken_at = (SELECT max(taken_at) FROM crm_snapshots)
), r AS ({CURRENT_CUSTOMERS_SQL}),
j AS (
  SELECT coalesce(s.id, r.id) AS id, s.id AS sid, r.id AS rid,
    list_filter([
      CASE WHEN s.name IS DISTINCT FROM r.name THEN 'name' END,
      CASE WHEN s.email IS DISTINCT FROM r.email THEN 'email' END,
      CASE WHEN s.age IS DISTINCT FROM r.age THEN 'age' END,
      CASE WHEN s.gender IS DISTINCT FROM r.gender THEN 'gender' END,
      CASE WHEN s.country IS DISTINCT FROM r.country THEN 'country' END,
      CASE WHEN s.address IS DISTINCT FROM r.address THEN 'address' END,
      CASE WHEN s.phone IS DISTINCT FROM r.phone THEN 'phone' END], lambda x: x IS NOT NULL) AS diffs
  FROM s FULL OUTER JOIN r ON s.id = r.id
)
SELECT id,
  CASE WHEN rid IS NULL THEN 'missing_in_replica' WHEN sid IS NULL THEN 'missing_in_source'
       ELSE 'different' END AS status,
  CASE WHEN rid IS NOT NULL AND sid IS NOT NULL THEN diffs ELSE []::VARCHAR[] END AS differing
FROM j WHERE rid IS NULL OR sid IS NULL OR len(diffs) > 0
"""

RESTORE_CUSTOMERS_FROM_SNAPSHOT_SQL = f"""
WITH s AS (SELECT * FROM crm_snapshots WHERE taken_at = (SELECT min(taken_at) FROM crm_snapshots)),
c AS (
  SELECT * FROM ({DECODE_CHANGE_MESSAGES_SQL}) d WHERE ts > (SELECT min(taken_at) FROM crm_snapshots)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, msg_offset DESC) = 1
)
SELECT id, name, email, age, gender, country, address, phone, ts, msg_offset FROM c WHERE is_deleted = 0
UNION ALL
SELECT id, coalesce(name, ''), coalesce(email, ''), coalesce(age, 0), coalesce(gender, ''), coalesce(country, ''),
  coalesce(address, ''), coalesce(phone, ''), taken_at, NULL
FROM s WHERE id NOT IN (SELECT id FROM c)
"""
