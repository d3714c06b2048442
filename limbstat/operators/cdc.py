"""Change data capture: decoding change messages, the versioned replica and
its views, and change events between keyed snapshots.

Every "newest version per key" step is an aggregation of ``max`` over a
struct led by the ordering fields (time, then arrival offset). That is an
ordinary map-side-combined aggregate, so a key with a large share of all
changes is reduced within each task before the shuffle, and the result does
not depend on arrival order or on replays of the same messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from limbstat.functions.keys import change_time, delete_flag, month_bucket_of_millis
from limbstat.operators.serial import number_rows
from limbstat.schemas import CHANGE_ENVELOPE, CHANGE_PAYLOAD, CRM, CRM_COLUMNS, CRM_TEXT_COLUMNS

# Buckets of ids whose check sums tell whether two copies of a table differ there.
COMPARED_BUCKETS = 1 << 18

REPLICA_VALUE_COLUMNS = ["name", "email", "age", "gender", "country", "address", "phone"]


def _type_of(value: Column) -> Column:
    """The type name of a parsed JSON value, such as STRING or OBJECT<...>; '' when there is none."""
    return F.coalesce(F.schema_of_variant(value), F.lit(""))


def _alone(text: Column) -> Column:
    """Whether a JSON text holds one value: the length of a list around it shows
    anything that follows, which parsing doesn't."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the text is one valid JSON object and nothing else; NULL gives False.

    The variant parser refuses loose notation such as single quotes."""
    return F.startswith(_type_of(F.try_parse_json(text)), F.lit("OBJECT")) & _alone(text)


def _payload_text(value: Column) -> Column:
    """The 'payload' member when it is an object, else the message itself."""
    payload = F.try_variant_get(F.try_parse_json(value), "$.payload", "variant")
    return F.when(F.startswith(_type_of(payload), F.lit("OBJECT")), F.get_json_object(value, "$.payload")).otherwise(value)


def decode_payload(payload: Column, offset: Column, offset_name: str) -> list[Column]:
    """Replica columns from a parsed flattened change (a struct column).

    Integers default to 0 when absent, null or beyond 32 bits, and text to ''
    when absent or null; the time is
    epoch milliseconds (1970-01-01 when missing); the delete flag is 1 for a
    'true' marker or a 'd' operation, never NULL; month is YYYYMM in UTC."""
    cols = [offset.alias(offset_name),
            F.coalesce(payload["id"].try_cast("int"), F.lit(0)).alias("id")]
    for c in REPLICA_VALUE_COLUMNS:
        if c == "age":
            cols.append(F.coalesce(payload["age"].try_cast("int"), F.lit(0)).alias("age"))
        else:
            cols.append(F.coalesce(payload[c], F.lit("")).alias(c))
    cols += [change_time(payload["__ts_ms"]).alias("ts"),
             delete_flag(payload["__deleted"], payload["__op"]).alias("is_deleted"),
             month_bucket_of_millis(payload["__ts_ms"]).alias("month")]
    return cols


def parse_change_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``_ok`` (the value is a JSON object) and ``_p`` (its flattened change).

    The change is the 'payload' member when that is an object, else the message itself."""
    value, member = F.col(value_col), lambda path: F.try_variant_get("_json", path, "variant")
    wrapped = F.startswith(_type_of(member("$.payload")), F.lit("OBJECT"))
    marked = _type_of(F.when(F.col("_wrapped"), member("$.payload.__deleted")).otherwise(member("$.__deleted")))
    both = T.StructType([*CHANGE_PAYLOAD.fields, T.StructField("payload", CHANGE_PAYLOAD)])
    flat = F.struct(*[F.col(f"_read.{name}").alias(name) for name in CHANGE_PAYLOAD.fieldNames()])
    change = F.when(F.col("_wrapped"), F.col("_read.payload")).otherwise(flat)
    return (messages.withColumn("_json", F.try_parse_json(value))
            .withColumns({"_ok": F.startswith(_type_of(F.col("_json")), F.lit("OBJECT")) & _alone(value), "_wrapped": wrapped})
            .withColumns({"_read": F.when(F.col("_ok"), F.from_json(value, both)), "_marked": marked == "STRING"})
            .withColumn("_p", F.when(F.col("_ok"), change.withField(
                "__deleted", F.when(F.col("_marked"), change["__deleted"]))))
            .drop("_json", "_wrapped", "_read", "_marked"))


def decode_change_messages(messages: DataFrame, offset_col: str = "msg_offset",
                           value_col: str = "value") -> DataFrame:
    """One typed replica row per message whose value is a JSON object."""
    parsed = parse_change_messages(messages, value_col).where(F.col("_ok"))
    return parsed.select(*decode_payload(F.col("_p"), F.col(offset_col), offset_col))


def change_message_rejects(messages: DataFrame, offset_col: str = "msg_offset",
                           value_col: str = "value") -> DataFrame:
    """Messages that cannot be decoded (NULL, not JSON, or JSON but not an object)."""
    return messages.where(~is_json_object(F.col(value_col))).select(offset_col, value_col)


def change_ops(messages: DataFrame, offset_col: str = "msg_offset",
               value_col: str = "value") -> DataFrame:
    """Decoded rows plus the payload's operation text ('' when absent)."""
    parsed = parse_change_messages(messages, value_col).where(F.col("_ok"))
    return parsed.select(*decode_payload(F.col("_p"), F.col(offset_col), offset_col),
                         F.coalesce(F.col("_p.__op"), F.lit("")).alias("op"))


def newest_version(versions: DataFrame, keys: list[str], order: list[str],
                   carry: list[str]) -> DataFrame:
    """The row with the greatest ``order`` values per key, as a map-side-combined
    ``max`` of a struct whose leading fields are the ordering fields."""
    best = F.max(F.struct(*[F.col(c).alias(c) for c in order],
                          *[F.col(c).alias(c) for c in carry if c not in order])).alias("_v")
    out = versions.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in order + [c for c in carry if c not in order]])


def latest_per_month(decoded: DataFrame, offset_col: str = "msg_offset") -> DataFrame:
    """The fully merged replica: the newest version per (id, month) by ts, then
    offset. Delete markers are ordinary versions and stay."""
    out = newest_version(decoded, ["id", "month"], ["ts", offset_col],
                         REPLICA_VALUE_COLUMNS + ["is_deleted"])
    return out.select("id", "month", *REPLICA_VALUE_COLUMNS, "ts", "is_deleted", offset_col)


def latest_per_id(decoded: DataFrame, offset_col: str = "msg_offset") -> DataFrame:
    """The newest version of each id across all months."""
    return newest_version(decoded, ["id"], ["ts", offset_col],
                          REPLICA_VALUE_COLUMNS + ["is_deleted"])


def current_customers(decoded: DataFrame, offset_col: str = "msg_offset") -> DataFrame:
    """Each id's newest version, only when it is not a delete. A later delete
    stays in force over older updates that arrive after it."""
    latest = latest_per_id(decoded, offset_col)
    return (latest.where(F.col("is_deleted") == 0)
            .select("id", *REPLICA_VALUE_COLUMNS, "ts", offset_col))


def customers_as_of(decoded: DataFrame, instant: Column, offset_col: str = "msg_offset") -> DataFrame:
    """The customer table as it stood at ``instant``: versions at or before it."""
    return current_customers(decoded.where(F.col("ts") <= instant), offset_col)


def deleted_customers(decoded: DataFrame, offset_col: str = "msg_offset") -> DataFrame:
    """Ids whose newest version is a delete, with the time of deletion."""
    latest = latest_per_id(decoded, offset_col)
    return latest.where(F.col("is_deleted") == 1).select(
        "id", F.col("ts").alias("deleted_at"), offset_col)


def monthly_counts(ops: DataFrame) -> DataFrame:
    """Changes and deletes per month and operation text."""
    return ops.groupBy("month", "op").agg(
        F.count(F.lit(1)).alias("changes"), F.sum("is_deleted").cast("long").alias("deletes"))


def version_history(decoded: DataFrame, offset_col: str = "msg_offset") -> DataFrame:
    """Every version with its place and validity interval per id.

    Messages are decoded once, sorted and numbered per id; an id with a large
    share of all changes spans several tasks. A version ends when the version
    with the next number begins, found by a join on id and number together."""
    numbered = number_rows(decoded, [F.col("ts"), F.col(offset_col)], name="version_no", groups=["id"])
    following = numbered.select("id", (F.col("version_no") - 1).alias("version_no"), F.col("ts").alias("valid_to"))
    return numbered.join(following, ["id", "version_no"], "left").select(
        offset_col, "id", F.col("version_no").cast("int"), F.col("ts").alias("valid_from"), "valid_to",
        "is_deleted", *REPLICA_VALUE_COLUMNS)


# --- change envelopes -----------------------------------------------------------

def parse_envelopes(messages: DataFrame, offset_col: str = "msg_offset",
                    value_col: str = "value") -> DataFrame:
    """Change events from JSON text; what is not a JSON object gives no row."""
    text = _payload_text(F.col(value_col))
    return (messages.where(is_json_object(F.col(value_col)))
            .select(offset_col, F.from_json(text, CHANGE_ENVELOPE).alias("_e"))
            .select(offset_col, "_e.*"))


def decode_envelopes(messages: DataFrame, include: list[tuple[str, str]], prefix: str,
                     offset_col: str = "msg_offset") -> DataFrame:
    """Replica rows from the JSON text of change events of the listed tables."""
    routed = route_envelopes(parse_envelopes(messages, offset_col), include, prefix)
    return decode_unwrapped(unwrap_envelopes(routed, offset_col), offset_col)


def route_envelopes(envelopes: DataFrame, include: list[tuple[str, str]],
                    prefix: str) -> DataFrame:
    """Events of the listed (schema, table) pairs, exact and case-sensitive,
    with their topic '<prefix>.<schema>.<table>'. Tombstones have no source
    and drop out."""
    cond = F.lit(False)
    for schema, table in include:
        cond = cond | ((F.col("source.schema") == schema) & (F.col("source.table") == table))
    return (envelopes.where(F.coalesce(cond, F.lit(False)))
            .withColumn("topic", F.concat_ws(".", F.lit(prefix), F.col("source.schema"),
                                             F.col("source.table"))))


def unwrap_envelopes(routed: DataFrame, offset_col: str = "env_offset") -> DataFrame:
    """One flat row per event: a delete takes its ``before`` row with
    __deleted 'true', every other event its ``after`` row with 'false'."""
    is_delete = F.col("op") == "d"
    row = F.when(is_delete, F.col("before")).otherwise(F.col("after"))
    return routed.select(
        offset_col,
        *[row[c].alias(c) for c in CRM_COLUMNS],
        F.col("op").alias("__op"), F.col("ts_ms").alias("__ts_ms"),
        F.when(is_delete, F.lit("true")).otherwise(F.lit("false")).alias("__deleted"))


def decode_unwrapped(unwrapped: DataFrame, offset_col: str = "env_offset") -> DataFrame:
    """Replica rows from flattened events, with the same defaults as messages."""
    payload = F.struct(*[F.col(c) for c in unwrapped.columns if c != offset_col])
    return unwrapped.select(*decode_payload(payload, F.col(offset_col), offset_col))


# --- snapshots, events and merging ------------------------------------------------

def _row_struct(prefix: str | None = None) -> Column:
    fields = [(F.col(f"{prefix}.{c}") if prefix else F.col(c)).alias(c) for c in CRM_COLUMNS]
    return F.struct(*fields).cast(CRM)


def differing_rows(first: DataFrame, second: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of two copies of a table that may differ.

    Ids are dealt to buckets, and each bucket's rows of both copies are summed up in
    one pair of check sums, in which equal rows cancel out. Rows of buckets that are
    left with nothing are equal in both copies and drop out here."""
    # Nulls don't change a hash, so each column also says whether it is null.
    content = [*CRM_COLUMNS, *[F.isnull(c) for c in CRM_COLUMNS]]
    bucket = F.pmod(F.xxhash64("id"), F.lit(COMPARED_BUCKETS)).cast("int")
    rows = lambda df: df.select(bucket.alias("_bucket"), F.xxhash64(*content).alias("a"),
                                F.xxhash64(F.lit(1), *content).alias("b"))
    changed = (rows(first).unionAll(rows(second)).groupBy("_bucket").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
               .where("a <> 0 or b <> 0").select("_bucket"))
    # At most COMPARED_BUCKETS numbers.
    left = lambda df: df.withColumn("_bucket", bucket).join(F.broadcast(changed), "_bucket", "left_semi").drop("_bucket")
    return left(first), left(second)


def capture_changes(first: DataFrame, second: DataFrame, first_ts_ms: Column,
                    second_ts_ms: Column) -> DataFrame:
    """Change events between two full copies of a table keyed by ``id``:
    'r' for every first row, then 'c', 'u' and 'd' at the second time.
    Rows compare exactly and NULL-safely; unchanged ids give no later event. Only
    rows of buckets whose check sums differ are joined."""
    reads = first.select(F.col("id"), F.lit("r").alias("op"), first_ts_ms.alias("ts_ms"),
                         F.lit(None).cast(CRM).alias("before"), _row_struct().alias("after"))
    first, second = differing_rows(first, second)
    a = first.select(F.col("id").alias("_id"), _row_struct().alias("_row"))
    b = second.select(F.col("id").alias("_id"), _row_struct().alias("_row"))
    both = a.alias("a").join(b.alias("b"), F.col("a._id") == F.col("b._id"), "full_outer")
    op = (F.when(F.col("a._id").isNull(), F.lit("c"))
          .when(F.col("b._id").isNull(), F.lit("d"))
          .when(~F.col("a._row").eqNullSafe(F.col("b._row")), F.lit("u")))
    later = both.select(
        F.coalesce(F.col("a._id"), F.col("b._id")).alias("id"), op.alias("op"),
        second_ts_ms.alias("ts_ms"),
        F.col("a._row").alias("before"), F.col("b._row").alias("after")).where(F.col("op").isNotNull())
    return reads.unionByName(later)


def merge_changes(target: DataFrame, events: DataFrame) -> DataFrame:
    """Apply change events to a table keyed by ``id`` in one pass.

    The last event of each id (by ts_ms, then its position in r, c, u, d)
    decides: 'd' removes the id, any other operation makes its ``after``
    row current; ids without events keep their target row."""
    rank = F.when(F.col("op") == "r", 0).when(F.col("op") == "c", 1) \
        .when(F.col("op") == "u", 2).otherwise(3)
    last = (events.withColumn("_rank", rank)
            .groupBy("id").agg(F.max(F.struct("ts_ms", "_rank", "op", "after")).alias("_e"))
            .select(F.col("id").alias("_eid"), F.col("_e.op").alias("_op"),
                    F.col("_e.after").alias("_after")))
    current = target.select(F.col("id").alias("_tid"), _row_struct().alias("_row"))
    merged = current.join(last, current["_tid"] == last["_eid"], "full_outer")
    kept = merged.where(F.col("_op").isNull() | (F.col("_op") != "d"))
    row = F.when(F.col("_op").isNull(), F.col("_row")).otherwise(F.col("_after"))
    return kept.select(*[row[c].alias(c) for c in CRM_COLUMNS])


def empty_crm(spark) -> DataFrame:
    return spark.createDataFrame([], CRM)


def reconcile(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Ids missing on one side or whose values differ, with the differing
    column names in table order."""
    s = source.select(F.col("id").alias("_sid"), F.struct(*REPLICA_VALUE_COLUMNS).alias("s"))
    r = replica.select(F.col("id").alias("_rid"), F.struct(*REPLICA_VALUE_COLUMNS).alias("r"))
    both = s.join(r, s["_sid"] == r["_rid"], "full_outer")
    diffs = F.filter(F.array(*[F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}")), F.lit(c))
                               for c in REPLICA_VALUE_COLUMNS]), lambda x: x.isNotNull())
    status = (F.when(F.col("_rid").isNull(), F.lit("missing_in_replica"))
              .when(F.col("_sid").isNull(), F.lit("missing_in_source"))
              .when(F.size(diffs) > 0, F.lit("different")))
    return (both.select(F.coalesce("_sid", "_rid").alias("id"), status.alias("status"),
                        F.when(status == "different", diffs)
                        .otherwise(F.array().cast(T.ArrayType(T.StringType()))).alias("differing"))
            .where(F.col("status").isNotNull()))


def with_replica_defaults(rows: DataFrame) -> DataFrame:
    """NULL text as '' and NULL age as 0, as the replica stores them."""
    return rows.select("id", *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in CRM_TEXT_COLUMNS
                               else F.coalesce(F.col(c), F.lit(0)).alias(c)
                               for c in REPLICA_VALUE_COLUMNS])
