"""Small hand-made cases for the rules the jobs must keep."""

import datetime as dt
import decimal
import json
import os

import pytest
from pyspark.sql import functions as F
from limbstat.operators import activity, cdc, history, ingest
from limbstat.operators import mart as mart_ops
from limbstat.operators.serial import number_rows
from limbstat.schemas import CRM, SIGNALS
from limbstat.sources import csv as csv_source
from limbstat.sources import insert_script
from limbstat.streaming import replica

D = decimal.Decimal
T0 = dt.datetime(2024, 1, 5, 10, 0, 0)


def crm_rows(spark, rows):
    return spark.createDataFrame(rows, CRM)


def signal_rows(spark, rows):
    full = [(i + 1,) + r for i, r in enumerate(rows)]
    return spark.createDataFrame(full, SIGNALS)


def test_mean_rounds_half_away_from_zero(spark):
    crm = crm_rows(spark, [(1, "Ann", "a@x", 30, "", "", "", "")])
    readings = signal_rows(spark, [(1, "arm", "biceps", 10, 100, D("1.0000"), T0),
                                   (1, "arm", "biceps", None, 101, D("1.0001"), T0)])
    row = mart_ops.build_signal_mart(crm, readings).first()
    assert row["avg_signal_amplitude"] == D("1.0001")
    assert row["avg_signal_frequency"] == D("10.0000")  # the NULL is skipped, not zero
    assert row["avg_signal_duration"] == D("100.5000")


def test_mean_overflow_fails(spark):
    crm = crm_rows(spark, [(1, "Ann", "a@x", 30, "", "", "", "")])
    readings = signal_rows(spark, [(1, "arm", "biceps", 1_000_000, 1, D("1"), T0)])
    with pytest.raises(Exception):
        mart_ops.build_signal_mart(crm, readings).collect()


def test_identity_takes_greatest_name_and_email_from_any_row(spark):
    crm = crm_rows(spark, [(1, "Ann", "z@x", 30, "", "", "", ""),
                           (1, "Bea", "a@x", 30, "", "", "", ""),
                           (None, "Nobody", "n@x", 1, "", "", "", "")])
    rows = mart_ops.customer_identity(crm).collect()
    assert [(r["id"], r["user_name"], r["email"]) for r in rows] == [(1, "Bea", "z@x")]


def test_customer_without_signals_and_unknown_users(spark):
    crm = crm_rows(spark, [(1, "Ann", "a@x", 30, "", "", "", ""),
                           (2, "Bo", "b@x", 30, "", "", "", ""),
                           (None, "Null id", "n@x", 3, "", "", "", "")])
    readings = signal_rows(spark, [(1, "arm", "biceps", 10, 100, D("1"), T0),
                                   (99, "leg", "calf", 10, 100, D("1"), T0),
                                   (None, "leg", "calf", 10, 100, D("1"), T0)])
    rows = {r["user_id"]: r for r in mart_ops.build_signal_mart(crm, readings).collect()}
    assert set(rows) == {1, 2}
    empty = rows[2]
    assert empty["prosthesis_type"] is None and empty["muscle_group"] is None
    assert empty["avg_signal_frequency"] == D("0") and empty["last_signal_time"] is None


def test_repeated_crm_rows_change_nothing(spark):
    base = [(1, "Ann", "a@x", 30, "", "", "", "")]
    readings = signal_rows(spark, [(1, "arm", "biceps", 10, 100, D("1.5"), T0)])
    once = mart_ops.build_signal_mart(crm_rows(spark, base), readings).collect()
    thrice = mart_ops.build_signal_mart(crm_rows(spark, base * 3), readings).collect()
    assert once == thrice


def test_numbering_ignores_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("k"))
    a = number_rows(df.repartition(3), [F.col("k")]).collect()
    b = number_rows(df.repartition(11), [F.col("k")]).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sorted(r["id"] for r in a) == list(range(1, 501))
    assert all(r["id"] == r["k"] + 1 for r in a)


def test_numbering_within_a_hot_group(spark):
    rows = [("hot", i) for i in range(300)] + [("cold", i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(6)
    out = number_rows(df, [F.col("v")], name="pos", groups=["g"]).collect()
    for r in out:
        assert r["pos"] == r["v"] + 1


def _message(offset, body, wrap):
    value = json.dumps({"payload": body}) if wrap else json.dumps(body)
    return (offset, value)


def test_change_messages_decode_and_reject(spark):
    # Made-up change messages, one per shape, plus text that is not a JSON object.
    body = {"id": 7, "name": "Sam", "email": "s@x", "age": None, "gender": None,
            "__op": "u", "__ts_ms": 1704067200123, "__deleted": "false"}
    rows = [_message(1, body, True), _message(2, body, False), (3, "not json"), (4, "[1, 2]"),
            (5, None), (6, "﻿" + json.dumps(body)),
            (7, json.dumps({"schema": {"type": "struct"}, "payload": body}))]
    messages = spark.createDataFrame(rows, "msg_offset long, value string")
    decoded = {r["msg_offset"]: r for r in cdc.decode_change_messages(messages).collect()}
    assert set(decoded) == {1, 2, 7}
    a, b = decoded[1].asDict(), decoded[2].asDict()
    a.pop("msg_offset"), b.pop("msg_offset")
    assert a == b
    assert a["age"] == 0 and a["gender"] == "" and a["country"] == "" and a["is_deleted"] == 0
    assert a["month"] == 202401
    rejected = {r["msg_offset"] for r in cdc.change_message_rejects(messages).collect()}
    assert rejected == {3, 4, 5, 6}


def _decoded(spark, rows):
    return spark.createDataFrame(
        [(o, i, "n", "e", 1, "", "", "", "", dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc),
          d, int(dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).strftime("%Y%m")))
         for o, i, ms, d in rows],
        replica.DECODED)


def test_replica_versions_and_deletes(spark):
    jan1, jan2, feb = 1704110400000, 1704196800000, 1706788800000
    decoded = _decoded(spark, [
        (1, 1, jan1, 0), (2, 1, jan2, 0), (3, 1, feb, 0),          # id 1: two in January, one in February
        (4, 2, feb, 1), (5, 2, jan1, 0),                          # id 2: delete, then an older late update
        (6, 3, jan1, 0), (7, 3, jan1, 0)])                        # id 3: equal times, higher offset wins
    w1 = {(r["id"], r["month"]): r["msg_offset"] for r in cdc.latest_per_month(decoded).collect()}
    assert w1[(1, 202401)] == 2 and w1[(1, 202402)] == 3 and w1[(3, 202401)] == 7
    current = {r["id"]: r["msg_offset"] for r in cdc.current_customers(decoded).collect()}
    assert current == {1: 3, 3: 7}
    shuffled = decoded.orderBy(F.rand(3)).repartition(5)
    assert sorted(cdc.latest_per_month(shuffled).collect()) == sorted(cdc.latest_per_month(decoded).collect())


def test_replayed_batch_changes_nothing(spark, tmp_path):
    store = str(tmp_path / "store")
    body = {"id": 1, "name": "A", "__op": "c", "__ts_ms": 1704110400000}
    batch = spark.createDataFrame([_message(1, body, True), (2, "junk")], "msg_offset long, value string")
    replica.apply_batch(batch, 0, store)
    first = sorted(replica.read_replica(spark, store).collect())
    replica.apply_batch(batch, 0, store)
    assert sorted(replica.read_replica(spark, store).collect()) == first
    assert replica.read_rejects(spark, store).count() == 1
    assert replica.compact(spark, store) and replica.compact(spark, store) == []
    assert sorted(replica.read_replica(spark, store).collect()) == first


def test_captured_changes_rebuild_the_later_snapshot(spark):
    first = crm_rows(spark, [(1, "A", "a@x", 1, None, "", "", ""), (2, "B", "b@x", 2, "", "", "", ""),
                             (3, "C", "c@x", 3, "", "", "", "")])
    second = crm_rows(spark, [(1, "A", "a@x", 1, None, "", "", ""), (2, "B ", "b@x", 2, "", "", "", ""),
                              (4, "D", "d@x", None, "", "", "", "")])
    events = cdc.capture_changes(first, second, F.lit(1000), F.lit(2000))
    ops = sorted((r["id"], r["op"]) for r in events.collect())
    assert ops == [(1, "r"), (2, "r"), (2, "u"), (3, "d"), (3, "r"), (4, "c")]
    merged = cdc.merge_changes(cdc.empty_crm(spark), events)
    assert sorted(merged.collect()) == sorted(second.collect())


def test_feed_files_load_all_or_nothing(spark):
    # Made-up feed lines: file b has a malformed age, so none of its lines load.
    lines = spark.createDataFrame(
        [(1, "a.csv", " 5", "Ann", None, "41", "", "", "", ""),
         (2, "a.csv", "6", "", "x@y", "42", "", "", "", ""),
         (3, "b.csv", "7", "Bo", "", "41.0", "", "", "", "")],
        "feed_row_id long, file_name string, id string, name string, email string, age string, "
        "gender string, country string, address string, phone string")
    loaded = ingest.load_crm_lines(lines).orderBy("feed_row_id").collect()
    assert [(r["id"], r["name"], r["email"], r["age"]) for r in loaded] == [(5, "Ann", "", 41), (6, "", "x@y", 42)]
    problems = ingest.crm_problems(lines).collect()
    assert [(r["feed_row_id"], r["column_name"], r["value"]) for r in problems] == [(3, "age", "41.0")]


def test_signal_feed_rules(spark):
    cols = "feed_row_id long, file_name string, user_id string, prosthesis_type string, " \
           "muscle_group string, signal_frequency string, signal_duration string, " \
           "signal_amplitude string, signal_time string"
    lines = spark.createDataFrame(
        [(1, "a", " 3 ", "arm", "", "7", "", "1.23455", "2025-01-01T02:03:04.5"),
         (2, "b", "7.0", "arm", "x", "1", "1", "NaN", "2025-02-30 00:00:00")], cols)
    bad = sorted((r["feed_row_id"], r["column_name"]) for r in ingest.signal_problems(lines).collect())
    assert bad == [(2, "signal_amplitude"), (2, "signal_time"), (2, "user_id")]
    loaded = ingest.load_signal_lines(lines, 100).collect()
    assert len(loaded) == 1
    row = loaded[0]
    assert (row["id"], row["user_id"], row["muscle_group"], row["signal_duration"]) == (101, 3, None, None)
    assert row["signal_amplitude"] == D("1.2346")
    assert row["signal_time"] == dt.datetime(2025, 1, 1, 2, 3, 4, 500000)
    coerced = {r["feed_row_id"]: r for r in ingest.coerce_signals(lines).collect()}
    assert coerced[2]["user_id"] == 7 and coerced[2]["signal_amplitude"] is None
    assert coerced[2]["signal_time"] is None


def test_csv_files_read_by_header_name(spark, tmp_path):
    # Made-up CSV content: reordered header, doubled quotes, a line break inside a field,
    # a short row, and an empty file.
    good = tmp_path / "crm_1.csv"
    good.write_text('email,id,name\n"a@x",1,"Say ""hi"""\n"b@x",2,"two\nlines"\n"c@x",3\n', encoding="utf-8")
    empty = tmp_path / "crm_2.csv"
    empty.write_text("", encoding="utf-8")
    df = csv_source.read_csv_files(spark, [str(good), str(empty)], ["id", "name", "email", "age"])
    rows = [(r["file_name"], r["id"], r["name"], r["email"], r["age"])
            for r in df.orderBy("line_order").collect()]
    assert rows == [(f"file:{good}", "1", 'Say "hi"', "a@x", None),
                    (f"file:{good}", "2", "two\nlines", "b@x", None),
                    (f"file:{good}", "3", None, "c@x", None)]


def test_insert_script_round_trip_through_a_file(spark, tmp_path):
    rows = [(1, "O'Neil", "o@x", 30, "Male", "Côte d'Ivoire", "1 Main St, Town", "0123"),
            (2, None, "", 40, None, "", "", None)]
    crm = crm_rows(spark, rows)
    path = str(tmp_path / "script")
    insert_script.write_script(insert_script.crm_statements(crm), path)
    back = insert_script.read_crm_script(spark, path)
    want = [(1, "O'Neil", "o@x", 30, "Male", "Côte d'Ivoire", "1 Main St, Town", "0123"),
            (2, "", "", 40, "", "", "", "")]
    assert sorted(tuple(r) for r in back.collect()) == want
    first = insert_script.crm_statements(crm).orderBy("statement").first()[0]
    assert first.startswith("INSERT INTO sample.crm  (id, name, email, age, gender, country, address, phone) VALUES ('1', 'O''Neil'")


def test_broken_script_fails_the_import(spark, tmp_path):
    path = tmp_path / "bad.sql"
    path.write_text("DROP TABLE sample.crm;\n", encoding="utf-8")
    with pytest.raises(Exception):
        insert_script.read_crm_script(spark, str(path)).collect()


def test_data_folder_variable_is_set():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])


def test_months_of_use_are_one_row_a_year(spark):
    times = [dt.datetime(2023, 12, 31, 23, 59), *(dt.datetime(2024, month, 5) for month in (1, 3, 12, 3))]
    readings = spark.createDataFrame([(7, t) for t in times] + [(None, times[0]), (8, None)],
                                     "user_id int, signal_time timestamp_ntz")
    years = {r.year: (r.months, r.first, r.last) for r in activity.years_of_use(readings).collect()}
    assert years == {2023: (1 << 11, 2023 * 12 + 11, 2023 * 12 + 11),
                     2024: (1 | 1 << 2 | 1 << 11, 2024 * 12, 2024 * 12 + 11)}
    use = activity.use_retention(readings, spark.createDataFrame([(7,), (7,), (9,)], "id int")).collect()
    assert sorted((r.months_since, r.customers, r.active, r.stopped) for r in use) == [
        (k, 1, int(k in (0, 1, 3, 12)), 0) for k in range(13)]


def test_history_decodes_each_message_once(spark):
    parses = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("from_json(")
    versions = cdc.decode_change_messages(spark.createDataFrame([], "msg_offset long, value string"))
    runs = [dt.date(2024, month, 1) for month in range(1, 13)]
    marts = history.mart_on_dates(versions, spark.createDataFrame([], SIGNALS), runs)
    assert parses(marts) == parses(versions)
