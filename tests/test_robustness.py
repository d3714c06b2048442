"""Cases that only appear at scale or after failures, with values worked out by hand."""

from pyspark.sql import functions as F

from limbstat.functions.numeric import (parse_decimal_strict, parse_double_lenient, parse_int32_lenient,
                                        parse_int32_strict)
from limbstat.operators import analytics, cdc
from limbstat.schemas import SIGNALS
from limbstat.sources.insert_script import crm_statements, parse_crm_statements
from limbstat.streaming.telemetry import read_loaded


def test_long_chain_of_customers_is_one_entity(spark):
    order = [0, *range(299, 0, -1)]
    rows = []
    for place, customer in enumerate(order):
        rows.append((customer, f"mail{place // 2}", f"phone{(place + 1) // 2}"))
    found = analytics.linked_entities(spark.createDataFrame(rows, "id int, email string, phone string")).collect()
    assert {(r["entity_id"], r["size"]) for r in found} == {(0, 300)}
    assert len(found) == 300


def test_classifier_takes_many_prosthesis_types(spark):
    rows = spark.range(2000).select(
        "id", F.concat(F.lit("type"), F.col("id") % 200).alias("prosthesis_type"),
        F.when(F.col("id") % 2 == 0, "biceps").otherwise("triceps").alias("muscle_group"),
        F.lit(50).alias("signal_frequency"), F.lit(10).alias("signal_duration"), F.lit(1.5).alias("signal_amplitude"))
    found = analytics.classify_muscle_groups(rows, F.col("id") % 10 == 3)
    assert found.count() == 200


def test_change_messages_are_decoded_strictly(spark):
    # Made-up messages, some of them malformed on purpose.
    messages = [
        (0, '{"payload":"{\\"id\\":7}","id":3}'), (1, '{"id":4} trailing'), (2, '{"id":8}}'), (3, "{'id':5}"),
        (4, '{"id":6,"name":"a\tb"}'), (5, '{"id":9,"__deleted":true}'), (6, '{"id":3000000000}'),
        (7, '{"payload":{"id":10,"__deleted":"true"}}'), (8, None), (9, "[1]"), (10, ' {"id": 11} ')]
    frame = spark.createDataFrame(messages, "msg_offset long, value string")
    decoded = {r["msg_offset"]: (r["id"], r["is_deleted"]) for r in cdc.decode_change_messages(frame).collect()}
    assert decoded == {0: (3, 0), 5: (9, 0), 6: (0, 0), 7: (10, 1), 10: (11, 0)}
    assert {r["msg_offset"] for r in cdc.change_message_rejects(frame).collect()} == {1, 2, 3, 4, 8, 9}


def test_no_time_stops_the_decoding(spark):
    # Made-up messages whose times no calendar date has, and the last ones that do.
    times = [2**63 - 1, -2**63, 253_402_300_800_000, 253_402_300_799_999, -62_135_596_800_000, 10**30]
    messages = [(k, f'{{"id":{k},"__ts_ms":{ms}}}') for k, ms in enumerate(times)]
    frame = spark.createDataFrame(messages, "msg_offset long, value string")
    found = cdc.decode_change_messages(frame).selectExpr("id", "month", "unix_millis(ts)").collect()
    assert sorted(map(tuple, found)) == [(0, 197001, 0), (1, 197001, 0), (2, 197001, 0), (3, 999912, times[3]),
                                         (4, 101, times[4]), (5, 197001, 0)]


def test_only_spaces_may_surround_numbers(spark):
    texts = [" 7 ", "\t7", "7\n", "7\u00a0", "\x0b7", "7"]
    parsed = spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_int32_strict("t"), parse_int32_lenient("t"), parse_decimal_strict("t"), parse_double_lenient("t"))
    assert [[v is not None for v in row] for row in parsed.collect()] == [[t.strip(" ") == "7"] * 4 for t in texts]


def test_reading_an_empty_store_leaves_the_schema_alone(spark, tmp_path):
    for _ in range(2):
        assert read_loaded(spark, str(tmp_path)).count() == 0
    assert len(SIGNALS.fields) == 8


def test_insert_script_takes_long_values(spark):
    address = "x'" * 50_000
    crm = spark.createDataFrame([(1, "Ann", "a@b", 30, "f", "X", address, "0")],
                                "id int, name string, email string, age int, gender string, country string, "
                                "address string, phone string")
    assert parse_crm_statements(crm_statements(crm), "statement").first()["address"] == address
