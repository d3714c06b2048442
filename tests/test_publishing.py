"""Publishing runs, late readings, sessions and version history on small hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from limbstat.operators import activity, cdc, publish
from limbstat.plans.mart import build_signal_mart
from limbstat.schemas import SIGNALS
from limbstat.sources import catalog
from limbstat.sources.catalog import scratch_database
from limbstat.streaming import replica


@pytest.fixture
def history(spark):
    table = f"{scratch_database(spark, 'history')}.signal_mart"
    publish.create_history(spark, table)
    return table


def _ids(spark, table):
    found = {}
    for r in publish.read_history(spark, table).orderBy("id").collect():
        found.setdefault(r["run_date"].day, []).append(r["id"])
    return found


def _first_groups(spark, root):
    """The mart's first rows, numbered, by their number."""
    mart = build_signal_mart(spark, root).orderBy("user_id", "prosthesis_type", "muscle_group")
    return {n: publish.numbered_mart(mart.limit(n)) for n in (0, 2, 3)}


def test_retries_keep_ids_apart(spark, sf001, history):
    sizes = _first_groups(spark, sf001)
    first, second = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    publish.publish_runs(sizes[2], history, [first, second, second])
    assert _ids(spark, history) == {1: [1, 2], 2: [3, 4]}
    publish.publish_runs(sizes[3], history, [first])
    assert _ids(spark, history) == {1: [1, 2, 3], 2: [4, 5]}
    assert [r["id"] for r in publish.read_history(spark, history, latest_only=True).orderBy("id").collect()] == [4, 5]
    publish.publish_runs(sizes[0], history, [first])
    assert _ids(spark, history) == {2: [1, 2]}
    publish.publish_runs(sizes[0], history, [second])
    assert _ids(spark, history) == {}


def test_a_run_that_stops_leaves_old_rows_readable(spark, sf001, history, monkeypatch):
    sizes = _first_groups(spark, sf001)
    first, second = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    publish.publish_runs(sizes[2], history, [first, second])
    # The write itself fails halfway.
    broken = sizes[3].withColumn("user_name", F.when(F.col("id") < 3, F.col("user_name")).otherwise(
        F.raise_error(F.lit("stopped"))))
    with pytest.raises(Exception, match="stopped"):
        publish.publish_runs(broken, history, [first])
    assert _ids(spark, history) == {1: [1, 2], 2: [3, 4]}

    # All is written, but the job stops between two dates.
    point, done = catalog.point_partition, []

    def stop_at_second(spark, table, column, day, folder):
        if done:
            raise RuntimeError("stopped")
        done.append(point(spark, table, column, day, folder))
    monkeypatch.setattr(catalog, "point_partition", stop_at_second)
    with pytest.raises(RuntimeError):
        publish.publish_runs(sizes[3], history, [first, second])
    monkeypatch.undo()
    spark.catalog.refreshTable(history)
    assert _ids(spark, history) == {1: [1, 2, 3], 2: [4, 5]}
    publish.publish_runs(sizes[3], history, [first, second])
    assert _ids(spark, history) == {1: [1, 2, 3], 2: [4, 5, 6]}


def test_a_mart_row_without_customer_changes_nothing(spark, sf001, history):
    day = dt.date(2025, 1, 1)
    publish.publish_runs(_first_groups(spark, sf001)[2], history, [day])
    mart = build_signal_mart(spark, sf001).limit(1).withColumn("user_id", F.lit(None).cast("int"))
    with pytest.raises(Exception, match="without user_id"):
        publish.publish_runs(publish.numbered_mart(mart), history, [day])
    with pytest.raises(ValueError, match="other days"):
        publish.publish_dates(_first_groups(spark, sf001)[2].drop("id").withColumn("run_date", F.lit(day)), history,
                              [dt.date(2025, 1, 9)])
    assert _ids(spark, history) == {1: [1, 2]}


def _readings(spark, rows):
    return spark.createDataFrame(
        [(i, user, "arm", group, None, None, None, time) for i, user, group, time in rows], SIGNALS)


def test_sessions_split_after_more_than_the_gap(spark):
    night = dt.datetime(2025, 1, 1, 23, 50)
    minutes = dt.timedelta(minutes=1)
    readings = _readings(spark, [
        (1, 1, "a", night), (2, 1, "b", night + 30 * minutes), (3, 1, None, night + 30 * minutes),
        (4, 1, "a", night + 60 * minutes + dt.timedelta(microseconds=1)), (5, None, "a", night), (6, 2, "a", None)])
    found = sorted(tuple(r) for r in activity.sessions(readings).collect())
    late = night + 60 * minutes + dt.timedelta(microseconds=1)
    assert found == [(1, night, night + 30 * minutes, 3, 2), (1, late, late, 1, 1)]


def test_late_readings_with_one_very_large_id(spark):
    noon = dt.datetime(2025, 1, 1, 12)
    hour = dt.timedelta(hours=1)
    readings = _readings(spark, [(1, 1, "a", noon), (2, 1, "a", noon - 2 * hour), (3, 1, "a", noon - hour),
                                 (2 ** 62, 1, "a", noon - 3 * hour)])
    late = {r["id"]: r["lateness_us"] for r in activity.late_readings(readings).collect()}
    assert late == {2: 7_200_000_000, 2 ** 62: 10_800_000_000}


def test_versions_end_where_the_next_begins(spark):
    messages = [(i, f'{{"id":1,"__ts_ms":{ms}}}') for i, ms in ((1, 5000), (2, 1000), (3, 5000))]
    decoded = cdc.decode_change_messages(spark.createDataFrame(messages, "msg_offset long, value string"))
    history = {r["msg_offset"]: (r["version_no"], r["valid_to"] and r["valid_to"].timestamp())
               for r in cdc.version_history(decoded).collect()}
    assert history == {2: (1, 5.0), 1: (2, 5.0), 3: (3, None)}


def test_topic_position_leads_with_the_partition(spark):
    rows = spark.createDataFrame([(0, 9), (1, 0), (1, 3)], "partition int, offset long")
    assert [r[0] for r in rows.select(replica.topic_position("partition", "offset")).collect()] == [
        9, 2 ** 48, 2 ** 48 + 3]


def test_raw_events_that_are_broken_do_not_stop_the_replica(spark, tmp_path):
    source = '"source":{"schema":"crm","table":"customers"}'
    batch = spark.createDataFrame([
        (1, f'{{"after":{{"id":1,"name":"a","age":3000000000}},{source},"op":"c","ts_ms":1000}}'),
        (2, f'{{"payload":{{"before":{{"id":2}},{source},"op":"d","ts_ms":2000}}}}'),
        (3, '{"after":{"id":3},"source":{"schema":"crm","table":"orders"},"op":"c","ts_ms":1}'),
        (4, "not JSON"), (5, None)], "msg_offset long, value string")
    store = str(tmp_path)
    for _ in range(2):
        replica.apply_envelopes(batch, 0, store, [("crm", "customers")], "crm")
    found = {r["id"]: (r["name"], r["age"], r["is_deleted"]) for r in replica.read_replica(spark, store).collect()}
    assert found == {1: ("a", 0, 0), 2: ("", 0, 1)}
    assert [r["msg_offset"] for r in replica.read_rejects(spark, store).collect()] == [4]


def test_backfilled_dates_can_be_published_again(spark, sf001, history):
    mart = build_signal_mart(spark, sf001).orderBy("user_id", "prosthesis_type", "muscle_group").limit(2)
    days = [dt.date(2025, 1, d) for d in (1, 2, 3)]
    runs = [mart.withColumn("run_date", F.lit(d)) for d in days]
    publish.publish_dates(runs[0].unionByName(runs[1]).unionByName(runs[2]), history, days)
    assert _ids(spark, history) == {1: [1, 2], 2: [3, 4], 3: [5, 6]}
    publish.publish_dates(runs[1].limit(1), history, days[1:2])
    assert _ids(spark, history) == {1: [1, 2], 2: [3], 3: [4, 5]}
    publish.publish_dates(runs[0].where("false"), history, days[:1])
    assert _ids(spark, history) == {2: [1], 3: [2, 3]}
