"""Streaming stores while batches and compactions are cut off, replayed and repeated."""

import glob
import os

from limbstat.schemas import SIGNALS
from limbstat.streaming import aggregates, replica
from limbstat.streaming.store import folded_upto, log_path, read_batches, write_batch

MAY, JUNE = 1_714_600_000_000, 1_717_300_000_000


def messages(spark, *rows):
    """Made-up change messages of (offset, id, name, epoch milliseconds)."""
    return spark.createDataFrame([(k, f'{{"id":{i},"name":"{name}","__ts_ms":{ms}}}') for k, i, name, ms in rows],
                                 "msg_offset long, value string")


def names(spark, store):
    return {(r["id"], r["month"]): r["name"] for r in replica.read_replica(spark, store).collect()}


def files(store, month):
    return {path: os.path.getmtime(path) for path in glob.glob(f"{store}/compacted/*/month={month}/*.parquet")}


def cut_off(store, batch_id):
    """Leave a batch as a crash does: a folder with unfinished files and no mark."""
    os.makedirs(f"{store}/log/batch_id={batch_id}/_temporary/0")


def test_compaction_rewrites_only_months_with_new_batches(spark, tmp_path):
    store = str(tmp_path)
    replica.apply_batch(messages(spark, (1, 1, "Ann", MAY), (2, 2, "Bo", JUNE)), 0, store)
    assert replica.compact(spark, store) == ["202405", "202406"] and folded_upto(spark, store) == 0
    may = files(store, 202405)
    replica.apply_batch(messages(spark, (3, 2, "Bob", JUNE + 5), (4, 3, "Cy", JUNE)), 1, store)
    expected = {(1, 202405): "Ann", (2, 202406): "Bob", (3, 202406): "Cy"}
    assert names(spark, store) == expected
    assert replica.compact(spark, store) == ["202406"] and folded_upto(spark, store) == 1
    assert files(store, 202405) == may and len(files(store, 202406)) >= 2
    assert names(spark, store) == expected
    plan = replica.read_replica(spark, store)._jdf.queryExecution().optimizedPlan().toString()
    assert "log" not in plan.lower().replace("logical", "")
    # A late, older version changes nothing, also after it is folded.
    replica.apply_batch(messages(spark, (5, 2, "Old", JUNE + 1)), 2, store)
    assert replica.compact(spark, store) == ["202406"] and names(spark, store) == expected


def test_a_batch_cut_off_before_compaction_is_not_lost(spark, tmp_path):
    store = str(tmp_path)
    replica.apply_batch(messages(spark, (1, 1, "Ann", MAY)), 0, store)
    cut_off(store, 1)
    replica.compact(spark, store)
    assert folded_upto(spark, store) == 0
    replica.apply_batch(messages(spark, (2, 2, "Bo", MAY)), 1, store)
    assert names(spark, store) == {(1, 202405): "Ann", (2, 202405): "Bo"}
    replica.compact(spark, store)
    assert folded_upto(spark, store) == 1 and len(names(spark, store)) == 2


def test_a_compaction_cut_off_is_ignored_and_done_again(spark, tmp_path):
    store = str(tmp_path)
    replica.apply_batch(messages(spark, (1, 1, "Ann", MAY)), 0, store)
    os.makedirs(f"{store}/compacted/batch_id=0/month=202405")
    assert names(spark, store) == {(1, 202405): "Ann"}
    assert replica.compact(spark, store) == ["202405"] and names(spark, store) == {(1, 202405): "Ann"}


def test_groups_of_a_batch_cut_off_before_compaction_are_not_lost(spark, tmp_path):
    reading = lambda k, user: (k, user, "arm", "biceps", 10, 20, None, None)
    cases = {"mart": (aggregates.mart_groups, aggregates.MART_KEYS), "windows": (aggregates.window_groups, aggregates.WINDOW_KEYS),
             "sessions": (lambda df: aggregates.activity.session_cells(df, 30), aggregates.CELL_KEYS)}
    for name, (group, keys) in cases.items():
        store = str(tmp_path / name)
        like = group(spark.createDataFrame([], SIGNALS))
        batch = lambda user: group(spark.createDataFrame([reading(user, user)], SIGNALS).selectExpr(
            "* except (signal_time)", "timestamp_ntz'2024-05-01 10:00:00' + make_interval(0, 0, 0, user_id) as signal_time"))
        write_batch(batch(1), log_path(store), 0)
        cut_off(store, 1)
        aggregates.compact_groups(spark, store, like, keys)
        write_batch(batch(2), log_path(store), 1)
        assert aggregates.newest_groups(spark, store, like, keys).count() == 2, name
        aggregates.compact_groups(spark, store, like, keys)
        assert folded_upto(spark, store) == 1
        assert aggregates.newest_groups(spark, store, like, keys).count() == 2, name


def test_only_finished_batches_are_read(spark, tmp_path):
    store = str(tmp_path)
    rows = spark.range(3).selectExpr("cast(id as int) as id")
    write_batch(rows, store, 7)
    write_batch(rows, store, 8)
    os.remove(f"{store}/batch_id=8/_SUCCESS")
    assert {r["batch_id"] for r in read_batches(spark, store, rows.schema).collect()} == {7}
    assert read_batches(spark, store, rows.schema, after=7).count() == 0


def test_late_and_replayed_readings_join_sessions_once(spark, tmp_path):
    store, checkpoint = str(tmp_path / "store"), str(tmp_path / "checkpoint")

    def arrive(batch_id, *readings):
        """Made-up readings of one user, as (minute of the day, muscle group)."""
        rows = spark.createDataFrame([(m, g) for m, g in readings], "minute int, muscle_group string")
        aggregates.apply_session_batch(rows.selectExpr(
            "1 as user_id", "muscle_group", "timestamp_ntz'2024-05-01 00:00:00' + make_dt_interval(0, 0, minute) as signal_time"),
            batch_id, store, checkpoint)
        found = aggregates.read_published(spark, store).selectExpr(
            "hour(session_start) * 60 + minute(session_start)", "hour(session_end) * 60 + minute(session_end)",
            "readings", "muscle_groups").collect()
        return sorted(tuple(r) for r in found)

    assert arrive(0, (600, "biceps"), (660, "biceps"), (800, None)) == [(600, 600, 1, 1), (660, 660, 1, 1), (800, 800, 1, 0)]
    joined = [(600, 660, 3, 2), (800, 800, 1, 0), (831, 831, 1, 1)]
    assert arrive(1, (630, "triceps"), (831, "biceps")) == joined
    assert arrive(1, (630, "triceps"), (831, "biceps")) == joined
    # A reading within a long session, and one that is exactly the gap away from it.
    assert arrive(2, (610, "biceps"), (690, "deltoid")) == [(600, 690, 5, 3), *joined[1:]]
    # Only whole sessions are kept for the next batch, however many readings they hold.
    assert spark.read.parquet(f"{checkpoint}/sessions/batch_id=2").count() == 3
