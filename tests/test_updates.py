"""The feed of customer updates for any cut of the stream into batches."""

from limbstat.streaming import updates

# Made-up messages of one customer and another: created, repeated, late, changed, deleted, late again, revived.
MESSAGES = [
    (1, '{"id":1,"name":"Ann","__ts_ms":10}'), (2, '{"id":1,"name":"Ann","__ts_ms":20}'),
    (3, '{"id":1,"name":"Old","__ts_ms":5}'), (4, "no message"), (5, '{"id":1,"name":"Anna","__ts_ms":20}'),
    (6, '{"id":2,"name":"Bo","__op":"d","__ts_ms":10}'), (7, '{"id":1,"name":"Anna","__op":"d","__ts_ms":30}'),
    (8, '{"id":1,"name":"Late","__ts_ms":29}'), (9, None), (10, '{"id":1,"name":"Anna","__ts_ms":31}'),
    (11, '{"id":2,"name":"Bo","__ts_ms":11}')]
EXPECTED = [(1, 1, "added", "Ann"), (5, 1, "updated", "Anna"), (7, 1, "removed", None), (10, 1, "added", "Anna"),
            (11, 2, "added", "Bo")]


def run(spark, folder, cuts):
    """Stream the messages in as many arrivals as ``cuts`` has, restarting for each."""
    inbox, store, checkpoint = (str(folder / name) for name in ("inbox", "store", "checkpoint"))
    for low, high in cuts:
        arrived = spark.createDataFrame(MESSAGES[low:high], "msg_offset long, value string")
        arrived.coalesce(1).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(arrived.schema).parquet(inbox)
        updates.start_customer_updates(stream, store, checkpoint).awaitTermination()
    return store


def test_updates_do_not_depend_on_batches(spark, tmp_path):
    for name, cuts in (("one", [(0, 11)]), ("several", [(0, 3), (3, 5), (5, 8), (8, 11)])):
        provider = spark.conf.get(updates.PROVIDER)
        (tmp_path / name).mkdir()
        store = run(spark, tmp_path / name, cuts)
        found = updates.read_updates(spark, store).orderBy("msg_offset").collect()
        assert [(r["msg_offset"], r["id"], r["change"], r["name"]) for r in found] == EXPECTED
        assert sorted(r["msg_offset"] for r in updates.read_rejects(spark, store).collect()) == [4, 9]
        assert spark.conf.get(updates.PROVIDER) == provider


def test_a_batch_cut_off_is_replayed_from_the_state_before_it(spark, tmp_path, monkeypatch):
    store = run(spark, tmp_path, [(0, 2)])
    write = updates.write_batch

    def stop(batch, store, batch_id):
        write(batch, store, batch_id)
        raise RuntimeError("stopped after writing")
    monkeypatch.setattr(updates, "write_batch", stop)
    try:
        run(spark, tmp_path, [(2, 7)])
    except Exception as error:
        assert "stopped" in str(error)
    monkeypatch.undo()
    run(spark, tmp_path, [(7, 11)])
    found = updates.read_updates(spark, store).orderBy("msg_offset").collect()
    assert [(r["msg_offset"], r["id"], r["change"], r["name"]) for r in found] == EXPECTED
