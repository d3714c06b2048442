"""Loading CSV files into stored tables, all or nothing per file."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from limbstat.plans import ingest
from limbstat.schemas import CRM, SIGNALS
from limbstat.sources.insert_script import crm_statements, read_crm_script, write_script
from limbstat.sources.tables import append_table, ensure_table, read_stored

CRM_HEADER = "id,name,email,age,gender,country,address,phone\n"


def test_crm_files_append_and_reject(spark, tmp_path):
    # Made-up customer files; the second has an age that is not an integer.
    good = tmp_path / "crm_a.csv"
    good.write_text(CRM_HEADER + '1,Ann,a@x,30,Female,Peru,"1 Main St, Town",0123\n'
                    '1,Ann,a@x,30,Female,Peru,"1 Main St, Town",0123\n', encoding="utf-8")
    bad = tmp_path / "crm_b.csv"
    bad.write_text(CRM_HEADER + "2,Bo,b@x,unknown,Male,Chad,,\n", encoding="utf-8")
    empty = tmp_path / "crm_c.csv"
    empty.write_text("", encoding="utf-8")
    table = str(tmp_path / "crm_table")
    rejected = ingest.load_crm_files(spark, [str(good), str(bad), str(empty)], table)
    assert [(r["file_name"], r["problems"]) for r in rejected.collect()] == [(f"file:{bad}", 1)]
    rows = read_stored(spark, table, CRM).collect()
    assert len(rows) == 2 and all(r["address"] == "1 Main St, Town" for r in rows)
    ingest.load_crm_files(spark, [str(good)], table)
    assert read_stored(spark, table, CRM).count() == 4


def test_telemetry_files_continue_ids(spark, tmp_path):
    # Made-up telemetry files with the columns in another order and one absent.
    header = "signal_time,user_id,prosthesis_type,muscle_group,signal_amplitude,signal_frequency\n"
    first = tmp_path / "sig_1.csv"
    first.write_text(header + "2025-01-01 10:00:00,5,arm,biceps,1.23456,80\n"
                     "2025-01-01T10:05:00.25, 6 ,leg,,,\n", encoding="utf-8")
    broken = tmp_path / "sig_2.csv"
    broken.write_text(header + "2025-01-01 10:00:00,7.0,arm,biceps,1,80\n", encoding="utf-8")
    table = str(tmp_path / "signals")
    rejected = ingest.load_telemetry_files(spark, [str(first), str(broken)], table)
    assert [r["file_name"] for r in rejected.collect()] == [f"file:{broken}"]
    ingest.load_telemetry_files(spark, [str(first)], table)
    rows = read_stored(spark, table, SIGNALS).orderBy("id").collect()
    assert [r["id"] for r in rows] == [1, 2, 3, 4]
    assert rows[0]["signal_amplitude"] == decimal.Decimal("1.2346")
    assert rows[1]["signal_time"] == dt.datetime(2025, 1, 1, 10, 5, 0, 250000)
    assert rows[1]["user_id"] == 6 and rows[1]["muscle_group"] is None
    assert all(r["signal_duration"] is None for r in rows)
    assert read_stored(spark, table, SIGNALS).where(F.col("user_id") == 5).count() == 2


def test_files_of_one_name_load_apart(spark, tmp_path):
    # Made-up customer files in two folders; only the second is malformed.
    paths = []
    for folder, age in (("a b", "30"), ("b", "old")):
        (tmp_path / folder).mkdir()
        paths.append(tmp_path / folder / "crm.csv")
        paths[-1].write_text(CRM_HEADER + f"1,Ann,a@x,{age},,,,\n", encoding="utf-8")
    table = str(tmp_path / "crm_table")
    rejected = ingest.load_crm_files(spark, [str(p) for p in paths], table)
    assert [r["file_name"] for r in rejected.collect()] == [f"file:{paths[1]}"]
    assert [r["age"] for r in read_stored(spark, table, CRM).collect()] == [30]


def test_empty_files_load_nothing(spark, tmp_path):
    empty = tmp_path / "crm.csv"
    empty.write_text("", encoding="utf-8")
    table = str(tmp_path / "crm_table")
    assert ingest.load_crm_files(spark, [str(empty)], table).count() == 0
    assert read_stored(spark, table, CRM).count() == 0


def test_feeds_are_appended_and_rejects_listed(spark, sf001, tmp_path):
    for load, schema, name in ((ingest.load_crm_csv, CRM, "crm"), (ingest.load_telemetry_csv, SIGNALS, "signals")):
        target = str(tmp_path / name)
        loaded = [load(spark, sf001, target), load(spark, sf001, target)]
        rows = read_stored(spark, target, schema)
        assert rows.count() == 2 * loaded[0].count() > 0
        if name == "signals":
            assert rows.select("id").distinct().count() == rows.count()
        rejected = spark.read.parquet(f"{target}_rejected_files")
        names = {r["file_name"] for r in rejected.collect()}
        feed = spark.read.parquet(f"{sf001}/{'crm' if name == 'crm' else 'signal'}_feed.parquet")
        kept = feed.join(loaded[0].select("feed_row_id"), "feed_row_id", "left_anti").select("file_name").distinct()
        assert names == {r["file_name"] for r in kept.collect()}


def test_rows_of_another_shape_are_not_appended(spark, tmp_path):
    path = str(tmp_path / "table")
    ensure_table(spark, path, CRM)
    row = spark.createDataFrame([(1, "Ann", "a@x", 30, "f", "Peru", "", "0")], CRM)
    append_table(row.select(*reversed(row.columns)), path)
    for other in (row.withColumn("age", F.col("age").cast("long")), row.drop("phone"), row.withColumn("more", F.lit(1))):
        with pytest.raises(ValueError, match="don't fit"):
            append_table(other, path)
    assert read_stored(spark, path, CRM).collect() == row.collect()


def test_a_script_is_one_file(spark, sf001, tmp_path):
    path = tmp_path / "crm.sql"
    statements = ingest.export_crm_insert_script(spark, sf001, str(path))
    assert path.is_file() and sorted(path.read_text(encoding="utf-8").split(");\n")[:-1]) == \
        sorted(r["statement"][:-2] for r in statements.collect())
    with pytest.raises(FileExistsError):
        write_script(statements, str(path))
    write_script(statements.limit(0), str(tmp_path / "none.sql"))
    assert (tmp_path / "none.sql").read_text() == ""
    assert {p.name for p in tmp_path.iterdir() if not p.name.startswith(".")} == {"crm.sql", "none.sql"}


def test_no_task_writes_a_whole_script(spark, tmp_path):
    lines = spark.range(0, 1000, numPartitions=5).select(F.concat(F.lit("statement \u00e9 "), "id").alias("statement"))
    context = spark.sparkContext
    context.setJobGroup("script", "")
    try:
        write_script(lines, str(tmp_path / "script.sql"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup("script") for stage in tracker.getJobInfo(job).stageIds]
    assert {tracker.getStageInfo(stage).numTasks for stage in stages} == {5}
    assert (tmp_path / "script.sql").read_text().splitlines() == [r.statement for r in lines.collect()]
    assert [p.name for p in tmp_path.iterdir()] == ["script.sql"]


def test_script_round_trip_keeps_line_breaks(spark, tmp_path):
    rows = [(1, "Ann", "a@x", 30, "", "", "1 Main St\nTown, 'Old'", "0"), (2, "B', 'o", "", 5, "", "", "\n", "")]
    crm = spark.createDataFrame(rows, CRM)
    path = str(tmp_path / "script")
    write_script(crm_statements(crm), path)
    assert sorted(tuple(r) for r in read_crm_script(spark, path).collect()) == rows
