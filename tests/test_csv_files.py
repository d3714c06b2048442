"""Rows of large CSV files, read by several tasks, against Spark's reader of whole files."""

import random

import pytest

from limbstat.sources.csv import read_csv_files, read_records

COLUMNS = ["id", "text", "more"]


def write_made_up_file(path, rows, line_end, seed):
    """Values with line breaks, quotes, commas and blanks, some rows short or long."""
    draw = random.Random(seed)
    values = ["", "plain", " 7 ", "a,b", 'say ""hi""', "two\nlines", "\n\n\n", "\r\n", '""', "é日本", "x" * 300, "\n,\n\"\"\n", "\\"]
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("more,id,text" + line_end)
        for k in range(rows):
            value = draw.choice(values)
            text = f'"{value}"' if set(value) & set(',"\n\r') or draw.random() < 0.3 else value
            file.write(draw.choice([f"m,{k},{text}", f"m,{k},{text}", f"{text},{k}", f",{k},{text},extra"])
                       + draw.choice([line_end, line_end, line_end * 2]))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_rows_equal_the_reader_of_whole_files(spark, tmp_path, line_end):
    paths = [str(tmp_path / f"{k}.csv") for k in range(3)]
    for k, path in enumerate(paths):
        write_made_up_file(path, [900, 40, 0][k], line_end, seed=k)
    whole = spark.read.options(header=True, multiLine=True, quote='"', escape='"').csv(paths[:2])
    expected = whole.select("id", "text", "more").collect()
    for most_bytes in ("128m", "2000", "150"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", most_bytes)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        try:
            found = read_csv_files(spark, paths, COLUMNS)
            rows = found.collect()
            parts = spark.read.text(paths[0]).rdd.getNumPartitions()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")
        assert parts > 4 or most_bytes == "128m"
        # The other reader changes line breaks within values to its own kind.
        same = [tuple(v and v.replace("\r\n", "\n") for v in r[2:]) for r in rows]
        assert sorted(same, key=str) == sorted((tuple(v and v.replace("\r\n", "\n") for v in r) for r in expected), key=str)
        for path in paths:
            own = sorted((r["line_order"], int(r["id"])) for r in rows if r["file_name"].endswith(path))
            assert [i for _, i in own] == list(range(len(own))) and len({o for o, _ in own}) == len(own)


def test_headers_of_all_kinds(spark, tmp_path):
    # Made-up files: a byte order mark, quoted names, a blank first line, and other columns.
    texts = ["﻿id,text\n1,a\n", '"text","id"\n"b",2\n', "\n\nid\n3\n", "other\nx\n", ""]
    paths = [tmp_path / f"{k}.csv" for k in range(len(texts))]
    for path, text in zip(paths, texts):
        path.write_text(text, encoding="utf-8")
    found = read_csv_files(spark, [str(p) for p in paths], COLUMNS).orderBy("id").collect()
    assert [tuple(r[2:]) for r in found] == [(None, None, None), ("1", "a", None), ("2", "b", None), ("3", None, None)]
    assert read_csv_files(spark, [str(paths[-1])], COLUMNS).count() == 0
    assert read_records(spark, [str(paths[1])]).first()["record"] == '"b",2'
