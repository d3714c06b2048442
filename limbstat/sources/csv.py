"""CSV files with a header, read as text and matched to columns by name.

A quoted value may hold line breaks, so a line is not always a row. Instead of
reading each file in one task, the lines of all parts of a file are counted: a row
begins where the number of quotes before it is even. Each part of a file counts its
own quotes, and a small table with one row per part tells how many came before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Quoted fields may contain doubled quotes, commas and line breaks.
CSV_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """All lines with their file, the byte at which their part of it begins, and
    their number there; ``before`` counts the quotes on earlier lines of the part."""
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"), "value")
    in_part = Window.partitionBy("file_name", "part").orderBy("place")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = F.sum("quotes").over(in_part.rowsBetween(Window.unboundedPreceding, -1))
    return lines.select("file_name", "part", F.row_number().over(in_part).alias("line"), "value", "place",
                        quotes.alias("quotes")).withColumn("before", F.coalesce(before, F.lit(0)))


def _parts(lines: DataFrame) -> DataFrame:
    """One row for each part of a file: whether it begins within quotes (``inside``),
    the row that is open there (``open``), and the file's header."""
    starts_when = lambda odd: F.max(F.when(F.col("before") % 2 == odd, F.col("line")))
    filled = F.when((F.col("part") == 0) & (_without_break("value") != ""), F.struct("line", "value"))
    parts = lines.groupBy("file_name", "part").agg(
        F.sum("quotes").alias("quotes"), starts_when(0).alias("even"), starts_when(1).alias("odd"),
        F.min(filled).alias("header"))
    earlier = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2
    parts = parts.withColumn("inside", inside)
    last = F.when(F.col("inside") == 0, F.col("even")).otherwise(F.col("odd"))
    parts = parts.withColumn("last", F.when(last.isNotNull(), F.struct("part", last.alias("line"))))
    return parts.select("file_name", "part", "inside", F.last("last", ignorenulls=True).over(earlier).alias("open"),
                        F.first("header", ignorenulls=True).over(Window.partitionBy("file_name")).alias("header"))


def _without_break(text: Column | str) -> Column:
    """A line without the carriage return that ends it on some systems."""
    return F.regexp_replace(text, r"\r\z", "")


def read_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The text of each CSV row, the header's left out: ``file_name``, ``line_order``
    (rising with the row's place in the file), ``header`` and ``record``."""
    lines = _lines(spark, paths)
    placed = lines.join(_parts(lines), ["file_name", "part"])
    begins = (F.col("before") + F.col("inside")) % 2 == 0
    so_far = Window.partitionBy("file_name", "part").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    own = F.max(F.when(begins, F.col("line"))).over(so_far)
    placed = placed.select(
        "file_name", "header", "part", "line", "value", (begins & (F.col("quotes") % 2 == 0)).alias("whole"),
        F.when(own.isNotNull(), F.struct("part", own.alias("line"))).otherwise(F.col("open")).alias("row"))
    joined = placed.where("not whole").groupBy("file_name", "row").agg(
        F.first("header").alias("header"), F.array_sort(F.collect_list(F.struct("part", "line", "value"))).alias("lines"))
    rows = placed.where("whole").select("file_name", "header", "row", "value").unionByName(
        joined.select("file_name", "header", "row", F.array_join("lines.value", "\n").alias("value")))
    # A part after the first one has at most as many lines as bytes.
    order = F.col("row.part") + F.col("row.line") + F.when(F.col("row.part") > 0, 1).otherwise(0)
    header_row = (F.col("row.part") == 0) & (F.col("row.line") == F.col("header.line"))
    text = _without_break("value")
    return rows.where(~header_row & (text != "")).select(
        "file_name", order.alias("line_order"), _without_break(F.ltrim("header.value", F.lit("\ufeff"))).alias("header"),
        text.alias("record"))


def read_csv_files(spark: SparkSession, paths: list[str], columns: list[str]) -> DataFrame:
    """CSV files as strings, picking ``columns`` by each file's header in any order.

    Absent columns are NULL and extra ones are ignored, short rows are padded, and an
    empty file gives no rows. Each row keeps the full path of its file as
    ``file_name``, and ``line_order``, which rises with the row's place in the file,
    so loaders can number rows in file order.

    Large files are read by several tasks. A header lies on one line, and quotes
    stand around values or doubled within them, nowhere else."""
    records = read_records(spark, paths)
    names = [f"c{k}" for k in range(_header_width(spark, paths))]
    schema = F.lit(", ".join(f"{name} string" for name in names))
    parsed = records.withColumns({f"_{text}": F.from_csv(text, schema, CSV_OPTIONS) for text in ("header", "record")})
    listed = parsed.withColumns({f"_{text}": F.array(*[F.col(f"_{text}.{name}") for name in names])
                                 for text in ("header", "record")})
    place = lambda column: F.array_position("_header", F.lit(column)).cast("int") - 1
    return listed.select("file_name", "line_order", *[F.get("_record", place(c)).alias(c) for c in columns])


def _header_width(spark: SparkSession, paths: list[str]) -> int:
    """The most columns that any file's first line can name."""
    lines = spark.read.option("lineSep", "\n").text(paths).where("_metadata.file_block_start = 0 and value > '\r'")
    placed = lines.select("_metadata.file_path", "value", F.monotonically_increasing_id().alias("place"))
    first = placed.groupBy("file_path").agg(F.min_by("value", "place").alias("header"))
    commas = F.length("header") - F.length(F.replace("header", F.lit(","), F.lit("")))
    return 1 + (first.agg(F.max(commas)).first()[0] or 0)
