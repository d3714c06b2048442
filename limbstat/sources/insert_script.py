"""INSERT scripts: tables written as one SQL statement per line, and the quoted
CRM script read back into typed rows."""

from __future__ import annotations

import os
import shutil
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limbstat.functions.numeric import parse_int32_strict
from limbstat.functions.text import decimal_literal_text, sql_quote, timestamp_text
from limbstat.schemas import CRM_COLUMNS, SIGNAL_COLUMNS

# Statement heads: the target table and column list of each script.
CRM_INSERT_HEAD = "INSERT INTO sample.crm  (id, name, email, age, gender, country, address, phone) VALUES ("
SIGNAL_INSERT_HEAD = ("INSERT INTO sample.telemetry (user_id, prosthesis_type, muscle_group, "
                      "signal_frequency, signal_duration, signal_amplitude, signal_time) VALUES (")

_STATEMENT_END = "');"
# Possessive, so that long values need no backtracking.
_QUOTED = r"'((?:[^']++|'')*+)'"
_CRM_STATEMENT = ("^" + CRM_INSERT_HEAD.replace("(", r"\(").replace(")", r"\)").replace(".", r"\.")
                  + ", ".join([_QUOTED] * len(CRM_COLUMNS)) + r"\);$")


def crm_statements(crm: DataFrame) -> DataFrame:
    """One quoted statement per row: every value quoted, NULL written as ''."""
    values = [F.coalesce(sql_quote(F.col(c).cast("string")), F.lit("''")) for c in CRM_COLUMNS]
    return crm.select(F.concat(F.lit(CRM_INSERT_HEAD), F.concat_ws(", ", *values), F.lit(");"))
                      .alias("statement"))


def signal_statements(readings: DataFrame) -> DataFrame:
    """One typed statement per reading: numbers bare, text quoted, NULL as NULL."""
    def literal(c):
        col = F.col(c)
        if c in ("user_id", "signal_frequency", "signal_duration"):
            text = col.cast("string")
        elif c == "signal_amplitude":
            text = decimal_literal_text(col)
        elif c == "signal_time":
            text = sql_quote(timestamp_text(col))
        else:
            text = sql_quote(col)
        return F.coalesce(text, F.lit("NULL"))
    return readings.select("id", F.concat(F.lit(SIGNAL_INSERT_HEAD),
                                          F.concat_ws(", ", *[literal(c) for c in SIGNAL_COLUMNS]),
                                          F.lit(");")).alias("statement"))


def write_script(statements: DataFrame, path: str) -> None:
    """Write the statements as one text file at ``path``, one per line.

    Each task writes its own statements, and these pieces become one file: in a mounted
    folder each is copied to its place by a task of its own, and a store that can join
    files, as HDFS can, does so without copying. Elsewhere one task writes everything.
    The file takes its name when it is complete; an existing one is an error."""
    spark = statements.sparkSession
    own = f"{path}.{os.urandom(6).hex()}"
    paths = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = paths(own).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(paths(own))
    folder = fs.resolvePath(paths(own)).toUri()
    mounted = folder.getScheme() == "file"
    lines = statements.select("statement")
    if not mounted and not fs.hasPathCapability(paths(own), "fs.capability.paths.concat"):
        lines = lines.repartition(1)
    lines.write.text(f"{own}/pieces")
    written = sorted((s.getPath().getName(), s.getLen()) for s in fs.listStatus(paths(f"{own}/pieces"))
                     if s.getPath().getName().startswith("part-") and s.getLen())
    whole = f"{own}/whole"
    if not written:
        fs.create(paths(whole)).close()
    elif mounted:
        starts = accumulate((size for _, size in written), initial=0)
        places = [(start, f"{folder.getPath()}/pieces/{name}") for start, (name, _) in zip(starts, written)]
        target = f"{folder.getPath()}/whole"

        # Defined here, so that tasks get it from Spark and need not have this package.
        def copy_piece(place: tuple[int, str]) -> None:
            with open(place[1], "rb") as piece, open(os.open(target, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as out:
                out.seek(place[0])
                shutil.copyfileobj(piece, out, 1 << 20)

        spark.sparkContext.parallelize(places, len(places)).foreach(copy_piece)
    else:
        first, *others = [paths(f"{own}/pieces/{name}") for name, _ in written]
        if others:
            rest = spark.sparkContext._gateway.new_array(paths, len(others))
            for i, other in enumerate(others):
                rest[i] = other
            fs.concat(first, rest)
        fs.rename(first, paths(whole))
    taken = fs.exists(paths(path))
    if not taken:
        fs.rename(paths(whole), paths(path))
    fs.delete(paths(own), True)
    if taken:
        raise FileExistsError(path)


def parse_crm_statements(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Typed CRM rows from quoted statements. Text that is not such a statement,
    or whose id or age is not an integer, fails the whole import."""
    statement = F.col(text_col)
    checked = F.when(statement.rlike(_CRM_STATEMENT), statement).otherwise(
        F.raise_error(F.concat(F.lit("not a CRM insert statement: "), F.coalesce(statement, F.lit("NULL")))))
    values = lines.select(F.regexp_extract_all(checked, F.lit(_QUOTED), F.lit(1)).alias("_values"))
    out = []
    for i, c in enumerate(CRM_COLUMNS):
        v = F.replace(F.col("_values")[i], F.lit("''"), F.lit("'"))
        if c in ("id", "age"):
            parsed = parse_int32_strict(v)
            out.append(F.when(parsed.isNotNull(), parsed).otherwise(
                F.raise_error(F.concat(F.lit(f"{c} is not an integer: "), v)).cast("int")).alias(c))
        else:
            out.append(v.alias(c))
    return values.select(*out)


def read_crm_script(spark: SparkSession, path: str) -> DataFrame:
    """Load a quoted CRM script back into typed rows.

    A value may hold line breaks, so statements are told apart by their closing
    mark and line break together. A value that holds just that text fails the
    import, and so does a script with Windows line ends."""
    pieces = spark.read.option("lineSep", _STATEMENT_END + "\n").text(path)
    closed = F.when(F.endswith("value", F.lit(_STATEMENT_END)), F.col("value")) \
        .otherwise(F.concat("value", F.lit(_STATEMENT_END)))
    return parse_crm_statements(pieces.select(closed.alias("value")))
