"""Typing and validating CSV feed lines for the CRM and signal tables.

Files load all or nothing: a file with any malformed value is rejected whole.
Validation and loading share one rule per column, and the set of rejected
files is a small aggregate joined back to the lines (anti join), so lines are
never grouped per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limbstat.functions.numeric import (parse_decimal_strict, parse_double_lenient,
                                        parse_int32_lenient, parse_int32_strict)
from limbstat.operators.serial import number_rows
from limbstat.schemas import CRM_COLUMNS, SIGNAL_COLUMNS

SIGNAL_INT_COLUMNS = ["user_id", "signal_frequency", "signal_duration"]
SIGNAL_TEXT_COLUMNS = ["prosthesis_type", "muscle_group"]

# 'YYYY-MM-DD HH:MM:SS' with an optional fraction of up to six digits, space or 'T'.
_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def parse_signal_time(text: Column) -> Column:
    """A real date and time in the accepted form, else NULL."""
    return F.when(text.rlike(_TIME_TEXT),
                  F.replace(text, F.lit("T"), F.lit(" ")).try_cast("timestamp_ntz"))


def _blank(text: Column) -> Column:
    return text.isNull() | (text == "")


def _problems(lines: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """One row per failing check: feed_row_id, file_name, column_name, value."""
    entries = [F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"),
                        bad.alias("bad")) for name, bad in checks.items()]
    return (lines.select("feed_row_id", "file_name", F.explode(F.array(*entries)).alias("p"))
            .where(F.col("p.bad"))
            .select("feed_row_id", "file_name", "p.column_name", "p.value"))


def crm_problems(lines: DataFrame) -> DataFrame:
    """Every id or age that is not a 32-bit base-10 integer, empty and NULL included."""
    return _problems(lines, {c: parse_int32_strict(F.col(c)).isNull() for c in ("id", "age")})


def signal_problems(lines: DataFrame) -> DataFrame:
    """Every malformed non-empty value of a signal feed line."""
    checks = {c: ~_blank(F.col(c)) & parse_int32_strict(F.col(c)).isNull()
              for c in SIGNAL_INT_COLUMNS}
    checks["signal_amplitude"] = (~_blank(F.col("signal_amplitude"))
                                  & parse_decimal_strict(F.col("signal_amplitude")).isNull())
    checks["signal_time"] = (~_blank(F.col("signal_time"))
                             & parse_signal_time(F.col("signal_time")).isNull())
    return _problems(lines, checks)


def rejected_files(problems: DataFrame) -> DataFrame:
    """The files holding at least one problem, with how many."""
    return problems.groupBy("file_name").agg(F.count(F.lit(1)).alias("problems"))


def accepted_lines(lines: DataFrame, rejected: DataFrame) -> DataFrame:
    return lines.join(rejected.select("file_name"), "file_name", "left_anti")


def conform_crm(lines: DataFrame) -> DataFrame:
    """CRM lines typed: id and age as integers, missing text as ''."""
    return lines.select(
        "feed_row_id", "file_name",
        *[parse_int32_strict(F.col(c)).alias(c) if c in ("id", "age")
          else F.coalesce(F.col(c), F.lit("")).alias(c) for c in CRM_COLUMNS])


def load_crm_lines(lines: DataFrame) -> DataFrame:
    """The typed rows of every CRM file without a malformed id or age."""
    return conform_crm(accepted_lines(lines, rejected_files(crm_problems(lines))))


def conform_signals(lines: DataFrame, *keep: str) -> DataFrame:
    """Signal lines typed strictly, with the columns ``keep`` as they are; empty values become NULL."""
    def nz(c):
        return F.when(F.col(c) != "", F.col(c))
    return lines.select(
        "feed_row_id", "file_name", *keep,
        *[parse_int32_strict(nz(c)).alias(c) if c in SIGNAL_INT_COLUMNS else
          nz(c).alias(c) if c in SIGNAL_TEXT_COLUMNS else
          parse_decimal_strict(nz(c)).alias(c) if c == "signal_amplitude" else
          parse_signal_time(nz(c)).alias(c) for c in SIGNAL_COLUMNS])


def load_signal_lines(lines: DataFrame, last_id: int, rejected: DataFrame | None = None) -> DataFrame:
    """Typed rows of every accepted signal file, numbered after ``last_id`` in
    (file_name, feed_row_id) order, with their file name. ``rejected`` holds the
    files to leave out, for callers that have found them already."""
    if rejected is None:
        rejected = rejected_files(signal_problems(lines))
    accepted = accepted_lines(lines, rejected).select("feed_row_id", "file_name", *SIGNAL_COLUMNS)
    # Typed last: sorting reads its input more than once, and leaves even shares to type.
    numbered = number_rows(accepted, [F.col("file_name").asc(), F.col("feed_row_id").asc()],
                           name="id", start=last_id + 1)
    return conform_signals(numbered, "id").select("feed_row_id", "id", *SIGNAL_COLUMNS, "file_name")


def coerce_signals(lines: DataFrame) -> DataFrame:
    """Every signal line typed leniently: what does not parse becomes NULL."""
    def nz(c):
        return F.when(F.col(c) != "", F.col(c))
    return lines.select(
        "feed_row_id",
        *[parse_int32_lenient(nz(c)).alias(c) if c in SIGNAL_INT_COLUMNS else
          nz(c).alias(c) if c in SIGNAL_TEXT_COLUMNS else
          parse_double_lenient(nz(c)).alias(c) if c == "signal_amplitude" else
          parse_signal_time(nz(c)).alias(c) for c in SIGNAL_COLUMNS])

