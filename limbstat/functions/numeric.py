"""Exact arithmetic and strict or lenient number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1

# A base-10 integer, optionally signed, with surrounding spaces allowed.
_INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"
# An integer written with an optional all-zero fraction, such as 7 or 7.00.
_INTEGRAL_TEXT = r"^ *([+-]?[0-9]+)(\.0*)? *\z"
# A plain decimal number: digits with an optional fraction, no exponent.
_DECIMAL_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"
# A decimal number that may carry an exponent.
_FLOAT_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(total: Column | str, count: Column | str,
               result_type: str = "decimal(10,4)") -> Column:
    """Mean of a decimal or integer sum, rounded once, half away from zero.

    The sum is divided as a decimal so no binary float ever holds the value;
    the quotient carries 18 or more fraction digits, far more than the
    rounding needs, and the final cast rounds half up (away from zero).
    A mean that does not fit ``result_type`` fails the job, whatever the
    session's ANSI setting. NULL when the count is zero.
    """
    total, count = as_column(total), as_column(count)
    precision, scale = (int(x) for x in result_type[result_type.index("(") + 1:-1].split(","))
    quotient = total / count.cast("decimal(19,0)")
    # The smallest magnitude that rounds to more than the type can hold.
    limit = F.lit(f"{10 ** (precision - scale) - 1}.{'9' * scale}5").cast(f"decimal({precision + 1},{scale + 1})")
    checked = F.when(F.abs(quotient) < limit, quotient.cast(result_type)).otherwise(
        F.raise_error(F.lit(f"mean does not fit {result_type}")).cast(result_type))
    return F.when(count > 0, checked)


def parse_int32_strict(text: Column | str) -> Column:
    """Integer value of base-10 text within 32 bits, else NULL."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_TEXT), F.trim(text).try_cast("int"))


def parse_int32_lenient(text: Column | str) -> Column:
    """The integer a text denotes (' 7 ', '7.0'), if it fits 32 bits; else NULL."""
    text = as_column(text)
    digits = F.regexp_extract(text, _INTEGRAL_TEXT, 1)
    return F.when(text.rlike(_INTEGRAL_TEXT), digits.try_cast("int"))


def parse_decimal_strict(text: Column | str, result_type: str = "decimal(10,4)") -> Column:
    """A plain decimal rounded half away from zero to ``result_type``; NULL when the
    text is not a decimal number or does not fit."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_TEXT), F.trim(text).try_cast(result_type))


def parse_double_lenient(text: Column | str) -> Column:
    """The double nearest the written number; NULL for junk, NaN and infinities."""
    text = as_column(text)
    value = F.trim(text).try_cast("double")
    return F.when(text.rlike(_FLOAT_TEXT) & ~F.isnan(value)
                  & (F.abs(value) != F.lit(float("inf"))), value)
