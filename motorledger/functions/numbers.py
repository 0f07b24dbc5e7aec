"""Numeric parsing for spreadsheet text."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    repeat,
    rtrim,
    when,
)
from pyspark.sql.types import DataType

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A([+-]?)(?=\.?\d)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?\z"
_MAX_DIGITS = 19


def parse_integer(text: Column, data_type: DataType | str) -> Column:
    """Parse decimal or scientific notation as an integer; null if invalid, fractional or too large.

    ``07``, ``7.0`` and ``7E+09`` parse; ``7.5`` and ``7-4`` do not. The decimal point is shifted
    with string operations, because casting through double would lose precision on long tax IDs.
    """
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, _DECIMAL_PATTERN, n) for n in range(1, 5)
    )
    digits = rtrim(concat(integer_part, fraction), lit("0"))
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
    trailing_zeros = length(integer_part) + shift - length(digits)
    integer_text = (
        when(text.isNull() | text.rlike(_INTEGER_PATTERN), text)
        .when(~text.rlike(_DECIMAL_PATTERN), None)
        .when(digits == "", "0")
        .when(
            trailing_zeros.between(0, _MAX_DIGITS),
            concat(sign, digits, repeat(lit("0"), trailing_zeros)),
        )
    )
    return integer_text.try_cast(data_type)


def parse_finite_double(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double; null otherwise, e.g. for ``4,5``."""
    value = when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return when(F.abs(value) < math.inf, value)
