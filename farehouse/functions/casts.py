"""Safe casts that return null for invalid values, whether or not ANSI mode is enabled."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from farehouse.functions.clock import EPOCH

# Validate with a regex first: Spark's casts also accept 'NaN', '1d', tabs, dates and time zones.
_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_TIMESTAMP = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?+"

# Fast path for typical numbers: no exponent, and too few digits to overflow a double.
_PLAIN_NUMBER = r"[+-]?+[0-9]{1,300}+(?:\.[0-9]*+)?+"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *+{pattern} *+\z")


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < math.inf, number)


def parse_timestamp(text: Column) -> Column:
    """Parse `YYYY-MM-DD HH:MM:SS[.ffffff]`, with a space or `T` before the time."""
    return F.when(_matches(text, _TIMESTAMP), text.try_cast("timestamp_ntz"))


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    number = text.try_cast("double")
    is_plain = _matches(text, _PLAIN_NUMBER)
    return F.when(is_plain, number).when(_matches(text, _NUMBER), finite(number))


def parse_integer(text: Column, target_type: DataType) -> Column:
    """Parse a number and truncate it toward zero. Returns null if it overflows `target_type`.

    Values without an exponent are cast directly from the string, so IDs above 2^53 stay exact.
    """
    integer_part = F.substring_index(text, ".", 1)
    number = text.try_cast("double")
    return F.when(
        _matches(text, _PLAIN_NUMBER), integer_part.try_cast(target_type)
    ).when(_matches(text, _NUMBER) & (number < 2.0**63), number.try_cast(target_type))


def parse(text: Column, target_type: DataType) -> Column:
    """Parse `text`, which may be padded with spaces, as a timestamp, double or integer type."""
    if isinstance(target_type, StringType):
        return text
    if isinstance(target_type, TimestampNTZType):
        return parse_timestamp(text)
    if isinstance(target_type, DoubleType):
        return parse_double(text)
    return parse_integer(text, target_type)


def convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a column of any source type to `target_type`. Values that cannot be cast become null."""
    if isinstance(source_type, StringType):
        return parse(value, target_type)
    if isinstance(source_type, NumericType) and isinstance(target_type, NumericType):
        # Casting NaN throws and catches an exception, which is far slower than this check.
        value = (
            finite(value) if isinstance(source_type, DoubleType | FloatType) else value
        )
        return value if source_type == target_type else value.try_cast(target_type)
    if isinstance(source_type, TimestampType) and isinstance(
        target_type, TimestampNTZType
    ):
        # Writers without TIMESTAMP_NTZ support store local time as if it were UTC.
        return F.timestamp_add("microsecond", F.unix_micros(value), F.expr(EPOCH))
    return (
        value
        if source_type == target_type
        else parse(value.cast("string"), target_type)
    )
