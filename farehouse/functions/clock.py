"""Date and time arithmetic on local timestamps.

Trip timestamps have no time zone. Nothing here depends on the session time zone, so results are
consistent across clusters and daylight saving transitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Patterns for valid year and month partition values.
YEAR_PATTERN = "[0-9]{4}"
MONTH_PATTERN = "(?:0[1-9]|1[0-2])"


def epoch_seconds(time: Column) -> Column:
    """Return seconds since the Unix epoch, rounded down."""
    # Spark truncates toward the epoch, which would round pre-1970 timestamps up.
    is_pre_epoch = time < F.expr(EPOCH)
    shifted = time - F.expr("INTERVAL '0.999999' SECOND")
    return F.unix_timestamp(F.when(is_pre_epoch, shifted).otherwise(time))


def minutes_between(start: Column, end: Column) -> Column:
    """Return fractional minutes between timestamps truncated to seconds, or null if negative."""
    seconds = epoch_seconds(end) - epoch_seconds(start)
    return F.when(seconds >= 0, seconds / 60)


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(time)
    )


def minutes_into_hour(time: Column) -> Column:
    """Return fractional minutes since the start of the hour."""
    return F.minute(time) + F.date_part(F.lit("second"), time).cast("double") / 60


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return F.trunc(F.to_date(date_col), "month")


def is_weekend(date_col: Column | str) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return F.dayofweek(date_col).isin(1, 7)


def hours_of_day() -> Column:
    """Return an array of the hours 0 to 23."""
    return F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))


def year_partition(date_col: Column | str) -> Column:
    """Return the year of a date or timestamp, zero-padded to four digits."""
    year = F.year(date_col)
    year_str = year.cast("string")
    return F.when(year >= 1000, year_str).otherwise(F.lpad(year_str, 4, "0"))


def month_partition(date_col: Column | str) -> Column:
    """Return the month of a date or timestamp, zero-padded to two digits."""
    return F.lpad(F.month(date_col).cast("string"), 2, "0")


def is_valid_year_month(year: Column, month: Column) -> Column:
    """Return whether `year` is exactly `YYYY` and `month` is `01` to `12`."""
    return year.rlike(rf"\A{YEAR_PATTERN}\z") & month.rlike(rf"\A{MONTH_PATTERN}\z")


def partition_month_start(year: Column, month: Column) -> Column:
    """Return the first day of a year/month partition, or null if either value is malformed."""
    first_day = F.make_date(year.try_cast("int"), month.try_cast("int"), F.lit(1))
    return F.when(is_valid_year_month(year, month), first_day)
