"""Validation and filters for a run's target month, given as a parameter or a queued request."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.clock import MONTH_PATTERN, YEAR_PATTERN, is_valid_year_month

# Defaults for run requests that omit the year or the month.
DEFAULT_YEAR = "2019"
DEFAULT_MONTH = "01"

VALID = "valid"


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month in partition format: `YYYY` and `MM`. Other formats are rejected."""

    year: str
    month: str

    def __post_init__(self) -> None:
        if not self.year or not self.month:
            raise ValueError("year and month must not be empty")
        if not (
            re.fullmatch(YEAR_PATTERN, self.year)
            and re.fullmatch(MONTH_PATTERN, self.month)
        ):
            raise ValueError(
                f"expected YYYY and 01 to 12, got {self.year!r} and {self.month!r}"
            )

    @classmethod
    def requested(cls, year: str | None, month: str | None) -> Month:
        """Build a month from run parameters, using defaults for any that are omitted."""
        return cls(
            DEFAULT_YEAR if year is None else year,
            DEFAULT_MONTH if month is None else month,
        )

    def and_following(self, count: int) -> list[Month]:
        """Return `count` consecutive months, starting with this one."""
        if count < 1:
            raise ValueError(f"expected at least one month, got {count}")
        start_index = int(self.year) * 12 + int(self.month) - 1
        return [
            Month(f"{i // 12:04}", f"{i % 12 + 1:02}")
            for i in range(start_index, start_index + count)
        ]

    @property
    def partition(self) -> str:
        """The month's partition in a table partitioned by year and month."""
        return f"{self.year}/{self.month}"

    @property
    def date_partitions(self) -> list[str]:
        """All possible partitions for the month in a table partitioned by date."""
        return [f"{self.year}-{self.month}-{day:02}" for day in range(1, 32)]

    def first_day(self) -> Column:
        """Return the first day of the month as a date column."""
        return F.lit(f"{self.year}-{self.month}-01").cast("date")


def in_month_partitions(
    months: Collection[Month], year_col: str, month_col: str
) -> Column:
    """Return a predicate matching `year_col` and `month_col` to `months`, for partition pruning."""
    return (
        F.col(year_col).isin(sorted({month.year for month in months}))
        & F.col(month_col).isin(sorted({month.month for month in months}))
        & F.concat_ws("/", year_col, month_col).isin(
            [month.partition for month in months]
        )
    )


def in_month_range(months: Collection[Month], timestamp_col: str) -> Column:
    """Return a range predicate on `timestamp_col` from the earliest through the latest of `months`.

    Parquet readers can skip row groups with a range predicate, but not with a year and month filter.
    """
    start = min(months).first_day()
    end = F.add_months(max(months).first_day(), 1)
    return (F.col(timestamp_col) >= start.cast("timestamp_ntz")) & (
        F.col(timestamp_col) < end.cast("timestamp_ntz")
    )


def distinct_months(
    df: DataFrame, year_col: str = "year", month_col: str = "month"
) -> list[Month]:
    """Collect the distinct valid months in `year_col` and `month_col`, in ascending order."""
    months_df = (
        df.select(year_col, month_col)
        .distinct()
        .where(is_valid_year_month(F.col(year_col), F.col(month_col)))
    )
    return sorted(Month(*row) for row in months_df.collect())


def classify_requests(requests: DataFrame) -> DataFrame:
    """Add each run request's `year`, `month` and `status`: `missing`, `malformed` or `valid`."""
    year = F.coalesce(F.col("conf.year"), F.lit(DEFAULT_YEAR))
    month = F.coalesce(F.col("conf.month"), F.lit(DEFAULT_MONTH))
    status = (
        F.when((year == "") | (month == ""), "missing")
        .when(~is_valid_year_month(year, month), "malformed")
        .otherwise(VALID)
    )
    return requests.withColumns({"year": year, "month": month, "status": status})
