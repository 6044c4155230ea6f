"""Helpers for combining validation checks. A check that evaluates to null counts as failed."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def passes_all(checks: Iterable[Column]) -> Column:
    """Combine `checks` with a logical AND."""
    return reduce(operator.and_, checks)


def fails(check: Column) -> Column:
    """Return true where `check` is false or null."""
    return ~check.eqNullSafe(True)


def first_failure(checks: Mapping[str, Column] | Mapping[int, Column]) -> Column:
    """Return the key of the first check that a row fails, or null if all checks pass."""
    (key, check), *remaining_checks = checks.items()
    failure = F.when(fails(check), key)
    for key, check in remaining_checks:
        failure = failure.when(fails(check), key)
    return failure
