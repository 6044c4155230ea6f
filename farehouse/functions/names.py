"""Canonical column names, for DataFrame schemas and for field names stored as data."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from farehouse.functions.codes import decode

# Explicit mapping from source column names to canonical names, matched case-insensitively.
RENAMES = {
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "RatecodeID": "rate_code",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
    "Airport_fee": "airport_fee",
}

_LOWER_CASE_RENAMES = {source.lower(): target for source, target in RENAMES.items()}

# CamelCase boundary: before a capital that follows a lowercase letter or digit, or starts a word.
_WORD_START = r"(?s)(?=[A-Z])(?:(?<=[a-z0-9])|(?<=.)(?=.[a-z]))"


def canonical_name(name: str) -> str:
    """Return the mapped name of a known column, otherwise `name` in snake case."""
    return (
        _LOWER_CASE_RENAMES.get(name.lower()) or re.sub(_WORD_START, "_", name).lower()
    )


def canonical_name_of(name: Column) -> Column:
    """Apply the `canonical_name` rules to a column of names."""
    return F.coalesce(
        decode(F.lower(name), _LOWER_CASE_RENAMES),
        F.when(name == F.lower(name), name),
        F.lower(F.regexp_replace(name, _WORD_START, "_")),
    )


def quoted(*parts: str) -> str:
    """Build a backtick-quoted, dot-separated SQL identifier. `parts` may contain any character."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
