"""Lookup tables for taxi meter codes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels for the rate codes reported by the meter.
RATE_CODES = {
    1: "standard_rate",
    2: "jfk",
    3: "newark",
    4: "nassau_or_westchester",
    5: "negotiated_fare",
    6: "group_ride",
}

# Labels for the payment codes reported by the meter.
PAYMENT_TYPES = {
    1: "credit_card",
    2: "cash",
    3: "no_charge",
    4: "dispute",
    5: "unknown",
    6: "voided",
}

PAYMENT_CODES = {label: code for code, label in PAYMENT_TYPES.items()}


def decode(code: Column, labels: Mapping[int, str] | Mapping[str, str]) -> Column:
    """Return the label for `code`, or null if the code is unknown."""
    label_map = F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values())))
    return F.try_element_at(label_map, code)


def is_cancellation(payment_type: Column) -> Column:
    """Return whether a trip was cancelled. Only `no_charge` counts; `voided` does not."""
    return payment_type == "no_charge"
