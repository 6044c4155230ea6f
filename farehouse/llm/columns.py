"""Column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.names import quoted

WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words in a text. Returns 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(f"{NON_WHITESPACE}+")).cast(
        "bigint"
    )


def fingerprint(text: Column | str) -> Column:
    """Return the SHA-256 hash of a text for exact matching, treating null as empty."""
    return F.unhex(F.sha2(null_to_empty(text), 256))


def null_safe_key(value: Column | str) -> Column:
    """Wrap a value in a struct to make a null-safe join key."""
    return F.named_struct(F.lit("value"), value)


class PassthroughColumns:
    """Aliases input columns so that they pass through an operator without name collisions.

    `doc_id` and `text` keep their names, since no operator uses those for anything else.
    """

    def __init__(self, rows: DataFrame):
        self._aliases = {
            name: (
                name.lower()
                if name.lower() in ("doc_id", "text")
                else f"_carried{index}"
            )
            for index, name in enumerate(rows.columns)
        }
        self.names = list(self._aliases.values())
        self.columns = [
            F.col(quoted(name)).alias(alias) for name, alias in self._aliases.items()
        ]

    def restore(self, rows: DataFrame, **results: Column) -> DataFrame:
        """Restore original column names and add `results`, replacing columns of the same name."""
        columns = {
            name.lower(): F.col(alias).alias(name)
            for name, alias in self._aliases.items()
        }
        columns |= {name: result.alias(name) for name, result in results.items()}
        return rows.select(*columns.values())
