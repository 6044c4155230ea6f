"""A write-ahead log of started and finished operations, used to resume interrupted jobs."""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from farehouse.sources import files


@dataclass(frozen=True)
class JournalEntry:
    """A logged operation; `details` holds the state needed to recover it."""

    number: int
    details: dict[str, Any]
    finished: bool = False


@dataclass(frozen=True)
class Journal:
    """A single-writer log stored as immutable, numbered marker files in `folder`."""

    spark: SparkSession
    folder: str

    def last(self) -> JournalEntry | None:
        """Return the latest entry, or None if the journal is empty."""
        number = self.length()
        return self._entry(number) if number else None

    def since(self, number: int) -> list[JournalEntry]:
        """Return all entries after entry `number`."""
        return [self._entry(n) for n in range(number + 1, self.length() + 1)]

    def unfinished(self) -> JournalEntry | None:
        """Return the entry left unfinished by an interrupted job, if any."""
        entry = self.last()
        return entry if entry and not entry.finished else None

    def begin(self, **details: Any) -> JournalEntry:
        """Log a new operation. Call this before its first write."""
        entry = JournalEntry(self.length() + 1, details)
        marker_path = self._marker("begun", entry.number)
        files.write_text(self.spark, marker_path, json.dumps(details), self.folder)
        return entry

    def finish(self, entry: JournalEntry) -> None:
        """Record that all writes for `entry` are complete."""
        self.reach(entry, "finished")

    def reach(self, entry: JournalEntry, step: str) -> None:
        """Record that `entry` has reached `step`."""
        files.write_text(
            self.spark, self._marker(step, entry.number), "{}", self.folder
        )

    def has_reached(self, entry: JournalEntry, step: str) -> bool:
        """Return whether `step` has been recorded for `entry`."""
        return files.exists(self.spark, self._marker(step, entry.number))

    def length(self) -> int:
        """Count entries by binary search, since a file listing would grow with each micro-batch."""

        def is_unused(number: int) -> bool:
            return not files.exists(self.spark, self._marker("begun", number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_unused
        )

    def _entry(self, number: int) -> JournalEntry:
        details = json.loads(files.read_text(self.spark, self._marker("begun", number)))
        return JournalEntry(
            number, details, files.exists(self.spark, self._marker("finished", number))
        )

    def _marker(self, state: str, number: int) -> str:
        return f"{self.folder}/{state}/{number:08}.json"
