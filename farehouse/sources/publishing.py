"""A crash-safe commit protocol that updates a folder without losing or duplicating files.

Each attempt writes to its own staging folder, so partial output from a failed job is never visible.
Once the files are complete, the commit is logged in a journal and applied by renaming. If the writer
fails after logging it, the next writer completes the commit.

Committed data is never deleted. Superseded files are moved to `retired`.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from farehouse.session import unique_name
from farehouse.sources import files
from farehouse.sources.journal import JournalEntry, Journal

_CLEARED_MARKER = "cleared"


@dataclass(frozen=True)
class Publisher:
    """Commits files to `<parent>/<name>`. It must be the only writer to that folder."""

    spark: SparkSession
    parent: str
    name: str

    @property
    def path(self) -> str:
        return f"{self.parent}/{self.name}"

    @property
    def retired(self) -> str:
        return f"{self.parent}/_retired/{self.name}"

    @property
    def journal(self) -> Journal:
        return Journal(self.spark, f"{self.parent}/_journal/{self.name}/writes")

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a staging path for new files, which must mirror the target folder's layout."""
        self.recover()
        with files.staging_folder(self.spark, self.journal.folder) as folder:
            yield f"{folder}/files"

    def publish(self, staged: str, outdated: Collection[str], **metadata: Any) -> None:
        """Commit the `staged` files, replacing the `outdated` relative paths."""
        # Log the path relative to the journal folder so recovery works after moving the lakehouse.
        staged = "/".join(staged.split("/")[-2:])
        self._carry_out(
            self.journal.begin(staged=staged, outdated=sorted(outdated), **metadata)
        )

    def recover(self) -> None:
        """Complete an interrupted commit, if there is one."""
        if entry := self.journal.unfinished():
            self._carry_out(entry)

    def _carry_out(self, entry: JournalEntry) -> None:
        # New files may reuse outdated paths; the marker prevents a retry from retiring them.
        if entry.details["outdated"] and not self.journal.has_reached(
            entry, _CLEARED_MARKER
        ):
            retired_path = f"{self.retired}/{unique_name(f'{entry.number:08}')}"
            files.move_entries(
                self.spark, self.path, retired_path, entry.details["outdated"]
            )
            self.journal.reach(entry, _CLEARED_MARKER)
        files.move_folder(
            self.spark, f"{self.journal.folder}/{entry.details['staged']}", self.path
        )
        self.journal.finish(entry)
