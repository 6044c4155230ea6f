"""Fault injection for table writes, simulating cluster crashes and individual task failures."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from farehouse.sources import files
from farehouse.sources.tables import ParquetTable

# Where Spark keeps the output of a finished task until the whole job is committed.
COMMITTED_TASK_DIR = "_temporary/0/task_20190101000000_0001_m_000099"


class InjectedFailure(Exception):
    """Raised to simulate a failure."""


@contextmanager
def _inject_failure(owner: object, name: str, replacement: Callable) -> Iterator[None]:
    with (
        mock.patch.object(owner, name, replacement),
        pytest.raises(
            (InjectedFailure, StreamingQueryException), match="stopped on purpose"
        ),
    ):
        yield


@contextmanager
def stopping_before_commit(table_name: str) -> Iterator[None]:
    """Expect the block to fail on its first write to a table, between task and job commit.

    Task output is also left in the table directory, as if the job had written there directly.
    """
    original_stage = ParquetTable._stage

    def stage_and_fail(table: ParquetTable, df: DataFrame, path: str) -> None:
        if table.name != table_name:
            original_stage(table, df, path)
            return
        for folder in (path, table.path):
            original_stage(table, df, f"{folder}/{COMMITTED_TASK_DIR}")
        raise InjectedFailure("stopped on purpose")

    with _inject_failure(ParquetTable, "_stage", stage_and_fail):
        yield


def _make_failing_move(table_name: str) -> Callable:
    original_move = files.move_folder

    def failing_move(spark, source: str, target: str) -> None:
        if Path(target).name != table_name:
            original_move(spark, source, target)
            return
        staging_dir = Path(source.removeprefix("file:"))
        files_to_move = sorted(
            str(path.relative_to(staging_dir))
            for path in staging_dir.rglob("*.parquet")
        )[:1]
        files.move_entries(spark, source, target, files_to_move)
        raise InjectedFailure("stopped on purpose")

    return failing_move


@contextmanager
def stopping_while_publishing(table_name: str) -> Iterator[None]:
    """Expect the block to fail after deleting a table's old files and publishing one new file."""
    with _inject_failure(files, "move_folder", _make_failing_move(table_name)):
        yield


@contextmanager
def stopping_at(
    table_name: str, reaches_storage: Callable[[DataFrame], DataFrame] | None = None
) -> Iterator[None]:
    """Expect the block to fail just after its first write to a table.

    If `reaches_storage` is given, an append writes only the rows it returns, and any other write
    fails partway through publishing.
    """
    original_write = ParquetTable._write

    def write_and_fail(table: ParquetTable, df: DataFrame, change) -> None:
        if table.name != table_name or reaches_storage is None:
            original_write(table, df, change)
        elif change == type(change)(change.clustered):
            original_write(table, reaches_storage(df), change)
        else:
            with mock.patch.object(
                files, "move_folder", _make_failing_move(table_name)
            ):
                original_write(table, df, change)
        if table.name == table_name:
            raise InjectedFailure("stopped on purpose")

    with _inject_failure(ParquetTable, "_write", write_and_fail):
        yield


FAULT_INJECTORS = [stopping_before_commit, stopping_while_publishing, stopping_at]


@contextmanager
def losing_every_task_once(table_name: str) -> Iterator[None]:
    """Fail the first attempt of each task that writes to a table, after it emits its rows."""
    original_stage = ParquetTable._stage

    def fail_first_attempt(batches: Iterator) -> Iterator:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    def stage_with_task_failures(table: ParquetTable, df: DataFrame, path: str) -> None:
        if table.name == table_name:
            df = df.mapInArrow(fail_first_attempt, df.schema)
        original_stage(table, df, path)

    with mock.patch.object(ParquetTable, "_stage", stage_with_task_failures):
        yield
