"""File utilities for any Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cache

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession

from farehouse.session import get_shared_folder, unique_name


def _resolve_hadoop_path(
    spark: SparkSession | SparkContext, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists. File system errors are propagated."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a folder. The path must exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def make_folder(spark: SparkSession | SparkContext, path: str) -> str:
    """Create a folder if it does not exist and return its fully qualified path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Add the file system scheme to `path` so that it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of non-hidden entries in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid a Py4J round trip per entry.
    statuses = fs.listStatus(hadoop_path)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    names = (path.rpartition("/")[2] for path in joined_paths.split("\0"))
    return [name for name in names if name and not name.startswith(("_", "."))]


def move_entries(
    spark: SparkSession, source: str, target: str, entries: Iterable[str]
) -> None:
    """Move `entries` from `source` to the same relative paths in `target`, skipping missing ones."""
    fs, _ = _resolve_hadoop_path(spark, source)
    path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    created_parents = set()
    for entry in entries:
        if (parent := f"{target}/{entry}".rpartition("/")[0]) not in created_parents:
            fs.mkdirs(path_cls(parent))
            created_parents.add(parent)
        _rename(fs, path_cls(f"{source}/{entry}"), path_cls(f"{target}/{entry}"))


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move the contents of `source` into `target`, merging subfolders. This is idempotent."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    if not fs.exists(target_path):
        _rename(fs, source_path, target_path)
    elif fs.getFileStatus(target_path).isDirectory():
        source_names = set(list_names(spark, source))
        target_names = set(list_names(spark, target))
        move_entries(spark, source, target, sorted(source_names - target_names))
        for name in sorted(source_names & target_names):
            move_folder(spark, f"{source}/{name}", f"{target}/{name}")


def _rename(fs: JavaObject, source_path: JavaObject, target_path: JavaObject) -> None:
    if fs.exists(source_path) and not fs.rename(source_path, target_path):
        raise OSError(
            f"cannot move {source_path.toString()} to {target_path.toString()}"
        )


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat `path` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str, draft_folder: str) -> None:
    """Create a small text file atomically, via a temporary file in `draft_folder`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, f"{draft_folder}/{unique_name('draft')}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another job has written {path}")


def get_temp_path(spark: SparkSession, name: str) -> str:
    """Return a temporary path in the shared folder that is deleted when the application exits."""
    return f"{_get_temp_folder(spark.sparkContext, get_shared_folder(spark))}/{name}"


@cache
def _get_temp_folder(context: SparkContext, shared: str) -> str:
    folder = make_folder(context, f"{shared}/{unique_name('work')}")
    fs, hadoop_path = _resolve_hadoop_path(context, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a staging folder under `parent` and delete it if the block succeeds.

    The folder is kept on failure because recovery may need the staged files.
    """
    folder = make_folder(spark, f"{parent}/{unique_name('staged')}")
    yield folder
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)
