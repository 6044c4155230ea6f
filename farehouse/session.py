"""Spark session helpers: recommended settings, the shared working folder and concurrent jobs."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings affect performance and housekeeping, but not results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One load overflows the default codegen cache of 100 classes, and streaming repeats that load.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

MAX_CONCURRENT_JOBS = 8

# Reference counts of active `default_setting` contexts per (session, key), across all threads.
_active_contexts: Counter[tuple[SparkSession, str]] = Counter()
_active_contexts_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`.

    If `master` is omitted, `spark-submit` supplies it.
    """
    builder = SparkSession.builder.appName("farehouse")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session falls back to a temporary folder when the setting is absent.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="farehouse-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Return `prefix` with a random suffix, usable as a folder name or SQL identifier."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it.

    Contexts may overlap across concurrent jobs; the last one to exit unsets the value.
    """
    session_key = (spark, key)
    with _active_contexts_lock:
        is_managed = (
            session_key in _active_contexts or spark.conf.get(key, None) is None
        )
        if is_managed:
            spark.conf.set(key, value)
            _active_contexts[session_key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _active_contexts_lock:
                _active_contexts[session_key] -= 1
                if not _active_contexts[session_key]:
                    del _active_contexts[session_key]
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    All jobs finish before the first failure is raised, so a retry cannot overlap a running job.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
