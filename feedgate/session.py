"""Spark session setup, scoped settings and concurrent job submission."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 16

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Applies to sizes AQE measures at runtime. Estimated sizes keep Spark's lower threshold.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Feeds often arrive as many small files. Packing more into each task writes fewer output files.
    "spark.sql.files.openCostInBytes": "512k",
    # Tables have one folder per append, and by default Spark would run one listing task per folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # The JVM does not JIT-compile methods above this size, which a large rule set would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Each dataset has its own generated classes and reuses them in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Unlike the default INT96, this writes the timestamp statistics needed for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.legacy.javaCharsets": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Semantics of contract casts and rules: failed casts return null, undecodable bytes become
# replacement characters, and timestamps without a time zone are interpreted as UTC.
CONTRACT_SETTINGS = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}

_settings_lock = threading.RLock()

# Reference counts and values to restore for `held_settings` scopes, keyed by session and settings.
_scopes_lock = threading.Lock()
_open_scopes: Counter[Hashable] = Counter()
_suspended_settings: dict[Hashable, Mapping[str, str | None]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library does not require them."""
    builder = SparkSession.builder.appName("feedgate")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings while a plan is being built, then restore the caller's values."""
    with _settings_lock:
        previous = _swap_settings(spark, settings)
        try:
            yield
        finally:
            _swap_settings(spark, previous)


@contextmanager
def held_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings that several threads may need concurrently.

    Settings are session-wide, not thread-local, so scopes are reference counted: the first to
    enter applies the settings, and the last to exit restores the caller's values.
    """
    scope_key = (spark._jsparkSession, *settings.items())
    with _scopes_lock:
        if scope_key not in _open_scopes:
            _suspended_settings[scope_key] = _swap_settings(spark, settings)
        _open_scopes[scope_key] += 1
    try:
        yield
    finally:
        with _scopes_lock:
            _open_scopes[scope_key] -= 1
            if not _open_scopes[scope_key]:
                del _open_scopes[scope_key]
                _swap_settings(spark, _suspended_settings.pop(scope_key))


def with_contract_semantics(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transformation built from contract expressions under `CONTRACT_SETTINGS`.

    Spark binds ANSI mode and time zone to an expression at analysis time. The transformation is
    analyzed in a cloned session, so it keeps non-ANSI semantics whenever it is executed, and the
    caller's settings are never modified.
    """
    spark = df.sparkSession
    cloned_session = spark._jsparkSession.cloneSession()
    for key, value in CONTRACT_SETTINGS.items():
        cloned_session.conf().set(key, value)
    dataset_of_rows = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset").ofRows
    result_df = transform(
        DataFrame(dataset_of_rows(cloned_session, df._jdf.logicalPlan()), spark)
    )
    return DataFrame(
        dataset_of_rows(spark._jsparkSession, result_df._jdf.logicalPlan()), spark
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order.

    Every action is allowed to finish before the first failure is raised.
    """
    actions = list(actions)
    if len(actions) == 1:
        return [actions[0]()]

    def run_in_session(action: Callable[[], Result]) -> Result:
        # Expressions take their settings from the thread's active session; new threads have none.
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_session), a)
            for a in actions
        ]
    return [future.result() for future in futures]


def _swap_settings(
    spark: SparkSession, settings: Mapping[str, str | None]
) -> dict[str, str | None]:
    """Apply settings and return their previous values; None means unset."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
    return previous
