"""Default SparkSession construction and temporary overrides of session settings."""

from __future__ import annotations

import threading
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    # Recording the call site of every column operation makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTING_LOCKS = defaultdict(threading.RLock)

# Per (session, key): the reference count of a shared override, and the exit stack that restores the previous value.
_SETTING_REF_COUNTS = Counter()
_SHARED_OVERRIDES = defaultdict(ExitStack)
_REF_COUNT_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("landfall").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session-only setting and restore it on exit. A per-key lock serializes concurrent threads."""
    with _SETTING_LOCKS[key], _override_conf(spark, key, value):
        yield


@contextmanager
def shared_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Share a setting override across concurrent threads. The first thread's value applies until the last one exits."""
    override_key = (spark._jsparkSession, key)
    with _REF_COUNT_LOCK:
        if not _SETTING_REF_COUNTS[override_key]:
            _SHARED_OVERRIDES[override_key].enter_context(
                _override_conf(spark, key, value)
            )
        _SETTING_REF_COUNTS[override_key] += 1
    try:
        yield
    finally:
        with _REF_COUNT_LOCK:
            _SETTING_REF_COUNTS[override_key] -= 1
            if not _SETTING_REF_COUNTS[override_key]:
                del _SETTING_REF_COUNTS[override_key]
                _SHARED_OVERRIDES.pop(override_key).close()


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
