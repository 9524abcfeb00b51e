"""Spark session setup and default configuration. Results do not depend on these settings."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# With dozens of rules on a wide table, whole-stage codegen emits a method too large to JIT-compile.
# This limit makes Spark fall back to separate operators, which run several times faster.
WIDE_PLAN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

DEFAULT_SETTINGS = WIDE_PLAN_SETTINGS | {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Capturing a Python call site for every expression dominates build time for wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and micro-batches reuse plans that generate more than the default 100 cached classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Number of active session_defaults blocks per (session, setting), across all threads.
_ref_counts: Counter = Counter()
_ref_counts_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("rowsmith")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings, without overriding any explicitly set on the session."""
    with _ref_counts_lock:
        acquired = [
            k
            for k in settings
            if (spark, k) in _ref_counts or spark.conf.get(k, None) is None
        ]
        for name in acquired:
            _ref_counts[spark, name] += 1
            spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        with _ref_counts_lock:
            for name in acquired:
                _ref_counts[spark, name] -= 1
                if not _ref_counts[spark, name]:
                    del _ref_counts[spark, name]
                    spark.conf.unset(name)
