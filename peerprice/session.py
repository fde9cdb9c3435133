"""SparkSession setup tuned for these jobs. The library also works with any existing session."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Stages and batches repeat the same steps, so cache the generated code and compile it only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # The jobs add no classes to the session, so executors don't need to fetch any from the driver.
    "spark.sql.artifact.isolation.enabled": "false",
}

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listings are about ten times larger in memory than in Parquet. Keep input splits small enough
    # to sort without spilling, and scale up the size estimates Spark uses to choose broadcast joins.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.sources.fileCompressionFactor": "8",
}


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


class _TemporaryDefaults:
    """Config defaults scoped to a `with` block. If blocks overlap, the last to exit unsets them."""

    def __init__(self, defaults: Mapping[str, str]) -> None:
        self._defaults, self._blocks = defaults, 0
        self._lock, self._undo = Lock(), ExitStack()

    @contextmanager
    def __call__(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            for key in apply_defaults(spark, self._defaults):
                self._undo.callback(spark.conf.unset, key)
            self._blocks += 1
        try:
            yield
        finally:
            with self._lock:
                self._blocks -= 1
                if not self._blocks:
                    self._undo.close()


# Let each write task keep one file open per output partition, which avoids a sort and its spill.
# Spark falls back to sorting the remaining rows once a task reaches this many partitions.
unsorted_writes = _TemporaryDefaults({"spark.sql.maxConcurrentOutputFileWriters": "32"})


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run jobs concurrently so straggler tasks don't leave the cluster idle, and return the results."""
    targets = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Settings from `conf` or spark-submit override `DEFAULTS`."""
    builder = SparkSession.builder.appName("peerprice").config(
        map={**_STARTUP_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark, DEFAULTS)
    return spark
