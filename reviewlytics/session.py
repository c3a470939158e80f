"""SparkSession setup with the configuration that the jobs are tuned for."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A job runs dozens of similar queries. These three settings let them share the codegen cache
    # and skip recording a Python call site for every column expression.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Text processing allocates many short-lived objects. Clusters configure their own JVM options.
_LOCAL_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages "
    "-XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
)

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_SIZE = "2m"

# Per-session stack of Arrow batch size limits, saved on entry to each ``small_batches`` block.
_previous_batch_bytes: dict[SparkSession, list[str]] = {}
_batch_bytes_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("reviewlytics").config(map=_SETTINGS)
    if master:
        builder = builder.master(master)
        if _is_local_master(master):
            builder = builder.config(
                "spark.driver.extraJavaOptions", _LOCAL_JVM_OPTIONS
            )
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return _is_local_master(spark.sparkContext.master)


def run_concurrently(
    spark: SparkSession, *jobs: Callable, at_most: int | None = None
) -> list:
    """Run independent jobs concurrently to use idle cores, and return their results in order."""
    with ThreadPoolExecutor(at_most or len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the Arrow batch size so large rows reach Python workers one at a time.

    Spark otherwise builds large batches, and each worker holds several copies in memory. Concurrent
    jobs may use this context at the same time; the last to exit restores the session's setting.
    """
    with _batch_bytes_lock:
        previous_limits = _previous_batch_bytes.setdefault(spark, [])
        previous_limits.append(spark.conf.get(_ARROW_BATCH_BYTES_KEY))
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _SMALL_BATCH_SIZE)
    try:
        yield
    finally:
        with _batch_bytes_lock:
            spark.conf.set(_ARROW_BATCH_BYTES_KEY, previous_limits.pop())
            if not previous_limits:
                del _previous_batch_bytes[spark]


def _is_local_master(master: str) -> bool:
    return master.partition("[")[0] == "local"
