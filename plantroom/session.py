"""Helpers for creating and configuring a Spark session and running actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from math import ceil
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

UTC_SESSION_CONF = {"spark.sql.session.timeZone": "UTC"}

# Spark's default Parquet timestamp encoding has no min/max statistics, which prevents data skipping on time ranges.
TIMESTAMP_PUSHDOWN_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Feeds are over 10x larger in memory than on disk. Partitions of this size can be sorted or grouped without spilling.
SMALL_TASKS_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# Approximate number of readings per task under SMALL_TASKS_CONF.
TASK_ROWS = 1_000_000

PARQUET_CODEC = "zstd"

_DEFAULT_CONF = {
    **UTC_SESSION_CONF,
    **TIMESTAMP_PUSHDOWN_CONF,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Parsing a megabyte of feed text costs far more than opening a file, so split small inputs into more partitions.
    "spark.sql.files.openCostInBytes": "512k",
    # Most jobs start with the same cleaning stage. These settings let them reuse it from the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression takes longer than planning these queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Stack of values replaced by active ``settings`` contexts, oldest first, keyed by (session UUID, config key).
_conf_overrides: dict[tuple[str, str], list[str]] = {}
_overrides_lock = Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("plantroom").config(
        map={**_DEFAULT_CONF, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings.

    Concurrent contexts may set the same value; the original value is restored when the last one exits.
    """
    session_keys = [(spark._jsparkSession.sessionUUID(), key) for key in overrides]
    with _overrides_lock:
        for session_key, (key, value) in zip(session_keys, overrides.items()):
            _conf_overrides.setdefault(session_key, []).append(spark.conf.get(key))
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _overrides_lock:
            for session_key, key in zip(session_keys, overrides):
                spark.conf.set(key, _conf_overrides[session_key].pop())
                if not _conf_overrides[session_key]:
                    del _conf_overrides[session_key]


def estimate_task_count(row_count: int) -> int:
    """Estimate the number of tasks needed to sort or group ``row_count`` rows in memory."""
    return max(1, ceil(row_count / TASK_ROWS))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the default shuffle partition count, which caps the tasks of a shuffle without an explicit count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scaled_shuffle_partitions(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Temporarily increase shuffle partitions if ``row_count`` requires it. AQE coalesces small partitions."""
    num_tasks = estimate_task_count(row_count)
    return settings(
        spark,
        (
            {"spark.sql.shuffle.partitions": str(num_tasks)}
            if num_tasks > shuffle_partitions(spark)
            else {}
        ),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    Results are returned in argument order. All actions finish before the first exception is re-raised.
    """
    with ThreadPoolExecutor(max_workers=16) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
