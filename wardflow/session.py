"""Spark session configuration and concurrent execution of independent actions."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

TASK_ROWS_SETTING = "spark.wardflow.taskRows"
DEFAULT_TASK_ROWS = 500_000

# Without this, Spark does not split a skewed join partition if that requires an extra shuffle.
SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

RECOMMENDED_SETTINGS = {
    **SKEW_JOIN_SETTINGS,
    "spark.sql.bucketing.coalesceBucketsInJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "65536",
}

_MAX_CONCURRENT_ACTIONS = 8

# Number of active `temporary_defaults` contexts that use each (session, setting) pair.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session and apply the recommended settings that are not already set."""
    builder = SparkSession.builder.appName("wardflow").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for name, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the settings that are not already set, until the last context using them exits."""
    with _settings_lock:
        managed_names = [
            name
            for name in settings
            if (spark, name) in _setting_ref_counts
            or spark.conf.get(name, None) is None
        ]
        for name in managed_names:
            spark.conf.set(name, settings[name])
            _setting_ref_counts[spark, name] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for name in managed_names:
                _setting_ref_counts[spark, name] -= 1
                if not _setting_ref_counts[spark, name]:
                    del _setting_ref_counts[spark, name]
                    spark.conf.unset(name)


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum rows of one group that a task may process before the group is split."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive execution coalesces them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently, so that the cluster is not idle between their jobs."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
