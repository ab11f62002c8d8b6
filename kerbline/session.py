"""Helpers for building the CLI's Spark session and sharing a session between jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# None of these settings affects results, so the jobs also run in an externally created session.
SESSION_DEFAULTS = {
    # Spark allocates a full broadcast block for each stage's task binary, and training runs thousands of stages.
    "spark.broadcast.blockSize": "512k",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# The JVM does not JIT-compile methods over 8000 bytes, and the generated code for a full ticket row exceeds that.
# With this limit Spark splits such a stage into smaller methods, which more than doubles its speed.
CODEGEN_LIMIT_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, memory and parallelism are left to ``spark-submit`` by default."""
    builder = SparkSession.builder.appName("kerbline").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    current = {key: spark.conf.get(key, None) for key in settings}
    previous = {key: value for key, value in current.items() if value != settings[key]}
    try:
        for key in previous:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 16,
) -> list[Result]:
    """Apply ``func`` to a few independent items in a thread pool, so their Spark jobs keep the cluster utilized."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
