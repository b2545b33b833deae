"""Spark session setup and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 16

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming deduplication state is too large to fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A poll generates more classes than the default cache holds, and would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for these jobs. The tuning does not affect their results."""
    builder = SparkSession.builder.appName("stampwatch")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_SETTINGS | (settings or {})).getOrCreate()


def parallel_map(func: Callable[[Item], Result], items: Iterable[Item]) -> list[Result]:
    """Apply `func` to each item in a thread pool so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(SparkSession.active())(func), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(*tasks: Callable[[], Result]) -> list[Result]:
    """Run independent tasks concurrently and return their results in order."""
    return parallel_map(lambda task: task(), tasks)


def get_error_message(error: Exception) -> str:
    """Return the exception's type and message, unwrapping Py4J errors."""
    if isinstance(error, Py4JJavaError):
        return error.java_exception.toString()
    return f"{type(error).__name__}: {error}"


def try_parallel_map(
    func: Callable[[Item], Result], items: Iterable[Item]
) -> tuple[dict[Item, Result], dict[Item, str]]:
    """Like `parallel_map`, but catch failures and return results and error messages by item."""

    def try_call(item):
        try:
            return item, func(item), None
        except Exception as error:
            return item, None, get_error_message(error)

    outcomes = parallel_map(try_call, items)
    return (
        {item: result for item, result, error in outcomes if error is None},
        {item: error for item, _, error in outcomes if error is not None},
    )
