"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, funcs: Iterable[Callable], max_workers: int | None = None
) -> list:
    """Run the callables in a thread pool and return their results in input order.

    An iterative fit is a long sequence of short Spark jobs, and the cluster is idle between them. Running
    several fits concurrently improves utilisation. The threads inherit the caller's job group and tags.
    """
    funcs = [inheritable_thread_target(spark)(func) for func in funcs]
    with ThreadPoolExecutor(max_workers or max(1, len(funcs))) as pool:
        return list(pool.map(lambda func: func(), funcs))
