"""Helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_background[T](spark: SparkSession, job: Callable[[], T]) -> Future[T]:
    """Start ``job`` in a thread that inherits the caller's job group and tags."""
    thread_pool = ThreadPoolExecutor(max_workers=1)
    future = thread_pool.submit(inheritable_thread_target(spark)(job))
    thread_pool.shutdown(wait=False)
    return future


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run ``jobs`` concurrently and return their results in input order.

    While one job is being planned or is finishing, the others keep the executors busy.
    """
    with ThreadPoolExecutor() as thread_pool:
        futures = [
            thread_pool.submit(inheritable_thread_target(spark)(job)) for job in jobs
        ]
    return [future.result() for future in futures]
