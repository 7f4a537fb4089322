"""Run independent Spark jobs concurrently so straggler tasks do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *jobs: Callable) -> list:
    """Run the jobs in a thread pool and return their results in submission order."""
    with ThreadPoolExecutor() as pool:
        futures = [start(spark, pool, job) for job in jobs]
    return [future.result() for future in futures]


def start(spark: SparkSession, pool: Executor, job: Callable) -> Future:
    """Submit a job that inherits the caller's Spark job group and scratch scope."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
