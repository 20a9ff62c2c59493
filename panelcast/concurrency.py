"""Concurrent execution of independent Spark actions, to keep the cluster busy while a job's last tasks finish."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the actions in parallel threads and return their results in input order.

    The actions inherit the caller's job group, so they are cancelled with it. Their intermediate tables are scoped
    to the caller's ``temporary_tables`` context.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
