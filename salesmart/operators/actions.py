"""Helpers for running Spark actions concurrently and summarizing their errors."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

# Raised by a failed plan or job: PySpark converts some JVM errors and propagates the rest as is.
SPARK_ERRORS = (PySparkException, Py4JJavaError)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions in parallel threads so that small jobs can use idle executors.

    Waits for all actions before raising the first failure, so no write is left in the background.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def error_summary(error: Exception) -> str:
    """Return the first line of a Spark error, without the query plan or stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
