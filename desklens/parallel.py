"""Run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run the actions concurrently so that straggler tasks do not leave the cluster idle.

    Actions inherit the caller's job group and scheduler pool. If one fails, its error is raised
    only after all have finished, so no writes are still in progress when the caller retries.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
