"""Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name", bound=Hashable)
Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession, names: Iterable[Name], action: Callable[[Name], Result]
) -> dict[Name, Result]:
    """Run `action` concurrently for each name, in the caller's job group, and return the results by name.

    If an action fails, its exception is raised after all other actions have finished.
    """
    names = list(names)
    if len(names) < 2:
        return {name: action(name) for name in names}
    with ThreadPoolExecutor(len(names)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
