"""Submit independent Spark jobs concurrently so that small tables do not leave the cluster idle."""

from collections.abc import Callable, Collection, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from graphlib import TopologicalSorter

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run the actions in threads that inherit the caller's job group, and return their results in order."""
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        return [
            future.result() for future in [pool.submit(action) for action in actions]
        ]


def run_in_dependency_order(
    spark: SparkSession,
    action: Callable[[str], None],
    dependencies: Mapping[str, Collection],
) -> None:
    """Call ``action`` for each name as soon as all of its dependencies have succeeded."""

    def run_when_ready(name: str, upstream_futures: list[Future]) -> None:
        for future in upstream_futures:
            future.result()
        action(name)

    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(max_workers=max(len(dependencies), 1)) as pool:
        for name in TopologicalSorter(dependencies).static_order():
            upstream_futures = [
                futures[dependency] for dependency in dependencies[name]
            ]
            futures[name] = pool.submit(
                inheritable_thread_target(spark)(run_when_ready), name, upstream_futures
            )
        for future in futures.values():
            future.result()
