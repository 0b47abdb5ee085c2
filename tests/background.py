"""Run independent queries concurrently before their tests, as tiny tables leave most cores idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


@contextmanager
def running(
    spark: SparkSession, data_dir: str, queries: Iterable[Query]
) -> Iterator[Callable[[Query], DataFrame]]:
    """Submit the queries and yield a function that returns a query's result or raises its error."""
    pool = ThreadPoolExecutor(4)
    futures = {
        query: pool.submit(inheritable_thread_target(spark)(query), spark, data_dir)
        for query in queries
    }

    def get_result(query: Query) -> DataFrame:
        return (
            query(spark, data_dir)
            if futures[query].cancel()
            else futures[query].result()
        )

    try:
        yield get_result
    finally:
        pool.shutdown(cancel_futures=True)
