"""Materialise DataFrames so they can be reused without recomputation."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from groupmix.sources.folders import create_scratch_folder

T = TypeVar("T")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet in the shared folder and read it back.

    Unlike caching, this survives executor loss, truncates the lineage, and gives the planner
    accurate size statistics.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def stage_all(*dfs: DataFrame) -> list[DataFrame]:
    """Stage several independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, *[partial(stage, df) for df in dfs])


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, have Spark delete each query's shuffle files as soon as the query ends.

    Otherwise they remain until the driver runs garbage collection, so the shuffle files of staged
    steps accumulate even though they are never read again.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
