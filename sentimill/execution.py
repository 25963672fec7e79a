"""Helpers for DataFrame checkpointing, caching, parallelism and expression evaluation."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

from sentimill.session import default_settings
from sentimill.sources.workspace import prepare_checkpoint_folder

MAX_CONCURRENT_ACTIONS = 8

# Without this, a cached result keeps all its shuffle partitions, even if they are nearly empty.
_COALESCE_PARTITIONS_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so it survives executor loss."""
    prepare_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame, keep_partitioning: bool = False) -> Iterator[DataFrame]:
    """Eagerly cache the DataFrame and unpersist it on exit. Lost partitions are recomputed.

    Small partitions are coalesced. Set ``keep_partitioning`` to let downstream joins reuse the
    existing partitioning instead.
    """
    with default_settings(
        rows.sparkSession, {} if keep_partitioning else _COALESCE_PARTITIONS_CONF
    ):
        rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], Any]) -> Iterator[None]:
    """Run a Spark action in a background thread and wait for it when the context exits."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield
        future.result()


def repartition_if_small(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition to one partition per core if at least half the cores would otherwise be idle."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    is_underpartitioned = 2 * df.rdd.getNumPartitions() <= n_cores
    return df.repartition(n_cores, unique_key) if is_underpartitioned else df


def with_columns_evaluated_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Catalyst inlines a projected expression into every filter that uses it, but cannot inline
    generator output. A single-row generator prevents re-evaluation without changing the result.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", inline(array(struct(*fields))))
