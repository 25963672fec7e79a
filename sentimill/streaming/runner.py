"""Helpers for running ``foreachBatch`` queries and deduplicating streams."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from sentimill.execution import cached
from sentimill.session import default_settings, is_local_mode
from sentimill.sources.location import Location

FILES_PER_BATCH = 1_000

# For state with one entry per input key: keep it on disk in RocksDB and checkpoint only changes.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, int], None]


def run_stream(
    stream: DataFrame,
    handler: BatchHandler,
    out: Location,
    name: str,
    poll_seconds: int | None = None,
    large_state: bool = False,
) -> None:
    """Pass each micro-batch to ``handler`` until the input is exhausted or the query is stopped.

    After a failure Spark retries the last batch with the same id, so ``handler`` must be
    idempotent. Progress is checkpointed to ``checkpoints/<name>`` in the output folder.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", (out / "checkpoints" / name).uri)
        .foreachBatch(handler)
    )
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")

    spark = stream.sparkSession
    settings = dict(_LARGE_STATE_SETTINGS) if large_state else {}
    if is_local_mode(spark):
        # Each shuffle partition gets its own state store, and these are never coalesced.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # A query copies the session's settings when it starts.
    with default_settings(spark, settings):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def with_materialized_batch(handler: BatchHandler) -> BatchHandler:
    """Wrap a handler so it can safely read a stateful batch any number of times, or not at all.

    Evaluating a stateful batch updates the state store, so it must be evaluated exactly once.
    """

    def wrapper(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as cached_batch:
            handler(cached_batch, batch_id)

    return wrapper


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct key once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a key to one task, whereas an aggregation
    combines them before the shuffle. A key is new if its first batch is also its latest.
    """
    timestamped = stream.select(*keys, current_timestamp().alias("batch_time"))
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        timestamped.groupBy(*keys)
        .agg(is_new.alias("is_new"))
        .where("is_new")
        .select(*keys)
    )
