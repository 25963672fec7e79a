"""Intermediate tables written to shared storage so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from sentimill.session import default_settings
from sentimill.sources.workspace import scratch_folder

Store = Callable[[DataFrame], DataFrame]

# Upstream shuffle files are no longer needed once a table has been written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to a temporary Parquet table and reads it back.

    Tables are deleted on exit. Unlike checkpoints, they are compressed, columnar and of known size.
    """
    with scratch_folder(spark) as folder:
        table_ids = count()

        def store(df: DataFrame) -> DataFrame:
            table_path = folder / f"table-{next(table_ids)}"
            with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
                df.write.parquet(table_path.uri, compression="zstd")
            return table_path.read_parquet(df.schema)

        yield store
