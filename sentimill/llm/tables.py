"""Schemas and readers for the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from sentimill.sources.location import Location
from sentimill.sources.stored_table import StoredTable

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Spark's minimum input split size under the default configuration.
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return _table(spark, data_dir, name).read()


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning if the table is too small for one split per core."""
    table = _table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        sum(part.n_bytes() for part in table.parts()) < n_cores * _MIN_SPLIT_BYTES
    )
    return table.read().repartition(n_cores, "doc_id") if is_small else table.read()


def _table(spark: SparkSession, data_dir: str, name: str) -> StoredTable:
    return StoredTable(Location(spark, str(data_dir)), name, SCHEMAS[name])
