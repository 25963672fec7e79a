"""Output writers that make jobs safe to rerun.

Most outputs are published as a new version or appended, preserving existing data. Only jobs
intended to replace their output use the overwrite functions, on an explicitly named folder.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from sentimill.sources.literal_rows import create_empty_dataframe
from sentimill.sources.location import Location
from sentimill.sources.versioned_table import VersionedTable

# RFC 4180 output with no trimming. Nulls and empty strings are both written as blank fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for CSV files with a header."""
    return df.write.format("csv").options(**_CSV_OPTIONS)


def publish_table(df: DataFrame, target: Location) -> DataFrame:
    """Publish ``df`` as a new version of a Parquet table and read it back."""
    table = VersionedTable(target, df.schema)
    return table.read(table.publish(df))


def publish_csv(df: DataFrame, target: Location) -> None:
    """Publish ``df`` as a new version of a CSV table."""
    VersionedTable(target).publish_files(csv_writer(df).save)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest published version of a Parquet table."""
    return VersionedTable(Location(spark, str(path))).read()


def overwrite_table(df: DataFrame, target: Location) -> DataFrame:
    """Overwrite ``target`` with ``df`` as Parquet and read it back."""
    df.write.mode("overwrite").parquet(target.uri)
    return target.read_parquet(df.schema)


def overwrite_csv(df: DataFrame, target: Location) -> None:
    """Overwrite ``target`` with ``df`` as CSV."""
    csv_writer(df).mode("overwrite").save(target.uri)


def partition_overwrite_writer(df: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(*columns)


def append_new_rows(
    df: DataFrame, target: Location, keys: Sequence[str], date_col: str | None = None
) -> DataFrame:
    """Append rows with new keys, creating the table if needed, and return the full table.

    Rows are deduplicated against the table itself, so a rerun also completes an interrupted append.
    If rows with the same key always share a date, pass that column as ``date_col`` so that Parquet
    statistics can be used to skip existing rows from other dates.
    """
    new_df = df
    if target.exists():
        existing_df = target.read_parquet(df.schema)
        if date_col:
            existing_df = existing_df.where(
                col(date_col).isin(distinct_values(df, date_col))
            )
        new_df = df.join(existing_df.select(*keys), list(keys), "left_anti").select(
            *df.columns
        )
    new_df.write.mode("append").parquet(target.uri)
    return target.read_parquet(df.schema)


def read_partitions(
    table: Location, schema: StructType | str, column: str, values: Iterable[object]
) -> DataFrame:
    """Read the given top-level partitions without listing files in the other partitions."""
    partition_names = {f"{column}={value}" for value in values}
    paths = [(table / name).uri for name in table.children() if name in partition_names]
    if not paths:
        return create_empty_dataframe(table.spark, schema)
    return table.spark.read.schema(schema).option("basePath", table.uri).parquet(*paths)


def distinct_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a low-cardinality column, such as a date."""
    return [row[0] for row in df.select(column).distinct().collect()]
