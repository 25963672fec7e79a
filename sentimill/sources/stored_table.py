"""An appendable Parquet table that preserves its existing file layout.

``<name>.parquet`` may be a single file, an unpartitioned folder or a partitioned folder. Spark
reads only one layout per folder and silently skips the rest, so appends must match the existing
layout. When that is not possible, as with a single file, rows are written to ``<name>.appended``
and reads union both locations.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sentimill.errors import MissingInputError
from sentimill.operators.groups import union_all
from sentimill.sources.literal_rows import create_empty_dataframe
from sentimill.sources.location import Location
from sentimill.sources.sinks import read_partitions


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema, in order."""
    return [field.split()[0] for field in schema.split(",")]


@dataclass(frozen=True)
class StoredTable:
    """A named table in a folder. Columns in ``schema`` missing from a file are read as null."""

    folder: Location
    name: str
    schema: str

    def parts(self) -> list[Location]:
        """Return the table's data locations, or an empty list if it does not exist."""
        return [part for part in (self._main, self._appended) if part.exists()]

    def existing_parts(self) -> list[Location]:
        """Return the table's data locations, raising ``MissingInputError`` if there are none."""
        if not (parts := self.parts()):
            raise MissingInputError(
                f"The table {self.name} is missing: nothing at {self._main}"
            )
        return parts

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self._main.exists():
            self._main.make_folder()

    def read(self) -> DataFrame:
        """Read the full table."""
        return self._union(
            part.read_parquet(self.schema) for part in self.existing_parts()
        )

    def read_where(self, column: str, values: Sequence[object]) -> DataFrame:
        """Read any rows where ``column`` is in ``values``, pruning partitions before listing."""
        filtered_dfs = [
            (
                read_partitions(part, self.schema, column, values)
                if _partition_columns(part) == [column]
                else part.read_parquet(self.schema).where(
                    col(column).isin(list(values))
                )
            )
            for part in self.parts()
        ]
        return self._union(
            filtered_dfs or [create_empty_dataframe(self.folder.spark, self.schema)]
        )

    def read_stream(self, files_per_batch: int) -> DataFrame:
        """Read the table as a stream that processes each file once, including later appends."""
        self.existing_parts()

        def stream_files(location: Location, **options: bool) -> DataFrame:
            reader = self.folder.spark.readStream.schema(self.schema).options(**options)
            return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
                location.uri
            )

        # Braces make the path a glob, which is required to stream a single file or a missing path.
        main = (
            self.folder / f"{{{self.name}}}.parquet"
            if self._main.is_file()
            else self._main
        )
        appended = self.folder / f"{{{self.name}}}.appended"
        return self._union(
            [stream_files(main), stream_files(appended, recursiveFileLookup=True)]
        )

    def append(self, df: DataFrame, partition_col: str | None = None) -> None:
        """Append rows, partitioning by ``partition_col`` only if the target has no files yet.

        Partition by a helper column, since streams cannot read its values from ``<name>.appended``.
        """
        target = self._main
        partition_by = _partition_columns(self._main)
        # Exclude string columns, because an empty partition value would be read back as null.
        partitionable_columns = {name for name, dtype in df.dtypes if dtype != "string"}
        if self._main.is_file() or not partitionable_columns.issuperset(
            partition_by or ()
        ):
            target = self._appended
            partition_by = _partition_columns(self._appended)
        if partition_by is None:
            partition_by = [partition_col] if partition_col else []
        df.write.mode("append").partitionBy(*partition_by).parquet(target.uri)

    @property
    def _main(self) -> Location:
        return self.folder / f"{self.name}.parquet"

    @property
    def _appended(self) -> Location:
        return self.folder / f"{self.name}.appended"

    def _union(self, dfs: Iterable[DataFrame]) -> DataFrame:
        return union_all(df.select(*column_names(self.schema)) for df in dfs)


def _partition_columns(location: Location) -> list[str] | None:
    """Infer partition columns from folder names. Return None for an empty or missing location."""
    names = location.children()
    if not names:
        return None
    if "=" not in names[0]:
        return []
    return [
        names[0].partition("=")[0],
        *(_partition_columns(location / names[0]) or []),
    ]
