"""Versioned tables with atomic publishing, so readers never see a partial write."""

import re
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sentimill.errors import MissingInputError
from sentimill.sources.location import Location, RunOwnedFolder

_VERSION_FOLDER_PATTERN = re.compile(r"v(?P<number>[0-9]+)-[0-9a-f]+")
_PUBLISHED_MARKER = "_PUBLISHED"


class VersionedTable:
    """A table with numbered, immutable versions. Concurrent writers are not supported.

    Each write goes to a new ``v<number>-<unique suffix>`` folder and is published by adding a
    marker file once all data files are complete. If ``schema`` is omitted, it is inferred on read.
    """

    def __init__(
        self, location: Location, schema: StructType | str | None = None
    ) -> None:
        self.location = location
        self.schema = schema
        self._written: dict[int, RunOwnedFolder] = {}

    def newest(self) -> int | None:
        """Return the highest published version number, or None if nothing is published."""
        return next(
            (number for number, folder in self._attempts() if _is_published(folder)),
            None,
        )

    def has(self, version: int) -> bool:
        """Return whether the version has been published."""
        return bool(self._folders({version}))

    def publish(self, df: DataFrame, version: int | None = None) -> int:
        """Publish ``df`` as a new Parquet version (the next by default) and return its number."""
        return self.publish_files(df.write.parquet, version)

    def publish_files(
        self, write_fn: Callable[[str], None], version: int | None = None
    ) -> int:
        """Call ``write_fn`` with a new version's path, publish it and return the version number."""
        if version is None:
            version = (self.newest() or 0) + 1
        folder = RunOwnedFolder.claim(self.location, f"v{version}")
        try:
            write_fn(folder.uri)
        except Exception:
            folder.remove()
            raise
        (folder / _PUBLISHED_MARKER).write_text("")
        self._written[version] = folder
        return version

    def read(self, *versions: int) -> DataFrame:
        """Read the union of the given Parquet versions, defaulting to the latest version."""
        requested_versions = set(versions or [self.newest()])
        paths = self._folders(requested_versions)
        if len(paths) != len(requested_versions):
            raise MissingInputError(
                f"The wanted version of {self.location} is not there"
            )
        reader = self.location.spark.read
        return (reader if self.schema is None else reader.schema(self.schema)).parquet(
            *paths
        )

    def folder(self, version: int | None = None) -> Location:
        """Return the location of a version, defaulting to the latest."""
        paths = self._folders({self.newest() if version is None else version})
        if not paths:
            raise MissingInputError(
                f"The wanted version of {self.location} is not there"
            )
        return Location(self.location.spark, paths[0])

    def release_except(self, versions: Collection[int]) -> None:
        """Delete versions not listed in ``versions``, but only those written by this instance."""
        for version in self._written.keys() - set(versions):
            self._written.pop(version).remove()

    def _attempts(self) -> list[tuple[int, Location]]:
        """List all version folders, including unpublished ones, in descending version order."""
        matches = filter(
            None, map(_VERSION_FOLDER_PATTERN.fullmatch, self.location.children())
        )
        attempts = [
            (int(match["number"]), self.location / match.group()) for match in matches
        ]
        return sorted(attempts, key=lambda attempt: -attempt[0])

    def _folders(self, versions: set[int | None]) -> list[str]:
        candidates = [
            folder for number, folder in self._attempts() if number in versions
        ]
        return [folder.uri for folder in candidates if _is_published(folder)]


def _is_published(folder: Location) -> bool:
    return (folder / _PUBLISHED_MARKER).exists()
