"""An output table with one current row per key, updated incrementally from micro-batches."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, struct, xxhash64

from sentimill.execution import cached
from sentimill.sources.literal_rows import create_empty_dataframe
from sentimill.sources.location import Location
from sentimill.sources.versioned_table import VersionedTable

# Minimum ratio of a run's row count to that of the next newer run in the same bucket.
_RUN_RATIO = 4
_MANIFEST = "_runs.json"


class _Run(NamedTuple):
    """Manifest entry for the rows that one batch wrote to one bucket."""

    version: int
    path: str
    n_rows: int


class KeyedTable:
    """Merges each batch's changes exactly once, using the batch id as the table version.

    ``combine`` reduces the rows of each key to one, for example by summing them or keeping the
    latest. Keys are hashed into buckets, and a batch writes its changes as a new run in each
    affected bucket. An older run is compacted only once newer changes reach a fraction of its size,
    so the amortized cost of a batch is linear in the batch size and logarithmic in the table size.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        n_buckets: int = 1,
    ) -> None:
        self._table = VersionedTable(location, schema)
        self._keys = list(keys)
        self._combine = combine
        self._n_buckets = n_buckets

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Merge a batch's changes (one row per key), skipping batches that are already applied."""
        if self._table.has(batch_id):
            return
        old_runs = self._runs()
        with cached(changes) as df:
            self._table.publish_files(
                lambda uri: self._write(df, old_runs, batch_id, uri), batch_id
            )
        # Retain the replaced runs for one more batch so that in-flight reads can finish.
        referenced_versions = {
            run.version for runs in old_runs.values() for run in runs
        }
        self._table.release_except(referenced_versions | {batch_id})

    def read(self) -> DataFrame:
        """Return the current rows, combining only keys updated since their bucket's oldest run."""
        buckets = self._runs().values()
        base = self._read_runs(runs[0] for runs in buckets)
        if all(len(runs) == 1 for runs in buckets):
            return base
        updates = self._read_runs(run for runs in buckets for run in runs[1:])
        key = struct(*self._keys).alias("key")
        keyed_base = base.select("*", key)
        changed_keys = updates.select(key)
        changed = keyed_base.join(changed_keys, "key", "left_semi").drop("key")
        unchanged = keyed_base.join(changed_keys, "key", "left_anti").drop("key")
        return unchanged.unionByName(self._combine(changed.unionByName(updates)))

    def _write(
        self,
        changes: DataFrame,
        old_runs: dict[int, list[_Run]],
        version: int,
        uri: str,
    ) -> None:
        folder = Location(self._table.location.spark, uri)
        bucket = pmod(xxhash64(*self._keys), lit(self._n_buckets)).alias("bucket")
        sizes = dict(changes.groupBy(bucket).count().collect())
        retained = {
            b: self._runs_to_keep(b, old_runs.get(b, []), n) for b, n in sizes.items()
        }
        to_compact = [
            run for b in retained for run in old_runs.get(b, [])[len(retained[b]) :]
        ]

        df = (
            self._combine(self._read_runs(to_compact).unionByName(changes))
            if to_compact
            else changes
        )
        df.select("*", bucket).write.partitionBy("bucket").parquet(uri)
        if to_compact:
            sizes = dict(
                folder.spark.read.parquet(uri).groupBy("bucket").count().collect()
            )
        dir_name = uri.rpartition("/")[2]
        new_runs = {
            b: [*retained[b], _Run(version, f"{dir_name}/bucket={b}", n)]
            for b, n in sizes.items()
        }
        (folder / _MANIFEST).write_json(old_runs | new_runs)

    def _runs_to_keep(self, bucket: int, runs: list[_Run], n_rows: int) -> list[_Run]:
        # Buckets grow at the same rate, so vary the ratio per bucket to stagger compactions.
        ratio = _RUN_RATIO * (1 + bucket / self._n_buckets)
        retained = list(runs)
        while retained and retained[-1].n_rows < ratio * n_rows:
            n_rows += retained.pop().n_rows
        return retained

    def _runs(self) -> dict[int, list[_Run]]:
        """Load each bucket's runs from the manifest, oldest first."""
        if self._table.newest() is None:
            return {}
        manifest = (self._table.folder() / _MANIFEST).read_json()
        return {
            int(bucket): [_Run(*run) for run in runs]
            for bucket, runs in manifest.items()
        }

    def _read_runs(self, runs: Iterable[_Run]) -> DataFrame:
        location = self._table.location
        paths = [(location / run.path).uri for run in runs]
        if not paths:
            return create_empty_dataframe(location.spark, self._table.schema)
        return location.spark.read.schema(self._table.schema).parquet(*paths)
