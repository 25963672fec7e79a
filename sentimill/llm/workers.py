"""Helpers for running NumPy code over Arrow batches of text in Spark's Python workers."""

import gc
import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

import sentimill
from sentimill.sources.workspace import prepare_checkpoint_folder

# Intermediate arrays use about ten times as much memory as the text slice itself.
SLICE_BYTES = 4 << 20

Columns = dict[str, Any]

_applications_with_package: set[str] = set()
_stage_cache: dict[int, dict[str, Any]] = {}


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that workers can import it without having it installed."""
    sc = spark.sparkContext
    package_dir = Path(sentimill.__file__).parent
    if sc.applicationId in _applications_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    zip_path = (
        prepare_checkpoint_folder(spark).qualified()
        / f"sentimill-{uuid.uuid4().hex}.zip"
    )
    zip_path.write_bytes(buffer.getvalue())
    sc.addPyFile(zip_path.uri)
    _applications_with_package.add(sc.applicationId)


def once_per_worker[T](factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that builds an expensive object once per worker and stage."""
    key = uuid.uuid4().hex
    return lambda: _get_or_build(key, factory)


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield evenly sized slices of whole texts or id lists, each up to about ``max_bytes``."""
    if pa.types.is_list(texts.type):
        sizes = pc.multiply(texts.value_lengths(), texts.type.value_type.byte_width)
    else:
        sizes = pc.binary_length(texts)
    ends = np.cumsum(sizes.fill_null(0).to_numpy() + 1, dtype=np.int64)
    if len(ends):
        cutoffs = np.linspace(0, ends[-1], ends[-1] // max_bytes + 2)
        for start, end in pairwise(
            np.unique(np.searchsorted(ends, cutoffs, "right")).tolist()
        ):
            yield slice(start, end)


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., Any],
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices of a text column and any extra columns."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _task_memory_cleanup():
            for columns in map(pa.StructArray.flatten, batches):
                for row_slice in iter_slices(columns[0], max_bytes):
                    yield pa.array(
                        func(*[column[row_slice] for column in columns]), arrow_type
                    )

    ship_package(spark)
    # Catalyst may duplicate a deterministic UDF in every expression that references its result.
    udf = arrow_udf(apply, result_type).asNondeterministic()
    return lambda *columns: udf(struct(*columns))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield a column dict per output batch."""
    to_batch = batch_builder(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _task_memory_cleanup():
            yield from map(to_batch, func(batches))

    ship_package(df.sparkSession)
    return df.mapInArrow(apply, schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to slices bounded by ``text`` size. It may return any number of rows."""
    return map_partitions(df, lambda batches: map(func, text_slices(batches)), schema)


def text_slices(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds up to about ``max_bytes`` of ``text``."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch["text"], max_bytes)
    )


def batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a converter from column dicts to batches of ``schema``. Missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build(columns: Columns) -> pa.RecordBatch:
        n_rows = len(next(iter(columns.values())))
        arrays = [
            (
                pa.array(columns[field.name], field.type)
                if field.name in columns
                else pa.nulls(n_rows, field.type)
            )
            for field in arrow_schema
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    return build


def _get_or_build[T](key: str, factory: Callable[[], T]) -> T:
    cache = _stage_cache.setdefault(TaskContext.get().stageId(), {})
    if key not in cache:
        cache[key] = factory()
    return cache[key]


@contextmanager
def _task_memory_cleanup() -> Iterator[None]:
    """Evict other stages' caches and release unused memory, as workers are reused across tasks."""
    for stage_id in _stage_cache.keys() - {TaskContext.get().stageId()}:
        del _stage_cache[stage_id]
        gc.collect()
    yield
    pa.default_memory_pool().release_unused()
