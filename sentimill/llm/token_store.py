"""On-disk storage for a tokenized corpus, with random access to individual tokens.

A store is a directory containing ``tokens/``, files of directly addressable segments (see ``dac``),
and ``index/``, a Parquet table with the location of each document's ids. Each task attempt writes
its own file and the index is written last, so files from failed attempts are never referenced.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from itertools import accumulate
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, greatest, least, lit, xxhash64

from sentimill.errors import ConfigurationError
from sentimill.llm.dac import SegmentReader, encode_segment
from sentimill.llm.scratch import scratch_tables
from sentimill.llm.text_encoding import build_text_encoder
from sentimill.llm.tokenizer_files import broadcast_file
from sentimill.llm.word_cache import CACHED_SLICE_BYTES
from sentimill.llm.words import run_bounds, sizes_to_offsets
from sentimill.llm.workers import Columns, map_partitions, once_per_worker, text_slices
from sentimill.sources.literal_rows import create_dataframe
from sentimill.sources.location import Location

INDEX_SCHEMA = """doc_id bigint, start bigint, n_tokens bigint, file string, segment_at bigint,
    segment_start bigint"""


class TokenStore:
    """A token store in a directory accessible to both Spark and Arrow, such as on HDFS or S3."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._index = Location(spark, str(folder)) / "index"
        self._tokens = Location(spark, str(folder)).qualified() / "tokens"

    def write(self, docs: DataFrame, tokenizer_path: str, eos_id: int) -> None:
        """Encode each ``text``, append ``eos_id`` and write the ids in ascending ``doc_id`` order.

        A null or empty text produces only ``eos_id``, and long texts are not truncated. Null ids
        sort first. Rows with duplicate ids are all written, ordered by text hash. Empty input gives
        an empty store. Other columns are ignored. An existing store is never overwritten.
        """
        if self._index.children():
            raise ConfigurationError(
                f"There already is a token store with an index {self._index}"
            )
        tokenizer_bc = broadcast_file(self._spark, tokenizer_path)
        get_encoder = once_per_worker(lambda: build_text_encoder(tokenizer_bc.value))
        self._tokens.make_folder()
        folder = self._tokens.uri

        sort_keys = ["doc_id", xxhash64("text")]
        partitioned = docs.select("doc_id", "text").repartitionByRange(*sort_keys)
        entries = map_partitions(
            partitioned.sortWithinPartitions(*sort_keys),
            lambda batches: _write_file(batches, folder, get_encoder(), eos_id),
            INDEX_SCHEMA,
        )
        with scratch_tables(self._spark) as store:
            _to_global_offsets(store(entries)).write.mode("append").parquet(
                self._index.uri
            )

    def index(self) -> DataFrame:
        """Read the index: one row per document, with its global token offset in ``start``."""
        return self._index.read_parquet(INDEX_SCHEMA)

    def documents(self) -> DataFrame:
        """Read ``doc_id``, ``start`` and ``ids`` (little-endian uint32 bytes) for each document."""
        return self._read_ranges(self.index())

    def excerpts(self, requests: DataFrame) -> DataFrame:
        """Like ``documents``, but read ``length`` ids from ``position`` in each requested document.

        Ranges are clamped to the document. Requests with a null field or unknown id are dropped.
        """
        valid_requests = requests.select("doc_id", "position", "length").dropna()
        matched = self.index().join(valid_requests, "doc_id")
        start = least(greatest("position", lit(0)), "n_tokens")
        end = least(greatest(col("position") + col("length"), start), "n_tokens")
        shifted_offsets = {
            name: col(name) + start for name in ("start", "segment_start")
        }
        ranges = matched.withColumns({**shifted_offsets, "n_tokens": end - start})
        return self._read_ranges(ranges.sortWithinPartitions("start"))

    def _read_ranges(self, ranges: DataFrame) -> DataFrame:
        folder = self._tokens.uri
        return map_partitions(
            ranges,
            lambda batches: (
                result for batch in batches for result in _read_batch(batch, folder)
            ),
            "doc_id bigint, start bigint, ids binary",
        )


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path.

    Hadoop does not percent-encode special characters, and uses the ``s3a`` scheme for S3.
    """
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encode: Callable[[pa.Array], pa.Array],
    eos_id: int,
) -> Iterator[Columns]:
    """Write a partition's ids and yield its index entries, with ``start`` relative to this file."""
    file_system, path = _open_folder(folder)
    file_name = f"part-{TaskContext.get().partitionId():09d}-{uuid.uuid4().hex}.dac"
    n_written = 0
    with file_system.open_output_stream(f"{path}/{file_name}") as file:
        for batch in text_slices(batches, CACHED_SLICE_BYTES):
            ids = encode(batch["text"])
            offsets = ids.offsets.to_numpy().astype(np.int64)
            starts = offsets + np.arange(len(offsets))
            segment_offset = file.tell()
            file.write(
                encode_segment(np.insert(ids.values.to_numpy(), offsets[1:], eos_id))
            )
            yield {
                "doc_id": batch["doc_id"],
                "start": n_written + starts[:-1],
                "n_tokens": np.diff(starts),
                "file": pa.repeat(file_name, len(batch)),
                "segment_at": pa.repeat(segment_offset, len(batch)),
                "segment_start": starts[:-1],
            }
            n_written += starts[-1]


def _to_global_offsets(entries: DataFrame) -> DataFrame:
    """Add the token count of earlier files to ``start``. Each shuffle partition has one file."""
    token_counts = dict(sorted(entries.groupBy("file").sum("n_tokens").collect()))
    offset_rows = [
        {"file": file, "before": offset}
        for file, offset in zip(
            token_counts, accumulate(token_counts.values(), initial=0)
        )
    ]
    file_offsets = create_dataframe(
        entries.sparkSession, offset_rows, "file string, before bigint"
    )
    joined = entries.join(broadcast(file_offsets), "file")
    return joined.withColumn("start", col("start") + col("before")).select(
        *entries.columns
    )


def _read_batch(ranges: pa.RecordBatch, folder: str) -> Iterator[Columns]:
    """Read the ids for index entries, coalescing contiguous ranges in a segment into one read."""
    file_system, path = _open_folder(folder)
    starts = ranges["segment_start"].to_numpy()
    sizes = ranges["n_tokens"].to_numpy()
    file_ids = ranges["file"].dictionary_encode().indices.to_numpy()
    gaps = starts - sizes_to_offsets(sizes)[:-1]
    for first, last in zip(
        *run_bounds(file_ids, ranges["segment_at"].to_numpy(), gaps)
    ):
        run = ranges[first : last + 1]
        offsets = sizes_to_offsets(sizes[first : last + 1])
        with file_system.open_input_file(f"{path}/{run['file'][0].as_py()}") as file:
            reader = SegmentReader(file.read_at, run["segment_at"][0].as_py())
            ids = reader.read(int(starts[first]), int(offsets[-1])).astype(
                "<u4", copy=False
            )
        buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids)]
        binary_ids = pa.Array.from_buffers(pa.large_binary(), len(run), buffers)
        yield {"doc_id": run["doc_id"], "start": run["start"], "ids": binary_ids}
