"""Near-duplicate detection using SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints are deduplicated first, so exact duplicates add no search cost. To partition the
search, the bits are split into ``max_distance + 1`` blocks: fingerprints within that distance match
on at least one block, so they share the *cell* keyed by that block's mask and bit pattern.
Oversized cells are split recursively on their remaining bits. Each task indexes a bucket of cells
and emits only a spanning forest of the edges it finds.
"""

import json
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    coalesce,
    col,
    explode,
    from_json,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from sentimill.execution import materialize
from sentimill.llm.components import connected_components
from sentimill.llm.gray_index import GrayIndex
from sentimill.llm.scratch import Store, scratch_tables
from sentimill.llm.words import LOWER_CASE, Words, sizes_to_offsets, runs
from sentimill.llm.workers import ship_package, make_text_udf
from sentimill.operators.groups import union_all

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_CELL_SIZE = 200_000

_SEED = 42
_BITS = 64


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_cell_size: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Assign each document to a group of near-duplicates.

    Returns ``doc_id``, ``text_key``, ``fingerprint``, ``component_id`` and ``is_first`` per row.
    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``; no such pair is missed. ``component_id`` is the smallest id in the connected
    component, and ``is_first`` flags that document. Ties are broken by ``text_key``, the text hash.

    A text with fewer than ``shingle_words`` words is a single shingle. Null and blank texts get
    fingerprint 0, which is matched like any other. Long texts are not truncated, and duplicate rows
    are preserved. Null ids sort last, so ``component_id`` is null only if every id in the group is.
    Empty input gives empty output. Other columns are ignored.
    """
    spark = docs.sparkSession
    simhash_udf = make_text_udf(
        spark, lambda texts: compute_fingerprints(texts, shingle_words), "bigint"
    )
    columns = (
        "doc_id",
        xxhash64("text").alias("text_key"),
        simhash_udf("text").alias("node"),
    )
    sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "text_key")

    with scratch_tables(spark) as store:
        fingerprints = store(docs.select(*columns))
        nodes = store(fingerprints.groupBy("node").agg(F.min(sort_key).alias("first")))
        edges = build_fingerprint_edges(
            nodes.select("node"), store, max_distance, max_cell_size
        )

        members = nodes.join(connected_components(edges, store), "node", "left")
        members = store(members.withColumn("root", coalesce("root", "node")))
        first_by_root = store(
            members.groupBy("root").agg(F.min("first").alias("first"))
        )
        first_by_node = store(
            members.drop("first").join(first_by_root, "root").drop("root")
        )
        return materialize(
            fingerprints.join(first_by_node, "node").select(
                "doc_id",
                "text_key",
                col("node").alias("fingerprint"),
                col("first.doc_id").alias("component_id"),
                (sort_key == col("first")).alias("is_first"),
            )
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return one unmodified row for the first document of each near-duplicate group."""
    first_docs = near_duplicate_groups(docs, **options).where("is_first")
    # Deduplicate and join on the same plain columns so that both steps share one shuffle.
    null_safe_id = coalesce(col("doc_id").cast("string"), lit("")).alias("any_id")
    join_keys = ["any_id", "text_key"]
    keyed = docs.select(
        null_safe_id, xxhash64("text").alias("text_key"), struct("*").alias("row")
    )
    deduped = keyed.dropDuplicates(join_keys).join(
        first_docs.select(null_safe_id, "text_key").distinct(), join_keys
    )
    return deduped.select("row.*")


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Return each text's SimHash as int64: the bits set in over half its XXH64 shingle hashes."""
    words = Words(texts, LOWER_CASE)
    n_shingles = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    text_idx, starts = runs(words.bounds[:-1], n_shingles)
    ends = np.minimum(starts + shingle_words, words.bounds[text_idx + 1])
    hashes = words.phrase_hashes(starts, ends, _SEED)

    non_empty = np.flatnonzero(n_shingles)
    offsets = sizes_to_offsets(n_shingles)[non_empty]
    thresholds = n_shingles[non_empty] // 2
    fingerprints = np.zeros((len(texts), 8), np.uint8)
    for byte_idx, hash_bytes in enumerate(
        hashes.view(np.uint8).reshape(-1, 8).T.copy()
    ):
        for bit in range(8):
            bit_counts = np.add.reduceat(hash_bytes >> bit & 1, offsets, dtype=np.int32)
            fingerprints[non_empty, byte_idx] |= (bit_counts > thresholds).view(
                np.uint8
            ) << bit
    return fingerprints.view(np.int64).ravel()


def build_fingerprint_edges(
    nodes: DataFrame, store: Store, max_distance: int, max_cell_size: int
) -> DataFrame:
    """Build edges (``a``, ``b``) between the distinct fingerprints in ``node``.

    The edges give the same connected components as all pairs within ``max_distance`` would.
    """
    spark = nodes.sparkSession
    ship_package(spark)
    min_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucketed = []
    for cells, n_rows in _partition_into_cells(
        nodes, store, max_distance, max_cell_size
    ):
        n_buckets = max(ceil(n_rows / max_cell_size), min_buckets)
        bucket_id = pmod(xxhash64("pattern"), lit(n_buckets))
        bucketed.append(cells.select("node", "mask", bucket_id.alias("bundle")))

    def find_edges(bucket: pa.Table) -> pa.Table:
        codes = np.unique(bucket["node"].to_numpy()).view(np.uint64)
        index = GrayIndex(codes, exact=bucket["mask"][0].as_py() % (1 << _BITS))
        signed_codes = index.codes.view(np.int64)
        component_ids = index.components(max_distance)
        min_codes = signed_codes.copy()
        np.minimum.at(min_codes, component_ids, signed_codes)
        non_root = signed_codes != min_codes[component_ids]
        return pa.table(
            {"a": signed_codes[non_root], "b": min_codes[component_ids[non_root]]}
        )

    return (
        union_all(bucketed)
        .groupBy("mask", "bundle")
        .applyInArrow(find_edges, "a bigint, b bigint")
    )


def _partition_into_cells(
    nodes: DataFrame, store: Store, max_distance: int, max_cell_size: int
) -> Iterator[tuple[DataFrame, int]]:
    """For each level, yield the rows of cells not split further and the level's input row count."""
    pending = nodes.withColumn("parent", lit(0).cast("bigint"))
    row_counts, cell_keys = {0: nodes.count()}, ["mask", "pattern"]
    while row_counts:
        masks = {
            parent: [
                parent | block for block in _split_bit_mask(~parent, max_distance + 1)
            ]
            for parent in row_counts
        }
        masks_by_parent = from_json(
            lit(json.dumps(masks)), "map<string, array<bigint>>"
        )
        mask = explode(masks_by_parent[col("parent").cast("string")])
        cells = pending.select("node", mask.alias("mask"))
        cells = cells.withColumn("pattern", col("node").bitwiseAND(col("mask")))
        is_splittable = bit_count(bitwise_not("mask")) > max_distance
        cell_sizes = cells.groupBy(*cell_keys).count()
        oversized = store(
            cell_sizes.where((col("count") > max_cell_size) & is_splittable)
        )
        yield cells.join(oversized, cell_keys, "left_anti"), sum(row_counts.values())

        row_counts = dict(oversized.groupBy("mask").sum("count").collect())
        if row_counts:
            oversized_rows = cells.join(oversized, cell_keys, "left_semi")
            pending = store(oversized_rows.select("node", col("mask").alias("parent")))


def _split_bit_mask(mask: int, n_blocks: int) -> list[int]:
    """Split the set bits of a signed 64-bit mask evenly into ``n_blocks`` masks."""
    bits = np.int64(1) << np.arange(_BITS)
    return [
        int(block.sum()) for block in np.array_split(bits[bits & mask != 0], n_blocks)
    ]
