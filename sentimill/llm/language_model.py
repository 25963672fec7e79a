"""Score documents with a hashed maximum-entropy language model trained on the corpus.

Text is tokenised on ASCII whitespace, with A-Z lowercased and an end token appended. Each distinct
training token gets a unique id, which the model (see ``maxent``) uses both as a prediction target
and as context. The vocabulary grows with the corpus, so it stays distributed and is joined to the
texts. Only the weights and the class tree structure are broadcast.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from math import ceil, log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    posexplode,
    right,
    split,
    xxhash64,
)

from sentimill.execution import materialize
from sentimill.llm.maxent import (
    BYTES_PER_ROW,
    ClassTree,
    MaxentWeights,
    compute_weight_updates,
)
from sentimill.llm.scratch import Store, scratch_tables
from sentimill.llm.words import LOWER_CASE, Words, run_bounds, sizes_to_offsets
from sentimill.llm.workers import Columns, map_partitions, iter_slices, text_slices

# Additive smoothing, applied to every token and to one out-of-vocabulary (OOV) token per suffix.
PSEUDO_COUNT = 0.5
# Every worker holds the broadcast weights, plus a gradient four times their size during training.
MAX_WEIGHT_BYTES = 64 << 20

_MIN_HASH_BITS = 13
_END_TOKEN = ""
_SUFFIX_CHARS = 2
_N_SUFFIX_GROUPS = 383
_N_SINGLETON_GROUPS = 640

# Counts are shuffled and ids looked up once per distinct token in a block, not per occurrence.
_BLOCK_BYTES = 16 << 20
# Tokens are shuffled as one row per block and hash bucket, which is far cheaper than one row per
# token. The number of buckets grows with the corpus so that each fits in a task's memory.
_MAX_TOKENS_PER_BUCKET = 250_000
_MIN_BUCKETS_PER_PARTITION = 4
# Larger slices let more token ids share the same weight rows.
_GRADIENT_SLICE_BYTES = 32 << 20
# A gradient is as large as the weights, so each task needs enough text to amortise that cost.
_MIN_TOKENS_PER_GRADIENT = 2_000_000
_MAX_TOKENS_PER_GRADIENT = 16_000_000
_GRADIENT_PARTS = 64

_BLOCK_SCHEMA = """block bigint, doc_id bigint, entries binary,
    dictionary string, counts binary, size int"""
_BUCKET_SCHEMA = (
    "asker bigint, bucket bigint, tokens string, entries binary, counts binary"
)
_LOOKUP_DTYPE = np.dtype([("entry", np.int32), ("id", np.int64), ("count", np.int64)])
_GRADIENT_SCHEMA = "part int, observed binary, expected binary"
_RUN_SCHEMA = "group bigint, count bigint, size bigint, tokens string"
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, count_score double, score double"
)


@dataclass(frozen=True)
class TokenGroups:
    """Groups of tokens that are adjacent in the class tree and so share statistical strength.

    Each frequent token has its own group. Other tokens are grouped by frequent suffix, with one
    fallback group for the rest.
    """

    tokens: pa.Array
    endings: pa.Array

    def of(self, tokens: pa.Array) -> np.ndarray:
        """Return the group index of each token."""
        suffix_index = pc.index_in(
            pc.utf8_slice_codeunits(tokens, -_SUFFIX_CHARS), self.endings
        )
        suffix_group = pc.add(
            suffix_index.fill_null(len(self.endings)), len(self.tokens)
        )
        return pc.coalesce(pc.index_in(tokens, self.tokens), suffix_group).to_numpy()


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model and its vocabulary.

    ``counts`` holds the ``id`` and ``count`` of ``n_types`` distinct tokens, which occur
    ``n_tokens`` times in total.
    """

    counts: DataFrame
    n_tokens: int
    n_types: int
    groups: TokenGroups
    weights: MaxentWeights


def fit_language_model(
    docs: DataFrame,
    *,
    steps: int = 4,
    learning_rate: float = 0.4,
    damping: float = 8.0,
    hash_bits: int | None = None,
) -> LanguageModel:
    """Build the vocabulary from all documents, then train for one epoch of ``steps`` mini-batches.

    Documents are assigned to mini-batches by a hash of ``doc_id``, and each step sums gradients
    across all its tasks, so the model does not depend on the partitioning. Null or empty text
    contributes only an end token. Rows are not deduplicated. Empty input gives an empty vocabulary.

    By default, ``hash_bits`` is chosen so that each feature has at least one weight row per token
    occurrence, up to the ``MAX_WEIGHT_BYTES`` limit.
    """
    spark = docs.sparkSession
    with scratch_tables(spark) as store:
        with scratch_tables(spark) as store_intermediate:
            blocks = store_intermediate(_build_blocks(docs))
            counts = store_intermediate(_count_tokens(blocks))
            total = coalesce(F.sum("count"), lit(0))
            n_tokens, n_types = counts.agg(total, count("*")).first()

            groups = _choose_groups(counts)
            vocabulary, tree = _assign_token_ids(counts, groups, store_intermediate)
            lookups = _look_up_tokens(
                blocks, vocabulary, n_types, groups, tree.group_starts
            )
            encoded_docs = store(_encode_documents(blocks, lookups, tree.id_type))

        if hash_bits is None:
            hash_bits = _choose_hash_bits(n_tokens)
        weights = MaxentWeights.untrained(tree, hash_bits)
        n_tasks = _n_gradient_tasks(
            n_tokens // max(steps, 1), spark.sparkContext.defaultParallelism
        )
        for step in range(steps if n_tokens else 0):
            minibatch = encoded_docs.where(pmod(xxhash64("doc_id"), lit(steps)) == step)
            weights = _apply_gradient_step(
                weights, minibatch.coalesce(n_tasks), learning_rate, damping
            )
    return LanguageModel(vocabulary, n_tokens, n_types, groups, weights)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the whole text, and ``base_score`` is the smoothed
    unigram baseline. ``n_known`` counts the tokens seen in training. Null or empty text is scored
    as a single end token. Rows with null or duplicate ids are scored independently. Empty input
    produces no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    broadcast_weights = spark.sparkContext.broadcast(model.weights)

    def score(documents: pa.Table, lookups: pa.Table) -> pa.Table:
        return _score_block(documents, lookups, broadcast_weights.value)

    with scratch_tables(spark) as store:
        blocks = store(_build_blocks(docs))
        oov_ids = model.weights.prior.group_starts
        lookups = _look_up_tokens(
            blocks, model.counts, model.n_types, model.groups, oov_ids
        )
        scores = materialize(_map_blocks(blocks, lookups, score, _SCORE_SCHEMA))

    log_normaliser = log10(model.n_tokens + PSEUDO_COUNT * (model.n_types + 1))
    return scores.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (col("count_score") - col("n_tokens") * log_normaliser).alias("base_score"),
        "score",
    )


def _choose_hash_bits(n_tokens: int) -> int:
    max_bits = (MAX_WEIGHT_BYTES // BYTES_PER_ROW).bit_length() - 1
    return min(max(n_tokens.bit_length(), _MIN_HASH_BITS), max_bits)


def _build_blocks(docs: DataFrame) -> DataFrame:
    return map_partitions(
        docs.select("doc_id", "text"), _dictionary_encode_blocks, _BLOCK_SCHEMA
    )


def _dictionary_encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Encode each block as a row of indices (``entries``) per document and a ``dictionary`` row."""
    for block_index, batch in enumerate(text_slices(batches, _BLOCK_BYTES)):
        block_id = TaskContext.get().partitionId() << 32 | block_index
        words = Words(batch["text"], LOWER_CASE)
        encoded = words.as_array().dictionary_encode()
        tokens = pa.concat_arrays(
            [encoded.dictionary.cast("string"), pa.array([_END_TOKEN])]
        )
        entries = np.insert(encoded.indices, words.bounds[1:], len(encoded.dictionary))
        offsets = sizes_to_offsets(words.counts + 1)
        del words, encoded
        yield {
            "block": pa.repeat(block_id, len(batch)),
            "doc_id": batch["doc_id"],
            "entries": _pack(entries, offsets),
        }
        yield {
            "block": [block_id],
            "dictionary": _join_tokens(tokens, [0, len(tokens)]),
            "counts": [np.bincount(entries).astype(np.int32).tobytes()],
            "size": [len(tokens)],
        }


def _n_buckets(blocks: DataFrame, n_types: int = 0) -> int:
    n_entries = blocks.agg(F.sum("size")).first()[0] or 0
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    required_buckets = ceil((n_entries + n_types) / _MAX_TOKENS_PER_BUCKET)
    return max(required_buckets, _MIN_BUCKETS_PER_PARTITION * n_partitions)


def _bucket_tokens(blocks: DataFrame, n_buckets: int) -> DataFrame:
    """Hash-partition each block's dictionary into buckets.

    Return one row of ``tokens``, ``entries`` and ``counts`` per block (``asker``) and ``bucket``.
    """

    def split_into_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block_id, dictionary, counts in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            tokens = dictionary.as_buffer().to_pybytes().split(b" ")
            buckets = np.fromiter(map(crc32, tokens), np.int64, len(tokens)) % n_buckets
            entries = np.argsort(
                buckets.astype(np.min_scalar_type(n_buckets)), kind="stable"
            )
            starts, _ = run_bounds(buckets[entries])
            offsets = np.append(starts, len(tokens))
            yield {
                "asker": pa.repeat(block_id, len(starts)),
                "bucket": buckets[entries[starts]],
                "tokens": _join_tokens(
                    _split(pa.repeat(dictionary, 1)).take(entries), offsets
                ),
                "entries": _pack(entries.astype(np.int32), offsets),
                "counts": _pack(
                    np.frombuffer(counts.as_buffer(), np.int32)[entries], offsets
                ),
            }

    dictionaries = blocks.where(isnotnull("size"))
    sanitised = dictionaries.select(
        "block", make_valid_utf8("dictionary").alias("tokens"), "counts"
    )
    return map_partitions(sanitised, split_into_buckets, _BUCKET_SCHEMA)


def _count_tokens(blocks: DataFrame) -> DataFrame:
    def sum_counts(rows: pa.Table) -> pa.Table:
        counts, _ = _unpack(rows["counts"], np.int32)
        partial_counts = pa.table({"token": _split(rows["tokens"]), "count": counts})
        totals = partial_counts.group_by("token", use_threads=False).aggregate(
            [("count", "sum")]
        )
        return pa.table({"token": totals["token"], "count": totals["count_sum"]})

    bucketed = _bucket_tokens(blocks, _n_buckets(blocks)).select(
        "bucket", "tokens", "counts"
    )
    return bucketed.groupBy("bucket").applyInArrow(
        sum_counts, "token string, count bigint"
    )


def _choose_groups(counts: DataFrame) -> TokenGroups:
    def get_most_frequent(df: DataFrame, limit: int) -> list[str]:
        return [
            row.token
            for row in df.orderBy(desc("mass"), "token").limit(limit).collect()
        ]

    smoothed = counts.select("token", (col("count") + PSEUDO_COUNT).alias("mass"))
    tokens = get_most_frequent(smoothed, _N_SINGLETON_GROUPS)
    rare_tokens = smoothed.where(~col("token").isin(tokens))
    by_suffix = rare_tokens.groupBy(right("token", lit(_SUFFIX_CHARS)).alias("token"))
    suffixes = get_most_frequent(
        by_suffix.agg(F.sum("mass").alias("mass")), _N_SUFFIX_GROUPS
    )
    return TokenGroups(
        pa.array(tokens, pa.large_string()), pa.array(suffixes, pa.large_string())
    )


def _assign_token_ids(
    counts: DataFrame, groups: TokenGroups, store: Store
) -> tuple[DataFrame, ClassTree]:
    """Assign each token an ``id``, reserving the first id of each suffix group for OOV tokens."""

    def assign_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tokens, token_counts in (batch.columns for batch in batches):
            yield {"group": groups.of(tokens), "count": token_counts, "token": tokens}

    known_tokens = map_partitions(
        counts, assign_groups, "group bigint, count bigint, token string"
    )
    suffix_ids = counts.sparkSession.range(len(groups.endings) + 1, numPartitions=1)
    oov_tokens = suffix_ids.select(col("id") + len(groups.tokens), lit(0), lit(None))
    packed = map_partitions(
        known_tokens.union(oov_tokens).orderBy(known_tokens.columns),
        _pack_runs,
        _RUN_SCHEMA,
    )
    runs = store(packed.withColumn("run", monotonically_increasing_id()))

    run_metadata = runs.select("run", "group", "count", "size").toArrow().sort_by("run")
    run_ids, run_groups, run_counts, sizes = (
        column.to_numpy() for column in run_metadata.columns
    )
    run_offsets = pa.table({"run": run_ids, "start": sizes_to_offsets(sizes)[:-1]})
    joined = materialize(
        runs.join(broadcast(counts.sparkSession.createDataFrame(run_offsets)), "run")
    )
    exploded = joined.select(
        "*", posexplode(split("tokens", " ")).alias("place", "token")
    )
    vocabulary = exploded.select(
        "token", (col("start") + col("place")).alias("id"), "count"
    )

    starts, _ = run_bounds(run_groups, run_counts)
    smoothed_counts = run_counts[starts] + PSEUDO_COUNT
    merged_sizes = np.add.reduceat(sizes, starts)
    return vocabulary, ClassTree.of_runs(
        run_groups[starts], smoothed_counts, merged_sizes
    )


def _pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Pack consecutive tokens with the same group and count into one row to reduce storage."""
    for batch in batches:
        groups = batch["group"].to_numpy()
        counts = batch["count"].to_numpy()
        first_indices, last_indices = run_bounds(groups, counts)
        yield {
            "group": groups[first_indices],
            "count": counts[first_indices],
            "size": last_indices - first_indices + 1,
            "tokens": _join_tokens(
                batch["token"], np.append(first_indices, len(batch))
            ),
        }


def _look_up_tokens(
    blocks: DataFrame,
    vocabulary: DataFrame,
    n_types: int,
    groups: TokenGroups,
    oov_ids: np.ndarray,
) -> DataFrame:
    """Look up the vocabulary id and count of every entry in each block's dictionary.

    Return packed results (``answers``) keyed by block id (``asker``). An OOV token gets a count of
    0 and its group's id from ``oov_ids``.
    """

    def look_up_bucket(requests: pa.Table, known_tokens: pa.Table) -> pa.Table:
        packed = []
        if len(requests):
            tokens, (entries, offsets) = _split(requests["tokens"]), _unpack(
                requests["entries"], np.int32
            )
            indices = pc.index_in(tokens, known_tokens["token"].combine_chunks())
            lookups = np.empty(len(entries), _LOOKUP_DTYPE)
            lookups["entry"] = entries
            for name in ("id", "count"):
                lookups[name] = known_tokens[name].take(indices).fill_null(0).to_numpy()
            oov_indices = np.flatnonzero(lookups["count"] == 0)
            lookups["id"][oov_indices] = oov_ids[groups.of(tokens.take(oov_indices))]
            packed = _pack(lookups, offsets)
        return pa.table(
            {"asker": requests["asker"], "answers": pa.array(packed, pa.binary())}
        )

    n_buckets = _n_buckets(blocks, n_types)
    requests = _bucket_tokens(blocks, n_buckets).drop("counts")
    known_tokens = vocabulary.withColumn(
        "bucket", F.crc32(col("token").cast("binary")) % n_buckets
    )
    cogrouped = requests.groupBy("bucket").cogroup(known_tokens.groupBy("bucket"))
    return cogrouped.applyInArrow(look_up_bucket, "asker bigint, answers binary")


def _unpack_lookups(
    lookups: pa.Table, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token id and count of each entry in a block's dictionary."""
    records, _ = _unpack(lookups["answers"], _LOOKUP_DTYPE)
    ids = np.empty(len(records), id_type)
    counts = np.empty(len(records), np.int64)
    ids[records["entry"]], counts[records["entry"]] = records["id"], records["count"]
    return ids, counts


def _map_blocks(
    blocks: DataFrame,
    lookups: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    documents = blocks.where(isnotnull("entries")).select("block", "doc_id", "entries")
    cogrouped = documents.groupBy("block").cogroup(lookups.groupBy("asker"))
    return cogrouped.applyInArrow(func, schema)


def _encode_documents(
    blocks: DataFrame, lookups: DataFrame, id_type: np.dtype
) -> DataFrame:
    """Encode each document as a packed array of token ``ids``."""

    def encode(documents: pa.Table, lookups: pa.Table) -> pa.Table:
        entries, offsets = _unpack(documents["entries"], np.int32)
        ids, _ = _unpack_lookups(lookups, id_type)
        return pa.table(
            {"doc_id": documents["doc_id"], "ids": _pack(ids.take(entries), offsets)}
        )

    return _map_blocks(blocks, lookups, encode, "doc_id bigint, ids binary")


def _join_tokens(tokens: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), " ")


def _split(joined: pa.Array) -> pa.Array:
    return pc.list_flatten(pc.split_pattern(joined, " "))


def _pack(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Serialise the values between each pair of consecutive offsets to a byte string."""
    raw = values.view(np.uint8)
    byte_offsets = (offsets * values.itemsize).tolist()
    return [raw[start:end].tobytes() for start, end in pairwise(byte_offsets)]


def _unpack(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise byte strings into a flat array and the offsets of each string's values."""
    sizes = pc.binary_length(packed).to_numpy() // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(packed.to_pylist()), dtype), sizes_to_offsets(sizes)


def _n_gradient_tasks(n_tokens: int, n_cores: int) -> int:
    target_tasks = min(n_cores, n_tokens // _MIN_TOKENS_PER_GRADIENT)
    return max(1, target_tasks, ceil(n_tokens / _MAX_TOKENS_PER_GRADIENT))


def _apply_gradient_step(
    weights: MaxentWeights,
    encoded_docs: DataFrame,
    learning_rate: float,
    damping: float,
) -> MaxentWeights:
    """Return the weights after one gradient step.

    Executors aggregate the gradient by ``part``; the driver collects only the weight updates.
    """
    broadcast_weights = encoded_docs.sparkSession.sparkContext.broadcast(weights)
    part_size = weights.hashed.size // _GRADIENT_PARTS

    def accumulate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        current_weights = broadcast_weights.value
        totals = current_weights.zero_counts()
        for batch in batches:
            for row_slice in iter_slices(batch["ids"], _GRADIENT_SLICE_BYTES):
                current_weights.add_counts(
                    totals,
                    *_unpack(batch["ids"][row_slice], current_weights.prior.id_type),
                )
        for part, (observed, expected) in enumerate(
            zip(*totals.reshape(2, _GRADIENT_PARTS, -1))
        ):
            if (max_count := int(observed.max())) or expected.any():
                yield {
                    "part": [part],
                    "observed": [
                        observed.astype(np.min_scalar_type(max_count)).tobytes()
                    ],
                    "expected": [expected.astype(np.float32).tobytes()],
                }

    def compute_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = defaultdict(lambda: np.zeros((2, part_size)))
        for part, observed, expected in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            counts = totals[part.as_py()]
            observed_buffer = observed.as_buffer()
            counts[0] += np.frombuffer(
                observed_buffer, f"u{len(observed_buffer) // part_size}"
            )
            counts[1] += np.frombuffer(expected.as_buffer(), np.float32)
        for part, counts in totals.items():
            yield {
                "part": [part],
                "change": [
                    compute_weight_updates(counts, learning_rate, damping).tobytes()
                ],
            }

    task_counts = map_partitions(
        encoded_docs.select("ids"), accumulate_counts, _GRADIENT_SCHEMA
    )
    part_updates = map_partitions(
        task_counts.repartition("part"), compute_updates, "part int, change binary"
    )
    try:
        # Materializing the updates frees the much larger gradient shuffle files.
        with scratch_tables(encoded_docs.sparkSession) as store:
            updates = store(part_updates).toArrow()
    finally:
        broadcast_weights.destroy()

    parts = weights.hashed.reshape(_GRADIENT_PARTS, -1).copy()
    for part, update in zip(updates["part"].to_pylist(), updates["change"]):
        parts[part] += np.frombuffer(update.as_buffer(), np.float32)
    return replace(weights, hashed=parts.reshape(weights.hashed.shape))


def _score_block(
    documents: pa.Table, lookups: pa.Table, weights: MaxentWeights
) -> pa.Table:
    entries, offsets = _unpack(documents["entries"], np.int32)
    ids, counts = _unpack_lookups(lookups, weights.prior.id_type)
    scores = weights.log10_probabilities(ids.take(entries), offsets)
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(
                (counts > 0)[entries], offsets[:-1], dtype=np.int64
            ),
            "count_score": np.add.reduceat(
                np.log10(counts + PSEUDO_COUNT)[entries], offsets[:-1]
            ),
            "score": np.add.reduceat(scores, offsets[:-1]),
        }
    )
