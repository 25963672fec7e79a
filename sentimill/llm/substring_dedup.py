"""Exact substring deduplication: remove long passages that occur in an earlier document.

Reference passages are sharded, and a suffix automaton is built for each shard. The automata are
broadcast, later documents are streamed through them to compute matching statistics, and maximal
matches of at least ``window`` words are removed.

Matching every document against every shard would be quadratic, so passages are routed by hash. A
window's *anchor* is the minimum hash of its shorter phrases (n-grams), so equal windows have equal
anchors. The first document with an anchor is its *owner*: its windows become references, and other
documents' windows are matched only against the owner's shard. Windows whose anchor occurs in only
one document are skipped. Unmatched windows may still duplicate each other, so they get another pass
with the hash of the whole window as the anchor. Hashes are used only for routing; all removed text
has been compared word by word.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sentimill.execution import materialize
from sentimill.llm.expressions import merge_spans
from sentimill.llm.scratch import Store, scratch_tables
from sentimill.llm.suffix_automaton import SuffixAutomaton
from sentimill.llm.words import Words, run_bounds, runs
from sentimill.llm.workers import (
    Columns,
    batch_builder,
    map_partitions,
    map_slices,
    make_text_udf,
    text_slices,
)
from sentimill.operators.groups import union_all
from sentimill.sources.literal_rows import create_empty_dataframe

WINDOW_WORDS = 50
SHARD_WORDS = 100_000
MAX_BROADCAST_BYTES = 32 << 20

# A passage is keyed by its document and word offset. ``text_key`` disambiguates duplicate ids.
_PASSAGE_KEY = ["doc_id", "text_key", "start"]
_PASSAGE_SCHEMA = "doc_id bigint, text_key bigint, start int"
_ANCHOR_SCHEMA = f"{_PASSAGE_SCHEMA}, first int, last int, anchor bigint"
_ROUTED_SCHEMA = f"{_PASSAGE_SCHEMA}, owner bigint, n_words int, text string"
_MATCH_RESULT_SCHEMA = f"{_PASSAGE_SCHEMA}, end int, text string"
_SPANS_TYPE = "array<struct<start: int, end: int>>"
# Each salt bucket (``lane``) matches about this many shards' worth of words per automaton copy.
_SHARDS_PER_LANE = 4


def remove_repeated_passages(docs: DataFrame, **options) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` and record them in ``removed_spans``.

    Whitespace between the remaining words is preserved. Texts with nothing to remove, including
    null and empty ones, are unchanged. Every input row is kept, and empty input gives empty output.
    Other columns pass through regardless of name, but an existing ``removed_spans`` is overwritten.
    """
    spans = find_repeated_spans(docs, **options)
    keyed = docs.select(
        "doc_id", xxhash64("text").alias("text_key"), struct("*").alias("row")
    )
    remove_spans_udf = make_text_udf(docs.sparkSession, _remove_spans, "string")
    joined = keyed.join(spans, ["doc_id", "text_key"], "left")
    affected_text = when(isnotnull("spans"), col("row.text"))
    cleaned = joined.withColumn("rest", remove_spans_udf(affected_text, "spans"))
    row = col("row").withField("text", coalesce("rest", "row.text"))
    row = row.withField("removed_spans", coalesce("spans", array().cast(_SPANS_TYPE)))
    return cleaned.select(row.alias("row")).select("row.*")


def find_repeated_spans(
    docs: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    shard_words: int = SHARD_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``text_key`` and ``spans`` for documents that repeat earlier passages.

    Spans are the maximal word ranges [``start``, ``end``) covered by sequences of ``window`` words
    that also occur in a document with a smaller id. Words are split on ASCII whitespace. Repeats
    within a document, or between rows with the same id, do not count. Rows with a null id, a null
    text or fewer than ``window`` words are ignored. Long texts are not truncated.
    """
    texts = docs.select("doc_id", xxhash64("text").alias("text_key"), "text").dropna()
    # Deduplicate rows only where the texts have to be shuffled anyway.
    passages, deduped = (
        df.withColumn("start", lit(0))
        for df in (texts, texts.dropDuplicates(["doc_id", "text_key"]))
    )
    results = [create_empty_dataframe(docs.sparkSession, _MATCH_RESULT_SCHEMA)]
    with scratch_tables(docs.sparkSession) as store:
        for iteration in count():
            phrase = window if iteration else (window + 1) // 2
            with_owners = deduped.join(
                _assign_anchor_owners(passages, window, phrase, iteration, store),
                _PASSAGE_KEY,
            )
            routed = store(
                map_slices(
                    with_owners, partial(_split_by_owner, window=window), _ROUTED_SCHEMA
                )
            )
            is_reference = col("doc_id") == col("owner")
            n_reference_words = (
                routed.where(is_reference).agg(F.sum("n_words")).first()[0]
            )
            if not n_reference_words:
                break
            n_shards = ceil(n_reference_words / shard_words)
            routed = routed.withColumn("shard", pmod(xxhash64("owner"), lit(n_shards)))
            automata = store(_build_automata(routed.where(is_reference)))

            candidates = routed.where(~is_reference)
            if automata.agg(F.sum("n_bytes")).first()[0] <= max_broadcast_bytes:
                results.append(
                    _match_with_broadcast(candidates, automata, window, store)
                )
            else:
                results.append(
                    _match_with_shuffle(
                        candidates, automata, window, shard_words, store
                    )
                )
            passages = deduped = results[-1].where(isnotnull("text")).drop("end")
            if passages.isEmpty():
                break

        matches = union_all(results).where(isnull("text"))
        spans = merge_spans(collect_set(struct("start", "end")))
        return materialize(
            matches.groupBy("doc_id", "text_key").agg(spans.alias("spans"))
        )


def _assign_anchor_owners(
    passages: DataFrame, window: int, phrase: int, seed: int, store: Store
) -> DataFrame:
    """List each passage's window ranges whose anchor another document shares, with their owners."""
    find_anchors = partial(_compute_anchors, window=window, phrase=phrase, seed=seed)
    anchors = store(map_slices(passages, find_anchors, _ANCHOR_SCHEMA))
    doc_id_ranges = anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("latest")
    )
    owners = store(doc_id_ranges.where("owner < latest").drop("latest"))

    window_range = struct("first", "last", "owner")
    by_passage = anchors.join(owners, "anchor").groupBy(*_PASSAGE_KEY)
    return by_passage.agg(sort_array(collect_set(window_range)).alias("claims"))


def _build_automata(references: DataFrame) -> DataFrame:
    def build_automaton(shard: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton.serialise(shard["text"].combine_chunks())
        columns = {"automaton": [automaton], "n_bytes": [len(automaton)]}
        return pa.table({"shard": shard["shard"][:1], **columns})

    shards = references.select("shard", "text").groupBy("shard")
    return shards.applyInArrow(
        build_automaton, "shard bigint, automaton binary, n_bytes bigint"
    )


def _match_with_broadcast(
    passages: DataFrame, automata: DataFrame, window: int, store: Store
) -> DataFrame:
    """Broadcast all automata for one matching pass to avoid shuffling the passages."""
    automata_bc = passages.sparkSession.sparkContext.broadcast(
        _collect_automata_by_shard(automata)
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in text_slices(batches):
            shards = batch["shard"].to_numpy()
            for first, last in zip(*run_bounds(shards)):
                yield _match(
                    batch[first : last + 1], automata_bc.value[shards[first]], window
                )

    try:
        return store(
            map_partitions(
                passages.sortWithinPartitions("shard"),
                match_partition,
                _MATCH_RESULT_SCHEMA,
            )
        )
    finally:
        automata_bc.destroy()


def _collect_automata_by_shard(automata: DataFrame) -> dict[int, pa.Buffer]:
    # Use Arrow: collecting rows would copy the bytes several times and re-encode them as text.
    table = automata.select("shard", "automaton").toArrow()
    return dict(
        zip(
            table["shard"].to_pylist(),
            (blob.as_buffer() for blob in table["automaton"]),
        )
    )


def _match_with_shuffle(
    passages: DataFrame,
    automata: DataFrame,
    window: int,
    shard_words: int,
    store: Store,
) -> DataFrame:
    """Match passages by cogrouping them with their automaton, salting hot shards to limit skew."""
    n_salts = F.ceil(F.sum("n_words") / (_SHARDS_PER_LANE * shard_words))
    salt_counts = store(passages.groupBy("shard").agg(n_salts.alias("n_lanes")))
    salted = passages.join(salt_counts, "shard").select(
        "shard",
        pmod(xxhash64(*_PASSAGE_KEY), "n_lanes").alias("lane"),
        *_PASSAGE_KEY,
        "text",
    )
    all_salts = explode(sequence(lit(0).cast("bigint"), col("n_lanes") - 1))
    replicas = automata.join(salt_counts, "shard").select(
        "shard", all_salts.alias("lane"), "automaton"
    )
    as_batch = batch_builder(_MATCH_RESULT_SCHEMA)

    def match_group(group: pa.Table, replica: pa.Table) -> pa.Table:
        automaton = replica["automaton"][0].as_py()
        results = [
            _match(batch, automaton, window)
            for batch in text_slices(group.to_batches())
        ]
        return pa.Table.from_batches(map(as_batch, results or [{"doc_id": []}]))

    cogrouped = salted.groupBy("shard", "lane").cogroup(
        replicas.groupBy("shard", "lane")
    )
    return store(cogrouped.applyInArrow(match_group, _MATCH_RESULT_SCHEMA))


def _sliding_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and first word index of every window of ``size`` words."""
    return runs(words.bounds[:-1], np.maximum(words.counts - size + 1, 0))


def _compute_anchors(
    passages: pa.RecordBatch, window: int, phrase: int, seed: int
) -> Columns:
    """Return a row per run of windows with one anchor, ``first`` to ``last`` in its passage."""
    words = Words(passages["text"])
    _, phrase_starts = _sliding_windows(words, phrase)
    min_hashes = np.zeros(len(words), np.uint64)
    min_hashes[phrase_starts] = words.phrase_hashes(
        phrase_starts, phrase_starts + phrase, seed
    )
    covered = 1
    while step := min(covered, window - phrase + 1 - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    text_idx, starts = _sliding_windows(words, window)
    anchors = min_hashes[starts].view(np.int64)
    positions = starts - words.bounds[text_idx]
    first_idx, last_idx = run_bounds(text_idx, anchors)
    return {
        **{name: passages[name].take(text_idx[first_idx]) for name in _PASSAGE_KEY},
        "first": positions[first_idx],
        "last": positions[last_idx],
        "anchor": anchors[first_idx],
    }


def _split_by_owner(passages: pa.RecordBatch, window: int) -> Columns:
    """Return one passage for each run of adjacent windows with the same owner."""
    words = Words(passages["text"])
    ranges = passages["claims"].flatten()
    text_idx = np.repeat(np.arange(len(passages)), passages["claims"].value_lengths())
    first, last, owner = (
        ranges.field(name).to_numpy() for name in ("first", "last", "owner")
    )
    cumulative_gaps = last - np.cumsum(last - first + 1)
    first_idx, last_idx = run_bounds(text_idx, owner, cumulative_gaps)

    text_idx = text_idx[first_idx]
    starts = first[first_idx]
    ends = last[last_idx] + window
    return {
        **_subpassage_keys(passages, text_idx, starts),
        "owner": owner[first_idx],
        "n_words": ends - starts,
        "text": words.phrases(
            words.bounds[text_idx] + starts, words.bounds[text_idx] + ends
        ),
    }


def _match(
    passages: pa.RecordBatch, automaton: bytes | pa.Buffer, window: int
) -> Columns:
    """Return maximal matches (null ``text``) and runs of unmatched windows (with ``text``)."""
    words = Words(passages["text"])
    match_lengths = SuffixAutomaton.load(automaton).matching_statistics(words)
    text_idx, starts = _sliding_windows(words, window)
    is_match = match_lengths[starts + window - 1] >= window
    first_idx, last_idx = run_bounds(text_idx, is_match)

    text_idx, is_match, starts, ends = (
        text_idx[first_idx],
        is_match[first_idx],
        starts[first_idx],
        starts[last_idx] + window,
    )
    keys = _subpassage_keys(passages, text_idx, starts - words.bounds[text_idx])
    unmatched_texts = pa.array(words.phrases(starts, ends), pa.string(), mask=is_match)
    return {**keys, "end": keys["start"] + ends - starts, "text": unmatched_texts}


def _subpassage_keys(
    passages: pa.RecordBatch, rows: np.ndarray, offsets: np.ndarray
) -> Columns:
    """Return the keys of the subpassages that start at the given word offsets within ``rows``."""
    keys = passages.select(_PASSAGE_KEY).take(rows)
    start = keys["start"].to_numpy() + offsets
    return {"doc_id": keys["doc_id"], "text_key": keys["text_key"], "start": start}


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list[bytes | None]:
    words, results = Words(texts), [None] * len(texts)
    for row in np.flatnonzero(spans.is_valid()):
        content = texts[row].as_buffer().to_pybytes()
        batch_offsets = words.starts[words.bounds[row] : words.bounds[row + 1]]
        word_starts = np.append(batch_offsets - words.text_starts[row], len(content))
        span_offsets = [
            word_starts[bound] for span in spans[row].as_py() for bound in span.values()
        ]
        retained_ranges = zip(
            [0, *span_offsets[1::2]], [*span_offsets[0::2], len(content)]
        )
        cleaned = b"".join(content[start:end] for start, end in retained_ranges)
        results[row] = cleaned.rstrip() if span_offsets[-1] == len(content) else cleaned
    return results
