"""Detect benchmark contamination in training documents with an Aho-Corasick automaton.

Text is normalised by lowercasing A-Z and collapsing ASCII non-alphanumerics into a single space.
Each item is split into non-overlapping *anchor* n-grams of half a window, which the automaton
indexes. Every window contains a complete anchor, so checking the context of each match finds
exactly the windows that occur, with an automaton no larger than the benchmark's text.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise, takewhile
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from sentimill.execution import materialize
from sentimill.llm.expressions import let, merge_spans
from sentimill.llm.words import LOWER_ALPHANUMERIC, Words
from sentimill.llm.workers import once_per_worker, make_text_udf
from sentimill.operators.groups import union_all

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
# An automaton takes about 50 bytes of each worker's memory per byte of benchmark text.
MAX_AUTOMATON_TEXT_BYTES = 4 << 20

_POSITION_TYPE = "struct<word: bigint, char: bigint>"
_HITS_TYPE = f"""struct<n_words: bigint, item_ids: array<string>,
    spans: array<struct<start: {_POSITION_TYPE}, end: {_POSITION_TYPE}>>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    item_columns: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    max_automaton_text_bytes: int = MAX_AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Add a ``contamination`` struct describing each document's overlap with the benchmark.

    Its fields are ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated``.

    ``benchmark`` must have ``item_id`` and the ``item_columns``, such as a question and an answer.
    A document word is a hit if it is part of a match of ``window`` consecutive words from an item
    text, or of the entire item text if that is shorter. ``spans`` are the runs of hit words, as
    code point offsets into the original text. ``item_ids`` are distinct and sorted as strings.

    Null and empty texts in either input have no words, and long texts are not truncated. An item
    with a null id produces hits but is omitted from ``item_ids``. Items are deduplicated; documents
    are not. An empty benchmark produces no hits, and empty ``docs`` produce no rows. All other
    columns are preserved regardless of name, but an existing ``contamination`` column is replaced.

    Documents are scanned once without a shuffle, unless the benchmark's measured size exceeds
    ``max_automaton_text_bytes``. In that case it is sharded and each shard needs its own scan.
    """
    item_text = explode(array_compact(array(*item_columns))).alias("text")
    items = benchmark.select(col("item_id").cast("string"), item_text).distinct()
    n_bytes = items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[
        0
    ]
    n_shards = ceil((n_bytes or 1) / max_automaton_text_bytes)
    shard = pmod(xxhash64("item_id", "text"), lit(n_shards))

    hits = _scan_for_matches(items.where(shard == 0), window)
    # Spark corrupts ``inline`` output if a field of ``doc`` is replaced and therefore never read.
    scanned = docs.drop("contamination").select(
        struct("*").alias("doc"), hits.alias("hits")
    )
    if n_shards > 1:
        extra_scans = (
            _scan_for_matches(items.where(shard == index), window)
            for index in range(1, n_shards)
        )
        scanned = _merge_hits(scanned, docs, extra_scans)
    summary = _summarise_contamination(col("hits"), min_hit_percent)
    return scanned.select(inline(array(col("doc").withField("contamination", summary))))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents flagged by ``find_contamination`` and return the rest unchanged."""
    annotated = find_contamination(
        docs.select(struct("*").alias("row"), "text"), benchmark, **options
    )
    return annotated.where(~col("contamination.contaminated")).select("row.*")


class BenchmarkMatcher:
    """Match benchmark items using an automaton of anchor n-grams and their surrounding context."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = Words(items["text"].combine_chunks(), LOWER_ALPHANUMERIC)
        # Latin-1 decodes each byte to one character, so match positions are byte offsets.
        all_words = words.spaced.decode("latin-1").split(" ")
        contexts_by_anchor = defaultdict(lambda: defaultdict(set))
        for item_id, (start, end) in zip(
            items["item_id"].to_pylist(), pairwise(words.bounds)
        ):
            for anchor, context in _iter_anchor_ngrams(
                tuple(all_words[start:end]), window
            ):
                contexts_by_anchor[anchor][context].add(item_id)

        self._window = window
        self._automaton = ahocorasick.Automaton()
        for anchor, contexts in contexts_by_anchor.items():
            self._automaton.add_word(f" {' '.join(anchor)} ", (len(anchor), contexts))
        self._automaton.make_automaton()

    def scan(self, texts: pa.Array) -> list[dict]:
        """Return the word count, matched item ids and hit spans for each text."""
        words = Words(texts, LOWER_ALPHANUMERIC)
        normalised = " " + words.spaced.decode("latin-1")
        results = []
        for index, (start, end) in enumerate(pairwise(words.bounds)):
            offsets = words.spaced_starts[start : end + 1]
            hit_mask = np.zeros(end - start, bool)
            item_ids = set()
            for span, matched_ids in self._occurrences(
                normalised[offsets[0] : offsets[-1] + 1], offsets - offsets[0]
            ):
                hit_mask[span] = True
                item_ids |= matched_ids
            spans = _locate_hit_spans(words, index, hit_mask) if item_ids else []
            sorted_ids = sorted(item_ids - {None})
            results.append(
                {"n_words": len(hit_mask), "item_ids": sorted_ids, "spans": spans}
            )
        return results

    def _occurrences(
        self, text: str, space_offsets: np.ndarray
    ) -> Iterator[tuple[slice, set]]:
        """Yield the word slice and item ids for each run of matching windows in normalised text."""
        words = None
        for last_space, (size, contexts) in (
            self._automaton.iter(text) if self._automaton else ()
        ):
            words = words or text[1:-1].split(" ")
            end = int(space_offsets.searchsorted(last_space))
            start = end - size
            before = words[max(start - self._window, 0) : start][::-1]
            after = words[end : end + self._window]
            for (item_before, item_after, min_context), item_ids in contexts.items():
                n_left = _common_prefix_length(before, item_before)
                n_right = _common_prefix_length(after, item_after)
                if n_left + n_right >= min_context:
                    yield slice(start - n_left, end + n_right), item_ids


def _iter_anchor_ngrams(
    words: tuple[str, ...], window: int
) -> Iterator[tuple[tuple, tuple]]:
    """Yield each anchor n-gram of an item with its context.

    The context holds the preceding words in reverse order, the following words, and the number of
    context words that must match to complete a window.
    """
    if len(words) > window:
        size, min_context = (window + 1) // 2, window // 2
        for start in range(0, len(words) - size + 1, size):
            end = start + size
            before = words[max(start - min_context, 0) : start][::-1]
            yield words[start:end], (
                before,
                words[end : end + min_context],
                min_context,
            )
    elif words:
        yield words, ((), (), 0)


def _common_prefix_length(left: Sequence[str], right: Sequence[str]) -> int:
    return sum(takewhile(bool, map(str.__eq__, left, right)))


def _locate_hit_spans(
    words: Words, text_index: int, hit_mask: np.ndarray
) -> list[dict]:
    """Return the word and code point offsets of each run of hit words in a text."""
    text_start = words.text_starts[text_index]
    first_word = words.bounds[text_index]
    is_char_start = (
        words.data[text_start : words.text_starts[text_index + 1]] & 0xC0 != 0x80
    )
    byte_to_char = np.cumsum(is_char_start) - 1
    bounds = np.flatnonzero(np.diff(hit_mask, prepend=False, append=False))
    return [
        {
            "start": {
                "word": start,
                "char": byte_to_char[words.starts[first_word + start] - text_start],
            },
            "end": {
                "word": end,
                "char": byte_to_char[words.ends[first_word + end - 1] - text_start],
            },
        }
        for start, end in bounds.reshape(-1, 2)
    ]


def _scan_for_matches(items: DataFrame, window: int) -> Column:
    broadcast_items = items.sparkSession.sparkContext.broadcast(items.toArrow())
    get_matcher = once_per_worker(
        lambda: BenchmarkMatcher(broadcast_items.value, window)
    )
    return make_text_udf(
        items.sparkSession, lambda texts: get_matcher().scan(texts), _HITS_TYPE
    )("text")


def _merge_hits(
    scanned: DataFrame, docs: DataFrame, scans: Iterable[Column]
) -> DataFrame:
    """Run extra scans sequentially, materializing only matches, and merge them into ``hits``."""
    digest = sha2("text", 256).alias("digest")
    matches = union_all(
        materialize(
            docs.select(digest, scan.alias("hits")).where("size(hits.spans) > 0")
        )
        for scan in scans
    )
    array_fields = ("item_ids", "spans")
    extra_hits = matches.groupBy("digest").agg(
        *[flatten(collect_set(f"hits.{name}")).alias(name) for name in array_fields]
    )
    combined = {
        name: flatten(array_compact(array(f"hits.{name}", name)))
        for name in array_fields
    }
    merged = struct(
        "hits.n_words",
        sort_array(array_distinct(combined["item_ids"])).alias("item_ids"),
        merge_spans(combined["spans"], lambda position: position["word"]).alias(
            "spans"
        ),
    )
    joined = scanned.join(extra_hits, sha2("doc.text", 256) == col("digest"), "left")
    return joined.select("doc", merged.alias("hits"))


def _summarise_contamination(hits: Column, min_hit_percent: int) -> Column:
    def to_char_span(span: Column) -> Column:
        return struct(*[span[bound]["char"].alias(bound) for bound in ("start", "end")])

    def build_summary(n_hit: Column) -> Column:
        contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * hits["n_words"])
        return struct(
            hits["n_words"].alias("n_words"),
            n_hit.alias("n_hit"),
            hits["item_ids"].alias("item_ids"),
            transform(hits["spans"], to_char_span).alias("spans"),
            contaminated.alias("contaminated"),
        )

    def add_word_count(total: Column, span: Column) -> Column:
        return total + span["end"]["word"] - span["start"]["word"]

    return let(
        aggregate(hits["spans"], lit(0).cast("bigint"), add_word_count), build_summary
    )
