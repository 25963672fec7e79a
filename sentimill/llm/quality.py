"""Quality rules that compare each document with its language's profile, in native Spark SQL.

A text is summarised by two histograms: character counts by class, and word counts over the
language's most common words plus an "other" bin. Aggregating these over all documents in a language
gives its reference profile. Lists, markup, all-caps text and text in another language have a high
Jensen-Shannon distance from that profile. Metrics are computed per row, so text is never shuffled.
"""

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_remove,
    array_union,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from sentimill.execution import materialize
from sentimill.llm.expressions import let, empty_if_null, split_words
from sentimill.operators.groups import top_per_group

N_COMMON_WORDS = 24
# Common words approximate function words, so only short lowercase words qualify.
MAX_COMMON_WORD_CHARS = 4
MAX_BROADCAST_LANGUAGES = 10_000

# Character histogram bins: these classes, followed by plain letters, whitespace and "other".
_TRACKED_CHAR_CLASSES = (r"#*$%&|<>", r"\p{Lu}\p{Lt}", r"\p{N}", r".,;:'\"()\-", r"!?")
_PLAIN_OR_SPACE = r"[a-z\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+"

_REPEAT_WINDOW = 3
_POSITION_BITS = 30


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. Distances use base-2 logarithms and range from 0 to 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.2
    max_word_distance: float = 0.2
    # Languages with fewer words than this have no reference profile to compare documents with.
    min_reference_words: int = 2_000


def build_language_profiles(docs: DataFrame) -> DataFrame:
    """Aggregate ``char_counts``, ``common_words`` and ``word_counts`` for each ``lang``.

    The last bin of ``word_counts`` counts all other words. A null language is treated as ``""``.
    """
    texts = docs.select(
        empty_if_null("lang").alias("lang"), empty_if_null("text").alias("text")
    )
    bin_counts = texts.select(
        "lang", posexplode(let(split_words("text"), _char_and_word_counts))
    )
    ordered_totals = sort_array(collect_list(struct("pos", "total")))["total"]
    bin_totals = bin_counts.groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    lang_totals = bin_totals.groupBy("lang").agg(ordered_totals.alias("sizes"))

    words = texts.select("lang", explode(split_words("text")).alias("word"))
    word_counts = (
        words.where(length("word") <= MAX_COMMON_WORD_CHARS)
        .groupBy("lang", "word")
        .count()
    )
    candidates = word_counts.where(col("word").rlike(f"^{_PLAIN_OR_SPACE}\\z"))
    ranked = top_per_group(
        candidates, ["lang"], [desc("count"), "word"], N_COMMON_WORDS, "rank"
    )
    words_by_rank = sort_array(collect_list(struct("rank", "word", "count")))
    common_words = ranked.groupBy("lang").agg(words_by_rank.alias("common"))

    top_words = coalesce("common", array())
    n_other_words = element_at("sizes", -1) - _total(top_words["count"])
    return lang_totals.join(common_words, "lang", "left").select(
        "lang",
        F.slice("sizes", 1, F.size("sizes") - 1).alias("char_counts"),
        top_words["word"].alias("common_words"),
        array_append(top_words["count"], n_other_words).alias("word_counts"),
    )


def assess_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add a ``quality`` struct column. ``references`` defaults to profiles built from ``docs``.

    The struct has the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by trigrams that
    occur more than once). ``base_failed`` is true if the text is too short or too repetitive.
    ``kept`` is true if it is neither and ``char_distance`` and ``word_distance`` are within their
    thresholds, which are relaxed for short texts to allow for sampling noise.

    Null and empty texts have zero words and null distances, and fail. Without a large enough
    reference profile, distances are null and only the base rules apply. Ties among common words are
    broken by code point order. Long texts are not truncated, and duplicate rows are counted and
    assessed independently. Empty input yields empty output. Other columns are preserved, but an
    existing ``quality`` column is overwritten.
    """
    has_enough_words = _total(col("word_counts")) >= limits.min_reference_words
    references = build_language_profiles(docs) if references is None else references
    references = materialize(references.where(has_enough_words))
    if references.count() <= MAX_BROADCAST_LANGUAGES:
        references = broadcast(references)

    # Spark corrupts the output of ``inline`` if a field of ``row`` is overwritten and never read.
    rows = docs.drop("quality").select(
        empty_if_null("lang").alias("lang"),
        empty_if_null("text").alias("text"),
        struct("*").alias("row"),
    )
    metrics_expr = let(split_words("text"), _compute_metrics)
    quality = let(metrics_expr, lambda metrics: _apply_quality_rules(metrics, limits))
    output_row = col("row").withField("quality", quality)
    return rows.join(references, "lang", "left").select(inline(array(output_row)))


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Return the base-2 distance between two histograms, or null if either is null or empty."""

    def normalise(histogram: Column) -> Column:
        return let(
            _total(histogram),
            lambda n: transform(histogram, lambda c: try_divide(c, n)),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    terms = zip_with(
        let(counts, normalise),
        let(reference, normalise),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return sqrt(F.abs(aggregate(terms, lit(0.0), lambda acc, x: acc + x)) / 2)


def _total(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("bigint"), lambda acc, x: acc + x)


def _count_word_chars(words: Column) -> Column:
    return length(concat_ws("", words)).cast("bigint")


def _char_and_word_counts(words: Column) -> Column:
    """Return the character histogram of ``text`` with the word count appended."""
    return array_append(
        let(_count_word_chars(words), _char_histogram), F.size(words).cast("bigint")
    )


def _char_histogram(word_chars: Column) -> Column:
    """Count ``text`` characters by class, first stripping plain letters and spaces for speed."""

    def append_other_bins(stripped: Column, tracked: Column) -> Column:
        n_plain = word_chars - length(stripped)
        n_spaces = length("text") - word_chars
        return concat(
            tracked, array(n_plain, n_spaces, length(stripped) - _total(tracked))
        )

    def count_by_class(stripped: Column) -> Column:
        counts = [
            length(regexp_replace(stripped, f"[^{chars}]+", ""))
            for chars in _TRACKED_CHAR_CLASSES
        ]
        return let(
            array(*counts).cast("array<bigint>"),
            lambda tracked: append_other_bins(stripped, tracked),
        )

    return let(regexp_replace("text", _PLAIN_OR_SPACE, ""), count_by_class)


def _word_histogram(words: Column) -> Column:
    def build_histogram(matches: Column) -> Column:
        n_matches = F.size(matches)
        counts = transform(
            "common_words", lambda word: n_matches - F.size(array_remove(matches, word))
        )
        return array_append(counts, F.size(words) - n_matches)

    def is_common(word: Column) -> Column:
        return (length(word) <= MAX_COMMON_WORD_CHARS) & array_contains(
            "common_words", word
        )

    return let(F.filter(words, is_common), build_histogram)


def _count_duplicate_lines() -> Column:
    non_blank_lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"\S"))
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(array_distinct(lines))
    )


def _find_repeat_candidates(words: Column) -> Column:
    """Return start positions of n-grams that share a hash. Hashes sort faster than strings."""

    def sort_key(ngram: Column, start: Column) -> Column:
        return shiftleft(xxhash64(ngram), _POSITION_BITS).bitwiseOR(start)

    def has_same_hash(pair: Column) -> Column:
        return shiftrightunsigned(pair["0"].bitwiseXOR(pair["1"]), _POSITION_BITS) == 0

    def extract_positions(pairs: Column) -> Column:
        keys = array_union(pairs["0"], pairs["1"])
        return transform(
            keys, lambda key: key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        )

    sorted_keys = sort_array(
        transform(_sliding_windows(words, _REPEAT_WINDOW), sort_key)
    )
    return let(
        F.filter(
            let(sorted_keys, lambda keys: _sliding_windows(keys, 2)), has_same_hash
        ),
        extract_positions,
    )


def _sliding_windows(values: Column, size: int) -> Column:
    """Return each window of ``size`` consecutive values as a struct with fields "0", "1", etc."""
    n_windows = greatest(F.size(values) - size + 1, lit(0))
    return arrays_zip(
        *[F.slice(values, offset + 1, n_windows) for offset in range(size)]
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to avoid a quadratic search."""

    def ngram_at(start: Column) -> Column:
        phrase = concat_ws(
            " ", *[words[start + offset] for offset in range(_REPEAT_WINDOW)]
        )
        return struct(phrase.alias("phrase"), start.alias("first"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_phrase, next_phrase = (
                get(sorted_ngrams, index + offset)["phrase"] for offset in (-1, 1)
            )
            return (ngram["phrase"] == prev_phrase) | (ngram["phrase"] == next_phrase)

        starts = F.filter(sorted_ngrams, is_duplicate)["first"]
        positions = transform(
            starts, lambda start: sequence(start, start + _REPEAT_WINDOW - 1)
        )
        return F.size(array_distinct(flatten(positions)))

    return let(
        sort_array(transform(_find_repeat_candidates(words), ngram_at)),
        count_covered_words,
    )


def _compute_metrics(words: Column) -> Column:
    def build_struct(word_chars: Column, char_counts: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": char_counts[0],
            "n_dup_lines": _count_duplicate_lines(),
            "n_repeat_words": _count_repeated_words(words),
        }
        word_distance = jensen_shannon_distance(
            _word_histogram(words), col("word_counts")
        )
        return struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()],
            jensen_shannon_distance(char_counts, col("char_counts")).alias(
                "char_distance"
            ),
            word_distance.alias("word_distance"),
        )

    return let(
        _count_word_chars(words),
        lambda n: let(
            _char_histogram(n), lambda char_counts: build_struct(n, char_counts)
        ),
    )


def _apply_quality_rules(metrics: Column, limits: QualityThresholds) -> Column:
    n_words = metrics["n_words"]

    def exceeds_threshold(metric_name: str, threshold: float, n_bins: int) -> Column:
        # Approximate expected divergence of a sample of n_words drawn from the reference itself.
        sampling_noise = try_divide(lit(n_bins / (8 * log(2))), n_words)
        return coalesce(
            metrics[metric_name] ** 2 > threshold**2 + sampling_noise, lit(False)
        )

    is_repetitive = (
        100 * metrics["n_repeat_words"] > limits.max_repeat_percent * n_words
    )
    base_failed = (n_words < limits.min_words) | is_repetitive
    is_char_outlier = exceeds_threshold(
        "char_distance", limits.max_char_distance, len(_TRACKED_CHAR_CLASSES)
    )
    is_word_outlier = exceeds_threshold(
        "word_distance", limits.max_word_distance, N_COMMON_WORDS
    )
    quality = metrics.withField("base_failed", base_failed)
    return quality.withField("kept", ~(base_failed | is_char_outlier | is_word_outlier))
