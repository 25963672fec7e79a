"""Vocabulary selection, inverse document frequency (IDF) and term lookups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    log,
    octet_length,
    row_number,
)

from sentimill.execution import materialize
from sentimill.functions.arithmetic import ratio_or_zero, zero_if_null
from sentimill.functions.text import ngram_size
from sentimill.operators.groups import merge_aggregates
from sentimill.operators.terms import (
    explode_words,
    term_counts,
    compute_term_statistics,
)

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Per-entry overhead in a join's hash table, excluding the term's own bytes.
_BYTES_PER_ENTRY = 64


@dataclass(frozen=True)
class TermSettings:
    """Settings for selecting the most frequent terms that meet a minimum document frequency."""

    ngram_max: int
    max_features: int
    min_df: int = 2


WORDS = TermSettings(ngram_max=1, max_features=5_000)
WORDS_AND_PAIRS = TermSettings(ngram_max=2, max_features=20_000)


@dataclass(frozen=True)
class Vocabulary:
    """A table with one row per ``term`` and at least an ``idf`` column, plus size statistics."""

    terms: DataFrame
    size: int
    n_bytes: int
    ngram_max: int

    @classmethod
    def of(cls, terms: DataFrame) -> Vocabulary:
        """Create a vocabulary from a table of terms, computing its size statistics."""
        size, n_bytes, ngram_max = terms.agg(
            count("*"),
            F.sum(octet_length("term") + _BYTES_PER_ENTRY),
            F.max(ngram_size()),
        ).collect()[0]
        return cls(terms, size, n_bytes or 0, ngram_max or 1)

    def lookup(self, *columns: str) -> DataFrame:
        """Return a lookup table of ``term`` and the given columns, with a size-based join hint."""
        return _apply_join_hint(self.terms.select("term", *columns), self.n_bytes)


def select_top_terms(statistics: DataFrame, settings: TermSettings) -> DataFrame:
    """Select the top eligible terms from ``compute_term_statistics``, breaking ties alphabetically.

    A histogram of the counts determines the frequency threshold, so only terms that meet it are
    sorted. ``statistics`` is read twice and should be materialized.
    """
    eligible_terms = statistics.where(
        (col("doc_count") >= settings.min_df) & (ngram_size() <= settings.ngram_max)
    )
    # It takes about k^2/2 words to produce k distinct counts, so the histogram stays small.
    cumulative_count = F.sum("count").over(Window.orderBy(desc("occurrences")))
    histogram = (
        eligible_terms.groupBy("occurrences")
        .count()
        .withColumn("at_least", cumulative_count)
    )
    threshold_df = histogram.where(col("at_least") >= settings.max_features).agg(
        F.max("occurrences")
    )
    candidate_terms = eligible_terms.where(
        col("occurrences") >= zero_if_null(threshold_df.scalar())
    )
    return candidate_terms.orderBy(desc("occurrences"), "term").limit(
        settings.max_features
    )


def choose_vocabulary(
    statistics: DataFrame, n_documents: int, settings: TermSettings
) -> Vocabulary:
    """Select the most frequent terms and add smoothed ``idf`` and alphabetical ``term_index``."""
    # The unpartitioned window only processes the terms that remain after the limit.
    terms = select_top_terms(statistics, settings).select(
        "term",
        ngram_size().alias("ngram"),
        (row_number().over(Window.orderBy("term")) - 1).alias("term_index"),
        "occurrences",
        "doc_count",
        (1 + log((1 + n_documents) / (1 + col("doc_count")))).alias("idf"),
    )
    return Vocabulary.of(materialize(terms))


def fit_vocabulary(
    documents: DataFrame, n_documents: int, settings: TermSettings
) -> Vocabulary:
    """Fit a vocabulary on the documents."""
    statistics = compute_term_statistics(documents, settings.ngram_max)
    filtered_statistics = materialize(
        statistics.where(col("doc_count") >= settings.min_df)
    )
    return choose_vocabulary(filtered_statistics, n_documents, settings)


def join_vocabularies(
    documents: DataFrame, vocabularies: Sequence[Vocabulary], columns: Sequence[str]
) -> DataFrame:
    """Look up the documents' ``term_counts`` in multiple vocabularies with a single left join.

    Column ``c`` of vocabulary ``i`` is added as ``c_i`` and is null for out-of-vocabulary terms.
    """
    term_tables = [
        vocabulary.terms.select(
            "term", *[col(name).alias(f"{name}_{index}") for name in columns]
        )
        for index, vocabulary in enumerate(vocabularies)
    ]
    merged_df = (
        merge_aggregates(term_tables, ["term"])
        if len(term_tables) > 1
        else term_tables[0]
    )
    lookup_df = _apply_join_hint(
        merged_df, sum(vocabulary.n_bytes for vocabulary in vocabularies)
    )
    ngram_max = max(vocabulary.ngram_max for vocabulary in vocabularies)
    return term_counts(documents, ngram_max).join(lookup_df, "term", "left")


def compute_oov_rates(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``words`` with ``oov_rate``, the fraction of words that are out of vocabulary.

    The remaining columns must uniquely identify each document.
    """
    key_columns = [name for name in documents.columns if name != "words"]
    n_words = count("term")
    return (
        explode_words(documents)
        .join(vocabulary.lookup("idf"), "term", "left")
        .groupBy(*key_columns)
        .agg(ratio_or_zero(n_words - count("idf"), n_words).alias("oov_rate"))
    )


def filter_oov_terms(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the rows whose ``term`` is not in the vocabulary."""
    return rows.join(vocabulary.lookup(), "term", "left_anti")


def _apply_join_hint(terms: DataFrame, n_bytes: int) -> DataFrame:
    # Above the broadcast threshold, use a sort-merge join; AQE handles skew from frequent words.
    return broadcast(terms) if n_bytes <= MAX_BROADCAST_BYTES else terms.hint("merge")
