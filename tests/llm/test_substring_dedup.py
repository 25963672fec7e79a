"""Test suffix automata and substring deduplication against a brute-force window search."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sentimill.llm.queries import repeated_passage_removals
from sentimill.llm.substring_dedup import remove_repeated_passages, find_repeated_spans
from sentimill.llm.suffix_automaton import SuffixAutomaton
from sentimill.llm.words import Words
from tests.llm import brute_force
from tests.llm.rows import (
    EDGE_CASE_DOCS,
    documents,
    conflicting_columns_preserved,
    load_documents,
    write_incompressible_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.comparison import assert_same_rows, collect_rows
from tests.support.work import recorded_work


def assert_dedup_matches_brute_force(result, docs, window=50):
    actual = [
        (doc_id, brute_force.words(text))
        for doc_id, text in collect_rows(result["doc_id", "text"])
    ]
    expected = [
        (doc_id, kept_words)
        for doc_id, _, kept_words in brute_force.remove_repeated_spans(docs, window)
    ]
    assert_same_rows(actual, expected)


@settings(deadline=None, database=None)
@given(
    *[
        st.lists(st.text(alphabet, max_size=14), min_size=1, max_size=3)
        for alphabet in ("abc", "abcd")
    ]
)
def test_matching_statistics_return_longest_matching_suffix_lengths(references, texts):
    def as_words(strings):
        return pa.array([" ".join(letters) for letters in strings])

    automaton = SuffixAutomaton.load(SuffixAutomaton.serialise(as_words(references)))
    expected = [
        max(
            n
            for n in range(end + 1)
            if any(text[end - n : end] in reference for reference in references)
        )
        for text in texts
        for end in range(1, len(text) + 1)
    ]
    assert automaton.matching_statistics(Words(as_words(texts))).tolist() == expected


@pytest.mark.parametrize(
    "max_broadcast_bytes", [0, 1 << 20], ids=["in lanes", "in place"]
)
@pytest.mark.parametrize(("window", "vocabulary"), [(1, 300), (6, 4), (9, 2)])
def test_deduplicates_heavily_overlapping_texts_across_shards(
    spark, many_partitions, max_broadcast_bytes, window, vocabulary
):
    rng = random.Random(window)
    docs = [
        (rng.randrange(70), random_text(seed, rng.randrange(45), vocabulary))
        for seed in range(60)
    ]
    options = {
        "window": window,
        "shard_words": 40,
        "max_broadcast_bytes": max_broadcast_bytes,
    }
    result = remove_repeated_passages(documents(spark, docs), **options)
    assert_dedup_matches_brute_force(result, docs, window)


def test_removes_fifty_word_passages_and_preserves_remaining_layout(spark):
    passage = random_text(1, 50)
    short_passage = random_text(1, 49)
    docs = [
        (1, f"{passage}\n{passage}"),
        (2, f" Title\n\n{passage}  the\tend "),
        (3, f"Größe: {short_passage}"),
        (4, f"😀 {passage}\n"),
        (5, passage.upper()),
    ]
    result = remove_repeated_passages(documents(spark, docs))
    trimmed_docs = {2: " Title\n\nthe\tend ", 4: "😀"}
    expected = [
        (
            doc_id,
            trimmed_docs.get(doc_id, text),
            [{"start": 1, "end": 51}] * (doc_id in trimmed_docs),
        )
        for doc_id, text in docs
    ]
    assert_same_rows(result["doc_id", "text", "removed_spans"], expected)


@pytest.mark.parametrize(
    "docs",
    [
        [*EDGE_CASE_DOCS, (40, f"new {random_text(7, 30_000)}"), (41, "la " * 60)],
        EDGE_CASE_DOCS[:6],
        [],
    ],
    ids=["odd", "short", "none"],
)
def test_edge_case_rows_match_brute_force(spark, docs):
    result = remove_repeated_passages(with_conflicting_columns(documents(spark, docs)))
    assert_dedup_matches_brute_force(result, docs)
    assert result.where("text IS NULL").count() == sum(text is None for _, text in docs)
    assert not docs or conflicting_columns_preserved(result)


def test_sample_corpus_matches_brute_force(spark, sample_data):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(kept_words),
            brute_force.digest(" ".join(kept_words)),
        )
        for doc_id, n_words, kept_words in brute_force.remove_repeated_spans(
            load_documents(sample_data)
        )
    ]
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert_same_rows(repeated_passage_removals(spark, sample_data), expected)


def test_span_search_shuffles_texts_once(spark, data, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df, n_bytes = write_incompressible_documents(
        spark, data, ending=random_text(1, 50)
    )
    with recorded_work(spark) as metrics:
        assert find_repeated_spans(docs_df).count() == docs_df.count() - 1
    assert metrics.shuffled_bytes() < 1.5 * n_bytes


def test_releases_broadcast_automata_after_search(spark, monkeypatch):
    original_broadcast = spark.sparkContext.broadcast
    broadcasts = []

    def broadcast_spy(value):
        broadcasts.append(original_broadcast(value))
        return broadcasts[-1]

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    spans_df = find_repeated_spans(
        documents(spark, [(1, random_text(1, 60)), (2, random_text(1, 55))])
    )
    assert broadcasts and not any(
        broadcast._jbroadcast.isValid() for broadcast in broadcasts
    )
    assert_same_rows(spans_df["doc_id", "spans"], [(2, [{"start": 0, "end": 55}])])
