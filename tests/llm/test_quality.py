"""Test quality counts against brute force, distances against NumPy and verdicts against labels."""

from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql.functions import avg, col, lit

from sentimill.llm.quality import (
    N_COMMON_WORDS,
    assess_quality,
    jensen_shannon_distance,
    build_language_profiles,
)
from sentimill.llm.queries import quality_verdicts
from sentimill.llm.tables import read_corpus_table
from tests.llm import brute_force
from tests.llm.rows import (
    EDGE_CASE_DOCS,
    documents,
    conflicting_columns_preserved,
    random_text,
    with_conflicting_columns,
)
from tests.support.comparison import assert_same_rows, collect_rows
from tests.support.tables import load_rows

COUNT_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
CHAR_CLASSES = [
    r"#*$%&|<>",
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r".,;:'\"()\-",
    "!?",
    r"\p{Ll}",
    r"\x09-\x0D ",
]


def distance(counts, reference):
    p, q = (np.array(histogram) / sum(histogram) for histogram in (counts, reference))

    def entropy(probs):
        return -sum(prob * np.log2(prob) for prob in probs if prob)

    return np.sqrt(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2)


def char_histogram(text):
    counts = [len(regex.findall(f"[{chars}]", text)) for chars in CHAR_CLASSES]
    return [*counts, len(text) - sum(counts)]


def word_histogram(text, common_words):
    counts = Counter(brute_force.words(text))
    return [
        *(counts[word] for word in common_words),
        counts.total() - sum(counts[w] for w in common_words),
    ]


@pytest.fixture(scope="module")
def verdicts(spark, sample_data):
    return spark.createDataFrame(quality_verdicts(spark, sample_data).toArrow())


def test_counts_match_brute_force(verdicts, sample_data):
    rows = load_rows(sample_data, "documents")
    expected = [
        (row["doc_id"], *brute_force.quality_counts(row["text"])) for row in rows
    ]
    assert_same_rows(verdicts[COUNT_COLUMNS], expected)


def test_distances_use_all_same_language_documents_as_reference(verdicts, sample_data):
    texts = {
        row["doc_id"]: row["text"]
        for row in load_rows(sample_data, "documents")
        if row["lang"] == "es"
    }
    counts = Counter(brute_force.words(" ".join(texts.values())))
    short_words = [word for word in counts if regex.fullmatch(r"\p{Ll}{1,4}", word)]
    common_words = sorted(short_words, key=lambda word: (-counts[word], word))[
        :N_COMMON_WORDS
    ]
    char_profile = char_histogram("".join(texts.values()))
    word_profile = word_histogram(" ".join(texts.values()), common_words)
    expected = [
        (
            doc_id,
            distance(char_histogram(text), char_profile),
            distance(word_histogram(text, common_words), word_profile),
        )
        for doc_id, text in texts.items()
    ]
    actual = verdicts.where(col("doc_id").isin(list(texts)))
    assert_same_rows(actual["doc_id", "char_distance", "word_distance"], expected)


def test_distances_reject_low_quality_documents_missed_by_base_rules(
    spark, verdicts, sample_data
):
    labelled_df = verdicts.join(
        read_corpus_table(spark, sample_data, "labels"), "doc_id"
    )
    rates_df = labelled_df.groupBy("base_failed", "quality").agg(
        avg(col("kept").cast("int"))
    )
    pass_rates = {
        (failed, quality): rate for failed, quality, rate in collect_rows(rates_df)
    }
    assert pass_rates[False, 1] > 0.98 and pass_rates[False, 0] < 0.15
    assert pass_rates[True, 1] == pass_rates[True, 0] == 0


def test_rejects_documents_with_wrong_language_label(spark, sample_data):
    docs_df = read_corpus_table(spark, sample_data, "documents")
    high_quality_df = docs_df.join(
        read_corpus_table(spark, sample_data, "labels").where("quality = 1"), "doc_id"
    )
    mislabelled_df = high_quality_df.where("lang = 'de' AND n_chars > 2000").withColumn(
        "lang", lit("es")
    )
    kept_flags = collect_rows(
        assess_quality(mislabelled_df, build_language_profiles(docs_df)).select(
            "quality.kept"
        )
    )
    assert set(kept_flags) == {(False,)}


def test_handles_edge_case_rows_and_threshold_boundaries(spark):
    boundary_text = f"{random_text(1, 25)} {random_text(2, 50)} {random_text(1, 25)}"
    docs = [
        *EDGE_CASE_DOCS,
        (20, "a b\n\n \na b\n a b\na b\r\n \na b"),
        (21, random_text(3, 49)),
        (22, random_text(3, 50)),
        (23, boundary_text),
        (24, boundary_text.replace(random_text(2, 50), random_text(2, 49))),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, docs).withColumn("lang", lit(None).cast("string"))
    )
    assessed_df = assess_quality(docs_df)
    result = assessed_df.select("doc_id", "quality.*")
    assert_same_rows(
        result[COUNT_COLUMNS],
        [(doc_id, *brute_force.quality_counts(text)) for doc_id, text in docs],
    )

    by_id = {row.doc_id: row for row in result.collect()}
    assert [by_id[doc_id].base_failed for doc_id in (21, 22, 23, 24)] == [
        True,
        False,
        False,
        True,
    ]
    assert (by_id[1].char_distance, by_id[1].word_distance, by_id[1].kept) == (
        None,
        None,
        False,
    )
    assert conflicting_columns_preserved(assessed_df)
    assert assess_quality(documents(spark, [])).isEmpty()


def test_language_with_insufficient_text_uses_only_base_rules(spark):
    quality = (
        assess_quality(documents(spark, [(1, random_text(1, 60).upper())]))
        .first()
        .quality
    )
    assert (quality.char_distance, quality.word_distance, quality.kept) == (
        None,
        None,
        True,
    )


def test_jensen_shannon_distance_for_equal_disjoint_and_empty_distributions(spark):
    pairs = [([1, 3], [2, 6]), ([4, 0], [0, 9]), ([0, 0], [1, 1])]
    columns = [jensen_shannon_distance(lit(left), lit(right)) for left, right in pairs]
    assert tuple(spark.range(1).select(*columns).first()) == (0.0, 1.0, None)


def test_plan_has_no_hash_shuffle_or_python_udfs(spark, small_data, capsys):
    assess_quality(read_corpus_table(spark, small_data, "documents")).explain()
    assert not regex.search(
        "Python|Arrow|Pandas|Exchange hash", capsys.readouterr().out
    )
