"""Tests for text cleaning, tokenization and term counting."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from sentimill.functions import text
from sentimill.operators.terms import term_counts, with_terms
from sentimill.sources.literal_rows import create_dataframe
from tests.support.brute_force import count_terms, tokenize_review
from tests.support.comparison import assert_same_rows, collect_rows


def evaluate_expression(spark, expression, texts):
    df = create_dataframe(spark, [{"text": raw} for raw in texts], "text string")
    return [value for (value,) in collect_rows(df.select(expression))]


def random_texts(count):
    # Synthetic fragments for building deliberately malformed text.
    fragments = [*"<<>>aB \n1_é'", "İ", "😀", "\xa0", "\x1f", "<br>", "&amp;", "good"]
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]


@pytest.mark.parametrize(
    ("raw", "expected"),
    [
        (None, ""),
        ("12345 !!!", ""),
        ("<br\n/>x<y z", "x y z"),
        ("<>a<>", "a"),
        ("café naïve", "caf na ve"),
        ("İstanbul", "i stanbul"),
        ("Tom &amp; NA", "tom amp na"),
    ],
)
def test_tokenization_edge_cases(spark, raw, expected):
    assert evaluate_expression(spark, text.words("text"), [raw]) == [expected.split()]


def test_tokenization_matches_python_reference_on_random_text(spark):
    texts = random_texts(3_000)
    assert evaluate_expression(spark, text.words("text"), texts) == [
        tokenize_review(None, raw) for raw in texts
    ]


def test_cleaning_is_idempotent(spark):
    cleaned_once = text.words("text")
    cleaned_twice = text.words(text.text_features(cleaned_once)["clean_doc"])
    assert all(
        evaluate_expression(spark, cleaned_once == cleaned_twice, random_texts(500))
    )


def test_cleaning_scales_to_a_million_unclosed_tags(spark):
    assert evaluate_expression(
        spark, text.words("text"), ["<" * 1_000_000 + "end"]
    ) == [["end"]]


def test_whitespace_handling_matches_python(spark):
    assert set(text.WHITE_SPACE) == set(filter(str.isspace, map(chr, range(0x110000))))
    texts = random_texts(500) + [
        f"{space}a{space}b{space}" for space in text.WHITE_SPACE
    ]
    assert evaluate_expression(spark, text.pieces("text"), texts) == [
        raw.split() for raw in texts
    ]
    assert evaluate_expression(spark, text.strip("text"), texts) == [
        raw.strip() for raw in texts
    ]
    assert evaluate_expression(spark, text.is_blank("text"), texts) == [
        not raw.strip() for raw in texts
    ]


def test_fingerprint_distinguishes_field_boundaries_and_nulls(spark):
    pairs = [
        ("ab", ""),
        ("a", "b"),
        ("", "ab"),
        (None, "ab"),
        ("ab", None),
        ("-", "ab"),
    ]
    df = create_dataframe(
        spark, [{"x": x, "y": y} for x, y in pairs * 2], "x string, y string"
    )
    assert df.select(text.fingerprint("x", "y")).distinct().count() == len(pairs)


@pytest.mark.parametrize(
    ("document", "pairs"),
    [
        ("not a gift", ["not gift"]),
        ("i a so b c so so x", ["so so", "so so"]),
        ("a gift", []),
        ("a b", []),
    ],
)
def test_bigrams_skip_single_letter_tokens(spark, document, pairs):
    documents_df = spark.range(1).select(lit(document.split()).alias("words"))
    assert with_terms(documents_df, 2).first().terms == document.split() + pairs


def test_only_unigrams_and_bigrams_are_supported(spark):
    with pytest.raises(ValueError, match="1 or 2"):
        with_terms(spark.range(1), 3)


def test_term_counts_on_long_document_with_varied_term_frequencies(spark):
    frequencies = [*range(1, 40), 1_023, 1_024, 1_025, 1_026, 90_000, *[3] * 30_000]
    words = [
        f"w{index}"
        for index, frequency in enumerate(frequencies)
        for _ in range(frequency)
    ]
    random.Random(2).shuffle(words)
    documents_df = create_dataframe(spark, [{"words": words}], "words array<string>")
    assert_same_rows(term_counts(documents_df), Counter(words).items())
    assert_same_rows(
        term_counts(documents_df, 2), count_terms(words, pairs=True).items()
    )


def test_term_counts_keeps_one_row_for_empty_document(spark):
    documents_df = create_dataframe(
        spark, [{"id": 1, "words": []}], "id int, words array<string>"
    )
    assert collect_rows(term_counts(documents_df, 2)) == [(1, None, None)]
