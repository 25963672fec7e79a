"""Test validation, profiling, features and vocabularies against hand-computed results."""

from math import hypot, log, sqrt

from sentimill.plans import (
    data_issues,
    features,
    ingestion,
    profiling,
    training,
    validation,
    vocabulary,
)
from sentimill.streaming.reviews import stream_validate_reviews
from tests.support.comparison import assert_same_rows
from tests.support.tables import (
    MODELS,
    feature,
    golden,
    make_prediction,
    request,
    review,
    write_tables,
)


def write_raw_reviews(data_dir, **columns):
    """Write raw reviews numbered from 1, overriding valid defaults with the given column values."""
    overrides = [
        dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
    ]
    return write_tables(
        data_dir, raw_reviews=[review(n, **row) for n, row in enumerate(overrides, 1)]
    )


def l2_normalize(**weights):
    return [
        (term.replace("_", " "), value / hypot(*weights.values()))
        for term, value in weights.items()
    ]


def test_schema_rules_at_boundary_values(spark, data):
    write_raw_reviews(
        data,
        review_id=[" ", None, "", "x"],
        title=["é" * 500, "t" * 501, None, ""],
        review_text=["😀" * 10_000, None, "", "b" * 10_001],
        sentiment=["1.0", None, "", "2"],
    )
    first_row_by_rule = {
        "id_null": 2,
        "title_too_long": 2,
        "text_null": 2,
        "label_null": 2,
        "id_empty": 3,
        "text_empty": 3,
        "label_not_number": 3,
        "text_too_long": 4,
        "label_not_binary": 4,
    }
    violations = [(rule, 1, 25.0, row_no) for rule, row_no in first_row_by_rule.items()]
    assert_same_rows(data_issues.schema_rule_violations(spark, data), violations)
    assert_same_rows(
        data_issues.list_schema_errors(spark, data),
        zip(first_row_by_rule.values(), first_row_by_rule),
    )
    assert_same_rows(
        validation.quarantine_invalid_reviews(spark, data),
        [
            (2, 1, None, "id_missing,title_too_long,text_missing,label_invalid", 4),
            (3, 1, "", "id_missing,text_missing,label_invalid", 3),
            (4, 1, "x", "text_too_long,label_invalid", 2),
        ],
    )
    assert_same_rows(
        stream_validate_reviews(spark, data), [(1, 4, 1, 3, 0, 1, "FAILED")]
    )


def test_labelled_lines(spark, data):
    texts = ["ok\t1", "", "ok\t1", "NA\t2", "né", "a\tb\t0"]
    write_tables(
        data,
        labelled_lines=[{"line_no": n, "line_text": t} for n, t in enumerate(texts, 1)],
    )
    assert_same_rows(
        ingestion.parse_labelled_lines(spark, data),
        [
            (1, "ok", 1.0, False),
            (3, "ok", 1.0, False),
            (4, None, 2.0, False),
            (5, "né", None, False),
            (6, None, None, True),
        ],
    )
    validation_summary = (4, 1, 2, 2, 1, 1, 0, 0, False, "FAILED", True)
    assert_same_rows(
        validation.validate_labelled_text(spark, data), [validation_summary]
    )
    first_line_by_rule = {
        "text_null": 4,
        "label_not_binary": 4,
        "label_null": 5,
        "extra_columns": 6,
    }
    assert_same_rows(
        data_issues.labelled_line_rule_violations(spark, data).where("violations > 0"),
        [(rule, 1, 20.0, line_no) for rule, line_no in first_line_by_rule.items()],
    )


def test_missing_values_and_column_types(spark, data):
    write_raw_reviews(
        data,
        title=[None, "", "NA", " NA", "na"],
        rating=["1", "-2", "3.5", "", "4"],
        reviewer_name=[None] * 5,
    )
    assert_same_rows(
        data_issues.missing_values_by_column(spark, data),
        [
            ("title", 1, 1, 1, 3, 60.0),
            ("rating", 0, 1, 0, 1, 20.0),
            ("reviewer_name", 5, 0, 0, 5, 100.0),
        ],
    )
    assert_same_rows(
        data_issues.column_type_summary(spark, data),
        [
            (1, "review_id", 5, 0, 0, 0, 5, "text", 2),
            (1, "reviewer_name", 5, 5, 0, 0, 0, "blank", None),
            (1, "rating", 5, 1, 3, 1, 0, "decimal", 3),
            (1, "title", 5, 2, 0, 0, 3, "text", 3),
            (1, "review_text", 5, 0, 0, 0, 5, "text", 15),
            (1, "sentiment", 5, 0, 5, 0, 0, "integer", 1),
        ],
    )


def test_duplicate_ids_and_texts(spark, data):
    write_raw_reviews(
        data,
        review_id=["a", "a", "a", "A", None, None],
        data_version=[1, 1, 2, 2, 2, 2],
        title=[None, "", "", "N/A", "x", "x"],
        review_text=["same", "same", "same", " same ", "y", "Y"],
        sentiment=["1", "1", "1", "1.0", None, None],
    )
    duplicate_ids = [("a", 3, 2, 2, 2, 1, 3), (None, 2, 1, 2, 1, 5, 6)]
    assert_same_rows(data_issues.duplicate_review_ids(spark, data), duplicate_ids)
    assert_same_rows(
        data_issues.duplicate_review_texts(spark, data), [(1, "same", 1.0, 4, 3, 2)]
    )


def test_length_equal_to_iqr_fence_is_not_outlier(spark, data):
    lengths = [3, 4, 10, 11, 12, 13, 14, 20, 21]
    write_raw_reviews(data, review_text=[*("é" * length for length in lengths), None])
    outliers = [(1, "r1", 3, "short", 4.0, 20.0), (9, "r9", 21, "long", 4.0, 20.0)]
    assert_same_rows(data_issues.length_outlier_reviews(spark, data), outliers)
    fences = (1, 9, 10.0, 14.0, 4.0, 20.0, 1, 1)
    assert_same_rows(data_issues.length_fences_by_delivery(spark, data), [fences])
    non_ascii_summary = (1, 10, 9, 90.0, 1, 2, 3, 4, 5)
    assert_same_rows(
        data_issues.non_ascii_by_delivery(spark, data), [non_ascii_summary]
    )
    status = (1, 10, 1, 1, 0, 2, "FAILED", True)
    assert_same_rows(validation.validation_status_by_delivery(spark, data), [status])


def test_labels_by_class_rating_and_reviewer(spark, data):
    write_raw_reviews(
        data,
        sentiment=["0", "0.0", "1.0", "yes", None],
        rating=["1", "1", "1", "5", " 5"],
        reviewer_name=["Al", "Al", "al", None, None],
        review_text=["ab", "abcde", "a", None, None],
    )
    assert_same_rows(
        data_issues.label_balance(spark, data),
        [
            ("0", 1, 2, 40.0, False, True),
            ("1", 2, 1, 20.0, False, True),
            ("yes", 3, 1, 20.0, False, True),
        ],
    )
    assert_same_rows(
        profiling.rating_label_crosstab(spark, data),
        [(1, 3, 2, 1, 0, 1 / 3), (5, 1, 0, 0, 1, None), (None, 1, 0, 0, 1, None)],
    )
    assert_same_rows(
        profiling.reviewer_label_profile(spark, data),
        [
            ("Al", 2, 0.4, 2, 2, 2, 0, 3.5),
            ("al", 1, 0.2, 1, 1, 0, 1, 1.0),
            (None, 2, 0.4, 2, 0, 0, 0, None),
        ],
    )


def test_text_statistics_and_frequent_words(spark, data):
    write_raw_reviews(
        data,
        title=["Top", "NA", None],
        review_text=["top\xa0lamp ", "café bad", None],
        sentiment=["1", "0.0", "x"],
    )
    assert_same_rows(
        profiling.review_text_statistics(spark, data),
        [
            (1, "Top top\xa0lamp", 1.0, 12, 3, 10 / 3),
            (2, "café bad", 0.0, 8, 2, 3.5),
            (3, "", None, 0, 0, 0.0),
        ],
    )
    length_stats = (20 / 3, sqrt(112 / 3), 0, 4.0, 8.0, 10.0, 12)
    assert_same_rows(
        profiling.describe_text_lengths(spark, data),
        [
            ("char_length", "all", 3, *length_stats),
            ("char_length", "positive", 1, 12.0, None, 12, 12.0, 12.0, 12.0, 12),
            ("char_length", "negative", 1, 8.0, None, 8, 8.0, 8.0, 8.0, 8),
            ("word_count", "all", 3, 5 / 3, sqrt(7 / 3), 0, 1.0, 2.0, 2.5, 3),
            ("word_count", "positive", 1, 3.0, None, 3, 3.0, 3.0, 3.0, 3),
            ("word_count", "negative", 1, 2.0, None, 2, 2.0, 2.0, 2.0, 2),
        ],
    )
    profile = (3, 0, 1, 1, 1, 2, *length_stats, "top bad lamp")
    assert_same_rows(profiling.profile_reviews(spark, data), [profile])
    assert_same_rows(
        profiling.top_words(spark, data), [("top", 1, 2), ("bad", 2, 1), ("lamp", 3, 1)]
    )
    assert_same_rows(
        profiling.top_words_by_sentiment(spark, data),
        [
            (1, "top", 1, 2, 2 / 3, 0),
            (1, "lamp", 2, 1, 1 / 3, 0),
            (0, "bad", 1, 1, 1.0, 0),
        ],
    )


def test_feature_yield_html_cleaning_and_training_serving_skew(spark, data):
    write_raw_reviews(
        data,
        title=[None] * 4,
        review_text=["a b", "<b>Ok</b>", "12", None],
        sentiment=["2", "1", "1", "0"],
    )
    pages = [{"page_id": 1, "html": "<p\nid=x>Caf&eacute; naïve <"}, {"page_id": 2}]
    predictions = [
        make_prediction(1),
        make_prediction(2, clean_doc="Bad lamp"),
        make_prediction(3, n_words=3, n_chars=9),
    ]
    write_tables(data, pages=pages, prediction_log=predictions)

    assert_same_rows(
        features.feature_yield_by_delivery(spark, data),
        [(1, 4, 2, 2, 50.0, 1, 1, 1.5, 2.5)],
    )
    assert_same_rows(
        features.clean_html_pages(spark, data),
        [(1, "caf eacute na ve", 4, 16), (2, "", 0, 0)],
    )
    assert_same_rows(
        features.training_serving_skew_audit(spark, data),
        [("1.0", 3, 1, 1, 1, 2, 2 / 3, 2)],
    )


def test_term_counts_vocabularies_and_tfidf_weights(spark, data):
    documents = [
        ("no a go go", 0),
        ("no go", 1),
        ("no", 0),
        ("a", 0),
        ("up up up", None),
    ]
    predictions = [
        make_prediction(1, clean_doc="no a up go"),
        make_prediction(2, clean_doc=""),
    ]
    rows = [
        feature(feature_id, *document)
        for feature_id, document in enumerate(documents, 1)
    ]
    write_tables(data, review_features=rows, prediction_log=predictions)
    idf_two_docs = 1 + log(5 / 3)
    idf_three_docs = 1 + log(5 / 4)

    assert_same_rows(
        vocabulary.document_term_counts(spark, data).where("feature_id IN (1, 4, 5)"),
        [
            (1, "no", 1, 1),
            (1, "go", 1, 2),
            (1, "no go", 2, 1),
            (1, "go go", 2, 1),
            (5, "up", 1, 3),
            (5, "up up", 2, 2),
        ],
    )
    unigrams = [("go", 0, 3, 2, idf_two_docs), ("no", 1, 3, 3, idf_three_docs)]
    assert_same_rows(vocabulary.unigram_vocabulary(spark, data), unigrams)
    assert_same_rows(
        vocabulary.bigram_vocabulary(spark, data),
        [
            ("go", 1, 0, 3, 2, idf_two_docs),
            ("no", 1, 1, 3, 3, idf_three_docs),
            ("no go", 2, 2, 2, 2, idf_two_docs),
        ],
    )
    assert_same_rows(
        vocabulary.tfidf_vectors(spark, data),
        [
            *(
                (1, *entry)
                for entry in l2_normalize(
                    no=idf_three_docs, go=(1 + log(2)) * idf_two_docs
                )
            ),
            *(
                (2, *entry)
                for entry in l2_normalize(no=idf_three_docs, go=idf_two_docs)
            ),
            (3, "no", 1.0),
        ],
    )
    coverage = [(cap, 2, 2, 0.25, 1) for cap in ("5000", "20000", "none")]
    assert_same_rows(vocabulary.vocabulary_cap_coverage(spark, data), coverage)


def test_stored_vocabularies_against_new_text(spark, data):
    write_raw_reviews(
        data,
        title=[None] * 3,
        review_text=["good new new", "good new bad", "lamp"],
        sentiment=["0", "1", "?"],
    )
    write_tables(
        data,
        score_requests=[request(1, "a GOOD good", title="Not")] * 2
        + [request(2, "zzz")],
        **MODELS,
    )

    weights = l2_normalize(good=(1 + log(2)) * 1.25, not_good=3.0)
    expected = [
        (1, term, count, weight) for (term, weight), count in zip(weights, (2, 1))
    ]
    assert_same_rows(vocabulary.vectorize_requests(spark, data), expected)
    assert_same_rows(
        vocabulary.vocabulary_turnover(spark, data),
        [
            ("new", "added", 3, 2, None),
            ("good", "kept", 2, 2, 2.0),
            ("bad", "dropped", 1, 1, -2.0),
            ("lamp", "dropped", 0, 0, 0.25),
            ("not", "dropped", 0, 0, -0.5),
            ("zebra", "dropped", 0, 0, 0.0),
        ],
    )


def test_naive_bayes(spark, data):
    documents = [("no", 0), ("no no", 0), ("", 0), ("go", 1), ("go", 1), ("go", 2)]
    rows = [
        feature(feature_id, *document) for feature_id, document in enumerate(documents)
    ]
    write_tables(
        data,
        review_features=rows,
        golden_reviews=[golden(1, "Go!", None), golden(2, None, None)],
    )
    assert_same_rows(
        training.train_naive_bayes(spark, data),
        [
            (0, "no", 2.0, log(3 / 4), log(3 / 5)),
            (0, "go", 0.0, log(1 / 4), log(3 / 5)),
            (1, "no", 0.0, log(1 / 4), log(2 / 5)),
            (1, "go", 2.0, log(3 / 4), log(2 / 5)),
        ],
    )
    assert_same_rows(
        training.naive_bayes_golden_scores(spark, data), [(1, 2 / 3), (2, 2 / 5)]
    )
