"""Tests for single-model training against exact brute-force reference solutions."""

import json

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import spark_partition_id

from sentimill.operators import logistic
from sentimill.operators.documents import review_documents
from sentimill.operators.scoring import score
from sentimill.operators.tfidf import compute_tfidf_weights
from sentimill.operators.vocabulary import Vocabulary
from sentimill.plans import training
from sentimill.plans.evaluation_sql import AUDITED_PREDICTIONS
from sentimill.plans.vocabulary import bigram_vocabulary
from sentimill.sources.model_registry import ModelRegistry
from sentimill.sources.sinks import read_published
from sentimill.sources.tables import read_table
from tests.support import brute_force
from tests.support.comparison import assert_same_rows, collect_rows, run_sql
from tests.support.tables import (
    MODELS,
    make_audit_label,
    load_deployed_terms,
    feature,
    golden,
    load_rows,
    make_prediction,
    write_tables,
)


def load_training_data(data_dir):
    rows = [
        row
        for row in load_rows(data_dir, "review_features")
        if row["sentiment"] in (0, 1)
    ]
    documents = [brute_force.tokenize_clean_doc(row["clean_doc"]) for row in rows]
    return documents, np.array([row["sentiment"] for row in rows])


def load_golden_cases(data_dir):
    cases = load_rows(data_dir, "golden_reviews")
    return cases, [
        brute_force.tokenize_review(case["title"], case["review_text"])
        for case in cases
    ]


def assert_minimises_objective(coefficients, documents, labels, idf):
    matrix = brute_force.design_matrix(documents, idf)
    problem = matrix, labels, brute_force.balanced_weights(labels)
    fitted_params = (
        np.array([coefficients[term] for term in idf]),
        coefficients["(intercept)"],
    )
    minimum = brute_force.objective(*problem, *brute_force.fit_exact_logistic(*problem))
    assert brute_force.objective(*problem, *fitted_params) == pytest.approx(
        minimum, rel=1e-7
    )


@pytest.mark.parametrize("folder", ["sample_data", "odd_data"])
def test_logistic_regression_minimises_objective(spark, request, folder, out):
    folder = request.getfixturevalue(folder)
    documents, labels = load_training_data(folder)
    idf = brute_force.fit_idf(documents, pairs=False, cap=5_000)
    result = training.train_logistic_regression(spark, folder, out)

    assert_same_rows(
        result.select("term", "idf"), [*idf.items(), ("(intercept)", None)]
    )
    assert_minimises_objective(
        dict(collect_rows(result.select("term", "coef"))), documents, labels, idf
    )
    saved_model = ModelRegistry(spark, out).load("logistic_regression")
    assert (saved_model.lineage["stopped_by"], saved_model.lineage["C"]) == (
        "convergence",
        1.0,
    )
    assert_same_rows(
        saved_model.vocabulary.terms, collect_rows(result.where("idf IS NOT NULL"))
    )


@pytest.mark.parametrize(
    "scaled", [True, False], ids=["with the scaling row", "without"]
)
def test_multi_partition_fit_minimises_objective(
    spark, small_data, monkeypatch, scaled
):
    partition_counts = []

    def fit_spy(estimator, train_df, original_fit=LogisticRegression.fit):
        partition_counts.append(
            train_df.select(spark_partition_id()).distinct().count()
        )
        return original_fit(estimator, train_df)

    monkeypatch.setattr(LogisticRegression, "fit", fit_spy)
    monkeypatch.setattr(logistic, "_ROWS_PER_TASK", 30)
    if not scaled:
        scaling_row = logistic._scaling_row
        monkeypatch.setattr(
            logistic, "_scaling_row", lambda *args: scaling_row(*args).limit(0)
        )
        monkeypatch.setattr(logistic, "TOLERANCE", 1e-9)

    result = training.train_logistic_regression(spark, small_data)
    documents, labels = load_training_data(small_data)
    idf = brute_force.fit_idf(documents, pairs=False, cap=5_000)
    assert partition_counts[0] > 1
    assert_minimises_objective(
        dict(collect_rows(result.select("term", "coef"))), documents, labels, idf
    )


def test_lineage_records_stop_at_iteration_limit(spark, small_data, out):
    training.train_logistic_regression(spark, small_data, out, max_iterations=2)
    lineage = ModelRegistry(spark, out).lineage("logistic_regression")
    assert (lineage["stopped_by"], lineage["iterations"]) == ("iteration_limit", 2)


def test_empty_vocabulary_fits_intercept_only(spark, data):
    write_tables(
        data,
        review_features=[feature(1, "a", 0), feature(2, "", 0), feature(3, "hi", 1)],
    )
    ((term, idf, coef),) = collect_rows(training.train_logistic_regression(spark, data))
    assert (term, idf, coef) == ("(intercept)", None, pytest.approx(0, abs=1e-6))


def test_bigram_model_scores_match_exact_solution(spark, sample_data):
    cases, test_docs = load_golden_cases(sample_data)
    expected = brute_force.logistic_scores(
        *load_training_data(sample_data), test_docs, pairs=True, cap=20_000
    )
    result = training.bigram_logistic_golden_scores(spark, sample_data).collect()
    actual = {row.case_id: row.positive_probability for row in result}
    assert [actual[case["case_id"]] for case in cases] == pytest.approx(
        expected, abs=1e-3
    )
    assert all(
        (row.sentiment == "positive") == (row.positive_probability > 0.5)
        for row in result
    )


def test_class_weight_ablation_metrics_match_exact_solutions(spark, sample_data):
    cases, test_docs = load_golden_cases(sample_data)
    labels = np.array([case["expected_sentiment"] for case in cases])
    is_positive = labels == "positive"
    is_negative = labels == "negative"
    expected = []
    for weighting in ("balanced", "none"):
        scores = brute_force.logistic_scores(
            *load_training_data(sample_data),
            test_docs,
            False,
            5_000,
            balanced=weighting == "balanced",
        )
        tp, fp = (
            int(np.sum((scores > 0.5) & mask)) for mask in (is_positive, is_negative)
        )
        class_counts = int(is_positive.sum()), int(is_negative.sum())
        expected.append(
            (
                weighting,
                *class_counts,
                tp,
                fp,
                tp / class_counts[0],
                tp / max(tp + fp, 1),
            )
        )
    assert_same_rows(training.class_weight_ablation(spark, sample_data), expected)


def test_refit_reuses_vocabulary_and_registers_candidate(spark, sample_data, out):
    audited_rows = collect_rows(
        run_sql(
            f"SELECT clean_doc, actual::INT FROM {AUDITED_PREDICTIONS}", sample_data
        )
    )
    terms = load_deployed_terms(sample_data)
    result = training.refit_deployed_model(spark, sample_data, out)

    assert_minimises_objective(
        dict(collect_rows(result.select("term", "new_coef"))),
        [brute_force.tokenize_clean_doc(clean_doc) for clean_doc, _ in audited_rows],
        np.array([label for _, label in audited_rows]),
        {row["term"]: row["idf"] for row in terms},
    )
    deployed = ModelRegistry(spark, sample_data).load("deployed")
    old_coefs = [
        *((row["term"], row["coef"]) for row in terms),
        ("(intercept)", deployed.intercept),
    ]
    assert_same_rows(result.select("term", "old_coef"), old_coefs)
    registry = ModelRegistry(spark, out)
    assert registry.lineage("candidate")["refitted_from"] == deployed.version
    assert not registry.has("deployed")


def test_reloaded_naive_bayes_scores_match_freshly_trained_model(
    spark, small_data, out
):
    training.train_naive_bayes(spark, small_data, out)
    cases_df = review_documents(
        read_table(spark, small_data, "golden_reviews"), "case_id"
    )
    actual_df = score(cases_df, ModelRegistry(spark, out).load("naive_bayes"))
    expected_df = training.naive_bayes_golden_scores(spark, small_data)
    assert_same_rows(actual_df.select(*expected_df.columns), collect_rows(expected_df))


def test_saved_vocabulary_yields_tfidf_weights_for_new_text(spark, data, out):
    rows = [feature(1, "not good", 0), feature(2, "not good", 1)]
    write_tables(
        data, review_features=rows, golden_reviews=[golden(1, "Not a good one", None)]
    )
    bigram_vocabulary(spark, data, out)
    saved_vocabulary = Vocabulary.of(
        read_published(spark, out / "vocabularies" / "words_and_pairs")
    )
    cases_df = review_documents(read_table(spark, data, "golden_reviews"), "case_id")
    weights_df = compute_tfidf_weights(cases_df, "case_id", saved_vocabulary).select(
        "term", "weight"
    )
    assert_same_rows(
        weights_df, [(term, 3**-0.5) for term in ("not", "good", "not good")]
    )


@pytest.mark.parametrize(
    "job",
    [
        training.train_logistic_regression,
        training.naive_bayes_golden_scores,
        training.bigram_logistic_golden_scores,
        training.class_weight_ablation,
        training.refit_deployed_model,
    ],
)
def test_single_class_input_returns_empty_result_with_same_schema(
    spark, odd_data, data, job
):
    write_tables(
        data,
        review_features=[feature(1, "bad lamp", 0), feature(2, "bad lamp", 0)],
        golden_reviews=[golden(1, "bad", "negative")],
        prediction_log=[make_prediction(1)],
        audit_labels=[make_audit_label(1, "negative")],
        **MODELS,
    )
    result = job(spark, data)
    assert result.isEmpty()
    assert result.dtypes == job(spark, odd_data).dtypes


def test_stratified_split_is_written_with_seed_and_row_counts(spark, odd_data, out):
    split_df = training.stratified_split(spark, odd_data, out)
    assert_same_rows(
        split_df.groupBy("split_name").count(), [("train", 8), ("test", 3)]
    )
    (version_dir,) = (out / "split").iterdir()
    metadata = json.loads((version_dir / "_split.json").read_text())
    assert metadata == {"seed": 42, "n_train": 8, "n_test": 3}
    assert (
        spark.read.parquet(str(version_dir / "split_name=test"))
        .select("clean_doc")
        .count()
        == 3
    )
