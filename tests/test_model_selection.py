"""Tests for hyperparameter sweeps, cross-validation, retraining and the end-to-end lifecycle."""

import json

import numpy as np
import pytest
from pyspark.sql.functions import col

from sentimill.errors import ConfigurationError, NotEnoughDataError
from sentimill.operators.documents import filter_labelled, stored_documents
from sentimill.operators.scoring import score
from sentimill.operators.stratify import count_rows_by_class, with_folds, with_split
from sentimill.plans import lifecycle, model_selection
from sentimill.plans.shared_sql import IS_ACCEPTED, GOLDEN_CASES, scored_documents
from sentimill.plans.tracking import best_run_per_sweep, experiment_comparison
from sentimill.sources.model_registry import ModelRegistry
from sentimill.sources.tables import read_features, read_table
from tests.support import brute_force
from tests.support.comparison import collect_rows, run_sql
from tests.support.tables import feature, load_rows, write_tables


def exact_scores(train, test, ngram_max, c):
    return brute_force.logistic_scores(
        [row.clean_doc.split() for row in train],
        [row.sentiment for row in train],
        [row.clean_doc.split() for row in test],
        pairs=ngram_max == 2,
        cap={1: 5_000, 2: 20_000}[ngram_max],
        c=c,
    )


@pytest.fixture(scope="module")
def sweep(spark, sample_data, tmp_path_factory):
    out = tmp_path_factory.mktemp("sweep")
    runs = model_selection.train_and_select_model(spark, sample_data, out).collect()
    return {run.run_name: run for run in runs}, out


@pytest.fixture(scope="module")
def split(spark, sample_data):
    labelled_df = filter_labelled(read_features(spark, sample_data))
    return with_split(labelled_df, "feature_id", count_rows_by_class(labelled_df))


@pytest.mark.parametrize(
    ("run_name", "ngram_max", "c"),
    [
        ("run1_logreg_baseline", 1, 1.0),
        ("run2_logreg_strong_reg", 1, 0.1),
        ("run3_logreg_baseline", 2, 1.0),
    ],
)
def test_holdout_metrics_match_brute_force(sweep, split, run_name, ngram_max, c):
    train, test = (
        split.where(col("split_name") == name).collect() for name in ("train", "test")
    )
    scores = exact_scores(train, test, ngram_max, c)
    labels = np.array([row.sentiment == 1 for row in test])
    true_positives = np.sum((scores > 0.5) & labels)

    run = sweep[0][run_name]
    assert (run.n_train, run.n_test) == (len(train), len(test))
    assert run.roc_auc == pytest.approx(brute_force.roc_auc(scores, labels), abs=1e-3)
    assert run.accuracy == pytest.approx(np.mean((scores > 0.5) == labels))
    assert run.precision_score == pytest.approx(true_positives / np.sum(scores > 0.5))
    assert run.recall_score == pytest.approx(true_positives / labels.sum())
    assert run.f1_score == pytest.approx(
        2 * true_positives / (labels.sum() + np.sum(scores > 0.5))
    )


def test_vocabularies_are_fitted_on_training_rows_only(sweep, split):
    train_docs = [
        row.clean_doc.split() for row in split.where("split_name = 'train'").collect()
    ]
    vocab_sizes = {name: run.vocab_size for name, run in sweep[0].items()}
    assert vocab_sizes["run1_logreg_baseline"] == len(
        brute_force.fit_idf(train_docs, False, 5_000)
    )
    assert vocab_sizes["run4_naive_bayes"] == len(
        brute_force.fit_idf(train_docs, True, 20_000)
    )


def test_reloaded_best_model_reproduces_holdout_auc(spark, sweep, split):
    runs, out = sweep
    (best_run,) = [run for run in runs.values() if run.is_best]
    assert best_run.roc_auc == max(run.roc_auc for run in runs.values()) > 0.75

    model = ModelRegistry(spark, out).load_for_serving("deployed")
    assert (model.version, model.lineage["run_name"]) == ("3.0.0", best_run.run_name)
    assert model.lineage["metrics"]["roc_auc"] == round(best_run.roc_auc, 3)
    test_df = stored_documents(
        split.where("split_name = 'test'"), "feature_id", "sentiment"
    )
    scores, labels = zip(
        *collect_rows(score(test_df, model).select("positive_probability", "sentiment"))
    )
    assert brute_force.roc_auc(scores, labels) == pytest.approx(best_run.roc_auc)


def test_every_run_is_tracked_and_saved(spark, sweep):
    runs, out = sweep
    tracked_runs = experiment_comparison(spark, out).collect()
    expected = {name: round(run.roc_auc, 3) for name, run in runs.items()}
    assert {run.run_name: run.roc_auc for run in tracked_runs} == expected
    assert all(
        ModelRegistry(spark, out).has(f"run_{run.run_id}") for run in tracked_runs
    )
    assert runs[best_run_per_sweep(spark, out).first().run_name].is_best
    entry_kinds_df = (
        read_table(spark, out, "run_records").select("entry_kind").distinct()
    )
    assert sorted(collect_rows(entry_kinds_df)) == [("metric",), ("param",), ("tag",)]
    comparison_df = spark.read.csv(
        str(out / "experiment_comparison" / "v1-*"), header=True
    )
    assert {
        row.run_name: float(row.roc_auc) for row in comparison_df.collect()
    } == expected


def test_model_selection_requires_more_than_four_rows_per_class(spark, data):
    rows = [
        feature(feature_id, "good lamp", int(feature_id < 4))
        for feature_id in range(30)
    ]
    write_tables(data, review_features=rows)
    assert model_selection.cross_validate_grid(spark, data).isEmpty()
    with pytest.raises(NotEnoughDataError):
        model_selection.train_and_select_model(spark, data)


def test_tie_break_selects_earliest_run_and_simplest_hyperparameters(spark, data):
    rows = [feature(n, ["bad lamp", "good lamp"][n % 2], n % 2) for n in range(10)]
    write_tables(data, review_features=rows)
    best_run_df = model_selection.train_and_select_model(spark, data).where("is_best")
    assert collect_rows(best_run_df.select("run_name", "roc_auc")) == [
        ("run1_logreg_baseline", 1.0)
    ]
    best_params_df = model_selection.cross_validate_grid(spark, data).where("is_best")
    assert collect_rows(best_params_df) == [(1, 1.0, 10, 1.0, 1.0, 1.0, True)]


def test_cross_validation_matches_brute_force(spark, sample_data, out):
    labelled_df = filter_labelled(read_features(spark, sample_data))
    rows = with_folds(
        labelled_df, "feature_id", count_rows_by_class(labelled_df), 5
    ).collect()

    cv_results = model_selection.cross_validate_grid(spark, sample_data, out).collect()
    assert len(cv_results) == 4
    for result in cv_results:
        fold_aucs = []
        for fold in range(5):
            train = [row for row in rows if row.fold != fold]
            test = [row for row in rows if row.fold == fold]
            scores = exact_scores(train, test, result.ngram_max, result.c_value)
            fold_aucs.append(
                brute_force.roc_auc(scores, [row.sentiment for row in test])
            )
        actual = result.min_auc, result.mean_auc, result.max_auc
        assert actual == pytest.approx(
            (min(fold_aucs), np.mean(fold_aucs), max(fold_aucs)), abs=1e-3
        )
        assert result.is_best == (
            result.mean_auc == max(other.mean_auc for other in cv_results)
        )
    records_df = read_table(spark, out, "run_records")
    assert records_df.where(col("entry_name").startswith("roc_auc_fold_")).count() == 20


def test_retraining_compares_but_does_not_promote(spark, sample_data, out):
    result_df = model_selection.retrain_and_compare(spark, sample_data, out).orderBy(
        "model_role"
    )
    deployed, retrained = result_df.collect()

    cases_sql = f"""SELECT p, expected_sentiment = 'positive' FROM {scored_documents(GOLDEN_CASES, "deployed")}
        WHERE {IS_ACCEPTED} AND expected_sentiment IN ('positive', 'negative')"""
    scores, labels = map(np.array, zip(*collect_rows(run_sql(cases_sql, sample_data))))
    assert deployed.n_cases == retrained.n_cases == len(scores)
    assert deployed.roc_auc == pytest.approx(
        brute_force.roc_auc(scores, labels), abs=1e-4
    )
    assert deployed.accuracy == pytest.approx(np.mean((scores > 0.5) == labels))
    assert retrained.roc_auc > 0.85
    assert (
        retrained.recommended
        == (retrained.roc_auc > deployed.roc_auc)
        != deployed.recommended
    )

    registry = ModelRegistry(spark, out)
    assert registry.has("candidate") and not registry.has("deployed")
    comparison = json.loads(
        (out / "reports" / "retraining" / "comparison.json").read_text()
    )
    assert (comparison["approval"], comparison["validation_status"]) == (
        "pending",
        "FAILED",
    )
    assert comparison["models"][1]["version"] == registry.lineage("candidate")["run_id"]


def test_lifecycle_resumes_from_failed_stage(spark, sample_data, out, monkeypatch):
    def simulate_failure(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(lifecycle, "train_and_select_model", simulate_failure)
        with pytest.raises(RuntimeError, match="stopped"):
            lifecycle.run_review_lifecycle(spark, sample_data, out)
    for completed_stage in (
        "validate_reviews",
        "profile_reviews",
        "build_feature_store",
    ):
        monkeypatch.setattr(lifecycle, completed_stage, simulate_failure)
    log_rows = lifecycle.run_review_lifecycle(spark, sample_data, out).collect()

    cases = {case["case_id"]: case for case in load_rows(sample_data, "golden_reviews")}
    texts = {
        case_id: (case["title"], case["review_text"]) for case_id, case in cases.items()
    }
    valid_ids = [
        case_id for case_id, text in texts.items() if brute_force.is_valid_review(*text)
    ]
    assert sorted(row.case_id for row in log_rows) == sorted(valid_ids)

    vocabulary = {
        row.term
        for row in ModelRegistry(spark, out).vocabulary("deployed").terms.collect()
    }
    for row in log_rows:
        tokens = brute_force.tokenize_review(*texts[row.case_id])
        assert row.n_words == len(tokens)
        assert row.oov_rate == pytest.approx(
            np.mean([token not in vocabulary for token in tokens])
        )
    scores_and_labels = [
        (
            row.positive_probability,
            cases[row.case_id]["expected_sentiment"] == "positive",
        )
        for row in log_rows
        if cases[row.case_id]["expected_sentiment"] in ("positive", "negative")
    ]
    assert brute_force.roc_auc(*zip(*scores_and_labels)) > 0.85
    for report in (
        "validation/raw_reviews/issues.json",
        "profile/summary.txt",
        "drift/report.txt",
    ):
        assert (out / "reports" / report).is_file()


def test_running_single_stage_invalidates_downstream_stages(
    spark, data, out, monkeypatch
):
    stages = {
        "validate": "validate_reviews",
        "profile": "profile_reviews",
        "features": "build_feature_store",
        "train": "train_and_select_model",
        "score": "_score_test_cases",
        "drift": "analyze_drift",
    }
    executed_stages = []
    for stage, func_name in stages.items():
        monkeypatch.setattr(
            lifecycle, func_name, lambda *_, stage=stage: executed_stages.append(stage)
        )

    def run_lifecycle(**options):
        executed_stages.clear()
        lifecycle.run_review_lifecycle(spark, data, out, **options)
        return executed_stages

    assert run_lifecycle() == list(stages)
    assert run_lifecycle() == []
    assert run_lifecycle(stage="train") == ["train"]
    assert run_lifecycle() == ["score", "drift"]
    with pytest.raises(ConfigurationError, match="deploy"):
        run_lifecycle(stage="deploy")
